"""Random holdout splits and samples with exact sizes.

Each sample or policy gets a seeded hash, and the smallest hashes are held out. The cutoff hash is
found by counting and applied as a comparison, so the samples themselves are never shuffled.
"""

import math
from collections.abc import Iterable
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    expr,
    get,
    lit,
    sort_array,
    when,
)

from lapsewatch.functions.draws import DEFAULT_SEED, random_long
from lapsewatch.functions.windows import is_well_formed
from lapsewatch.runtime import broadcast_if_small, checkpoint_table

TEST_FRACTION = Fraction(1, 5)

# A quantile of n uniform values deviates by more than this / sqrt(n) with probability below 1e-7.
_CUTOFF_BAND_WIDTH = 3.0


class LabelCounts(NamedTuple):
    """Sample counts, indexed by label."""

    stayed: int
    churned: int

    @property
    def total(self) -> int:
        return self.stayed + self.churned

    @property
    def has_both(self) -> bool:
        return self.stayed > 0 and self.churned > 0


class HoldoutSplit(NamedTuple):
    """A predicate that assigns samples to 'train' or 'test', with the label counts of each split.

    The predicate depends only on a sample's key and label, so it can be computed from those
    columns alone and applied later, once the windows have been built.
    """

    is_test: Column
    train_counts: LabelCounts
    test_counts: LabelCounts
    policy_strata: DataFrame | None = None

    def assign(self, samples: DataFrame) -> DataFrame:
        """Add the ``split`` column."""
        df = samples
        if self.policy_strata is not None:
            df = samples.filter("pol_num IS NOT NULL").join(
                self.policy_strata, "pol_num", "left"
            )
        return df.select(
            samples["*"], when(self.is_test, "test").otherwise("train").alias("split")
        )

    def side(self, samples: DataFrame, split_name: str) -> DataFrame:
        """Return the samples in the 'train' or 'test' split."""
        return self.assign(samples).filter(col("split") == split_name).drop("split")


def filter_valid_windows(windows: DataFrame) -> DataFrame:
    """Keep windows that are valid for training or testing: complete, finite and labelled 0 or 1."""
    return windows.filter("label IN (0, 1)").filter(is_well_formed())


def count_labels(samples: DataFrame) -> LabelCounts:
    """Count the samples with label 0 and with label 1."""
    return LabelCounts(
        *samples.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )


def stratified_holdout(
    samples: DataFrame,
    key: str = "window_id",
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> HoldoutSplit:
    """Hold out ``ceil(test_fraction * N)`` samples, preserving class proportions to the nearest row."""
    _validate_test_fraction(test_fraction)
    counts = count_labels(samples)
    test_size = math.ceil(counts.total * test_fraction)
    test_churned = math.floor(
        Fraction(test_size * counts.churned, counts.total or 1) + Fraction(1, 2)
    )
    test_counts = LabelCounts(test_size - test_churned, test_churned)
    stayed_cond, churned_cond = _build_quota_conditions(
        samples, random_long("split", key, seed=seed), counts, test_counts
    )
    train_counts = LabelCounts(
        counts.stayed - test_counts.stayed, counts.churned - test_counts.churned
    )
    return HoldoutSplit(
        when(col("label") == 1, churned_cond).otherwise(stayed_cond),
        train_counts,
        test_counts,
    )


def policy_holdout(
    windows: DataFrame,
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> HoldoutSplit:
    """Hold out ``ceil(test_fraction * n)`` whole policies from each stratum: ever churned and never churned.

    The two strata have similar hash cutoffs, so only the few policies between them need a
    stratum lookup. Windows with a null ``pol_num`` are excluded from both splits.
    """
    _validate_test_fraction(test_fraction)
    policies_df = checkpoint_table(
        windows.filter("pol_num IS NOT NULL")
        .groupBy("pol_num")
        .agg(
            F.max("label").alias("label"),
            expr("count_if(label = 0) AS stayed"),
            expr("count_if(label = 1) AS churned"),
        )
    )
    stratum_counts = count_labels(policies_df)
    quotas = LabelCounts(*(math.ceil(size * test_fraction) for size in stratum_counts))
    stayed_cond, churned_cond = _build_quota_conditions(
        policies_df,
        random_long("policies", "pol_num", seed=seed),
        stratum_counts,
        quotas,
    )

    policies_df = policies_df.withColumnRenamed("label", "stratum")
    is_test = when(col("stratum") == 1, churned_cond).otherwise(stayed_cond)
    split_counts = {False: LabelCounts(0, 0), True: LabelCounts(0, 0)}
    for held_out, stayed, churned in (
        policies_df.groupBy(is_test).sum("stayed", "churned").collect()
    ):
        split_counts[held_out] = LabelCounts(stayed, churned)
    strata_lookup_df = broadcast_if_small(
        policies_df.filter(stayed_cond != churned_cond).select("pol_num", "stratum")
    )
    return HoldoutSplit(
        is_test,
        train_counts=split_counts[False],
        test_counts=split_counts[True],
        policy_strata=strata_lookup_df,
    )


def describe_split(split_df: DataFrame) -> DataFrame:
    """Summarize each ``split``: windows, churn rate, policies, and windows whose policy is in both splits.

    Consecutive windows of a policy share all but one record, so this leakage inflates test metrics.
    """
    policies_df = split_df.groupBy("pol_num", "split").agg(
        F.count("*").alias("windows"), F.sum("label").alias("churners")
    )
    policies_df = policies_df.selectExpr(
        "*", "count(pol_num) OVER (PARTITION BY pol_num) > 1 AS on_both_sides"
    )
    return policies_df.groupBy("split").agg(
        F.sum("windows").alias("windows"),
        F.sum("churners").alias("churners"),
        (F.sum("churners") / F.sum("windows")).alias("churn_rate"),
        F.count("pol_num").alias("policies"),
        expr("sum(if(on_both_sides, windows, 0)) AS shared_policy_windows"),
    )


def sample_rows(
    df: DataFrame, size: int, key: str = "window_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are fewer."""
    return df.orderBy(random_long("sample", key, seed=seed)).limit(size)


def _validate_test_fraction(test_fraction: Fraction) -> None:
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"The test share must lie from 0 to 1, not at {test_fraction}."
        )


def _lookup_by_label(values: Iterable[int]) -> Column:
    return array(*(lit(value).cast("bigint") for value in values))[col("label")]


def _hash_cutoff(share: float) -> int:
    """Return the value at quantile ``share`` of the signed 64-bit hash range."""
    return min(max(int((share - 0.5) * 2**64), -(2**63)), 2**63 - 1)


def _build_quota_conditions(
    df: DataFrame,
    hash_col: Column,
    counts: LabelCounts,
    quotas: LabelCounts,
    band_width: float = _CUTOFF_BAND_WIDTH,
) -> list[Column]:
    """Build a condition per label that selects that label's ``quota`` smallest hashes.

    Hashes are uniform, so the cutoff falls in a narrow band around its expected value. A single
    scan counts the hashes below the band and sorts the roughly 6 * sqrt(n) hashes inside it.
    """

    def band_bound(sign: int) -> Column:
        quantiles = (
            (quota + sign * band_width * math.sqrt(count)) / max(count, 1)
            for count, quota in zip(counts, quotas)
        )
        return _lookup_by_label(map(_hash_cutoff, quantiles))

    lower_bound = band_bound(-1)
    upper_bound = band_bound(1)
    band_hashes = sort_array(
        collect_list(when(hash_col.between(lower_bound, upper_bound), hash_col))
    )
    cutoff_index = _lookup_by_label(quotas) - 1 - count_if(hash_col < lower_bound)
    by_label = df.filter("label IN (0, 1)").groupBy("label")
    cutoffs = dict(
        by_label.agg(get(band_hashes, cutoff_index.try_cast("int"))).collect()
    )

    cutoff_outside_band = any(
        quota and cutoffs[label] is None for label, quota in enumerate(quotas)
    )
    if cutoff_outside_band:
        return _build_quota_conditions(df, hash_col, counts, quotas, 2 * band_width)
    return [
        hash_col <= cutoffs[label] if quota else lit(False)
        for label, quota in enumerate(quotas)
    ]

"""Class imbalance handling with SMOTE oversampling and class weights."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from lapsewatch.functions.draws import DEFAULT_SEED, random_index, random_fraction
from lapsewatch.functions.windows import interpolate
from lapsewatch.operators.neighbours import APPROXIMATE_RECALL, NeighbourSearch
from lapsewatch.operators.ordered import with_position
from lapsewatch.operators.splits import LabelCounts
from lapsewatch.runtime import checkpoint_table


def get_minority_label(counts: LabelCounts) -> int:
    """Return the minority class label, or 1 on a tie."""
    return int(counts.churned <= counts.stayed)


@dataclass(frozen=True)
class RebalancingConfig:
    """Oversampling and class weight settings for a training set.

    Attributes:
        minority_ratio: Target ratio of minority to majority class size.
        churn_boost: Extra multiplier for the class weight of label 1.
        search: Nearest-neighbour search settings, such as neighbour count and recall.
    """

    minority_ratio: Fraction = Fraction(2, 5)
    churn_boost: float = 6.0
    search: NeighbourSearch = NeighbourSearch(recall=APPROXIMATE_RECALL)
    seed: int = DEFAULT_SEED

    def synthetic_counts(self, counts: LabelCounts) -> LabelCounts:
        """Return the number of synthetic windows to generate per label.

        Both counts are 0 if the target ratio is met or the minority class has too few neighbours.
        """
        shortfall = math.floor(self.minority_ratio * max(counts)) - min(counts)
        num_synthetic = max(0, shortfall) if min(counts) > self.search.k else 0
        return (
            LabelCounts(0, num_synthetic)
            if get_minority_label(counts)
            else LabelCounts(num_synthetic, 0)
        )

    def balanced_counts(self, counts: LabelCounts) -> LabelCounts:
        """Return the class counts after oversampling."""
        return LabelCounts(*map(sum, zip(counts, self.synthetic_counts(counts))))

    def class_weights(self, counts: LabelCounts) -> dict[int, float]:
        """Return a balanced class weight for each label present, scaling label 1 by ``churn_boost``."""
        multipliers = (1.0, self.churn_boost)
        return {
            label: counts.total / (2 * count) * multipliers[label]
            for label, count in enumerate(counts)
            if count
        }

    def weighted(self, samples: DataFrame, counts: LabelCounts) -> DataFrame:
        """Add each sample's class weight as ``weight``."""
        weights = self.class_weights(counts)
        return samples.withColumn(
            "weight", lit([weights.get(0, 0.0), weights.get(1, 0.0)])[col("label")]
        )

    def originals(
        self, windows: DataFrame, extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Project the original windows to the synthetic window schema, followed by ``extra_cols``."""
        return windows.selectExpr(
            *("window_id", "false AS synthetic", "label", "x"),
            *(
                "bigint(NULL) AS base_id",
                "bigint(NULL) AS neighbour_id",
                "double(NULL) AS gap",
            ),
            *extra_cols,
        )

    def synthetic(self, windows: DataFrame, counts: LabelCounts) -> DataFrame:
        """Generate synthetic minority class windows (SMOTE, Chawla et al., 2002).

        Each is interpolated between a random ``base_id`` and one of its neighbours by a random
        fraction ``gap``. Sampling joins on ids only; features are fetched just for the sampled pairs.
        """
        num_synthetic = self.synthetic_counts(counts).total
        if not num_synthetic:
            return self.originals(windows).filter("false")

        label = get_minority_label(counts)
        minority_df = checkpoint_table(
            windows.filter(col("label") == label).select("window_id", "x")
        )
        # Force a sort-merge join: Spark estimates any array at a few bytes and might broadcast all these windows.
        features_df = minority_df.hint("merge")
        # Duplicate windows share the same neighbours. At distance 0 the features are identical,
        # so join on the base window's own id to avoid skew on a single join key.
        neighbour_join_key = expr("if(distance = 0, base_id, neighbour_id)")
        return (
            self._draw_pairs(minority_df, min(counts), num_synthetic)
            .withColumn("far_id", neighbour_join_key)
            .join(features_df.toDF("base_id", "base"), "base_id")
            .join(features_df.toDF("far_id", "far"), "far_id")
            .select(
                lit(None).cast("bigint").alias("window_id"),
                lit(True).alias("synthetic"),
                lit(label).alias("label"),
                interpolate("base", "far", "gap").alias("x"),
                "base_id",
                "neighbour_id",
                "gap",
            )
        )

    def oversampled(self, windows: DataFrame, counts: LabelCounts) -> DataFrame:
        """Return the union of the original and synthetic windows."""
        return self.originals(windows).union(self.synthetic(windows, counts))

    def apply(self, windows: DataFrame, counts: LabelCounts) -> DataFrame:
        """Oversample, then add class weights based on the resulting class counts."""
        return self.weighted(
            self.oversampled(windows, counts), self.balanced_counts(counts)
        )

    def _draw_pairs(
        self, minority_df: DataFrame, minority_count: int, num_samples: int
    ) -> DataFrame:
        """Sample ``num_samples`` (window, neighbour) pairs with replacement, each with a random ``gap``."""
        pair_count = minority_count * self.search.k
        pairs_df = checkpoint_table(
            self.search.among_windows(minority_df, minority_count)
        )
        pairs_df = with_position(
            pairs_df, ["window_id", "neighbour_rank"], "pair", max_rows=pair_count
        )
        samples_df = minority_df.sparkSession.range(num_samples).select(
            (random_index("pair", pair_count, "id", seed=self.seed) + 1).alias("pair"),
            random_fraction("gap", "id", seed=self.seed).alias("gap"),
        )
        return samples_df.join(pairs_df, "pair").selectExpr(
            "window_id AS base_id", "neighbour_id", "distance", "gap"
        )

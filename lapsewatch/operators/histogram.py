"""Adaptive histograms that iteratively refine selected buckets.

Spark's exact ``percentile`` gathers all distinct values of a column in one task. This module
counts values in coarse buckets instead, and rescans only to split the relevant buckets, such
as the one that holds the median. Rows are never shuffled or sorted, only bucket counts are, and
even very large tables need about three scans.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from lapsewatch.functions.sql import INFINITY
from lapsewatch.runtime import checkpoint_table, row_bytes, with_join_hint

FAN_OUT = 1 << 16

# Log-scale buckets about 3% wide, in value order. Fewer than 100,000 cover the full range of doubles.
_MAGNITUDE_BUCKET_SQL = "coalesce(int(signum(double(value)) * (least(32 * ln(abs(double(value))), 25000) + 25000)), 0)"


def adaptive_histogram(
    cells: DataFrame,
    keys: Sequence[str],
    split_condition: str,
    sum_columns: Sequence[str] = (),
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Bucket ``cells.value`` per key, repeatedly splitting the buckets that meet ``split_condition``.

    Args:
        cells: Non-null ``keys``, a numeric ``value`` that may be null but not NaN, and ``sum_columns``.
        split_condition: SQL condition on the result's columns. A bucket that meets it is split into
            up to ``fan_out`` parts, unless it holds a single distinct value.

    Returns:
        Disjoint buckets with their min and max value as ``low`` and ``high``. ``n`` counts their
        values; it and each of ``sum_columns`` come with ``<name>_before``, summed over the lower buckets,
        and ``<name>_total``. ``missing``, ``minus_infinite`` and ``plus_infinite`` count nulls and
        infinities for the whole key. A bucket of only nulls has an ``n`` of 0.
    """
    cells = cells.withColumn("magnitude", expr(_MAGNITUDE_BUCKET_SQL))
    buckets = cells.groupBy(*keys, "magnitude").agg(*_bucket_aggregates(sum_columns))
    needs_split = expr(f"coalesce(low < high AND ({split_condition}), false)")
    while True:
        flagged = checkpoint_table(
            _with_totals(buckets, keys, sum_columns).withColumn(
                "too_coarse", needs_split
            )
        )
        ranges = flagged.filter("too_coarse").selectExpr(
            *keys, "magnitude", "low AS range_low", "high AS range_high", "n AS range_n"
        )
        size_bytes, max_range_rows = ranges.selectExpr(
            f"sum({row_bytes(ranges.schema)})", "max(range_n)"
        ).first()
        if not size_bytes:
            return flagged.drop("too_coarse")
        refined = _split_ranges(
            cells, with_join_hint(ranges, size_bytes), keys, sum_columns, fan_out
        )
        buckets = (
            flagged.filter("NOT too_coarse")
            .select(buckets.columns)
            .union(refined.select(buckets.columns))
        )
        if max_range_rows <= fan_out:
            # Every range was split into its distinct values, so there is nothing left to check.
            return _with_totals(buckets, keys, sum_columns)


def values_at_ranks(
    cells: DataFrame, keys: Sequence[str], ranks: str, fan_out: int = FAN_OUT
) -> DataFrame:
    """Compute exact order statistics, one row per key.

    ``ranks`` is SQL for an array of 0-based ranks among the key's non-null values. It may use the
    keys and the counts ``n_total``, ``missing``, ``minus_infinite`` and ``plus_infinite``, which
    are returned too. ``picked`` holds the value at each rank, or null for a rank out of range.
    """
    contains_rank = f"exists({ranks}, rank -> rank >= n_before AND rank < n_before + n)"
    count_columns = ["n_total", "missing", "minus_infinite", "plus_infinite"]
    matched_buckets = (
        adaptive_histogram(cells, keys, contains_rank, fan_out=fan_out)
        .groupBy(*keys, *count_columns)
        .agg(
            expr(
                f"collect_list(if({contains_rank}, struct(n_before, n, low), NULL)) AS hits"
            )
        )
    )
    value_expr = "get(filter(hits, hit -> rank >= hit.n_before AND rank < hit.n_before + hit.n), 0).low"
    return matched_buckets.selectExpr(
        *keys, *count_columns, f"transform({ranks}, rank -> {value_expr}) AS picked"
    )


def _split_ranges(
    cells: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    sum_columns: Sequence[str],
    fan_out: int,
) -> DataFrame:
    """Rescan and split each range into equal-width buckets, or by value if it has at most ``fan_out`` rows."""
    bucket_index = f"floor((value - range_low) / (range_high - range_low) * {fan_out})"
    return (
        cells.join(ranges, [*keys, "magnitude"])
        .filter("value BETWEEN range_low AND range_high")
        .groupBy(
            *keys,
            "magnitude",
            "range_low",
            expr(f"if(range_n <= {fan_out}, value, {bucket_index})"),
        )
        .agg(*_bucket_aggregates(sum_columns))
    )


def _bucket_aggregates(sum_columns: Sequence[str]) -> list[Column]:
    return [
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("value").alias("n"),
        (count("*") - count("value")).alias("null_values"),
        *(F.sum(name).alias(name) for name in sum_columns),
    ]


def _with_totals(
    buckets: DataFrame, keys: Sequence[str], sum_columns: Sequence[str]
) -> DataFrame:
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY low ROWS BETWEEN UNBOUNDED PRECEDING AND"
    running_window = f"OVER ({window_prefix} CURRENT ROW)"
    full_window = f"OVER ({window_prefix} UNBOUNDED FOLLOWING)"
    return buckets.selectExpr(
        "*",
        *(
            f"sum({name}) {running_window} - {name} AS {name}_before"
            for name in ("n", *sum_columns)
        ),
        *(f"sum({name}) {full_window} AS {name}_total" for name in ("n", *sum_columns)),
        f"sum(null_values) {full_window} AS missing",
        f"sum(if(low = -{INFINITY}, n, 0)) {full_window} AS minus_infinite",
        f"sum(if(low = {INFINITY}, n, 0)) {full_window} AS plus_infinite",
    )

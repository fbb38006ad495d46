"""Range partitioning of an ordered table's large groups into slices of similar size."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    from_json,
    get,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    to_json,
    when,
)

from lapsewatch.functions import sql
from lapsewatch.functions.draws import random_fraction
from lapsewatch.runtime import get_shuffle_partitions

SLICE_ROWS_SETTING = "spark.lapsewatch.sliceRows"
DEFAULT_SLICE_ROWS = 25_000
SAMPLES_PER_SLICE = 256
CUTS_PER_SHUFFLE_PARTITION = 16
MAX_CUTS = 32_768

# If a table is known to fit in this many slices, sorting it directly is faster than sampling it.
SLICE_COUNT_THRESHOLD = 4

# Keys of any type are serialized as JSON between the driver and the query.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class SlicePlan:
    """Slice boundaries for all large groups, numbered from 1 in key order. Other groups use slice 0.

    Each entry has its group's hash (``fingerprint``) and three keys. ``start`` is the slice's first
    key. Rows from ``context_from`` up to ``start`` are lookback context for this slice, and rows
    from ``start`` up to ``context_until`` are lookahead context for the previous slice.
    """

    group: Sequence[str]
    order: Sequence[str]
    key_type: str
    entries: list[Row]

    def with_context(self, df: DataFrame) -> DataFrame:
        """Add ``_slice`` and replicate boundary rows to adjacent slices, flagging copies as ``_is_context``."""
        context_ends = self._constants(
            [None, *(entry.context_until for entry in self.entries)]
        )
        next_context_starts = self._constants(
            [entry.context_from for entry in self.entries]
        )
        key, slice_id = col("_key"), col("_home")
        first_slice = when(key < get(context_ends, slice_id), slice_id - 1).otherwise(
            slice_id
        )
        last_slice = when(
            key >= get(next_context_starts, slice_id), slice_id + 1
        ).otherwise(slice_id)
        replicated_df = self._locate(df).withColumn(
            "_slice", explode(sequence(first_slice, last_slice))
        )
        return replicated_df.withColumn("_is_context", col("_slice") != slice_id).drop(
            "_key", "_home"
        )

    def long_groups(self, df: DataFrame) -> DataFrame:
        """Return the rows of large groups with their ``_slice``. Rare hash collisions may include other rows."""
        group_hashes = ", ".join(
            sorted({f"{entry.fingerprint}L" for entry in self.entries})
        )
        candidates_df = df.filter(f"{_group_hash_expr(self.group)} IN ({group_hashes})")
        return (
            self._locate(candidates_df)
            .withColumnRenamed("_home", "_slice")
            .drop("_key")
        )

    def _locate(self, df: DataFrame) -> DataFrame:
        """Find each row's slice id by binary search and add it as ``_home``.

        The search is unrolled into one projection per step so Spark uses codegen; a loop would be interpreted.
        """
        start_keys = [entry.start for entry in self.entries]
        key, slice_id = col("_key"), col("_home")
        keyed_df = df.withColumns(
            {
                "_key": struct(*self.group, *self.order).cast(self.key_type),
                "_home": lit(0),
            }
        )
        for power in reversed(range(len(start_keys).bit_length())):
            midpoints = self._constants(start_keys[2**power - 1 :: 2 ** (power + 1)])
            keyed_df = keyed_df.withColumn(
                "_home",
                2 * slice_id + when(get(midpoints, slice_id) <= key, 1).otherwise(0),
            )
        start_key = get(self._constants(start_keys), slice_id - 1)
        same_group = lit(True)
        for name in self.group:
            same_group &= start_key[name].eqNullSafe(col(name))
        return keyed_df.withColumn("_home", when(same_group, slice_id).otherwise(0))

    def _constants(self, keys: Sequence[str | None]) -> Column:
        keys_json = f"[{','.join(key or 'null' for key in keys)}]"
        return from_json(
            lit(keys_json), f"array<{self.key_type}>", _LOSSLESS_JSON_OPTIONS
        )


def plan_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    lookback: int,
    lookahead: int,
    max_rows: int | None,
) -> SlicePlan | None:
    """Choose at most ``MAX_CUTS`` slice boundaries for large groups, or return None if no group is large.

    Every ``stride``-th sampled key of a group becomes a boundary. Sampled keys are actual rows, so
    a range extending ``lookback`` sampled keys before a boundary is guaranteed to contain the
    ``lookback`` preceding rows, and likewise for ``lookahead``.
    """
    spark = df.sparkSession
    slice_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    if max_rows is not None and max_rows <= SLICE_COUNT_THRESHOLD * slice_rows:
        return None
    max_cuts = min(MAX_CUTS, CUTS_PER_SHUFFLE_PARTITION * get_shuffle_partitions(spark))
    stride = max(
        min(SAMPLES_PER_SLICE, 2 * math.isqrt(slice_rows)), lookback, lookahead, 1
    )

    def sample_keys(fraction: float) -> DataFrame:
        return df.select(*group_cols, *order_cols).filter(
            random_fraction("slices", *group_cols, *order_cols) < fraction
        )

    fraction = min(1.0, stride / slice_rows)
    group_sizes_df = (
        sample_keys(fraction)
        .groupBy(*group_cols)
        .agg(count("*").alias("_sampled"))
        .select("_sampled")
    )
    largest_sizes = (
        group_sizes_df.filter(f"_sampled > {stride + lookahead}")
        .orderBy(desc("_sampled"))
        .take(max_cuts)
    )
    if not largest_sizes:
        return None

    # If there would be too many boundaries, lower the sampling fraction to get fewer, larger slices.
    # This also bounds the number of sampled keys per group, which are sorted in a single task.
    expected_cuts = sum(size for (size,) in largest_sizes) / stride
    keys_df = sample_keys(
        fraction * min(1.0, max_cuts / (2 * expected_cuts))
    ).withColumn("start", struct(*group_cols, *order_cols))
    window_spec = Window.partitionBy(*group_cols or [lit(0)]).orderBy(*order_cols)
    boundaries_df = keys_df.select(
        "start",
        lag("start", lookback).over(window_spec).alias("context_from"),
        lead("start", lookahead).over(window_spec).alias("context_until"),
        (row_number().over(window_spec) - 1).alias("earlier"),
        expr(_group_hash_expr(group_cols)).alias("fingerprint"),
    ).filter(f"earlier > 0 AND earlier % {stride} = 0 AND context_until IS NOT NULL")
    entries = _build_slice_entries(
        boundaries_df.limit(max_cuts), group_cols, order_cols
    )
    return (
        SlicePlan(
            group_cols,
            order_cols,
            keys_df.schema["start"].dataType.simpleString(),
            entries,
        )
        if entries
        else None
    )


def _build_slice_entries(
    boundaries_df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> list[Row]:
    """Build one entry per boundary, plus a first entry per sliced group whose key has null order columns."""
    key_cols = ["start", "context_from", "context_until"]
    group_start = sql.struct(
        **{name: f"start.{name}" for name in group_cols},
        **dict.fromkeys(order_cols, "NULL"),
    )
    first_slice = sql.struct(
        start=group_start, context_from="NULL", context_until="NULL"
    )
    entries_df = boundaries_df.selectExpr(
        "fingerprint", f"inline(array({first_slice}, struct({', '.join(key_cols)})))"
    ).distinct()
    json_cols = (to_json(name, _LOSSLESS_JSON_OPTIONS).alias(name) for name in key_cols)
    return (
        entries_df.orderBy("start").select("fingerprint", *json_cols).take(2 * MAX_CUTS)
    )


def _group_hash_expr(group_cols: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *group_cols])})"

"""Lags, leads and running totals over groups of any size.

A plain ``Window.partitionBy(group)`` sorts each group in one task, which stalls a job on skewed
data, such as one policy or model holding a third of the table. Here a large group is split into
slices at sampled boundary keys, and each slice is its own window partition:

* Rows near a boundary are replicated to the adjacent slice, as context for lags and leads.
* Running totals are offset by the group's preceding slices, using a small table of slice totals.

The sample only affects load balancing. Results are exact for any choice of boundaries,
and a table without large groups uses a plain window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from lapsewatch.operators.slices import plan_slices
from lapsewatch.runtime import repartition_for_sort


def ordered_window(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    *,
    shifted: Mapping[str, tuple[str, int]] | None = None,
    running: Sequence[str] = (),
    merge_ties: bool = False,
    max_rows: int | None = None,
    size: int = 0,
) -> DataFrame:
    """Add lags, leads and running totals, partitioned by ``group_cols`` and sorted by ascending ``order_cols``.

    Args:
        df: Rows that are unique on ``group_cols`` plus ``order_cols``, unless ``merge_ties`` is set. It
            is read more than once, so stage it first if it is expensive to compute.
        shifted: Maps each new column name to (source column, offset); -1 is the previous row, 1 the next.
        running: Integer columns to sum. Each adds ``<name>_so_far``, which includes the current row, and
            ``<name>_total`` for the whole group.
        merge_ties: First aggregate rows with equal keys, summing their ``running`` columns.
        max_rows: A known upper bound on group size, which can avoid the sampling pass.
        size: In-memory size in bytes, if rows are wide enough that it should determine the partition count.
    """
    shifted = shifted or {}
    offsets = [0, *(offset for _, offset in shifted.values())]
    rows = _sum_by_keys(df, [*group_cols, *order_cols], running) if merge_ties else df
    slices = plan_slices(
        rows, group_cols, order_cols, -min(offsets), max(offsets), max_rows
    )
    rows, partition_cols = (
        (slices.with_context(rows), [*group_cols, "_slice"])
        if slices
        else (rows, group_cols or ["0"])
    )
    if size and group_cols:
        rows = repartition_for_sort(rows, size, partition_cols)

    window_spec = (
        f"PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order_cols)}"
    )
    window_exprs = [
        f"{'lag' if offset < 0 else 'lead'}({source}, {abs(offset)}) OVER ({window_spec}) AS {name}"
        for name, (source, offset) in shifted.items()
    ]
    for name in running:
        value_expr = f"if(_is_context, 0, {name})" if slices else name
        sum_prefix = f"sum({value_expr}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND"
        window_exprs += [
            f"{sum_prefix} CURRENT ROW) AS {name}_so_far",
            f"{sum_prefix} UNBOUNDED FOLLOWING) AS {name}_total",
        ]
    rows = rows.selectExpr("*", *window_exprs)
    if not slices:
        return rows
    rows = rows.filter("NOT _is_context")
    if running:
        rows = _add_slice_offsets(rows, slices.long_groups(df), group_cols, running)
    return rows.drop("_slice", "_is_context")


def with_position(
    df: DataFrame,
    order_cols: Sequence[str],
    output_col: str,
    max_rows: int | None = None,
) -> DataFrame:
    """Add a global 1-based row number by ascending ``order_cols``, avoiding a single-partition sort."""
    numbered = ordered_window(
        df.withColumn("_row", lit(1)),
        [],
        order_cols,
        running=["_row"],
        max_rows=max_rows,
    )
    return numbered.withColumnRenamed("_row_so_far", output_col).drop(
        "_row", "_row_total"
    )


def _sum_by_keys(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in columns))


def _add_slice_offsets(
    rows: DataFrame,
    sliced_rows: DataFrame,
    group_cols: Sequence[str],
    running: Sequence[str],
) -> DataFrame:
    """Convert per-slice totals to per-group totals. The broadcast has at most 2 * MAX_CUTS rows."""
    slice_totals = _sum_by_keys(sliced_rows, [*group_cols, "_slice"], running)
    partition_clause = f"PARTITION BY {', '.join(group_cols or ['0'])}"
    slice_offsets = slice_totals.selectExpr(
        "_slice",
        *(
            f"sum({n}) OVER ({partition_clause} ORDER BY _slice) - {n} AS _other_{n}_so_far"
            for n in running
        ),
        *(
            f"sum({n}) OVER ({partition_clause}) - {n} AS _other_{n}_total"
            for n in running
        ),
    ).filter("_slice > 0")
    output_cols = [
        f"{name}_{suffix}" for name in running for suffix in ("so_far", "total")
    ]
    return (
        rows.join(broadcast(slice_offsets), "_slice", "left")
        .withColumns(
            {name: expr(f"{name} + coalesce(_other_{name}, 0)") for name in output_cols}
        )
        .drop(*(f"_other_{name}" for name in output_cols))
    )

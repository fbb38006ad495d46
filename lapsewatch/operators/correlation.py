"""Pairwise Pearson correlations, each computed over the rows where both columns are finite.

Spark's ``corr`` needs an aggregate per pair, which stops compiling well at a dozen columns, and
it fails on a constant column. Here each task computes all pairs' moments with a few matrix products,
and Spark merges them using the parallel algorithm of Chan et al. (1979).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lapsewatch.functions import sql
from lapsewatch.operators.columns import with_null_row

# Per-partition statistics for each column of a pair (a, b): its mean as a centre plus an offset, its
# sum of squared deviations, and its min and max. ``products`` sums the products of the pair's deviations.
_COLUMN_STATS = ("centre", "offset", "squares", "low", "high")
_MOMENTS_SCHEMA = "a bigint, b bigint, n double, products double, " + ", ".join(
    f"{name}_{side} double" for name in _COLUMN_STATS for side in "ab"
)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ordered pair of columns. The correlation is null if either is constant."""
    finite_df = df.selectExpr(
        *(
            f"{sql.finite_or_null(sql.quote_identifier(name))} AS v{index}"
            for index, name in enumerate(columns)
        )
    )
    pair_stats = _merge_moments(
        with_null_row(finite_df).mapInArrow(_compute_partition_moments, _MOMENTS_SCHEMA)
    )

    name_a = sql.name_at("a", columns)
    name_b = sql.name_at("b", columns)
    symmetric_pairs = sql.array(
        [
            sql.struct(column_a=name_a, column_b=name_b),
            sql.struct(column_a=name_b, column_b=name_a),
        ]
    )
    clamped_corr = "if(a = b, 1D, least(greatest(ratio, -1D), 1D))"
    return pair_stats.selectExpr(
        f"inline(array_distinct({symmetric_pairs}))",
        "pairs",
        f"if(both_vary AND {sql.is_finite('ratio')}, {clamped_corr}, NULL) AS correlation",
    )


def _merge_moments(moments: DataFrame) -> DataFrame:
    """Merge per-partition moments, correcting for the difference between partition and global means."""
    pair_window = "OVER (PARTITION BY a, b)"
    means = {
        f"mean_{side}": f"centre_{side} - max_by(centre_{side}, n) {pair_window} + offset_{side}"
        for side in "ab"
    }
    mean_deltas = {
        f"drift_{side}": f"mean_{side} - try_divide(sum(n * mean_{side}) {pair_window}, sum(n) {pair_window})"
        for side in "ab"
    }
    totals = {
        "pairs": "bigint(sum(n))",
        "products": "sum(products + n * drift_a * drift_b)",
        "squares_a": "sum(squares_a + n * drift_a * drift_a)",
        "squares_b": "sum(squares_b + n * drift_b * drift_b)",
        "both_vary": "min(low_a) < max(high_a) AND min(low_b) < max(high_b)",
    }
    return (
        moments.selectExpr("*", *sql.alias_expressions(means))
        .selectExpr("*", *sql.alias_expressions(mean_deltas))
        .groupBy("a", "b")
        .agg(*map(expr, sql.alias_expressions(totals)))
        .selectExpr(
            "*", "try_divide(products, sqrt(squares_a) * sqrt(squares_b)) AS ratio"
        )
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the moments of every column pair within one partition.

    Entry (i, j) of each matrix describes column i over the rows where column j is also non-null.
    Each column is centred on a batch median before summing, so large offsets cost no precision.
    """
    centre = np.nan
    totals = None
    low = np.inf
    high = -np.inf
    for batch in batches:
        if not batch.num_columns:
            continue
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        not_null = ~np.isnan(values)
        if np.isnan(centre).any():
            medians = [
                np.median(column[valid]) if valid.any() else np.nan
                for column, valid in zip(values, not_null)
            ]
            centre = np.where(np.isnan(centre), medians, centre)

        centred = np.where(not_null, values - centre[:, None], 0)
        mask = not_null.astype(float)
        sums = np.stack(
            [
                mask @ mask.T,
                centred @ mask.T,
                np.square(centred) @ mask.T,
                centred @ centred.T,
            ]
        )
        totals = sums if totals is None else totals + sums
        batch_min, batch_max = np.stack(
            [_min_max(values.compress(valid, axis=1)) for valid in not_null], axis=2
        )
        low = np.minimum(low, batch_min)
        high = np.maximum(high, batch_max)
    if totals is not None:
        yield _moments_to_batch(centre, totals, low, high)


def _min_max(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.fmin.reduce(values, 1, initial=np.inf), np.fmax.reduce(
        values, 1, initial=-np.inf
    )


def _moments_to_batch(
    centre: np.ndarray, totals: np.ndarray, low: np.ndarray, high: np.ndarray
) -> pa.RecordBatch:
    n, sums, squares, products = totals
    offset = sums / np.maximum(n, 1)
    column_stats = (
        np.broadcast_to(centre[:, None], n.shape),
        offset,
        squares - sums * offset,
        low,
        high,
    )
    a, b = np.triu_indices(len(n))
    moments = {
        "a": a,
        "b": b,
        "n": n[a, b],
        "products": (products - sums * offset.T)[a, b],
    }
    for name, matrix in zip(_COLUMN_STATS, column_stats):
        moments |= {f"{name}_a": matrix[a, b], f"{name}_b": matrix[b, a]}
    return pa.record_batch(
        {name: pa.array(column, from_pandas=True) for name, column in moments.items()}
    )

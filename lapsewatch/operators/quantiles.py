"""Exact and approximate quartiles of many columns at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lapsewatch.functions import sql
from lapsewatch.operators.columns import partial_sketches, aggregate_per_column
from lapsewatch.operators.histogram import values_at_ranks

QUARTILES = ("q25", "q50", "q75")

# A KLL sketch of this size (Karnin et al., 2016) keeps the rank error well below 0.1%.
SKETCH_SIZE = 8_192


def exact_quartiles(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the linearly interpolated quartiles of ``cells.value`` for each key."""
    rank_exprs = [
        f"({quartile} * (n_total - 1) + {rounding_offset}) div 4"
        for quartile in (1, 2, 3)
        for rounding_offset in (0, 3)
    ]
    quartile_exprs = []
    for index, name in enumerate(QUARTILES):
        lower = f"picked[{2 * index}]"
        upper = f"picked[{2 * index + 1}]"
        quartile_exprs.append(
            f"{lower} + ({upper} - {lower}) * ({index + 1} * (n_total - 1) % 4 / 4) AS {name}"
        )
    return values_at_ranks(cells, keys, sql.array(rank_exprs)).selectExpr(
        *keys, *quartile_exprs
    )


def approx_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max of each column's finite values."""
    value_expr = sql.finite_or_null("{0}")
    partials = partial_sketches(
        df,
        columns,
        "count(*) AS num_rows",
        f"kll_sketch_agg_double({value_expr}, {SKETCH_SIZE}) AS sketch",
        f"min({value_expr}) AS min_value",
        f"max({value_expr}) AS max_value",
    )
    sketches = aggregate_per_column(
        partials,
        columns,
        "coalesce(sum({0}.num_rows), 0) AS num_rows",
        f"kll_merge_agg_double({{0}}.sketch, {SKETCH_SIZE}) AS sketch",
        "min({0}.min_value) AS min_value",
        "max({0}.max_value) AS max_value",
    )
    count_expr = "kll_sketch_get_n_double(sketch)"
    quartile_exprs = {
        name: f"if({count_expr} > 0, kll_sketch_get_quantile_double(sketch, {quartile / 4}D), NULL)"
        for quartile, name in enumerate(QUARTILES, 1)
    }
    return sketches.selectExpr(
        "* EXCEPT (sketch)",
        f"{count_expr} AS value_count",
        *sql.alias_expressions(quartile_exprs),
    )

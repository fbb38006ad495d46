"""Data profiling for raw tables. Numeric statistics use finite values only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    row_number,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from lapsewatch.functions import sql
from lapsewatch.operators.columns import (
    unpivot_to_cells,
    partial_sketches,
    aggregate_per_column,
    with_null_cells,
    with_null_row,
)
from lapsewatch.operators.correlation import pairwise_correlations
from lapsewatch.operators.quantiles import QUARTILES, exact_quartiles
from lapsewatch.runtime import broadcast_if_small, create_local_dataframe

# Sketch sizes: distinct counts within about 0.5%, and item frequencies within 0.03% of a column's value count.
DISTINCT_SKETCH_BITS = 15
FREQUENT_ITEMS_TRACKED = 10_000


def numeric_columns(table: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in table.schema if isinstance(field.dataType, NumericType)
    ]


def categorical_columns(table: DataFrame) -> list[str]:
    """Return the names of the non-numeric columns."""
    return [
        field.name
        for field in table.schema
        if not isinstance(field.dataType, NumericType)
    ]


def _finite_cells(
    table: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    return unpivot_to_cells(
        table,
        (sql.finite_or_null(sql.quote_identifier(name)) for name in columns),
        keep,
    )


def _with_column_names(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    return summary.selectExpr(
        f"{sql.name_at('column_index', columns)} AS column_name",
        "* EXCEPT (column_index)",
    )


def describe_table(table: DataFrame) -> DataFrame:
    """Return one row with the row count and the total, numeric and categorical column counts."""
    return table.selectExpr(
        "count(*) AS num_rows",
        f"{len(table.columns)} AS num_columns",
        f"{len(numeric_columns(table))} AS num_numerical",
        f"{len(categorical_columns(table))} AS num_categorical",
    )


def summarize_missing_values(table: DataFrame) -> DataFrame:
    """Return each column's kind and null or NaN count, ranked by descending missing count."""
    numeric_cols = numeric_columns(table)
    normalized = table.withColumns(
        {name: expr(sql.known(sql.quote_identifier(name))) for name in numeric_cols}
    )
    counts = aggregate_per_column(
        normalized,
        table.columns,
        "count(*) AS num_rows",
        "count_if({0} IS NULL) AS missing_count",
    )
    rank_window = Window.partitionBy("num_rows").orderBy(
        desc("missing_count"), "column_name"
    )
    return counts.select(
        "column_name",
        when(col("column_name").isin(numeric_cols), "numeric")
        .otherwise("categorical")
        .alias("kind"),
        "num_rows",
        "missing_count",
        try_divide("missing_count", "num_rows").alias("missing_ratio"),
        row_number().over(rank_window).alias("missing_rank"),
    )


def describe_numbers(table: DataFrame) -> DataFrame:
    """Compute counts, mean, standard deviation, min, max and exact quartiles for each numeric column.

    The standard deviation uses median-centred values to avoid precision loss from a large offset.
    """
    columns = numeric_columns(table)
    value_expr = sql.finite_or_null("{0}")
    quartiles = _with_column_names(
        exact_quartiles(_finite_cells(table, columns), ["column_index"]), columns
    )
    quartile_rows = quartiles.collect()
    moments = aggregate_per_column(
        table,
        columns,
        f"count({value_expr}) AS value_count",
        f"count_if(abs(double({{0}})) = {sql.INFINITY}) AS infinite_count",
        f"avg({value_expr}) AS mean",
        f"stddev_samp({value_expr} - {{1}}) AS std",
        f"min({value_expr}) AS min_value",
        f"max({value_expr}) AS max_value",
        constants={row.column_name: row.q50 for row in quartile_rows},
    )
    quartiles = create_local_dataframe(
        table.sparkSession, quartile_rows, quartiles.schema.toDDL()
    )
    return moments.join(quartiles, "column_name", "left").select(
        "column_name",
        "value_count",
        "infinite_count",
        "mean",
        "std",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def describe_categories(table: DataFrame) -> DataFrame:
    """Compute each categorical column's exact distinct count and mode, breaking ties by smallest value."""
    columns = categorical_columns(table)
    cells = unpivot_to_cells(
        table,
        (f"string({sql.quote_identifier(name)})" for name in columns),
        kind="string",
    )
    counts = (
        cells.filter("value IS NOT NULL")
        .groupBy("column_index", "value")
        .agg(count("*").alias("n"))
    )
    counts = with_null_cells(counts, len(columns))
    summary = counts.groupBy("column_index").agg(
        count("value").alias("unique_values"),
        expr("min_by(value, struct(-coalesce(n, 0), value)) AS most_frequent"),
        expr("coalesce(max(n), 0) AS most_frequent_count"),
    )
    return _with_column_names(summary, columns)


def estimate_categories(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Approximate ``describe_categories`` with fixed-size sketches to avoid shuffling the values.

    If no frequency exceeds the sketch's error bound, an arbitrary value is reported as the mode.
    """
    hash_expr = "if({0} IS NULL, NULL, xxhash64({0}))"
    max_items = FREQUENT_ITEMS_TRACKED
    # Spark fails to combine top-k sketches in a task that has none, hence the null row and single partition.
    partials = partial_sketches(
        with_null_row(table),
        columns,
        "count({0}) AS value_count",
        f"hll_sketch_agg({hash_expr}, {DISTINCT_SKETCH_BITS}) AS distinct_values",
        f"approx_top_k_accumulate(string({{0}}), {max_items}) FILTER (WHERE {{0}} IS NOT NULL) AS frequent_values",
        "string(min({0})) AS any_value",
    )
    sketches = aggregate_per_column(
        partials.repartition(1),
        columns,
        "coalesce(sum({0}.value_count), 0) AS value_count",
        "hll_sketch_estimate(hll_union_agg({0}.distinct_values)) AS unique_values",
        f"approx_top_k_estimate(approx_top_k_combine({{0}}.frequent_values, {max_items}), 1) AS top",
        "min({0}.any_value) AS any_value",
    )
    return sketches.selectExpr(
        "column_name",
        "value_count",
        "least(unique_values, value_count) AS unique_values",
        "coalesce(get(top, 0).item, any_value) AS most_frequent",
        "coalesce(get(top, 0).count, least(value_count, 1)) AS most_frequent_count",
    )


def label_distribution(table: DataFrame) -> DataFrame:
    """Return the count and proportion of records for each non-null ``churn`` value."""
    counts = (
        table.filter("churn IS NOT NULL")
        .groupBy("churn")
        .agg(count("*").alias("records"))
    )
    return counts.withColumn(
        "proportion", col("records") / counts.agg(F.sum("records")).scalar()
    )


def monthly_churn(table: DataFrame) -> DataFrame:
    """Return record counts and the churn rate for each non-null ``month_start``."""
    return (
        table.filter("month_start IS NOT NULL")
        .groupBy("month_start")
        .agg(
            count("*").alias("records"),
            count("churn").alias("labelled"),
            avg("churn").alias("churn_rate"),
        )
    )


def box_plot_statistics(table: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Compute box plot statistics for each numeric column and ``churn`` value."""
    columns = [name for name in numeric_columns(table) if name != "churn"]
    keys = ["column_index", "churn"]
    cells = _finite_cells(
        table.filter("churn IS NOT NULL"), columns, keep=["churn"]
    ).filter("value IS NOT NULL")
    quartiles = broadcast_if_small(exact_quartiles(cells, keys))
    low_fence = f"q25 - {iqr_multiplier}D * (q75 - q25)"
    high_fence = f"q75 + {iqr_multiplier}D * (q75 - q25)"
    agg_exprs = [
        "count(*) AS value_count",
        *(f"min({name}) AS {name}" for name in QUARTILES),
        f"min(least(q25, if(value >= {low_fence}, value, NULL))) AS whisker_low",
        f"max(greatest(q75, if(value <= {high_fence}, value, NULL))) AS whisker_high",
        f"count_if(value < {low_fence}) AS low_outliers",
        f"count_if(value > {high_fence}) AS high_outliers",
    ]
    return _with_column_names(
        cells.join(quartiles, keys).groupBy(keys).agg(*map(expr, agg_exprs)), columns
    )


def compute_correlations(table: DataFrame) -> DataFrame:
    """Compute the correlation of each pair of numeric columns, over the rows where both are finite."""
    return pairwise_correlations(table, numeric_columns(table))

"""Profiling job that writes exploratory CSV reports on raw data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.functions.numbers import to_number
from lapsewatch.functions.periods import month_start, to_month
from lapsewatch.operators import profiling
from lapsewatch.operators.quantiles import QUARTILES
from lapsewatch.runtime import run_in_parallel, staged
from lapsewatch.sources.csv_tables import write_report
from lapsewatch.sources.extracts import inferred_table, read_extracts


def profile_extracts(
    spark: SparkSession, extracts_dir: str, output_dir: str
) -> DataFrame:
    """Profile the parseable lines of all files under ``extracts_dir``, inferring the schema from the data."""
    df = inferred_table(read_extracts(spark, extracts_dir))
    return profile_table(staged(df) if df.columns else df, output_dir)


def profile_table(table: DataFrame, output_dir: str) -> DataFrame:
    """Write all reports for ``table``, overwriting existing ones, and return one summary row per column.

    Churn reports are skipped if the table has no ``churn`` column.
    """
    report_specs = {
        "overview": (profiling.describe_table, []),
        "missing_report": (profiling.summarize_missing_values, ["missing_rank"]),
        "numeric_summary": (profiling.describe_numbers, ["column_name"]),
        "categorical_summary": (profiling.describe_categories, ["column_name"]),
        "correlation_matrix": (
            profiling.compute_correlations,
            ["column_a", "column_b"],
        ),
    }
    if "churn" in table.columns:
        report_specs["churn_distribution"] = (profiling.label_distribution, ["churn"])
        report_specs["box_stats_by_churn"] = (
            profiling.box_plot_statistics,
            ["column_name", "churn"],
        )
        if "year_month_trans" in table.columns:
            report_specs["churn_rate_by_month"] = (_monthly_churn, ["month_start"])

    def generate_report(name: str) -> DataFrame:
        report_fn, order_cols = report_specs[name]
        return write_report(report_fn(table), output_dir, name, *order_cols)

    reports = dict(
        zip(
            report_specs,
            run_in_parallel(
                table.sparkSession,
                [partial(generate_report, name) for name in report_specs],
            ),
        )
    )
    churn_corr_df = reports["correlation_matrix"].filter("column_b = 'churn'")
    return (
        reports["missing_report"]
        .join(reports["numeric_summary"], "column_name", "left")
        .join(reports["categorical_summary"], "column_name", "left")
        .join(
            churn_corr_df.selectExpr(
                "column_a AS column_name", "correlation AS churn_corr"
            ),
            "column_name",
            "left",
        )
        .select(
            *("column_name", "kind", "num_rows", "missing_count", "missing_ratio"),
            *(
                "mean",
                "std",
                "min_value",
                *QUARTILES,
                "max_value",
                "unique_values",
                "most_frequent",
                "churn_corr",
            ),
        )
    )


def _monthly_churn(table: DataFrame) -> DataFrame:
    """Compute monthly churn, parsing the month and label columns regardless of their inferred types."""
    month = month_start(to_month(col("year_month_trans").cast("string")))
    label = to_number(col("churn").cast("string"))
    return profiling.monthly_churn(
        table.select(month.alias("month_start"), label.alias("churn"))
    )

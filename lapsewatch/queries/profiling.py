"""Profiling queries over the raw data, before any cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.functions.periods import month_start
from lapsewatch.operators import profiling
from lapsewatch.operators.quality import audit_policies
from lapsewatch.operators.quantiles import QUARTILES, approx_quartiles
from lapsewatch.plans.profile import profile_extracts
from lapsewatch.runtime import new_temp_path
from lapsewatch.sources.replay import restore_extracts
from lapsewatch.sources.tables import read_table


def _read_profile_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "policy_months").drop("record_id")


def profile_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every profiling report for the archived extracts and return one summary row per column."""
    extracts = restore_extracts(
        read_table(spark, data_dir, "extract_lines"), new_temp_path(spark, "extracts")
    )
    return profile_extracts(spark, extracts, output or new_temp_path(spark, "profile"))


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the number of numeric and categorical columns."""
    return profiling.describe_table(_read_profile_input(spark, data_dir))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's missing value count and ratio, ranked by descending count."""
    return profiling.summarize_missing_values(_read_profile_input(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return profiling.describe_numbers(_read_profile_input(spark, data_dir))


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct count and most frequent value of each categorical column."""
    return profiling.describe_categories(_read_profile_input(spark, data_dir))


def churn_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn label distribution, to show class imbalance."""
    return profiling.label_distribution(_read_profile_input(spark, data_dir))


def box_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartiles, whiskers and outlier counts of each numeric column, grouped by churn label."""
    return profiling.box_plot_statistics(_read_profile_input(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of each pair of numeric columns, using pairwise-complete records."""
    return profiling.compute_correlations(_read_profile_input(spark, data_dir))


def churn_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn rate for each calendar month."""
    records = _read_profile_input(spark, data_dir).withColumn(
        "month_start", month_start(col("year_month_trans"))
    )
    return profiling.monthly_churn(records)


def panel_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each policy's duplicate and missing months, late records and invalid values, which distort history features."""
    return audit_policies(read_table(spark, data_dir, "policy_months"))


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each numeric column in a single scan."""
    records = _read_profile_input(spark, data_dir)
    quartiles = approx_quartiles(records, profiling.numeric_columns(records))
    return quartiles.select(
        "column_name", "value_count", "min_value", *QUARTILES, "max_value"
    )


def approx_categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and most frequent values for the policy number and the categorical columns."""
    records = _read_profile_input(spark, data_dir)
    return profiling.estimate_categories(
        records, ["pol_num", *profiling.categorical_columns(records)]
    )

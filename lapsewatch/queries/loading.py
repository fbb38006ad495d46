"""Ingestion and export queries: CSV extracts, the corrections feed, and table exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.functions.periods import month_number, to_period_date
from lapsewatch.operators.feed import parse_messages
from lapsewatch.operators.history import HISTORY_FEATURES
from lapsewatch.plans.ingest import load_lines
from lapsewatch.plans.upsert import FeatureStore, RecordStore
from lapsewatch.runtime import broadcast_if_small, new_temp_path, spread
from lapsewatch.schema import AMOUNT_COLUMNS, POLICY_MONTHS, RECORD_TYPES
from lapsewatch.sources.csv_tables import read_csv, write_csv
from lapsewatch.sources.extracts import check_lines, infer_types, with_headers
from lapsewatch.sources.replay import (
    archived_file_id,
    restore_extracts,
    with_archive_ids,
)
from lapsewatch.sources.tables import read_table


def csv_extract_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the archived CSV extracts and return each data line as a typed record or with an error status."""
    archive = read_table(spark, data_dir, "extract_lines")
    extracts = restore_extracts(archive, new_temp_path(spark, "extracts"))
    return with_archive_ids(
        load_lines(spark, extracts, output or new_temp_path(spark, "ingest")), archive
    ).select(
        col("record_id").alias("line_id"),
        archived_file_id(col("line_origin.file")).alias("file_id"),
        col("line_status").alias("status"),
        *RECORD_TYPES,
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each extract file to detect schema drift."""
    lines = check_lines(
        with_headers(spread(read_table(spark, data_dir, "extract_lines")))
    )
    return infer_types(lines, per_file=True).drop("finite")


def csv_table_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the policy records as CSV and return them as read back from those files."""
    output = output or new_temp_path(spark, "export")
    write_csv(
        spread(read_table(spark, data_dir, "policy_months")), output, "policy_months"
    )
    return read_csv(spark, output, "policy_months", POLICY_MONTHS)


def coerce_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's amounts, replacing missing or unparseable values with 0 and counting the replacements."""
    null_count_expr = " + ".join(f"int({amount} IS NULL)" for amount in AMOUNT_COLUMNS)
    amount_exprs = (f"coalesce({amount}, 0D) AS {amount}" for amount in AMOUNT_COLUMNS)
    messages = parse_messages(read_table(spark, data_dir, "policy_feed"))
    return messages.selectExpr(
        "feed_id", *amount_exprs, f"{null_count_expr} AS zeroed"
    ).distinct()


def parse_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's period as a date and as yyyymm. Invalid dates and unsupported formats become null."""
    period = to_period_date(col("year_month_trans")).alias("period_date")
    dates = (
        read_table(spark, data_dir, "policy_feed").select("feed_id", period).distinct()
    )
    return dates.withColumn("period_month", month_number(col("period_date")))


def panel_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the policy records, upsert the feed into them, and return the merged table."""
    store = RecordStore(spark, output or new_temp_path(spark, "records"))
    store.load(read_table(spark, data_dir, "policy_months"))
    store.merge(read_table(spark, data_dir, "policy_feed"))
    return store.table.read().select("record_id", "change", *RECORD_TYPES)


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store history features, then refresh them only for policies affected by the feed (flagged as ``touched``)."""
    output = output or new_temp_path(spark, "records")
    feature_store = FeatureStore(RecordStore(spark, output), output)
    feature_store.records.load(read_table(spark, data_dir, "policy_months"))
    feature_store.refresh()
    feature_store.records.merge(read_table(spark, data_dir, "policy_feed"))
    feature_store.refresh()
    affected_policies = broadcast_if_small(
        feature_store.records.touched_policies().selectExpr(
            "pol_num", "true AS touched"
        )
    )
    features_df = (
        feature_store.table.read()
        .join(affected_policies, "pol_num", "left")
        .fillna({"touched": False})
    )
    return features_df.select("record_id", "pol_num", "touched", *HISTORY_FEATURES)

"""Queries that replay logged tables through the streaming jobs in micro-batches until all input is processed.

Replayed files are also stored under ``output``, so rerunning with the same directory resumes an interrupted job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from lapsewatch.models.store import read_network
from lapsewatch.runtime import new_temp_path
from lapsewatch.sources.files import resolve_output_path
from lapsewatch.sources.replay import (
    REPLAY_BATCHES,
    Arrivals,
    archived_file_id,
    replay_table,
    restore_extracts,
)
from lapsewatch.sources.tables import read_table
from lapsewatch.streaming.extracts import ExtractLoader
from lapsewatch.streaming.job import StreamingJob
from lapsewatch.streaming.monitors import FeedQualityMonitor, ScoreMonitor
from lapsewatch.streaming.records import (
    LatestRecordsJob,
    MonthlyChurnJob,
    PaymentHistoryJob,
)
from lapsewatch.streaming.risk import RiskScoringJob


def _replay_stream(
    source: DataFrame, output: str | None, job_class: type[StreamingJob], *job_args
) -> DataFrame:
    output = output or new_temp_path(source.sparkSession, "stream")
    return job_class(
        source.sparkSession,
        replay_table(source, resolve_output_path(output, "inbox")),
        output,
        *job_args,
    ).catch_up()


def stream_extract_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the archived extracts incrementally, in batches of whole files, and return per-file load statistics."""
    archive = read_table(spark, data_dir, "extract_lines")
    output = output or new_temp_path(spark, "stream")
    loader = ExtractLoader(
        spark,
        Arrivals(resolve_output_path(output, "inbox"), files_per_batch=None),
        output,
    )
    for batch_id in range(REPLAY_BATCHES):
        batch_lines = archive.filter(pmod("file_id", lit(REPLAY_BATCHES)) == batch_id)
        restore_extracts(
            batch_lines,
            resolve_output_path(loader.arrivals.folder, f"delivery-{batch_id}"),
        )
        loader.catch_up()
    return loader.ledger(archived_file_id(col("file")).alias("file_id"))


def stream_feed_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed messages and return the latest version of each record."""
    return _replay_stream(
        read_table(spark, data_dir, "policy_feed"), output, LatestRecordsJob
    )


def stream_churn_rate_by_month(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute monthly churn rates from the feed, taking corrections into account."""
    return _replay_stream(
        read_table(spark, data_dir, "policy_feed"), output, MonthlyChurnJob
    )


def stream_history_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute payment history features from the feed, updating them when records arrive out of order."""
    return _replay_stream(
        read_table(spark, data_dir, "policy_feed"), output, PaymentHistoryJob
    )


def stream_latest_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the saved logistic model's latest score for each policy changed by the feed."""
    history = read_table(spark, data_dir, "policy_months")
    network = read_network(spark, data_dir, "logistic")
    return _replay_stream(
        read_table(spark, data_dir, "policy_feed"),
        output,
        RiskScoringJob,
        history,
        network,
    )


def stream_feed_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return daily data quality metrics for the feed, covering redeliveries and invalid messages."""
    return _replay_stream(
        read_table(spark, data_dir, "policy_feed"), output, FeedQualityMonitor
    )


def stream_score_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return monthly confusion matrix counts and utility for each model."""
    return _replay_stream(
        read_table(spark, data_dir, "model_scores"), output, ScoreMonitor
    )

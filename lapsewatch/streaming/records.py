"""Streaming jobs for the policy feed, which contains late, duplicate and out-of-order messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import DataStreamWriter

from lapsewatch.functions.periods import month_start
from lapsewatch.operators.feed import (
    latest_message_agg,
    get_rejected_messages,
    get_valid_messages,
)
from lapsewatch.plans.upsert import FeatureStore, RecordStore, get_quarantine_table
from lapsewatch.schema import POLICY_FEED, RECORD_TYPES, to_ddl
from lapsewatch.sources.batches import KeyedTable
from lapsewatch.sources.files import resolve_output_path
from lapsewatch.sources.replay import Arrivals
from lapsewatch.streaming.job import StreamingJob
from lapsewatch.streaming.stateful import StatefulJob, deduplicate_within_partitions

PAYMENT_FEATURES = (
    *("prem_amt_lag1", "prem_amt_delta1", "prem_amt_roll3"),
    *("zero_prem_3m", "policy_age_month", "prem_decline_streak", "months_since_claim"),
)


class LatestRecordsJob(StatefulJob):
    """Maintains the latest version and the version count of each record.

    Versions are tracked in Spark's state store, so processing time depends only on the batch size.
    """

    def __init__(self, spark: SparkSession, source: Arrivals, output: str):
        super().__init__(spark, source, output)
        schema = "record_id bigint, feed_id bigint, versions bigint, " + to_ddl(
            RECORD_TYPES
        )
        self.records = KeyedTable(
            spark, resolve_output_path(output, "current_records"), schema, ["record_id"]
        )
        self.quarantine = get_quarantine_table(spark, output)

    def writers(self) -> list[DataStreamWriter]:
        feed_df = self.arriving(POLICY_FEED)
        latest_df = (
            deduplicate_within_partitions(get_valid_messages(feed_df))
            .dropDuplicates(["feed_id"])
            .groupBy("record_id")
            .agg(count("*").alias("versions"), latest_message_agg())
            .select("record_id", "versions", "newest.*")
        )
        return [
            self.mirror(latest_df, "current_records", self.records),
            self.each_batch(
                get_rejected_messages(feed_df), "rejected_messages", self._set_aside
            ),
        ]

    def result(self) -> DataFrame:
        return self.records.read()

    def _set_aside(self, rejected_df: DataFrame, batch_id: int) -> None:
        self.quarantine.upsert(rejected_df.distinct(), batch_id)


class MonthlyChurnJob(StreamingJob):
    """Maintains monthly churn rates. A correction retracts the previous version, even from a different month."""

    def __init__(self, spark: SparkSession, source: Arrivals, output: str):
        super().__init__(spark, source, output)
        self.records = RecordStore(spark, output)
        schema = "month_start date, records bigint, labelled bigint, churn_sum bigint"
        self.months = KeyedTable(
            spark,
            resolve_output_path(output, "monthly_churn"),
            schema,
            ["month_start"],
            by=[],
        )

    def writers(self) -> list[DataStreamWriter]:
        return [
            self.each_batch(self.arriving(POLICY_FEED), "monthly_churn", self._process)
        ]

    def result(self) -> DataFrame:
        return self.months.read().selectExpr(
            "* EXCEPT (churn_sum)", "try_divide(churn_sum, labelled) AS churn_rate"
        )

    def _process(self, feed_df: DataFrame, batch_id: int) -> None:
        """Update the totals by adding each changed record's new version and subtracting its previous one."""
        versions_df = self.records.merge(feed_df, batch_id).selectExpr(
            "stack(2, 1, struct(pol_num, year_month_trans, churn), -1, previous) AS (sign, version)"
        )
        deltas_df = versions_df.filter("version IS NOT NULL").select(
            month_start(col("version.year_month_trans")),
            "sign",
            expr("if(version.churn IS NULL, 0, sign)"),
            expr("sign * coalesce(version.churn, 0L)"),
        )
        totals = (
            self.months.read(until=batch_id - 1).union(deltas_df).groupBy("month_start")
        )
        totals = totals.agg(
            *(F.sum(name).alias(name) for name in ("records", "labelled", "churn_sum"))
        )
        self.months.load(totals.filter("records > 0"), batch_id)


class PaymentHistoryJob(StreamingJob):
    """Maintains payment features per record. A late record also updates its policy's subsequent records."""

    def __init__(self, spark: SparkSession, source: Arrivals, output: str):
        super().__init__(spark, source, output)
        self.features = FeatureStore(
            RecordStore(spark, output), output, PAYMENT_FEATURES
        )

    def writers(self) -> list[DataStreamWriter]:
        return [
            self.each_batch(
                self.arriving(POLICY_FEED), "history_features", self._process
            )
        ]

    def result(self) -> DataFrame:
        return self.features.table.read()

    def _process(self, feed_df: DataFrame, batch_id: int) -> None:
        self.features.records.merge(feed_df, batch_id)
        self.features.refresh()

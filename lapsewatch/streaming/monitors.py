"""Streaming monitors for feed data quality and model performance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, trunc
from pyspark.sql.streaming import DataStreamWriter

from lapsewatch.functions.periods import utc_day
from lapsewatch.operators.feed import parse_messages
from lapsewatch.operators.thresholds import (
    OUTCOMES,
    CLASSIFICATION_METRICS,
    PayoffMatrix,
    outcome_counts,
    filter_valid_scores,
)
from lapsewatch.schema import AMOUNT_COLUMNS, MODEL_SCORES, POLICY_FEED, to_ddl
from lapsewatch.sources.batches import KeyedTable
from lapsewatch.sources.files import resolve_output_path
from lapsewatch.streaming.stateful import StatefulJob, deduplicate_within_partitions

# Each SQL predicate is true when a parsed message fails the check.
QUALITY_CHECKS = {
    "missing_keys": "record_id IS NULL OR pol_num IS NULL",
    "bad_periods": "year_month_trans IS NULL",
    "bad_amounts": " OR ".join(f"{column} IS NULL" for column in AMOUNT_COLUMNS),
    "missing_labels": "churn IS NULL",
}


class FeedQualityMonitor(StatefulJob):
    """Counts deliveries, distinct messages and quality check failures by UTC send date."""

    @property
    def days(self) -> KeyedTable:
        schema = "sent_day date, " + to_ddl(
            dict.fromkeys(("deliveries", "messages", *QUALITY_CHECKS), "bigint")
        )
        return KeyedTable(
            self.spark,
            resolve_output_path(self.output, "feed_quality"),
            schema,
            ["sent_day"],
            by=[],
        )

    def writers(self) -> list[DataStreamWriter]:
        feed_df = self.arriving(POLICY_FEED).withColumn(
            "sent_day", utc_day(col("sent_at"))
        )
        checks_df = parse_messages(feed_df).selectExpr(
            "feed_id",
            "sent_day",
            *(f"{predicate} AS {name}" for name, predicate in QUALITY_CHECKS.items()),
        )
        deduplicated_df = deduplicate_within_partitions(checks_df).dropDuplicates(
            ["feed_id"]
        )
        # Count distinct messages and raw deliveries in one aggregation. Delivery rows have a null feed_id.
        daily_counts_df = (
            deduplicated_df.unionByName(
                feed_df.select("sent_day"), allowMissingColumns=True
            )
            .groupBy("sent_day")
            .agg(
                count_if(col("feed_id").isNull()).alias("deliveries"),
                count("feed_id").alias("messages"),
                *(count_if(name).alias(name) for name in QUALITY_CHECKS),
            )
        )
        return [self.mirror(daily_counts_df, "feed_quality", self.days)]

    def result(self) -> DataFrame:
        return self.days.read()


class ScoreMonitor(StatefulJob):
    """Tracks each model's confusion matrix and profit at the default threshold by UTC scoring month."""

    @property
    def months(self) -> KeyedTable:
        counts_ddl = to_ddl(dict.fromkeys((*OUTCOMES, "utility"), "bigint"))
        schema = f"model string, month_start date, {counts_ddl}, f1 double, mean_score double"
        return KeyedTable(
            self.spark,
            resolve_output_path(self.output, "model_months"),
            schema,
            ["model", "month_start"],
            by=[],
        )

    def writers(self) -> list[DataStreamWriter]:
        monthly_metrics_df = (
            filter_valid_scores(self.arriving(MODEL_SCORES))
            .groupBy(
                "model", trunc(utc_day(col("scored_at")), "month").alias("month_start")
            )
            .agg(*outcome_counts(), avg("score").alias("mean_score"))
            .selectExpr(
                "*",
                f"{PayoffMatrix().utility} AS utility",
                f"{CLASSIFICATION_METRICS['f1']} AS f1",
            )
        )
        return [self.mirror(monthly_metrics_df, "model_months", self.months)]

    def result(self) -> DataFrame:
        return self.months.read()

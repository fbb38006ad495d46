"""Parsing, validation and deduplication of policy feed messages. Each message upserts a full record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from lapsewatch.functions.numbers import to_number
from lapsewatch.functions.periods import month_number, to_period_date
from lapsewatch.schema import AMOUNT_COLUMNS, RECORD_TYPES


def parse_messages(feed: DataFrame) -> DataFrame:
    """Parse each message's month as yyyymm and its amounts as numbers; malformed values become null."""
    month = month_number(to_period_date(col("year_month_trans")))
    return feed.withColumns(
        {"year_month_trans": month}
        | {name: to_number(col(name)) for name in AMOUNT_COLUMNS}
    )


def _rejection_reason() -> Column:
    return (
        when(col("record_id").isNull(), "missing_record_id")
        .when(col("pol_num").isNull(), "missing_pol_num")
        .when(to_period_date(col("year_month_trans")).isNull(), "bad_period")
    )


def get_valid_messages(feed: DataFrame) -> DataFrame:
    """Return the parsed messages that have a record ID, a policy number and a valid month."""
    return parse_messages(feed.filter(_rejection_reason().isNull()))


def get_rejected_messages(feed: DataFrame) -> DataFrame:
    """Return the raw messages that fail validation, with the rejection ``reason``."""
    return feed.withColumn("reason", _rejection_reason()).filter("reason IS NOT NULL")


def latest_message_agg() -> Column:
    """Build an aggregate that selects the latest message by ``sent_at``, breaking ties by highest ``feed_id``."""
    return expr(
        f"max_by(struct(sent_at, feed_id, {', '.join(RECORD_TYPES)}), struct(sent_at, feed_id)) AS newest"
    )


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest valid message for each record."""
    return (
        get_valid_messages(feed)
        .groupBy("record_id")
        .agg(latest_message_agg())
        .select("record_id", "newest.*")
    )

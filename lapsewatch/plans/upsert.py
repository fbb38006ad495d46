"""Incremental upserts of policy records and their derived history features.

Every step is idempotent. A message is applied only if it is newer than the stored version, and
a write becomes visible only once it is complete.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lapsewatch.operators.feed import get_latest_messages, get_rejected_messages
from lapsewatch.operators.history import (
    HISTORY_FEATURES,
    history_feature_type,
    policy_records,
    with_history_features,
)
from lapsewatch.runtime import broadcast_if_small, checkpoint_table, run_in_parallel
from lapsewatch.schema import (
    AMOUNT_COLUMNS,
    POLICY_FEED,
    POLICY_MONTHS,
    RECORD_TYPES,
    to_ddl,
)
from lapsewatch.sources.batches import KeyedTable, BucketLayout
from lapsewatch.sources.files import resolve_output_path

# Each record is stored with its change type, source message, and previous policy, month and label.
_STORED_RECORDS_SCHEMA = (
    f"{POLICY_MONTHS}, change string, sent_at timestamp_ltz, feed_id bigint,"
    " previous struct<pol_num: bigint, year_month_trans: int, churn: int>"
)

# The subset of stored columns that a merge needs.
_VERSIONS_SCHEMA = (
    "record_id bigint, pol_num bigint, year_month_trans int, churn int,"
    " change string, sent_at timestamp_ltz, feed_id bigint"
)


def get_quarantine_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the table of deduplicated rejected messages and their rejection reasons."""
    return KeyedTable(
        spark,
        resolve_output_path(base_dir, "rejected_messages"),
        f"{POLICY_FEED}, reason string",
        ["feed_id"],
    )


class RecordStore:
    """Store for the current version of every record. ``change`` is 'kept', 'updated' or 'inserted'.

    ``table`` is bucketed by policy and the narrow ``versions`` index by record, so a batch
    reads only the buckets of the records and policies it references.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        path = resolve_output_path(base_dir, "policy_records")
        key_cols = ["record_id"]
        self.table = KeyedTable(
            spark,
            path,
            _STORED_RECORDS_SCHEMA,
            key_cols,
            by=["pol_num"],
            formerly_by=["previous.pol_num"],
        )
        self.versions = BucketLayout(
            self.table.changes,
            resolve_output_path(path, "versions"),
            _VERSIONS_SCHEMA,
            key_cols,
            by=key_cols,
        )
        self.quarantine = get_quarantine_table(spark, base_dir)

    def load(self, records: DataFrame) -> None:
        """Run the initial load of historical records. Does nothing if already loaded."""
        null_metadata = dict.fromkeys(("sent_at", "feed_id", "previous"), lit(None))
        initial_df = records.withColumns({"change": lit("kept"), **null_metadata})
        run_in_parallel(
            self.spark,
            [
                lambda: self.table.load(initial_df),
                lambda: self.versions.load(initial_df),
            ],
        )

    def current(self) -> DataFrame:
        """Return the current records without metadata columns, ready for the feature and training jobs."""
        return self.table.read().select("record_id", *RECORD_TYPES)

    def merge(self, feed: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert valid messages, quarantine the rest, and return the changed records.

        Streaming callers pass their ``batch_id``; otherwise the next available id is used.
        """
        batch_id = self.table.next_batch() if batch_id is None else batch_id
        rejected_df = get_rejected_messages(feed).distinct()
        changed_df, _ = run_in_parallel(
            self.spark,
            [
                lambda: self.table.upsert(self._changes(feed, batch_id), batch_id),
                lambda: self.quarantine.upsert(
                    rejected_df, self.quarantine.next_batch()
                ),
            ],
        )
        self.versions.compact(batch_id)
        return changed_df

    def touched_policies(self, after: int | None = None) -> DataFrame:
        """Return the policies with a record added, removed or updated in batches later than ``after``.

        The ``since`` column holds each policy's earliest affected month.
        """
        changes_df = self.table.changes.read(self.table.changes.batches(after))
        affected_df = changes_df.selectExpr(
            "inline(array(struct(pol_num, year_month_trans, churn), previous))"
        )
        return (
            affected_df.filter("pol_num IS NOT NULL")
            .groupBy("pol_num")
            .agg(F.min("year_month_trans").alias("since"))
        )

    def _changes(self, feed: DataFrame, batch_id: int) -> DataFrame:
        stored_df = self.versions.look_up(
            feed.select("record_id").distinct(), until=batch_id - 1
        ).selectExpr(
            "record_id",
            "change AS earlier_change",
            "struct(sent_at, feed_id) AS applied",
            "struct(pol_num, year_month_trans, churn) AS previous",
        )
        return (
            stored_df.join(get_latest_messages(feed), "record_id", "right")
            .filter("applied IS NULL OR applied < struct(sent_at, feed_id)")
            .selectExpr(
                "*", "if(earlier_change <> 'inserted', 'updated', 'inserted') AS change"
            )
        )


class FeatureStore:
    """Store for unimputed history features, kept in sync with a ``RecordStore`` by batch id."""

    def __init__(
        self,
        records: RecordStore,
        base_dir: str,
        feature_names: Sequence[str] = tuple(HISTORY_FEATURES),
    ):
        self.records = records
        self.names = list(feature_names)
        schema = "record_id bigint, pol_num bigint, " + to_ddl(
            {name: history_feature_type(name) for name in feature_names}
        )
        self.table = KeyedTable(
            records.spark,
            resolve_output_path(base_dir, "history_features"),
            schema,
            ["record_id"],
        )

    def refresh(self) -> None:
        """Refresh features incrementally, reading only the buckets of affected policies and writing only changes."""
        target_batch = self.records.table.latest()
        last_processed_batch = self.table.latest()
        if target_batch is None or target_batch == last_processed_batch:
            return
        columns = ["record_id", "pol_num", "year_month_trans", *AMOUNT_COLUMNS]
        if last_processed_batch is None:
            records = policy_records(self.records.table.read().select(columns))
            self.table.load(with_history_features(records, self.names), target_batch)
            return
        policies_df = broadcast_if_small(
            self.records.touched_policies(last_processed_batch)
        )
        affected_df = (
            self.records.table.look_up(policies_df)
            .select(columns)
            .join(policies_df, "pol_num")
        )
        features_df = with_history_features(
            checkpoint_table(policy_records(affected_df)), self.names
        )
        self.table.upsert(
            features_df.filter("year_month_trans IS NULL OR year_month_trans >= since"),
            target_batch,
        )

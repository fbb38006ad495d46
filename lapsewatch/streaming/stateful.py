"""Streaming jobs that keep running aggregates in Spark's state store."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lapsewatch.runtime import get_persistent_partitions
from lapsewatch.session import override_settings
from lapsewatch.sources.batches import KeyedTable
from lapsewatch.streaming.job import StreamingJob

STATE_PARTITIONS_SETTING = "spark.lapsewatch.statePartitions"

# State is retained for every message, so use RocksDB to keep it on disk rather than on the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StatefulJob(StreamingJob):
    """A job that materializes a streaming aggregate as a table."""

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start with the configured number of state partitions, regardless of the active executors.

        Every batch opens every partition, even empty ones, and the count is fixed on the first run.
        Queries copy the session settings at startup, so the overrides only need to be temporary.
        """
        conf = self.spark.conf
        settings = {
            name: conf.get(name, default) for name, default in STATE_DEFAULTS.items()
        }
        settings["spark.sql.shuffle.partitions"] = str(
            get_persistent_partitions(self.spark, STATE_PARTITIONS_SETTING)
        )
        with override_settings(self.spark, settings):
            return super().start(**trigger)

    def mirror(
        self, aggregate_df: DataFrame, name: str, table: KeyedTable
    ) -> DataStreamWriter:
        """Build a writer that upserts the updated rows of a streaming aggregate into ``table``."""

        def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
            if table.changes.has(batch_id):
                # The batch is already written, but Spark only commits its state if the rows are evaluated.
                updates_df.write.format("noop").mode("append").save()
            table.upsert(updates_df, batch_id)

        return self.each_batch(aggregate_df, name, upsert_batch).outputMode("update")


def deduplicate_within_partitions(messages_df: DataFrame) -> DataFrame:
    """Deduplicate messages by ``feed_id`` within each Arrow batch, without a shuffle or state.

    Streaming deduplication shuffles every row by key. Run this first so that a producer stuck
    in a retry loop cannot skew the shuffle and overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["feed_id"].to_numpy(), return_index=True)[1]
            )

    return messages_df.mapInArrow(deduplicate_batches, messages_df.schema)

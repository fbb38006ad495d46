"""Parquet tables written in numbered batches to support idempotent jobs.

Each batch is a ``batch=N`` directory that is committed once Spark writes its success marker.
Partial writes are invisible to readers, and replaying a committed batch is a no-op.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from lapsewatch.runtime import get_persistent_partitions, create_local_dataframe
from lapsewatch.sources import files
from lapsewatch.sources.tables import parquet_writer

# A table's initial load precedes the first streaming micro-batch, whose ID is 0.
INITIAL_BATCH = -1
BATCHES_PER_SNAPSHOT = 16
BUCKETS_SETTING = "spark.lapsewatch.storeBuckets"


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with one directory per batch."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()

    def has(self, batch_id: int) -> bool:
        return files.is_write_complete(self.spark, self.folder(batch_id))

    def batches(self, after: int | None = None, until: int | None = None) -> list[int]:
        """Return committed batch IDs in ascending order, optionally limited to ``after < N <= until``."""
        return [
            batch_id
            for batch_id in self._started(until)
            if (after is None or batch_id > after) and self.has(batch_id)
        ]

    def latest(self, until: int | None = None) -> int | None:
        return next(
            (
                batch_id
                for batch_id in reversed(self._started(until))
                if self.has(batch_id)
            ),
            None,
        )

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write ``rows`` as the given batch unless it is already committed, and return the stored batch."""
        if not self.has(batch_id):
            fields = StructType.fromDDL(self.schema)
            typed_df = rows.selectExpr(
                *(
                    f"cast({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                    for f in fields
                )
            )
            writer = parquet_writer(
                typed_df.hint("rebalance", *self.partition_by)
                if self.partition_by
                else typed_df
            )
            writer = writer.options(
                partitionOverwriteMode="static", **files.SUCCESS_MARKER_OPTIONS
            )
            writer.save(
                self.folder(batch_id),
                mode="overwrite",
                partitionBy=list(self.partition_by) or None,
            )
        return self.read([batch_id])

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed batches), including the ``batch`` column."""
        return self.read_folders(
            [
                self.folder(batch_id)
                for batch_id in (self.batches() if batch_ids is None else batch_ids)
            ]
        )

    def read_folders(self, directories: Sequence[str]) -> DataFrame:
        """Read the given batch or partition directories without listing any others."""
        schema = f"{self.schema}, batch bigint"
        if not directories:
            return create_local_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*directories)
        )

    def folder(self, batch_id: int) -> str:
        return files.resolve_output_path(self.path, f"batch={batch_id}")

    def _started(self, until: int | None) -> list[int]:
        dir_names = [
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith("batch=")
        ]
        batch_ids = sorted(int(name.removeprefix("batch=")) for name in dir_names)
        return [
            batch_id for batch_id in batch_ids if until is None or batch_id <= until
        ]


class BucketLayout:
    """Snapshots of selected columns of a keyed table, hash-bucketed on the ``by`` columns.

    Reads load each required bucket from the snapshot that last rewrote it, then apply the table's
    pending ``changes`` (merge-on-read). If an update can move a row between buckets, ``formerly_by``
    names the columns that hold its previous bucket key.
    """

    def __init__(
        self,
        changes: BatchLog,
        path: str,
        schema: str,
        keys: Sequence[str],
        by: Sequence[str],
        formerly_by: Sequence[str] | None = None,
    ):
        self.spark = changes.spark
        self.changes = changes
        self.keys = list(keys)
        self.by = list(by)
        self.formerly_by = list(formerly_by or by)
        self.columns = StructType.fromDDL(schema).names
        self.snapshots = BatchLog(self.spark, path, f"{schema}, bucket int", ["bucket"])

    def load(self, rows: DataFrame, batch_id: int = INITIAL_BATCH) -> None:
        """Write a full snapshot of the table as of ``batch_id``."""
        num_buckets = (
            get_persistent_partitions(self.spark, BUCKETS_SETTING) if self.by else 1
        )
        self._store(rows, batch_id, [batch_id] * num_buckets)

    def compact(self, batch_id: int) -> None:
        """Compact changes into a snapshot once enough batches are pending, rewriting only affected buckets."""
        snapshot_id = self.snapshots.latest()
        pending_batches = self.changes.batches(after=snapshot_id, until=batch_id)
        if len(pending_batches) < BATCHES_PER_SNAPSHOT:
            return
        if snapshot_id is None:
            return self.load(self.read(batch_id), batch_id)
        manifest = self._holders(snapshot_id)
        affected_buckets = _collect_bucket_ids(
            self.changes.read(pending_batches),
            [self.by, self.formerly_by],
            len(manifest),
        )
        merged_df = self._read(snapshot_id, batch_id, affected_buckets)
        self._store(
            merged_df,
            batch_id,
            [
                batch_id if bucket in affected_buckets else previous_id
                for bucket, previous_id in enumerate(manifest)
            ],
        )

    def read(self, until: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as of batch ``until``."""
        return self._read(self.snapshots.latest(until), until)

    def look_up(self, keys_df: DataFrame, until: int | None = None) -> DataFrame:
        """Return rows that match ``keys_df`` on the ``by`` columns, scanning only the relevant buckets."""
        snapshot_id = self.snapshots.latest(until)
        bucket_ids = (
            None
            if snapshot_id is None
            else _collect_bucket_ids(
                keys_df, [self.by], len(self._holders(snapshot_id))
            )
        )
        return self._read(snapshot_id, until, bucket_ids).join(
            keys_df, self.by, "left_semi"
        )

    def superseded(self) -> list[str]:
        """List bucket directories that can be deleted because neither of the last two snapshots references them."""
        snapshot_ids = self.snapshots.batches()
        referenced_dirs = {
            self._folder(*entry)
            for snapshot_id in snapshot_ids[-2:]
            for entry in enumerate(self._holders(snapshot_id))
        }
        snapshot_dirs = (
            self.snapshots.folder(snapshot_id) for snapshot_id in snapshot_ids
        )
        dir_entries = [
            (directory, name)
            for directory in snapshot_dirs
            for name in files.list_names(self.spark, directory)
        ]
        return sorted(
            {
                files.resolve_output_path(directory, name)
                for directory, name in dir_entries
                if name.startswith("bucket=")
            }
            - referenced_dirs
        )

    def _read(
        self,
        snapshot_id: int | None,
        until: int | None,
        bucket_ids: Collection[int] | None = None,
    ) -> DataFrame:
        manifest = [] if snapshot_id is None else self._holders(snapshot_id)
        selected_buckets = (
            range(len(manifest)) if bucket_ids is None else sorted(bucket_ids)
        )
        bucket_dirs = [
            self._folder(bucket, manifest[bucket]) for bucket in selected_buckets
        ]
        base_df = self.snapshots.read_folders(
            [path for path in bucket_dirs if files.exists(self.spark, path)]
        )
        base_df = base_df.select(self.columns)
        pending_batches = self.changes.batches(after=snapshot_id, until=until)
        if not pending_batches:
            return base_df
        changes_df = latest_df = self.changes.read(pending_batches)
        if len(pending_batches) > 1:
            recency_rank = expr(
                f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY batch DESC)"
            )
            latest_df = changes_df.withColumn("recency", recency_rank).filter(
                "recency = 1"
            )
        latest_df = latest_df.filter("NOT retired").select(self.columns)
        if snapshot_id is None:
            return latest_df
        if len(selected_buckets) < len(manifest):
            latest_df = latest_df.filter(
                _bucket_id(self.by, len(manifest)).isin(selected_buckets)
            )
        join_condition = [base_df[key].eqNullSafe(changes_df[key]) for key in self.keys]
        return base_df.join(changes_df, join_condition, "left_anti").union(latest_df)

    def _store(self, rows: DataFrame, batch_id: int, manifest: list[int]) -> None:
        if not self.snapshots.has(batch_id):
            files.write_bytes(
                self.spark, self._manifest(batch_id), json.dumps(manifest).encode()
            )
        self.snapshots.append(
            rows.withColumn("bucket", _bucket_id(self.by, len(manifest))), batch_id
        )

    def _holders(self, snapshot_id: int) -> list[int]:
        """Read the manifest, which maps each bucket to the ID of the snapshot containing its rows."""
        return json.loads(files.read_bytes(self.spark, self._manifest(snapshot_id)))

    def _manifest(self, snapshot_id: int) -> str:
        return files.resolve_output_path(
            self.snapshots.path, f"_buckets-{snapshot_id}.json"
        )

    def _folder(self, bucket: int, snapshot_id: int) -> str:
        return files.resolve_output_path(
            self.snapshots.folder(snapshot_id), f"bucket={bucket}"
        )


class KeyedTable(BucketLayout):
    """A table in which later batches upsert or delete rows by key.

    An upsert writes only the changed rows. The table is bucketed on its keys by default. Set ``by``
    to bucket on other columns, or to an empty list to store a small table in a single bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        by: Sequence[str] | None = None,
        formerly_by: Sequence[str] | None = None,
    ):
        changes = BatchLog(
            spark,
            files.resolve_output_path(path, "changes"),
            f"{schema}, retired boolean",
        )
        by = keys if by is None else by
        super().__init__(
            changes,
            files.resolve_output_path(path, "snapshots"),
            schema,
            keys,
            by,
            formerly_by,
        )

    def latest(self) -> int | None:
        """Return the latest committed batch ID, or None if the table has never been written."""
        return max(
            (
                n
                for n in (self.snapshots.latest(), self.changes.latest())
                if n is not None
            ),
            default=None,
        )

    def next_batch(self) -> int:
        latest_id = self.latest()
        return 0 if latest_id is None else latest_id + 1

    def upsert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Upsert one row per changed key and return the stored rows. Set ``retired`` to true to delete a key."""
        if "retired" not in rows.columns:
            rows = rows.withColumn("retired", lit(False))
        stored_df = self.changes.append(rows, batch_id)
        self.compact(batch_id)
        return stored_df.select(self.columns)


def _bucket_id(columns: Sequence[str], num_buckets: int) -> Column:
    """Compute the bucket ID. Values are hashed as strings so that integer width does not affect the result."""
    return pmod(
        xxhash64(lit(0), *(col(name).cast("string") for name in columns)),
        lit(num_buckets),
    )


def _collect_bucket_ids(
    rows: DataFrame, column_sets: Sequence[Sequence[str]], num_buckets: int
) -> set[int]:
    buckets_df = rows.select(
        explode(array(*(_bucket_id(columns, num_buckets) for columns in column_sets)))
    ).distinct()
    return {bucket for (bucket,) in buckets_df.collect()}

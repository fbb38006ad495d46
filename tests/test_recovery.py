"""Merges and streams must produce the same result regardless of failures, replays or input order."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit
from lapsewatch.plans.upsert import FeatureStore, RecordStore
from lapsewatch.queries import loading, loading_sql, streams, streams_sql
from lapsewatch.queries.common_sql import PARSED_MESSAGES
from lapsewatch.runtime import create_local_dataframe
from lapsewatch.sources import batches
from lapsewatch.sources.batches import BUCKETS_SETTING, BatchLog, KeyedTable
from lapsewatch.sources.tables import read_table
from lapsewatch.streaming.stateful import STATE_PARTITIONS_SETTING
from tests.compare import assert_same_rows, run_sql


def crash_once(
    monkeypatch, table_name: str, target_batch_id: int, after_writing: bool
) -> None:
    """Inject a single failure just before or after the target batch is written to the given table."""
    original_append, crashed = BatchLog.append, []

    def append_with_failure(log, df, batch_id):
        if (
            crashed
            or batch_id != target_batch_id
            or table_name not in Path(log.path).parts
        ):
            return original_append(log, df, batch_id)
        crashed.append(True)
        if after_writing:
            original_append(log, df, batch_id)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(BatchLog, "append", append_with_failure)


def test_keyed_table_handles_snapshots_and_partial_writes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "BATCHES_PER_SNAPSHOT", 3)
    table = KeyedTable(spark, str(tmp_path), "key int, value int", ["key"])
    expected = [{}]
    for batch_id in range(5):
        rows = [
            (None, batch_id, False),
            (batch_id, batch_id, False),
            (batch_id - 2, 0, True),
        ]
        table.upsert(
            create_local_dataframe(spark, rows, "key int, value int, retired boolean"),
            batch_id,
        )
        remaining = {
            key: value for key, value in expected[-1].items() if key != batch_id - 2
        }
        expected.append(remaining | {None: batch_id, batch_id: batch_id})
    (tmp_path / "changes" / "batch=5").mkdir()
    (tmp_path / "changes" / "batch=5" / "part-0.parquet").write_text(
        "a write that never finished"
    )

    assert table.snapshots.batches() == [2] and table.next_batch() == 5
    assert [
        dict(table.read(as_of_batch).collect()) for as_of_batch in range(-1, 5)
    ] == expected
    table.upsert(create_local_dataframe(spark, [(9, 9)], "key int, value int"), 5)
    assert dict(table.read().collect()) == expected[-1] | {9: 9}


def test_small_batch_reads_and_rewrites_only_affected_buckets(
    spark, small_dir, tmp_path, configure, monkeypatch
):
    configure(BUCKETS_SETTING, 16)
    monkeypatch.setattr(batches, "BATCHES_PER_SNAPSHOT", 2)
    history_df = read_table(spark, small_dir, "policy_months")
    store = RecordStore(spark, str(tmp_path))
    store.load(history_df)
    moved_record = history_df.filter("pol_num IS NOT NULL").first()
    message_df = (
        read_table(spark, small_dir, "policy_feed")
        .limit(1)
        .withColumn("year_month_trans", lit("202501"))
    )
    original_read_folders = BatchLog.read_folders
    scanned = set()

    def track_bucket_reads(log, paths):
        scanned.update(
            (Path(log.path).name, Path(path).name)
            for path in paths
            if "bucket=" in path
        )
        return original_read_folders(log, paths)

    monkeypatch.setattr(BatchLog, "read_folders", track_bucket_reads)
    for batch_id in range(6):
        fields = {
            "feed_id": batch_id,
            "record_id": moved_record.record_id,
            "pol_num": 7,
        }
        store.merge(
            message_df.withColumns({name: lit(value) for name, value in fields.items()})
        )
    affected_df = store.table.look_up(store.touched_policies())
    assert (
        affected_df.count()
        == history_df.filter(col("pol_num") == moved_record.pol_num).count()
    )
    assert sorted(table for table, _ in scanned) in (
        ["snapshots", "versions"],
        ["snapshots", "snapshots", "versions"],
    )
    rewritten = (tmp_path / "policy_records").glob("*/batch=[0-9]/bucket=*")
    assert {(path.parts[-3], path.name) for path in rewritten} == scanned

    assert {Path(path).parent.name for path in store.table.superseded()} <= {
        "batch=-1",
        "batch=1",
    }
    assert not any(
        f"{old_dir}/" in path
        for old_dir in store.table.superseded()
        for path in affected_df.inputFiles()
    )
    expected_df = history_df.selectExpr(
        "record_id", f"if(record_id = {moved_record.record_id}, 7, pol_num) AS pol_num"
    )
    for table in (store.table, store.versions):
        assert_same_rows(table.read().select("record_id", "pol_num"), expected_df)


@pytest.mark.parametrize(
    ("query", "table", "statement"),
    [
        (
            streams.stream_extract_ingest,
            "loaded_files",
            streams_sql.STREAM_EXTRACT_INGEST,
        ),
        (streams.stream_feed_quality, "feed_quality", streams_sql.STREAM_FEED_QUALITY),
    ],
    ids=["extracts", "feed"],
)
def test_streaming_query_resumes_after_failure(
    spark, odd_dir, tmp_path, monkeypatch, query, table, statement
):
    crash_once(monkeypatch, table, 1, after_writing=False)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        query(spark, odd_dir, str(tmp_path))
    assert_same_rows(query(spark, odd_dir, str(tmp_path)), run_sql(statement, odd_dir))


def test_refresh_recovers_from_failure_and_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch
):
    crash_once(monkeypatch, "history_features", 0, after_writing=False)
    with pytest.raises(InterruptedError):
        loading.incremental_feature_refresh(spark, odd_dir, str(tmp_path))
    refreshed_df = loading.incremental_feature_refresh(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        refreshed_df, run_sql(loading_sql.INCREMENTAL_FEATURE_REFRESH, odd_dir)
    )

    store = FeatureStore(RecordStore(spark, str(tmp_path)), str(tmp_path))
    assert (
        store.records.table.changes.read([1]).isEmpty()
        and store.table.changes.read([1]).isEmpty()
    )
    assert (
        store.table.changes.read()
        .join(refreshed_df.filter("NOT touched"), "record_id")
        .isEmpty()
    )
    invalid_sql = f"SELECT feed_id FROM {PARSED_MESSAGES} WHERE record_id IS NULL OR pol_num IS NULL OR year_month_trans IS NULL"
    assert_same_rows(
        store.records.quarantine.read().select("feed_id"), run_sql(invalid_sql, odd_dir)
    )


def test_state_partitions_are_independent_of_session_shuffle_partitions(
    spark, odd_dir, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 500)
    configure(STATE_PARTITIONS_SETTING, 2)
    streams.stream_score_monitor(spark, odd_dir, str(tmp_path))
    assert (
        len(
            list(
                (tmp_path / "progress" / "model_months" / "state" / "0").glob("[0-9]*")
            )
        )
        == 2
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"

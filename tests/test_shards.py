import threading

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from lapsewatch.functions.draws import random_long
from lapsewatch.models import shards as shards_module
from lapsewatch.models.network import LOGITS
from lapsewatch.models.shards import Block, ShardedDataset
from lapsewatch.models.training import Trainer, TrainingConfig, _StackedShardTrainer
from lapsewatch.queries import training
from lapsewatch.sources.tables import read_table
from tests.scratch import list_scratch_files


def create_numbered_windows_df(spark, num_rows: int):
    features_expr = "array(array(double(id), id % 2D), array(id % 7D, 0.1D))"
    return spark.range(num_rows).selectExpr(
        "id", "int(id % 2) AS label", "1D AS weight", f"{features_expr} AS x"
    )


def test_batching_preserves_shard_assignment_and_row_order(spark, monkeypatch):
    monkeypatch.setattr(shards_module, "ENOUGH_TASKS", 2)
    monkeypatch.setattr(shards_module, "LOT_BYTES", 10_000)
    df = create_numbered_windows_df(spark, 7_000)
    shuffled_df = df.withColumn(
        "place", random_long("shards", "id", "label", "weight")
    ).repartition(5, "place")
    rows = (
        shuffled_df.sortWithinPartitions("place")
        .select("id", spark_partition_id())
        .collect()
    )
    by_shard = [
        [key for key, partition_id in rows if partition_id == shard_id]
        for shard_id in range(5)
    ]
    shards = ShardedDataset(df, 7_000, (2, 2), shard_rows=1_500)
    ids_df = shards.map_blocks(
        lambda block: {"ids": [block.windows[:, 0, 0].tolist()]}, "ids array<double>"
    )
    assert [row.ids for row in ids_df.collect()] == [
        block for ids in by_shard for block in (ids[:1_024], ids[1_024:])
    ]


def test_fit_cleans_up_shard_files(spark):
    files_before = list_scratch_files(spark, "part-*")
    Trainer(["logistic"], ["first", "second"], 2, TrainingConfig(epochs=1)).fit(
        create_numbered_windows_df(spark, 100), 100
    )
    assert list_scratch_files(spark, "part-*") <= files_before


def test_shards_are_packed_into_fewer_partitions(spark):
    shards = ShardedDataset(
        create_numbered_windows_df(spark, 3_000), 3_000, (2, 2), shard_rows=10
    )
    sizes_df = shards.map_blocks(
        lambda block: {"size": [len(block.labels)]}, "size bigint"
    )
    assert (
        shards.count,
        sizes_df.rdd.getNumPartitions(),
        sizes_df.groupBy().sum().first()[0],
    ) == (300, 43, 3_000)


def test_low_cardinality_features_compress_well(spark):
    step_expr = "flatten(transform(sequence(0, 19), at -> array(double(pmod(hash(id, step, at), 2)), at + 0.1D)))"
    df = create_numbered_windows_df(spark, 4_000).withColumn(
        "x", expr(f"transform(sequence(1, 6), step -> {step_expr})")
    )
    files_before = list_scratch_files(spark, "part-*")
    ShardedDataset(df, 4_000, (6, 40))
    assert (
        sum(
            file.stat().st_size
            for file in list_scratch_files(spark, "part-*") - files_before
        )
        < 4_000 * 80
    )


@pytest.mark.parametrize("kind", ["dense", "gru", "lstm", "pooled"])
def test_trained_model_is_independent_of_task_count(spark, monkeypatch, kind):
    df = create_numbered_windows_df(spark, 600)
    trainer = Trainer(
        [kind], ["first", "second"], 2, TrainingConfig(epochs=2, shard_rows=100)
    )
    expected = trainer.fit(df, 600)
    monkeypatch.setattr(shards_module, "ENOUGH_TASKS", 1)
    np.testing.assert_array_equal(trainer.fit(df, 600).state, expected.state)


@pytest.mark.parametrize("batch_size", [32, 100])
def test_stacked_training_matches_separate_training_for_multi_block_shards(
    spark, monkeypatch, batch_size
):
    df = create_numbered_windows_df(spark, 6_150)
    trainer = Trainer(
        ["pooled", "logistic"],
        ["first", "second"],
        2,
        TrainingConfig(2, batch_size, shard_rows=2_050),
    )
    expected = trainer.fit(df, 6_150)
    monkeypatch.setattr(shards_module, "ENOUGH_TASKS", 1)
    np.testing.assert_array_equal(trainer.fit(df, 6_150).state, expected.state)


def test_small_model_batches_stacked_shards_into_one_forward_pass(monkeypatch):
    sizes, pooled = [], LOGITS["pooled"]
    monkeypatch.setitem(
        LOGITS,
        "pooled",
        lambda weights, batch: sizes.append(len(batch)) or pooled(weights, batch),
    )
    trainer = Trainer(["pooled"], ["first", "second"], 2)
    num_params = sum(
        (inputs + 1) * outputs for inputs, outputs in trainer._shapes("pooled").values()
    )
    blocks = [
        Block(*(np.ones(shape, np.float32) for shape in ((size, 2, 2), size, size)))
        for size in (64, 70, 100)
    ]
    _StackedShardTrainer(
        trainer, "pooled", np.zeros((3, len(blocks), num_params), np.float32), 0
    ).learn(blocks, 32)
    assert sizes == [96, 96, 6, 32, 4]

"""Training windows, randomly assigned to checkpointed shards that iterative fits aggregate over.

A partition holds a few consecutive shards, and a task streams through them block by block. Shard assignment,
row order and summation order depend only on the data, so a fit gives the same result on any cluster.
Shards are checkpointed to shared storage, so losing an executor only requires rerunning its tasks.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod, spark_partition_id

from lapsewatch.functions.draws import DEFAULT_SEED, random_long
from lapsewatch.runtime import temporary_checkpoint

BLOCK_ROWS = 1_024
SHARD_ROWS = 4_096

# Launching a task and returning its result cost as much as processing a shard. Beyond this many tasks,
# each task therefore processes several shards, up to a limit, and returns only their sum.
ENOUGH_TASKS, MAX_SHARDS_PER_TASK = 48, 32

# Windows are shuffled in compressed chunks, each belonging to one bucket (column ``lot``): a range of a partition
# that is sorted in memory. A task buffers about this many bytes of windows on either side of the shuffle.
LOT_BYTES = 64 << 20

# Task results are tree-aggregated in groups of this size until they are small enough to collect.
SUM_FAN_IN = 32
MAX_COLLECTED_BYTES = 4 << 20


class Block(NamedTuple):
    """Up to ``BLOCK_ROWS`` consecutive windows of one shard."""

    windows: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


# A group of shards whose blocks can be read in lockstep.
ShardStack = list[Iterator[Block]]


class _MatrixLayout(NamedTuple):
    """A matrix layout with one row per window: label, weight and flattened feature values."""

    steps: int
    width: int
    dtype: type

    @property
    def row_bytes(self) -> int:
        return (2 + self.steps * self.width) * np.dtype(self.dtype).itemsize

    def matrix(self, batch: pa.RecordBatch) -> np.ndarray:
        limit = np.finfo(self.dtype).max
        features = (
            batch["x"]
            .flatten()
            .flatten()
            .to_numpy()
            .reshape(len(batch), -1)
            .clip(-limit, limit)
        )
        labels, weights = (
            batch[name].to_numpy()[:, None] for name in ("label", "weight")
        )
        return np.hstack([labels, weights, features], dtype=self.dtype)

    def block(self, rows: np.ndarray) -> Block:
        return Block(
            rows[:, 2:].reshape(-1, self.steps, self.width), rows[:, 0], rows[:, 1]
        )

    def compress(self, rows: np.ndarray) -> dict:
        """Compress rows losslessly. Each feature's values are similar, so they are stored contiguously."""
        values = np.concatenate(
            [rows[:, :2].ravel(), rows[:, 2:].reshape(-1, self.width).T.ravel()]
        )
        return {
            "size": len(rows),
            "packed": pa.compress(values.tobytes(), "zstd", asbytes=True),
        }

    def expand(self, record: dict) -> np.ndarray:
        num_rows = record["size"]
        values = np.frombuffer(
            pa.decompress(record["packed"], num_rows * self.row_bytes, "zstd"),
            self.dtype,
        )
        features = (
            values[2 * num_rows :].reshape(self.width, -1).T.reshape(num_rows, -1)
        )
        return np.ascontiguousarray(
            np.hstack([values[: 2 * num_rows].reshape(num_rows, 2), features])
        )


class ShardedDataset:
    """Checkpoints ``rows`` windows of ``shape`` with their ``label`` and ``weight`` for repeated passes.

    There is one shard per ``shard_rows`` windows. The columns other than ``x`` must uniquely identify each window.
    """

    def __init__(
        self,
        windows_df: DataFrame,
        rows: int,
        shape: tuple[int, int],
        dtype=np.float32,
        seed: int = DEFAULT_SEED,
        shard_rows: int = SHARD_ROWS,
    ):
        self.rows = rows
        self.shape = shape
        self.dtype = dtype
        self.count = max(1, math.ceil(rows / shard_rows))
        shards_per_task = min(MAX_SHARDS_PER_TASK, math.ceil(self.count / ENOUGH_TASKS))
        self.tasks = math.ceil(self.count / shards_per_task)
        self._layout = _MatrixLayout(*shape, dtype)
        buckets_per_task = math.ceil(
            shards_per_task * shard_rows * self._layout.row_bytes / LOT_BYTES
        )
        sort_key = random_long(
            "shards", *(name for name in windows_df.columns if name != "x"), seed=seed
        )
        relative_position = (
            f"(shard % {shards_per_task} + place / {2**64}D + 0.5D) / {shards_per_task}"
        )
        bucket_expr = f"shard div {shards_per_task} * {buckets_per_task} + least(floor({relative_position} * {buckets_per_task}), {buckets_per_task - 1})"
        blocks_df = (
            windows_df.select(sort_key.alias("place"), "label", "weight", "x")
            .withColumn("shard", pmod(F.hash("place"), self.count))
            .withColumn("lot", expr(bucket_expr))
            .mapInArrow(
                partial(_pack_shuffle_chunks, layout=self._layout),
                "lot bigint, keys binary, size bigint, packed binary",
            )
            .repartitionById(self.tasks, expr(f"int(lot div {buckets_per_task})"))
            .sortWithinPartitions("lot")
            .mapInArrow(
                partial(_pack_blocks, layout=self._layout),
                "shard bigint, size bigint, packed binary",
            )
        )
        self._storage = ExitStack()
        self._blocks = self._storage.enter_context(temporary_checkpoint(blocks_df))

    def close(self) -> None:
        """Delete the checkpoint to free disk space. The dataset cannot be read afterwards."""
        self._storage.close()

    def first_block(self) -> Block:
        """Return the first block of the first shard, which is a random sample of the windows."""
        return self._layout.block(self._layout.expand(self._blocks.first().asDict()))

    def checksum(self) -> int | None:
        """Return a checksum of all windows, labels and weights that is independent of their compression."""

        def serialise_block(block: Block) -> dict[str, list[bytes]]:
            features = block.windows.reshape(len(block.labels), -1)
            return {
                "block": [
                    np.column_stack([block.labels, block.weights, features]).tobytes()
                ]
            }

        return (
            self.map_blocks(serialise_block, "block binary")
            .selectExpr("bit_xor(xxhash64(block))")
            .first()[0]
        )

    def sum_over_shards(
        self, func: Callable[[Iterator[Block]], np.ndarray], zero: np.ndarray
    ) -> np.ndarray:
        """Sum ``func`` over all shards. The result has the shape and dtype of ``zero``."""
        return self.sum_over_stacks(lambda stack: map(func, stack), zero, height=1)

    def sum_over_stacks(
        self, func: Callable[[ShardStack], Iterable], zero: np.ndarray, height: int
    ) -> np.ndarray:
        """Like ``sum_over_shards``, but ``func`` takes up to ``height`` shards at once and returns a result for each.

        Each result is as large as a model, so they are tree-aggregated on the cluster.
        """
        layout = self._layout
        shape = zero.shape
        dtype = zero.dtype

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            stacks = _iter_shard_stacks(batches, layout, height)
            results = (
                np.full(shape, result, dtype)
                for stack in stacks
                for result in func(stack)
            )
            yield pa.record_batch(
                {"total": [sum(results, np.zeros(shape, dtype)).tobytes()]}
            )

        def sum_group(key: tuple[pa.Scalar], partials: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "part": [key[0].as_py()],
                    "total": [_sum_partials(partials, dtype).tobytes()],
                }
            )

        partials_df = self._blocks.mapInArrow(sum_partition, "total binary").withColumn(
            "part", spark_partition_id()
        )
        num_partials = self.tasks
        while num_partials > 1 and num_partials * zero.nbytes > MAX_COLLECTED_BYTES:
            groups = partials_df.groupBy(expr(f"part div {SUM_FAN_IN}"))
            partials_df = groups.applyInArrow(sum_group, "part bigint, total binary")
            num_partials = math.ceil(num_partials / SUM_FAN_IN)
        return (zero.ravel() + _sum_partials(partials_df.toArrow(), dtype)).reshape(
            shape
        )

    def map_blocks(
        self, func: Callable[[Block], dict[str, np.ndarray]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and build a DataFrame from the columns it returns."""
        layout = self._layout

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(func(block))
                for blocks in _unpack_blocks(batches, layout)
                for block in blocks
            )

        return self._blocks.mapInArrow(map_partition, schema)

    def sum_over_blocks(
        self, func: Callable[[Block], np.ndarray], zero: np.ndarray
    ) -> np.ndarray:
        """Sum ``func`` over all blocks of all shards."""
        return self.sum_over_shards(lambda blocks: sum(map(func, blocks)), zero)


def _pack_shuffle_chunks(
    batches: Iterator[pa.RecordBatch], layout: _MatrixLayout
) -> Iterator[pa.RecordBatch]:
    """Group windows by destination bucket into compressed chunks, each with its windows' sort keys."""

    def pack_buffer(buffer: list[tuple]) -> pa.RecordBatch:
        buckets, keys, rows = map(np.concatenate, zip(*buffer))
        groups = _group_indices(buckets, np.argsort(buckets, kind="stable"))
        chunks = [
            {"lot": bucket, "keys": keys[idx].tobytes(), **layout.compress(rows[idx])}
            for bucket, idx in groups
        ]
        return pa.RecordBatch.from_pylist(chunks)

    buffer, buffered_bytes = [], 0
    for batch in batches:
        keys = np.column_stack([batch["place"].to_numpy(), batch["shard"].to_numpy()])
        buffer.append((batch["lot"].to_numpy().copy(), keys, layout.matrix(batch)))
        buffered_bytes += len(batch) * layout.row_bytes
        if buffered_bytes >= LOT_BYTES:
            yield pack_buffer(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pack_buffer(buffer)


def _iter_sorted_windows(
    batches: Iterator[pa.RecordBatch], layout: _MatrixLayout
) -> Iterator[tuple[int, np.ndarray]]:
    """Decompress chunks one bucket at a time, yielding (shard, rows) pairs sorted by ``shard`` and ``place``."""
    for _, chunks in groupby(_iter_records(batches), itemgetter("lot")):
        decompressed = (
            (np.frombuffer(chunk["keys"], np.int64), layout.expand(chunk))
            for chunk in chunks
        )
        keys, rows = map(np.concatenate, zip(*decompressed))
        sort_keys, shards = keys.reshape(-1, 2).T
        yield from (
            (shard, rows[idx])
            for shard, idx in _group_indices(shards, np.lexsort((sort_keys, shards)))
        )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], layout: _MatrixLayout
) -> Iterator[pa.RecordBatch]:
    """Split each shard into blocks, and emit each block as one compressed matrix."""
    for shard, segments in groupby(
        _iter_sorted_windows(batches, layout), itemgetter(0)
    ):
        for rows in _rebatch_into_blocks(segment for _, segment in segments):
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, **layout.compress(rows)}]
            )


def _rebatch_into_blocks(segments: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    pending = []
    for segment in segments:
        rows = np.vstack([*pending, segment])
        *full_blocks, last_block = np.split(
            rows, range(BLOCK_ROWS, len(rows), BLOCK_ROWS)
        )
        yield from full_blocks
        pending = [last_block]
    yield from pending


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], layout: _MatrixLayout
) -> Iterator[Iterator[Block]]:
    """Yield an iterator of decompressed blocks for each shard."""
    for _, blocks in groupby(_iter_records(batches), itemgetter("shard")):
        yield (layout.block(layout.expand(block)) for block in blocks)


def _iter_shard_stacks(
    batches: Iterator[pa.RecordBatch], layout: _MatrixLayout, height: int
) -> Iterator[ShardStack]:
    """Group shards into stacks of up to ``height``.

    With a height of 1, shards are streamed. Otherwise they are buffered compressed and decompressed lazily.
    """
    if height == 1:
        return ([blocks] for blocks in _unpack_blocks(batches, layout))
    shards = (
        list(blocks)
        for _, blocks in groupby(_iter_records(batches), itemgetter("shard"))
    )
    return (
        [map(layout.block, map(layout.expand, blocks)) for blocks in stack]
        for stack in batched(shards, height)
    )


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (record for batch in batches for record in batch.to_pylist())


def _group_indices(
    values: np.ndarray, order: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with its indices, given an ``order`` that sorts the values."""
    return (
        (int(values[idx[0]]), idx)
        for idx in np.split(order, np.flatnonzero(np.diff(values[order])) + 1)
    )


def _sum_partials(partials: pa.Table, dtype) -> np.ndarray:
    return sum(
        np.frombuffer(total.as_buffer(), dtype)
        for total in partials.sort_by("part")["total"]
    )

"""Utilities for checkpointing, staging, size-aware broadcast joins and concurrent actions.

All operations that truncate lineage write to the shared directory set by ``spark.checkpoint.dir``,
so executor failures do not cause data loss.
"""

import gc
import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, spark_partition_id
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from lapsewatch.functions.sql import quote_identifier
from lapsewatch.session import override_settings
from lapsewatch.sources.files import temporary_folder, create_temp_folder
from lapsewatch.sources.tables import parquet_writer

BROADCAST_BYTES_SETTING = "spark.lapsewatch.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
BROADCAST_READ_TASKS = 8
DEFAULT_PERSISTENT_PARTITIONS = 16
MAX_PARALLEL_ACTIONS = 8
SORTED_BYTES_PER_TASK = 128 << 20


class _CleanupScope(threading.local):
    """Tracks temporary files that this thread's innermost ``stage_and_clean_up`` deletes after staging its result."""

    working_files: ExitStack | None = None

    def __reduce__(self):
        """Pickle as an empty scope, since this state is driver-only and the library is serialised for executors."""
        return type(self), ()


_cleanup_scope = _CleanupScope()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lapsewatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, grouped by application ID to simplify cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/lapsewatch-{app_id}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``. Use this for results that are read back in full."""
    cleanup_stack = _cleanup_scope.working_files
    return (
        cleanup_stack.enter_context(temporary_checkpoint(df))
        if cleanup_stack
        else _checkpoint(df)
    )


def _checkpoint(df: DataFrame) -> DataFrame:
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def temporary_checkpoint(df: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint ``df`` for the duration of a ``with`` block, deleting only this checkpoint's files on exit."""
    spark = df.sparkSession
    checkpointed_df = _checkpoint(df)
    checkpoint_path = spark._jvm.org.apache.hadoop.fs.Path(
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    try:
        yield checkpointed_df
    finally:
        checkpoint_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            checkpoint_path, True
        )


def staged(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet. Use this for large results that benefit from column pruning.

    Files go to a dedicated directory, kept until the application or the enclosing ``stage_and_clean_up`` ends.
    """
    if cleanup_stack := _cleanup_scope.working_files:
        return cleanup_stack.enter_context(temporary_staging(df))
    spark = df.sparkSession
    staging_dir = new_temp_path(spark, "stage")
    create_temp_folder(spark, staging_dir)
    parquet_writer(df).save(staging_dir, mode="append")
    return spark.read.schema(df.schema).parquet(staging_dir)


def stage_and_clean_up(func: Callable[..., DataFrame], *args) -> DataFrame:
    """Stage the result of ``func(*args)``, then release its intermediate staged files, checkpoints and broadcasts."""
    with ExitStack() as cleanup_stack:
        outer_stack, _cleanup_scope.working_files = (
            _cleanup_scope.working_files,
            cleanup_stack,
        )
        try:
            result = func(*args)
        finally:
            _cleanup_scope.working_files = outer_stack
        result = staged(result)
    release_broadcasts(result.sparkSession)
    return result


@contextmanager
def temporary_staging(*dfs: DataFrame) -> Iterator[DataFrame]:
    """Stage large intermediate data as zstd-compressed Parquet, deleting it when the ``with`` block exits.

    The ``dfs`` are appended to one table sequentially, so their shuffle files need not exist at the same time.
    """
    spark = dfs[0].sparkSession
    with temporary_folder(spark, new_temp_path(spark, "stage")) as staging_dir:
        for df in dfs:
            parquet_writer(df).save(staging_dir, mode="append", compression="zstd")
        yield spark.read.schema(dfs[0].schema).parquet(staging_dir)


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the broadcast threshold."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def limit_broadcast_size(spark: SparkSession, max_bytes: int) -> AbstractContextManager:
    """Cap the ``fits_broadcast`` threshold at ``max_bytes`` for the duration of a ``with`` block."""
    return override_settings(
        spark,
        (
            {BROADCAST_BYTES_SETTING: str(max_bytes)}
            if fits_broadcast(spark, max_bytes)
            else {}
        ),
    )


def release_broadcasts(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark releases the broadcasts and plans of finished jobs.

    Spark only detects unused ones through garbage collection, and its periodic GC runs every 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()


def with_join_hint(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast or sort-merge join hint based on the measured ``size_bytes`` rather than Spark's estimate."""
    return (
        broadcast(df)
        if fits_broadcast(df.sparkSession, size_bytes)
        else df.hint("merge")
    )


def row_bytes(schema: StructType, prefix: str = "") -> str:
    """Build a SQL expression that estimates a row's in-memory size in bytes."""
    size_exprs = [f"{8 * (len(schema) + 1)}L"]
    for field in schema:
        column = prefix + quote_identifier(field.name)
        data_type = field.dataType
        if isinstance(data_type, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({column}), 0)")
        elif isinstance(data_type, StructType):
            size_exprs.append(row_bytes(data_type, f"{column}."))
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            size_exprs.append(f"coalesce(16 + 8L * array_size({column}), 0)")
        elif isinstance(data_type, (ArrayType, MapType)):
            size_exprs.append(f"4L * coalesce(octet_length(to_json({column})), 0)")
    return " + ".join(size_exprs)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, measure its size and add a broadcast hint if it is within the threshold.

    Broadcasting avoids shuffling the other side of the join, including its hot keys. Above the threshold,
    a sort-merge join is used so that adaptive query execution (AQE) can split skewed partitions.
    """
    df = checkpoint_table(df)
    row_sizes = df.selectExpr(
        f"{row_bytes(df.schema)} AS bytes", "spark_partition_id() AS part"
    )
    size_bytes, max_partition_id = row_sizes.selectExpr(
        "nvl(sum(bytes), 0)", "max(part)"
    ).first()
    needs_coalesce = (
        max_partition_id is None or max_partition_id >= BROADCAST_READ_TASKS
    )
    if needs_coalesce and fits_broadcast(df.sparkSession, size_bytes):
        df = df.coalesce(BROADCAST_READ_TASKS)
    return with_join_hint(df, size_bytes)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_persistent_partitions(spark: SparkSession, config_key: str) -> int:
    """Return the partition count for persistent data from ``config_key``, else shuffle partitions if set, else the default."""
    num_partitions = spark.conf.get(config_key, None) or spark.conf.get(
        "spark.sql.shuffle.partitions", None
    )
    return int(num_partitions or DEFAULT_PERSISTENT_PARTITIONS)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few input splits so that expensive per-row work uses all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= parallelism:
        return df
    # Spark creates one split per core even for a file with few row groups, leaving most splits empty.
    non_empty_splits = df.select(spark_partition_id()).distinct().count()
    return df.repartition(parallelism) if non_empty_splits < parallelism else df


def repartition_for_sort(
    df: DataFrame, size_bytes: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition by ``keys``, using the in-memory ``size_bytes`` to size partitions that sort without spilling.

    AQE sizes partitions by compressed bytes, but feature rows are about nine times as large in memory.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(size_bytes / SORTED_BYTES_PER_TASK)
    is_small = num_partitions <= min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return df.repartition(*keys) if is_small else df.repartition(num_partitions, *keys)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as model weights, using Arrow."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_in_parallel(
    spark: SparkSession,
    actions: Iterable[Callable[[], Any]],
    max_workers: int = MAX_PARALLEL_ACTIONS,
) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(min(max_workers, MAX_PARALLEL_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

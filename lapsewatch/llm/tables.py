"""Helpers for reading a corpus and joining an operator's decisions back to its rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct

from lapsewatch.runtime import broadcast_if_small, spread
from lapsewatch.sources.tables import read_table


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with enough partitions for expensive per-row processing."""
    return spread(read_table(spark, data_dir, name, as_stored=True))


def join_decisions(df: DataFrame, key: Column, decisions: DataFrame) -> DataFrame:
    """Pack each row of ``df`` into the struct ``row`` and left-join ``decisions`` on ``key``.

    Packing avoids name collisions between the input's columns and the operator's. ``df`` is shuffled
    only if ``decisions`` is too large to broadcast.
    """
    packed = df.select(struct("*").alias("row"), key.alias("key"))
    return packed.join(broadcast_if_small(decisions), "key", "left")

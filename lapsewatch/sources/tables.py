"""Parquet I/O for input tables, stored as ``<data_dir>/<name>.parquet``, and job outputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from lapsewatch import schema
from lapsewatch.functions.sql import quote_identifier
from lapsewatch.session import override_settings, apply_default_settings
from lapsewatch.sources.files import resolve_output_path

TABLE_SCHEMAS = {
    "policy_months": schema.POLICY_MONTHS,
    "policy_feed": schema.POLICY_FEED,
    "extract_lines": schema.EXTRACT_LINES,
    "window_samples": schema.WINDOW_SAMPLES,
    "model_scores": schema.MODEL_SCORES,
    "network_weights": schema.NETWORK_WEIGHTS,
    "wide_extract_lines": schema.EXTRACT_LINES,
}

# Large enough to dictionary-encode flags and codes. Continuous features fall back to plain
# encoding early, which halves their write time.
DICTIONARY_BYTES = 8 << 10

# Each task writes this many partitions concurrently to avoid sorting wide rows first.
OPEN_FILES_PER_TASK = 8


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table."""
    return resolve_output_path(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, as_stored: bool = False
) -> DataFrame:
    """Read an input table with its declared schema, or with the file schema if ``as_stored`` is set.

    All built-in queries start here, so this also applies the library's tuning defaults to
    externally created sessions, for any settings they have left unset.
    """
    reader = apply_default_settings(spark).read
    return (reader if as_stored else reader.schema(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer tuned for feature tables."""
    return df.write.format("parquet").option(
        "parquet.dictionary.page.size", DICTIONARY_BYTES
    )


def write_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite the Parquet output ``name`` with ``df`` and return the stored rows."""
    path = resolve_output_path(output_dir, name)
    parquet_writer(df).save(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str]
) -> DataFrame:
    """Like ``write_table``, but partition the output on the low-cardinality ``partition_by`` columns."""
    spark = df.sparkSession
    path = resolve_output_path(output_dir, name)
    with override_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES_PER_TASK)}
    ):
        parquet_writer(df).option("partitionOverwriteMode", "static").save(
            path, mode="overwrite", partitionBy=partition_by
        )
    return (
        spark.read.schema(df.schema)
        .parquet(path)
        .select(*map(quote_identifier, df.columns))
    )

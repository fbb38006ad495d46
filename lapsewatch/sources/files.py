"""Small-file I/O and directory listings for any file system in the cluster's Hadoop configuration."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SAFE_NAME_PATTERN = re.compile(r"\w[\w.=-]*")

# Writer options that enable the _SUCCESS marker checked by ``is_write_complete``.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_output_path(directory: str, name: str) -> str:
    """Return the path of a named output in ``directory``.

    Jobs only overwrite named outputs, never the parent directory, so names that could resolve
    to the directory itself or to a path outside it are rejected.
    """
    if not _SAFE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"Not a plain output name: {name!r}")
    return f"{str(directory).rstrip('/')}/{name}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` contains Spark's ``_SUCCESS`` marker."""
    return exists(spark, resolve_output_path(directory, "_SUCCESS"))


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names directly under ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_temp_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory that is deleted when the application exits. It must not already exist."""
    fs, hadoop_path = _locate(spark, directory)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create the new folder {directory}")
    fs.deleteOnExit(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a directory named ``prefix`` plus a random suffix, and delete it when the context exits."""
    temp_dir = f"{prefix}-{uuid.uuid4().hex[:12]}"
    create_temp_folder(spark, temp_dir)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _locate(spark, temp_dir)
        fs.delete(hadoop_path, True)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, such as model metadata."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file atomically so that readers never see partial content."""
    write_bytes(spark, f"{path}.partial", content)
    fs, temp_path = _locate(spark, f"{path}.partial")
    if not fs.rename(temp_path, _locate(spark, path)[1]):
        raise OSError(f"Could not publish {path}")

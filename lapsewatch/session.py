"""Spark session setup and tuning. These settings affect performance and memory usage, never results."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Settings applied when the library creates the session.
STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Runtime settings that can also be applied to an existing session.
TUNING_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Windows and features are much larger than the shuffled rows they are built from.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Scores and messages are highly compressible, so even 1 MB of input justifies a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # The JVM does not JIT-compile methods above this size, which wide feature tables would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Keep the Arrow batches of wide windows sent to Python small enough to fit in the CPU cache.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("lapsewatch")
    if master:
        builder = builder.master(master)
    return apply_default_settings(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str] = TUNING_SETTINGS
) -> SparkSession:
    """Apply ``settings`` to the session without overriding values that are already set."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` for the duration of a ``with`` block, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Delete shuffle files as each action completes. Use this for steps that write their results to shared storage."""
    return override_settings(
        apply_default_settings(spark),
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    )

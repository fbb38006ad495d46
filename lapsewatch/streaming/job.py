"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lapsewatch.sources.files import resolve_output_path
from lapsewatch.sources.replay import Arrivals


class StreamingJob(ABC):
    """Streams files from a landing directory and incrementally updates tables in ``output``.

    Checkpoints are also stored in ``output``, and writes are keyed by micro-batch ID. A new instance
    using the same directories therefore resumes without data loss or duplicates. No job sets a
    watermark, because corrections arrive weeks late and must still be applied.
    """

    def __init__(self, spark: SparkSession, source: Arrivals, output: str):
        self.spark = spark
        self.arrivals = source
        self.output = output

    @abstractmethod
    def writers(self) -> list[DataStreamWriter]:
        """Return the job's stream writers, ready to start."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the stored tables."""

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start the queries with a trigger such as ``processingTime="10 minutes"``."""
        return [writer.trigger(**trigger).start() for writer in self.writers()]

    def catch_up(self) -> DataFrame:
        """Process all available files, stop the queries, and return ``result()``."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def arriving(self, schema: str) -> DataFrame:
        """Read incoming Parquet files as a streaming DataFrame."""
        return (
            self.arrivals.reader(self.spark)
            .schema(schema)
            .parquet(self.arrivals.folder)
        )

    def each_batch(
        self,
        stream_df: DataFrame,
        name: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> DataStreamWriter:
        """Build a writer that calls ``process_batch`` on each micro-batch and checkpoints under ``name``."""
        checkpoint_dir = resolve_output_path(
            resolve_output_path(self.output, "progress"), name
        )
        return stream_df.writeStream.option(
            "checkpointLocation", checkpoint_dir
        ).foreachBatch(process_batch)

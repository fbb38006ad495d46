"""Streaming ingestion of CSV extracts from a landing directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if
from pyspark.sql.streaming import DataStreamWriter

from lapsewatch.plans.ingest import LINES_SCHEMA, Ingested, as_stored, sort_out
from lapsewatch.sources.batches import BatchLog
from lapsewatch.sources.extracts import (
    REJECTIONS,
    check_lines,
    describe_splits,
    identify_lines,
    scan_text,
    with_policy_record,
)
from lapsewatch.sources.files import resolve_output_path
from lapsewatch.sources.replay import Arrivals
from lapsewatch.streaming.job import StreamingJob


class ExtractLoader(StreamingJob):
    """Appends each new file's records and rejected lines exactly once. Files must be delivered atomically."""

    def __init__(self, spark: SparkSession, source: Arrivals, output: str):
        super().__init__(spark, source, output)
        self.lines = BatchLog(
            spark, resolve_output_path(output, "loaded_lines"), LINES_SCHEMA
        )
        self.files = BatchLog(
            spark,
            resolve_output_path(output, "loaded_files"),
            "file string, lines bigint",
        )

    def writers(self) -> list[DataStreamWriter]:
        text_df = scan_text(self.arrivals.reader(self.spark), self.arrivals.folder)
        return [self.each_batch(text_df, "extracts", self._process)]

    def loaded(self) -> Ingested:
        """Return the records and quarantined lines ingested so far."""
        return sort_out(self.lines.read().drop("batch"))

    def result(self) -> DataFrame:
        return self.ledger(col("file"))

    def ledger(self, group_key: Column) -> DataFrame:
        """Count accepted and rejected lines, churners and distinct policies by ``group_key``, an expression on ``file``."""
        lines_df = self.lines.read().select(
            "line_origin.file", "line_status", "pol_num", "churn"
        )
        combined_df = (
            self.files.read()
            .select("file")
            .unionByName(lines_df, allowMissingColumns=True)
        )
        return combined_df.groupBy(group_key).agg(
            count_if(col("line_status") == "ok").alias("accepted"),
            *(
                count_if(col("line_status") == reason).alias(reason)
                for reason in REJECTIONS
            ),
            count_if(col("churn") == 1).alias("churners"),
            count_distinct("pol_num").alias("policies"),
        )

    def _process(self, text_df: DataFrame, batch_id: int) -> None:
        previous_files_df = self.files.read(self.files.batches(until=batch_id - 1))
        line_offset = previous_files_df.selectExpr("coalesce(sum(lines), 0)").first()[0]
        splits_df = describe_splits(text_df)
        self.lines.append(
            as_stored(
                with_policy_record(
                    check_lines(identify_lines(text_df, splits_df, line_offset))
                )
            ),
            batch_id,
        )
        self.files.append(
            splits_df.groupBy("file").agg(F.sum("lines").alias("lines")), batch_id
        )

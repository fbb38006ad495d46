"""List one Spark application's intermediate files in a scratch directory that other applications may share."""

from pathlib import Path

from lapsewatch.runtime import new_temp_path


def list_scratch_files(spark, pattern: str) -> set[Path]:
    staging_dir = Path(new_temp_path(spark, "stage").removeprefix("file:")).parent
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    return {*staging_dir.rglob(pattern), *checkpoint_dir.rglob(pattern)}

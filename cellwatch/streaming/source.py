"""The raw sample file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwatch.schemas import samples_raw_schema
from cellwatch.sinks.batches import is_file


def raw_sample_stream(
    spark: SparkSession, path: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw samples read as a stream of Parquet files with the declared 38-column schema.

    ``path`` is a folder, whose files matching ``pattern`` are read, or one file.

    The schema is declared, never inferred, so a new file with other columns
    cannot change the stream's shape.
    """
    # A file stream takes folders only, so one file is read as the match of its name in its folder.
    if is_file(spark, path):
        path, _, pattern = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(samples_raw_schema()).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)

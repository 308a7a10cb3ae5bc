"""Streaming cleaning job.

Cleaning is stateless, so the stream appends cleaned rows to a Parquet file
sink.  The sink's commit log and the query's checkpoint make the output
exactly-once: a stop and restart from the same checkpoint resumes after the
last committed batch, neither losing nor repeating rows.  Rows are never
dropped for lateness (there is no watermark).
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from cellwatch.operators.projection import clean_samples
from cellwatch.streaming.source import raw_sample_stream


def stream_clean_samples(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the cleaning stream from ``source`` into the Parquet folder ``output``.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running and picks up new files.  Read ``output`` with
    ``spark.read.parquet`` to see exactly the committed rows.
    """
    cleaned = clean_samples(raw_sample_stream(spark, source, pattern, max_files_per_trigger))
    writer = cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output)

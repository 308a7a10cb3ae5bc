"""Loading the telemetry tables from a dataset root.

A dataset root holds ``samples_raw.parquet``, ``devices.parquet``,
``samples_landing.parquet`` and ``sample_receipts.parquet`` (each a file or a
folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwatch.operators.projection import clean_samples
from cellwatch.sources.parquet import read_table


def samples_raw(spark: SparkSession, root: str) -> DataFrame:
    """The raw sample table (38 columns)."""
    return read_table(spark, root, "samples_raw")


def devices(spark: SparkSession, root: str) -> DataFrame:
    """The phone dimension (9 columns)."""
    return read_table(spark, root, "devices")


def samples_landing(spark: SparkSession, root: str) -> DataFrame:
    """The text feed of samples (11 text and id columns)."""
    return read_table(spark, root, "samples_landing")


def sample_receipts(spark: SparkSession, root: str) -> DataFrame:
    """The server's log of received samples: one line per delivery of a sample."""
    return read_table(spark, root, "sample_receipts")


def cleaned_samples(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned samples (42 columns) computed from the raw table."""
    return clean_samples(samples_raw(spark, root))

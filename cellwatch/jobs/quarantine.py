"""Check raw samples before loading and set faulty ones aside with their reasons.

One pass stores both outcomes: the checked rows go to one folder each for passed and
quarantined ones, so the input is read and joined once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sample_checks() -> dict[str, Column]:
    """Name and failing condition of each check, in the order in which reasons are listed.

    ``unknown_phone`` marks phones without a ``devices`` row.  A missing level is
    no fault; NaN is.
    """
    level = F.col("battery_level")
    return {
        "no_time": F.col("timestamp").isNull(),
        "no_device": F.col("device_id").isNull(),
        "unknown_device": F.col("unknown_phone").isNotNull(),
        "bad_level": F.isnan(level) | ~level.between(0, 100),
        "reset_clock": F.year("timestamp") == 1970,
    }


def check_samples(raw: DataFrame, devices: DataFrame) -> DataFrame:
    """The raw rows with ``reasons``: the names of all failed checks, joined by commas, or null."""
    # Phones are reduced to the few unknown ones first, which then need no large join.
    phones = raw.where(F.col("device_id").isNotNull()).select(F.col("device_id").alias("unknown_phone")).distinct()
    unknown = phones.join(devices.select(F.col("id").alias("unknown_phone")), "unknown_phone", "left_anti")
    reasons = F.concat_ws(",", *[F.when(failed, F.lit(name)) for name, failed in sample_checks().items()])
    checked = raw.join(unknown, F.col("device_id") == F.col("unknown_phone"), "left")
    return checked.select(*raw.columns, F.when(reasons != "", reasons).alias("reasons"))


def quarantine_samples(raw: DataFrame, devices: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Store every raw row as passed or quarantined under ``path``; returns the two stored datasets.

    The quarantine holds all raw columns and ``reasons``; what passed holds the raw columns
    alone.  Replaces an earlier result.  Raises where the stored rows are not as many
    as the input's, so that nothing is loaded from an incomplete split.
    """
    spark = raw.sparkSession
    outcome = F.when(F.col("reasons").isNull(), "passed").otherwise("quarantined")
    check_samples(raw, devices).withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(path)
    schema = T.StructType([*raw.schema.fields, T.StructField("reasons", T.StringType()), T.StructField("outcome", T.StringType())])
    stored = spark.read.schema(schema).parquet(path)
    passed = stored.where("outcome = 'passed'").select(*raw.columns)
    quarantined = stored.where("outcome = 'quarantined'").drop("outcome")
    counts = raw.count(), passed.count(), quarantined.count()
    if counts[0] != counts[1] + counts[2]:
        raise RuntimeError(f"{path}: {counts[1]} passed and {counts[2]} quarantined rows of {counts[0]}")
    return passed, quarantined


# DuckDB statement for the quarantined rows' main columns.
QUARANTINE_SQL = """
SELECT * FROM (
  SELECT id, device_id, "timestamp", battery_level, concat_ws(',',
    CASE WHEN "timestamp" IS NULL THEN 'no_time' END,
    CASE WHEN device_id IS NULL THEN 'no_device' END,
    CASE WHEN device_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM devices d WHERE d.id = device_id) THEN 'unknown_device' END,
    CASE WHEN isnan(battery_level) OR battery_level < 0 OR battery_level > 100 THEN 'bad_level' END,
    CASE WHEN year("timestamp") = 1970 THEN 'reset_clock' END) AS reasons
  FROM samples_raw
) WHERE reasons <> ''
"""

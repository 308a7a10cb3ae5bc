"""Catalog tables and views with a physical layout.

Spark's file tables have no clustering or secondary indexes; the layout is
made by partitioning the output folders and sorting rows before the write, so
min/max statistics let later reads skip files and row groups.  Each function
replaces its table in full, so a rerun leaves the same content.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.session import session_conf

log = logging.getLogger(__name__)


def ctas_partitioned_clustered(
    df: DataFrame,
    name: str,
    partition: str = "date",
    cluster: Sequence[str] = ("battery_state", "charger"),
    tie_break: Sequence[str] = ("timestamp",),
) -> DataFrame:
    """Create or replace table ``name`` with one folder per ``partition`` value, rows sorted by ``cluster`` inside.

    Rows are range-partitioned on (partition, cluster..., tie_break...) so a
    day, or one state and charger of a day, holding a large share of the rows
    is split over several tasks and files by the high-cardinality
    ``tie_break`` columns; each file covers a contiguous range of the cluster
    keys.  A filter on ``partition`` reads only the matching folders.
    Returns the table.
    """
    keys = [F.col(partition), *[F.col(c) for c in cluster], *[F.col(c) for c in tie_break]]
    laid_out = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    laid_out.write.mode("overwrite").partitionBy(partition).format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def ctas_clustered(
    df: DataFrame, name: str, cluster: Sequence[str] = ("brand",), tie_break: Sequence[str] = ("id",)
) -> DataFrame:
    """Create or replace the unpartitioned table ``name`` with rows stored in ``cluster`` order across and within files.

    The ``tie_break`` columns let the range partitioner split one very common
    cluster value over several files.
    """
    keys = [F.col(c) for c in [*cluster, *tie_break]]
    df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("overwrite").format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def create_or_replace_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Store ``sql`` as the persistent view ``name``; every read evaluates it afresh over its base tables."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    return spark.table(name)


def range_partitioned_table(
    raw: DataFrame,
    path: str,
    grain: str = "month",
) -> tuple[DataFrame, int]:
    """Write the typed 8-column samples table partitioned by ``grain`` of the sample time.

    Columns: ``timestamp`` (a zoned timestamp: the instant whose UTC clock
    reads the stored value), ``device_id`` as decimal text, ``battery_state``,
    ``charger``, ``battery_level``, ``cpu_usage`` (raw ``usage``),
    ``memory_free`` and ``memory_used`` (raw ``memory_user``).  Time and
    device are required: rows missing either are refused and counted, never
    stored.  Returns the table read back and the refused row count.
    """
    ts = F.col("timestamp")
    utc = F.make_timestamp(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
        F.date_part(F.lit("SECOND"), ts), F.lit("UTC"),
    )
    required = ts.isNotNull() & F.col("device_id").isNotNull()
    typed = raw.where(required).select(
        utc.alias("timestamp"),
        F.col("device_id").cast("string").alias("device_id"),
        "battery_state",
        "charger",
        "battery_level",
        F.col("usage").alias("cpu_usage"),
        "memory_free",
        F.col("memory_user").alias("memory_used"),
        F.date_trunc(grain, ts).cast("date").alias("part"),
    )
    guarded = typed.withColumn(
        "device_id",
        F.when(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull(), F.col("device_id")).otherwise(
            F.raise_error(F.lit("timestamp and device_id are required"))
        ),
    )
    ranged = guarded.repartitionByRange(F.col("part"), F.col("timestamp")).sortWithinPartitions("part", "timestamp")
    # Zoned timestamps default to INT96, which carries no min/max statistics;
    # microsecond timestamps let readers skip row groups by time.
    with session_conf(raw.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"):
        ranged.write.mode("overwrite").partitionBy("part").parquet(path)
    # A separate count: it reads only the two key columns, and unlike an
    # observed metric it is not inflated by the range partitioner's sampling pass.
    refused = raw.where(~required).count()
    log.info("%s: refused %d rows without timestamp or device_id", path, refused)
    back = raw.sparkSession.read.parquet(path).select(
        "timestamp", "device_id", "battery_state", "charger", "battery_level", "cpu_usage", "memory_free", "memory_used"
    )
    return back, refused


def materialize_daily_views(
    samples: DataFrame,
    charger_table: str,
    level_table: str,
) -> tuple[DataFrame, DataFrame]:
    """Store both daily aggregates as tables, replacing earlier contents.

    Dashboard tiles then read these small tables instead of the fact table.
    Returns the two tables read back (charger table first).
    """
    from cellwatch.plans.daily import battery_by_charger_daily, battery_level_daily

    spark = samples.sparkSession
    battery_by_charger_daily(samples).write.mode("overwrite").format("parquet").saveAsTable(charger_table)
    battery_level_daily(samples, ordered=False).write.mode("overwrite").format("parquet").saveAsTable(level_table)
    return spark.table(charger_table), spark.table(level_table)

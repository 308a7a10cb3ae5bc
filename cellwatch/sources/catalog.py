"""Catalog readers: session temp views and external tables over files in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_temp_view(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Register each frame under its keyword name for the session, then run ``sql``.

    Registering a name again replaces the earlier frame.
    """
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)


def external_table(spark: SparkSession, name: str, location: str, pattern: str = "*.parquet") -> DataFrame:
    """Create or replace the catalog table ``name`` over Parquet files at ``location``.

    Nothing is copied: the table reads the files in place, and dropping it
    leaves them.  Only files matching ``pattern`` are read.  Files added later
    become visible after :func:`refresh_table`.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} USING parquet "
        f"OPTIONS (pathGlobFilter '{pattern}') LOCATION '{location}'"
    )
    return spark.table(name)


def refresh_table(spark: SparkSession, name: str) -> DataFrame:
    """Forget cached file listings of ``name`` so files added since are read."""
    spark.catalog.refreshTable(name)
    return spark.table(name)

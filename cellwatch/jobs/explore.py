"""Exploration entry point: profile a dataset before choosing its layout.

Lists the files, folders and Parquet row counts of the dataset's root and, for each table, the schema,
null profile, partition and cluster key candidates and top values, and
returns them as one long report (``section``, ``table``, ``item``, ``detail``,
``value``).  Every profile runs over the whole table; the clustering
candidates (at most one row per column) are computed once and reused for the
top values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.profiling.columns import (
    cluster_key_candidates,
    describe_schema,
    null_profile,
    partition_key_candidates,
    top_values,
)
from cellwatch.profiling.files import file_inventory, file_summary, folder_summary

REPORT_SCHEMA = "section string, table string, item string, detail string, value string"


def _rows(df: DataFrame, section: str, table: str, item: str, detail: F.Column | str, value: F.Column | str) -> DataFrame:
    def as_col(c: F.Column | str) -> F.Column:
        return F.col(c) if isinstance(c, str) else c

    return df.select(
        F.lit(section).alias("section"),
        F.lit(table).alias("table"),
        as_col(item).cast("string").alias("item"),
        as_col(detail).cast("string").alias("detail"),
        as_col(value).cast("string").alias("value"),
    )


def explore_dataset(
    spark: SparkSession, root: str, tables: dict[str, DataFrame], order_by: str = "id"
) -> DataFrame:
    """Profile the files under ``root`` and each table in ``tables``; return one long report."""
    parts = [
        _rows(file_inventory(spark, root, None), "files", "", "path", F.lit(None), "size_mib"),
        _rows(folder_summary(spark, root), "folder_rows", "", "folder", "parquet_files", "rows"),
        _rows(file_summary(spark, root), "file_rows", "", "file_name", "columns", "rows"),
    ]
    for name, df in tables.items():
        parts.append(_rows(describe_schema(df), "schema", name, "column_name", "position", "data_type"))
        parts.append(_rows(null_profile(df), "null_pct", name, "column_name", F.lit(None), "null_pct"))
        if order_by in df.columns:
            parts.append(
                _rows(partition_key_candidates(df, order_by), "partition_key", name, "column_name", "data_type", "first_value")
            )
        candidates = cluster_key_candidates(df).collect()
        parts.append(
            _rows(
                spark.createDataFrame(candidates, "column_name string, distinct_values bigint"),
                "cluster_key", name, "column_name", F.lit(None), "distinct_values",
            )
        )
        tops = top_values(df, [r.column_name for r in candidates])
        parts.append(
            _rows(tops, "top_value", name, "column_name", F.concat_ws(":", F.col("rank").cast("string"), "value"), "count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""File-level profiles of a folder tree.

Listing goes through Spark's binary file source with only path and length
selected, so contents are never read.  Parquet footers (row count and column
names) are read by executors, a batch of files per task, with PyArrow; a file
whose footer cannot be read is reported as unreadable and the rest go on.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwatch.sources.parquet import list_files

FOOTER_SCHEMA = "path string, length bigint, readable boolean, columns int, column_names array<string>, rows bigint"


def _strip_scheme(root: str) -> str:
    for prefix in ("file://", "file:"):
        if root.startswith(prefix):
            return root[len(prefix):]
    return root


def _relative(path_col: str, root: str) -> F.Column:
    """Path relative to ``root``, with ``/`` separators."""
    anchor = _strip_scheme(root).rstrip("/") + "/"
    if anchor.startswith("//"):
        anchor = anchor[1:]
    path = F.col(path_col)
    pos = F.locate(anchor, path)
    return F.when(pos > 0, path.substr(pos + F.lit(len(anchor)), F.length(path)))


def _read_footer(path: str) -> tuple[bool, int | None, list[str] | None, int | None]:
    """Readability, column count, column names and rows of a Parquet file.

    Only contents that are no valid footer make a file unreadable.  A file system that
    cannot be reached, or is not supported, raises an error.
    """
    import pyarrow as pa
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    uri = path
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    uri = uri.replace("s3a://", "s3://", 1)
    fs, inner = pafs.FileSystem.from_uri(quote(uri, safe="/:@"))
    with fs.open_input_file(inner) as handle:
        size = handle.size()
        # A file ends with its footer, the footer's length in four bytes, and a magic word.
        end = handle.read_at(min(size, 8), max(0, size - 8))
        footer = int.from_bytes(end[:4], "little") + 8
        if len(end) < 8 or end[4:] != b"PAR1" or footer > size:
            return False, None, None, None
        tail = handle.read_at(footer, size - footer)
    try:
        meta = pq.ParquetFile(pa.BufferReader(tail)).metadata
        names = list(meta.schema.to_arrow_schema().names)
    except (pa.ArrowException, OSError):  # the bytes are here, so this is damage, not a failed read
        return False, None, None, None
    return True, len(names), names, int(meta.num_rows)


def _footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["path", "length", "readable", "columns", "column_names", "rows"]
    for batch in batches:
        rows = []
        for path, length in zip(batch["path"], batch["length"]):
            readable, ncols, names, nrows = _read_footer(path)
            rows.append([path, length, readable, ncols, names, nrows])
        yield pd.DataFrame(rows, columns=columns)


def parquet_footers(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """One row per ``*.parquet`` file under ``root``: path, length, readable, columns, column_names, rows."""
    files = list_files(spark, root, pattern="*.parquet", recursive=recursive, empty=True)
    return files.mapInPandas(_footers, FOOTER_SCHEMA)


def file_inventory(spark: SparkSession, root: str, limit: int | None = 30) -> DataFrame:
    """Files (not folders) at any depth under ``root``: relative ``path`` and ``size_mib`` (2 decimals), first ``limit`` by path."""
    out = list_files(spark, root).select(
        _relative("path", root).alias("path"), F.round(F.col("length") / F.lit(1048576.0), 2).alias("size_mib")
    )
    out = out.orderBy("path")
    return out.limit(limit) if limit is not None else out


def file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per Parquet file under ``root``: relative name, size, readability, column count and names, and rows.

    Columns, names and rows are null for a file that cannot be read.
    """
    return parquet_footers(spark, root).select(
        _relative("path", root).alias("file_name"),
        F.round(F.col("length") / F.lit(1048576.0), 2).alias("size_mib"),
        F.coalesce(F.col("readable"), F.lit(False)).alias("readable"),
        "columns",
        "column_names",
        "rows",
    )


def folder_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per direct subfolder of ``root`` holding Parquet files: file count, first file, its column count, total rows."""
    footers = parquet_footers(spark, root).withColumn("rel", _relative("path", root))
    parts = F.split(F.col("rel"), "/")
    direct = footers.where(F.size(parts) == 2).select(
        F.element_at(parts, 1).alias("folder"), F.element_at(parts, 2).alias("file_name"), "columns", "rows"
    )
    return direct.groupBy("folder").agg(
        F.count(F.lit(1)).cast("int").alias("parquet_files"),
        F.min("file_name").alias("first_file"),
        F.min_by("columns", "file_name").cast("int").alias("columns"),
        F.sum("rows").cast("bigint").alias("rows"),
    )


def load_progress(spark: SparkSession, path: str) -> DataFrame:
    """Per Parquet file of a folder in name order: position, file count, rows and cumulative rows.

    The window runs over one row per file, never over data rows.
    """
    per_file = parquet_footers(spark, path, recursive=False).select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"), F.col("rows")
    )
    order = Window.orderBy("file_name")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_file.select(
        "file_name",
        F.row_number().over(order).cast("int").alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("files"),
        F.col("rows"),
        F.sum("rows").over(running).cast("bigint").alias("cumulative_rows"),
    )

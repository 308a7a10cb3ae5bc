"""Parquet scans.

All readers let Spark list and read files in parallel; schemas come from the
Parquet footers unless a schema is given.  Filters and projections applied
later are pushed into these scans by the optimizer.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` stored under ``root`` as ``name.parquet`` (a file or a folder)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def scan_parquet_dir(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read every Parquet part file of a table folder as one table.

    Files whose names start with ``_`` or ``.`` (commit markers) are skipped by
    Spark.  The schema is taken from the files unless ``schema`` is given.
    """
    reader = spark.read.option("pathGlobFilter", "*.parquet")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_parquet_glob(
    spark: SparkSession,
    root: str,
    pattern: str = "*.parquet",
    recursive: bool = False,
    with_file_name: bool = False,
) -> DataFrame:
    """Read the files under ``root`` whose base name matches ``pattern``.

    With ``recursive`` the whole tree is searched.  Non-matching files are
    ignored.  ``with_file_name`` adds ``file_name``, the base name of the file
    each row came from, taken from the scan's file metadata.
    """
    reader = spark.read.option("pathGlobFilter", pattern)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.parquet(root)
    if with_file_name:
        df = df.withColumn("file_name", F.col("_metadata.file_name"))
    return df


def list_files(spark: SparkSession, root: str, pattern: str | None = None, recursive: bool = True, empty: bool = False) -> DataFrame:
    """One row per file under ``root``: ``path`` (absolute URI) and ``length`` in bytes.

    Listing goes through the binary file source with only the path and length
    selected, so file contents are never read.  Folders are not listed, nor are
    files without any content, unless ``empty`` is set.
    """
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.load(root)
    found = files.select("path", "length")
    if not empty:
        return found
    # A scan skips empty files, but its listing, which the driver holds already, has them.
    names = [(re.sub("^file:/+", "file:/", unquote(name)),) for name in files.inputFiles()]
    return spark.createDataFrame(names, "path string").join(found, "path", "left").select("path", F.coalesce("length", F.lit(0)).cast("long").alias("length"))


def first_file_paths(spark: SparkSession, path: str, n: int | None, pattern: str = "*.parquet") -> list[str]:
    """Paths of the first ``n`` files matching ``pattern`` directly in ``path``, in name order.

    Raises ``FileNotFoundError`` when none exists.  Only file names reach the
    driver, at most ``n`` of them.
    """
    try:
        listing = list_files(spark, path, pattern=pattern, recursive=False)
        ordered = listing.select("path").orderBy(F.element_at(F.split("path", "/"), -1), "path")
        rows = ordered.limit(n).collect() if n is not None else ordered.collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(f"no {pattern} files under {path}") from exc
        raise
    if not rows:
        raise FileNotFoundError(f"no {pattern} files under {path}")
    return [r.path for r in rows]


def scan_first_n_files(spark: SparkSession, path: str, n: int = 10, schema: StructType | None = None) -> DataFrame:
    """Read only the first ``n`` Parquet files of a folder, in file-name order.

    When ``n`` exceeds the number of files all are read.  Raises
    ``FileNotFoundError`` when the folder holds no Parquet file.
    """
    paths = first_file_paths(spark, path, n)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths)

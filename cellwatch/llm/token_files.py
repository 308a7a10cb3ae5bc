"""Document lengths in flat token files that have no index.

A flat file is a plain run of token ids in which an end id closes each document.
Files are cut into blocks of equal size that are searched independently, each
with one vectorised comparison.  A prefix scan over the blocks' summaries then
tells every block where its first document began and how many came before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwatch.llm.components import materialize

BLOCK_TOKENS = 4 << 20


def open_folder(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        return pa.fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return (pa.fs.LocalFileSystem(), path) if path.startswith("/") else pa.fs.FileSystem.from_uri(path)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``length`` in bytes of the files of a folder, without reading them."""
    return spark.read.format("binaryFile").load(folder).select("path", "length")


def document_lengths(files: DataFrame, end_id: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Length of every document in flat files of ``dtype`` token ids.

    ``files`` has ``path`` and ``length``; other columns are ignored.  Returns
    ``path``, ``document`` (its number in the file, from 0), ``start`` (tokens before
    it), ``n_tokens`` (with its end id) and ``complete``.  Tokens after the last end
    id form a last document that is not complete.  A file without tokens has no
    documents; bytes that do not fill a token at a file's end raise an error, as
    does a missing file.  A file listed twice is read once.
    """
    width = np.dtype(dtype).itemsize
    checked = F.when(F.col("length") % width == 0, F.col("length")).otherwise(F.raise_error(F.concat(F.lit("not a whole number of tokens: "), "path")))
    blocks = (
        files.where("path is not null").select("path", checked.alias("length")).distinct().where("length > 0")
        .select("path", "length", F.explode(F.expr(f"sequence(0L, (length - 1) div {block_tokens * width})")).alias("block"))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length, block in zip(*(c.to_pylist() for c in batch.columns)):
                system, name = open_folder(path)
                first = block * block_tokens
                with system.open_input_file(name) as file:
                    data = file.read_at(min(block_tokens * width, length - first * width), first * width)
                tokens = np.frombuffer(data, dtype)
                ends = np.flatnonzero(tokens == end_id) + first + 1
                columns = [[path], [block], [first + len(tokens)], [ends]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["path", "block", "upto", "ends"])

    found = materialize(blocks.repartition("path", "block").mapInArrow(search, "path string, block long, upto long, ends array<long>"), "separators")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summary = found.select("path", "block", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"), "upto")
    scanned = summary.select(
        "path", "block",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.max("last").over(earlier), F.lit(0)).alias("begun"),
        (F.lead("block").over(Window.partitionBy("path").orderBy("block")).isNull()).alias("closing"),
    )
    placed = found.join(scanned, ["path", "block"])
    tail = F.coalesce(F.try_element_at("ends", F.lit(-1)), F.col("begun"))
    stops = F.when(F.col("closing") & (tail < F.col("upto")), F.concat("ends", F.array("upto"))).otherwise(F.col("ends"))
    each = placed.withColumn("stops", stops).select("path", "before", "begun", "stops", F.size("ends").alias("whole"), F.posexplode("stops").alias("i", "stop"))
    start = F.when(F.col("i") == 0, F.col("begun")).otherwise(F.try_element_at("stops", F.col("i")))
    return each.select("path", (F.col("before") + F.col("i")).alias("document"), start.alias("start"), (F.col("stop") - start).alias("n_tokens"), (F.col("i") < F.col("whole")).alias("complete"))

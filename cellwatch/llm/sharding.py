"""Balanced shards from sampled splitters.

Documents are ordered by a hash of their text, then by id, so equal texts lie
next to each other and a text that fills a third of the table can still be
split.  Keys drawn in proportion to document size give quantile boundaries of
many small ranges; ranges that turn out too full are subdivided by a new draw.
Exact sizes of the ranges then place every document on a global scale of bytes,
which is cut into equal shards.  Only keys and sizes are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.llm.components import materialize

RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 32


def document_size() -> Column:
    """UTF-8 bytes of the text (null: none) plus one."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def _range_of(splitters: list) -> Column:
    """Number of splitters at or below a row's key, which numbers its range."""
    if not splitters:
        return F.lit(0)
    keys = F.array(*(F.struct(F.lit(s["hash"]).alias("hash"), F.lit(s["doc_id"]).cast("long").alias("doc_id")) for s in splitters))
    return F.size(F.filter(keys, lambda key: key <= F.struct(F.col("hash"), F.col("doc_id"))))


def _draw(keys: DataFrame, bytes_per_sample: float, draw: int) -> list:
    """Sample keys in proportion to their size; the number drawn is bounded by total bytes over ``bytes_per_sample``."""
    chance = F.pmod(F.xxhash64("hash", "doc_id", F.lit(draw)), F.lit(1 << 30)) / (1 << 30)
    return keys.where(chance * bytes_per_sample < F.col("size")).select("hash", "doc_id").distinct().orderBy("hash", "doc_id").collect()


def _splitters(keys: DataFrame, total: int, ranges: int) -> list:
    """Boundaries between about ``ranges`` ranges, none of them over twice the mean size if its keys allow."""
    fair = total / ranges
    chosen = _draw(keys, fair / SAMPLES_PER_RANGE, 0)[SAMPLES_PER_RANGE - 1 :: SAMPLES_PER_RANGE]
    for draw in range(1, 4):
        placed = keys.withColumn("range", _range_of(chosen))
        full = [r["range"] for r in placed.groupBy("range").agg(F.sum("size").alias("size"), F.count_distinct("hash", "doc_id").alias("n")).where((F.col("size") > 2 * fair) & (F.col("n") > 1)).collect()]
        if not full:
            break
        more = _draw(placed.where(F.col("range").isin(full)), fair / SAMPLES_PER_RANGE, draw)[SAMPLES_PER_RANGE // 2 :: SAMPLES_PER_RANGE]
        chosen = sorted({(s["hash"], s["doc_id"]): s for s in chosen + more}.values(), key=lambda s: (s["hash"], s["doc_id"]))
    return chosen


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Place every document in one of ``shards`` shards of nearly equal bytes.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` (UTF-8 bytes plus
    one), ``text_crc32``, ``shard`` and ``slot``, the gapless position in the
    shard.  Shards differ by about one document at each end.  A null text counts
    as empty, a null id sorts first, and repeated rows each get their own slot.
    An empty table gives an empty result; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    keys = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"), F.col("doc_id").isNull().alias("unnamed"), document_size().alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("hash"))
    keys = materialize(keys, "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 1
    placed = keys.withColumn("range", _range_of(_splitters(keys, total, shards * RANGES_PER_SHARD)))

    # The table of ranges is as small as the list of splitters.
    offsets, rows, size = [], 0, 0
    for r in placed.groupBy("range").agg(F.count("*").alias("rows"), F.sum("size").alias("size")).orderBy("range").collect():
        offsets.append((r["range"], rows, size))
        rows, size = rows + r["rows"], size + r["size"]
    starts = docs.sparkSession.createDataFrame(offsets, "range int, rows_before long, bytes_before long")
    upto = Window.partitionBy("range").orderBy("hash", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("bytes_before") + F.sum("size").over(upto) - F.col("size") / 2
    ordered = placed.join(F.broadcast(starts), "range").select(
        F.when(~F.col("unnamed"), F.col("doc_id")).alias("doc_id"), "size", "text_crc32",
        F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.count("*").over(upto) - 1).alias("place"),
    )
    ordered = materialize(ordered, "shard-places")
    firsts = ordered.groupBy("shard").agg(F.min("place").alias("first"))
    return ordered.join(F.broadcast(firsts), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))

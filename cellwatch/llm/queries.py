"""The training-data operators applied to the tables of a dataset folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm import contamination, inner_product, mixing, near_vectors, packing, quality, secret_scan, set_join, sharding, toxicity, vector_codes
from cellwatch.llm.components import materialize
from cellwatch.llm.tokens import tokenizer_file
from cellwatch.sources.parquet import read_table


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its number of 4-word shingles and its group at 85% Jaccard similarity."""
    return set_join.near_duplicates(read_table(spark, root, "documents"), length=4, percent=85)


def _fold(folds: int):
    """Fold of a document: the CRC-32 of its id as text, modulo the number of folds."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds of the labels."""
    docs, labels = (read_table(spark, root, t) for t in ("documents", "labels"))
    scored = toxicity.score(docs, toxicity.fit(docs, labels, train=_fold(5) != 0))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from three of four folds of the labels."""
    docs, labels = (read_table(spark, root, t) for t in ("documents", "labels"))
    scored = quality.score(docs, quality.fit(docs, labels, train=_fold(4) != 2))
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and slot among eight shards of nearly equal bytes."""
    placed = sharding.assign_shards(read_table(spark, root, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in a mix that gives small sources more than their share of the documents."""
    mixed = mixing.mix_sources(read_table(spark, root, "documents"), exponent=mixing.SMOOTHED)
    return mixed.select("doc_id", "source", "mix_weight", "mix_block", "mix_release", "mix_due", "mix_position")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the largest inner product, in steps of 1/64."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", F.transform("embedding", lambda x: F.when(F.abs(x.cast("double")) < float("inf"), F.floor(64 * x.cast("double")).cast("double"))).alias("embedding"))
    found = inner_product.top_products(vectors, vectors.where("vec_id % 20 = 0"), k=20)
    return found.withColumn("score", F.col("score").cast("long"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its number of links and its group at a cosine of 0.9."""
    return near_vectors.near_duplicate_vectors(read_table(spark, root, "embeddings"), cosine=0.9)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern matches and all spans."""
    found = secret_scan.scan(read_table(spark, root, "documents"))

    def of(*kinds: str):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = listed(of("assign", "access", "hex"))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces in sequences of 4096 tokens, with a checksum of their ids."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"), tokenizer or tokenizer_file(), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words inside 10-word passages of benchmark items, with the number and a digest of those items."""
    found = contamination.find_passages(*(read_table(spark, root, t) for t in ("documents", "benchmark")), length=10)
    items = F.array_sort(F.transform("matches", lambda m: m["item_id"]))
    digest = F.sha2(F.array_join(items, ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("matches").cast("long").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "matches")


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as four bytes, with its squared error, that of its label, and a digest of the codebooks."""
    vectors = read_table(spark, root, "embeddings")
    books = vector_codes.fit(vectors, parts=4, entries=256, rounds=4, scale=1024)
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    coded = materialize(vector_codes.encode(vectors, books, keep=("vec_id", "label")), "vector-codes")
    errors = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of_label")), "left").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

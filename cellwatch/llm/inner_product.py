"""Exact top-k inner-product search in buckets of similar length.

Candidates are grouped by vector length.  Each query first meets the longest
candidates; its k-th best score there, divided by its own length, is the length
that a better candidate must have at least.  Queries with similar such lengths
are searched together, so neither they nor shorter candidates are sent to each
other.  Within a bucket the k-th score found so far, divided by both lengths, is
the cosine a better candidate must reach: where none can, the rest is skipped by
length; where it is high, the query's largest coordinate rules out candidates
first; the rest are verified by their exact products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.llm.blocks import groups, matrix, usable_vectors
from cellwatch.llm.components import materialize

QUERIES_PER_UNIT = 2048
VECTORS_PER_BUCKET = 8192
LEAST_PARTS = 16
LENGTH_BUCKETS = 64
# The longest candidates, which every query meets first.
LEADERS = 2048
_STEP = 1024


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, least: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` candidates with the largest products for each query, ties to smaller ids.

    Returns query ids, candidate ids and scores.  A query never finds its own id,
    nor a candidate that scores below its value in ``least``.
    """
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.lexsort((ids, -lengths))
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    own = np.linalg.norm(queries, axis=1)
    focus = np.argmax(np.abs(queries), axis=1)
    peak = queries[np.arange(len(queries)), focus]
    beside = np.sqrt(np.maximum(own**2 - peak**2, 0))
    found = [(np.empty(0), np.empty(0, np.int64)) for _ in range(len(queries))]
    least = np.full(len(queries), -np.inf) if least is None else least.copy()
    slack = 1e-9 * (1 + own * (lengths[0] if len(lengths) else 0))
    for start in range(0, len(ids), _STEP):
        part = slice(start, start + _STEP)
        longest = lengths[start]
        open_ = np.flatnonzero(own * longest + slack >= least)
        if not len(open_):
            break
        narrow = least[open_] > 0.5 * own[open_] * longest
        for q in open_[narrow]:
            x = vectors[part, focus[q]]
            if (peak[q] * x + beside[q] * np.sqrt(np.maximum(lengths[part] ** 2 - x**2, 0)) + slack[q] < least[q]).all():
                open_ = open_[open_ != q]
        scores = queries[open_] @ vectors[part].T
        scores[query_ids[open_][:, None] == ids[part][None, :]] = -np.inf
        for row, q in zip(scores, open_):
            better = np.flatnonzero((row >= least[q]) & (row > -np.inf))
            if len(better):
                score, candidate = np.concatenate([found[q][0], row[better]]), np.concatenate([found[q][1], ids[part][better]])
                best = np.lexsort((candidate, -score))[:k]
                found[q] = score[best], candidate[best]
                if len(best) == k:
                    least[q] = score[best[-1]]
    sizes = [len(f[0]) for f in found]
    empty = [(np.empty(0), np.empty(0, np.int64))]
    return np.repeat(query_ids, sizes), np.concatenate([f[1] for f in found or empty]), np.concatenate([f[0] for f in found or empty])


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, in double precision.

    Both frames have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``; equal scores rank by smaller id, and a query's own id
    is left out.  A query with fewer candidates gets all of them.  Vectors that
    are null, empty or hold a null or non-finite component take no part, nor do
    candidates of another dimension than the query; of repeated ids the
    smallest vector counts.  Other columns are ignored.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    found = materialize(usable_vectors(vectors).withColumn("length", length), "vectors")
    leaders: dict[int, list] = {}
    for row in found.orderBy(F.desc("length"), "vec_id").limit(LEADERS).collect():
        leaders.setdefault(len(row["vector"]), []).append(row)
    first = {size: (np.array([r["vec_id"] for r in rows]), np.array([r["vector"] for r in rows])) for size, rows in leaders.items()}

    def meet_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                ids, values, least = rows.column("vec_id").to_numpy(), matrix(rows.column("vector")), np.full(rows.num_rows, -np.inf)
                if size in first:
                    owner, _, score = search(ids, values, *first[size], k)
                    ends = np.flatnonzero(np.append(owner[1:] != owner[:-1], True)) if len(owner) else np.empty(0, int)
                    full = ends[np.diff(ends, prepend=-1) == k]
                    order = np.argsort(ids)
                    least[order[np.searchsorted(ids, owner[full], sorter=order)]] = score[full]
                own = np.linalg.norm(values, axis=1)
                # Rounding must not rule out a candidate that scores the same.
                reach = np.where((least > 0) & (own > 0), least / np.maximum(own, 1e-300) * (1 - 1e-9) - 1e-9, 0)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(least), pa.array(np.maximum(reach, 0))], names=[*rows.schema.names, "least", "reach"])

    asked = materialize(usable_vectors(queries).mapInArrow(meet_leaders, "vec_id long, vector array<double>, least double, reach double"), "queries")

    def bucketed(rows: DataFrame, column: str, room: int, least_parts: int) -> tuple[DataFrame, list]:
        """Rows with their bucket of similar values and their part of it, and each bucket's number, extremes and parts."""
        bounds = sorted(set(rows.approxQuantile(column, [i / LENGTH_BUCKETS for i in range(1, LENGTH_BUCKETS)], 0.1 / LENGTH_BUCKETS)))
        bucket = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col(column))) if bounds else F.lit(0)
        rows = rows.withColumn("bucket", bucket)
        known = rows.groupBy("bucket").agg(F.min(column).alias("low"), F.max(column).alias("high"), F.count("*").alias("n")).orderBy("bucket").collect()
        room = min(room, math.ceil(sum(b["n"] for b in known) / least_parts)) or 1
        joined: list[list] = []
        for b in known:
            # Neighbouring buckets are joined while they fit in one part.
            if joined and joined[-1][4] + b["n"] <= room:
                joined[-1][1:] = [b["bucket"], joined[-1][2], b["high"], joined[-1][4] + b["n"]]
            else:
                joined.append([b["bucket"], b["bucket"], b["low"], b["high"], b["n"]])
        places = [(i, low, high, math.ceil(n / room), last) for i, (_, last, low, high, n) in enumerate(joined)]
        of = F.lit(0)
        parts = F.lit(1)
        for i, _, _, count, last in reversed(places):
            of, parts = F.when(F.col("bucket") <= last, i).otherwise(of), F.when(F.col("bucket") <= last, count).otherwise(parts)
        return rows.withColumns({"part": F.pmod(F.xxhash64("vec_id"), parts).cast("int"), "bucket": of}), places

    candidates, buckets = bucketed(found, "length", VECTORS_PER_BUCKET, LEAST_PARTS)
    searches, units = bucketed(asked, "reach", QUERIES_PER_UNIT, 1)

    def every_part(places: list, open_) -> DataFrame:
        """One row for each part of the places that are open to a row."""
        listed = F.array(*(F.struct(F.lit(i).alias("at"), F.lit(float(low)).alias("low"), F.lit(float(high)).alias("high"), F.lit(count).alias("parts")) for i, low, high, count, _ in places))
        parts = F.transform(F.filter(listed, open_), lambda p: F.transform(F.sequence(F.lit(0), p["parts"] - 1), lambda n: F.struct(p["at"].alias("at"), n.alias("part"))))
        return F.explode(F.flatten(parts))

    if not buckets or not units:
        return asked.limit(0).select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    left = candidates.withColumn("to", every_part(units, lambda u: u["low"] <= F.col("length")))
    left = left.select("bucket", "part", F.col("to.at").alias("unit"), F.col("to.part").alias("unit_part"), F.lit(None).cast("double").alias("least"), "vec_id", "vector")
    right = searches.withColumn("to", every_part(buckets, lambda b: b["high"] >= F.col("reach")))
    right = right.select(F.col("to.at").alias("bucket"), F.col("to.part").alias("part"), F.col("bucket").alias("unit"), F.col("part").alias("unit_part"), "least", "vec_id", "vector")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groups(batches, keys):
            asks = rows.column("least").is_valid().to_numpy()
            ids, values = rows.column("vec_id").to_numpy(), matrix(rows.column("vector").combine_chunks() if rows.column("vector").num_chunks != 1 else rows.column("vector").chunk(0))
            if asks.any() and not asks.all():
                least = rows.column("least").to_numpy()[asks]
                columns = search(ids[asks], values[asks], ids[~asks], values[~asks], k, least - 1e-9 * (1 + np.abs(least)))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    keys = ["bucket", "part", "unit", "unit_part", "size"]
    met = left.unionByName(right).withColumn("size", F.size("vector")).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

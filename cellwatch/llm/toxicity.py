"""Toxic passages as maximum-scoring segments of word log-odds.

Fitting compares how often word stems occur in toxic and in clean documents,
with a Dirichlet prior taken from both together.  Scoring gives every word its
log-odds and finds, in one linear scan, every segment whose sum cannot be
raised by extending or cutting it.  Long clean texts reach high maxima by
chance, so a document's maximum is judged against the extreme-value law of
such sums: its logarithmic expectation grows with the logarithm of the length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.text import text_slices, words
from cellwatch.llm.training import labelled_sample

# Words count under their first letters, so that inflected forms share evidence.
STEM_LENGTHS = (4, 5, 6, 30)


def _stems(distinct: pa.Array, length: int) -> pa.Array:
    plain = pc.replace_substring_regex(pc.utf8_lower(distinct), r"^[^\pL\pN]+|[^\pL\pN]+$", "")
    return pc.utf8_slice_codeunits(plain, 0, length)


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            index, offsets, distinct = words(part.column("text"))
            toxic = np.repeat(part.column("label").to_numpy(), np.diff(offsets))
            per_word = [np.bincount(index[toxic == y], minlength=len(distinct)) for y in (0, 1)]
            for length in STEM_LENGTHS:
                stems = _stems(distinct, length)
                sums = pd.DataFrame({"stem": stems.to_pandas(), "clean": per_word[0], "toxic": per_word[1]}).groupby("stem", as_index=False).sum()
                sums.insert(0, "length", length)
                yield pa.RecordBatch.from_pandas(sums, preserve_index=False)


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of telling stems, the drift of all other words, and the calibration."""

    stems: dict[int, dict[str, float]]
    drift: float
    slope: float = 1.0
    shift: float = 0.0

    def word_scores(self, distinct: pa.Array) -> np.ndarray:
        """Score of each distinct word: that of its longest telling stem, else the drift."""
        scores = np.full(len(distinct), self.drift)
        for length in STEM_LENGTHS:
            table = self.stems.get(length)
            if table:
                at = pc.index_in(_stems(distinct, length), value_set=pa.array(list(table), pa.string()))
                at = pc.fill_null(at, -1).to_numpy(zero_copy_only=False)
                scores = np.where(at >= 0, np.array(list(table.values()))[at], scores)
        return scores


def maximal_segments(places: np.ndarray, scores: np.ndarray, drift: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a word sequence, as (start, end, score).

    ``places`` and ``scores`` give the words with positive scores in order; all
    words between them score ``drift``, which is negative.  Each segment has a
    positive sum that no extension or cut raises; the scan takes linear time.
    """
    total, last = 0.0, 0
    kept: list[tuple[int, int, float, float]] = []  # start, end, sum before it, sum at its end
    for place, score in zip(places.tolist(), scores.tolist()):
        total += drift * (place - last)
        start, before, after = place, total, total + score
        total, last = after, place + 1
        held = len(kept)
        while True:
            while held and kept[held - 1][2] >= before:
                held -= 1
            if not held or kept[held - 1][3] >= after:
                break
            start, before = kept[held - 1][0], kept[held - 1][2]
            del kept[held - 1 :]
            held = len(kept)
        kept.append((start, place + 1, before, after))
    return [(start, end, after - before) for start, end, before, after in kept]


def _score(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                index, offsets, distinct = words(part.column("text"))
                scores = model.word_scores(distinct)[index]
                raised = np.flatnonzero(scores > 0)
                bounds = np.searchsorted(raised, offsets)
                evidence, passages = np.zeros(len(offsets) - 1), []
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    level = np.log(max(2, offsets[i + 1] - offsets[i]))
                    found = maximal_segments(raised[a:b] - offsets[i], scores[raised[a:b]], model.drift) if b > a else []
                    # Segments above the level expected by chance add up; without any, the best one counts.
                    above = [s - level for _, _, s in found if s > level]
                    evidence[i] = sum(above) if above else max([0.0, *(s for _, _, s in found)]) - level
                    passages.append([{"start": s, "end": e, "score": v} for s, e, v in found if v > level])
                chance = 1 / (1 + np.exp(-np.clip(model.slope * evidence + model.shift, -500, 500)))
                columns = [c for c in part.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in columns), pa.array(evidence), pa.array(chance), pa.array(passages, _PASSAGES)],
                    names=[*columns, "evidence", "score", "passages"],
                )

    return run


_PASSAGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
_SCORED = "evidence double, score double, passages array<struct<start: long, end: long, score: double>>"


def fit(docs: DataFrame, labels: DataFrame, train: Column | None = None, max_rows: int = 20_000, prior: float = 1000.0, min_z: float = 3.0) -> ToxicityModel:
    """Learn stem log-odds and the calibration from at most about ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are ignored).  A stem
    is telling when its log-odds lie ``min_z`` standard errors above zero.
    Without documents of both kinds the model knows no stems and scores all
    texts below one half.
    """
    sample = labelled_sample(docs, labels, "toxic", max_rows, train)
    counts = sample.mapInArrow(_count_stems, "length long, stem string, clean long, toxic long").where("stem <> ''").groupBy("length", "stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    totals = counts.where(F.col("length") == STEM_LENGTHS[-1]).agg(F.sum("clean").alias("c"), F.sum("toxic").alias("t")).first()
    clean, toxic = totals["c"] or 0, totals["t"] or 0
    if not clean or not toxic:
        return ToxicityModel({}, -1.0, 1.0, -5.0)
    share = F.lit(prior) * (F.col("clean") + F.col("toxic")) / (clean + toxic)
    y1, y0 = F.col("toxic") + share, F.col("clean") + share
    odds = F.log(y1 / (toxic + prior - y1)) - F.log(y0 / (clean + prior - y0))
    telling = counts.where("toxic >= 3").select("length", "stem", "toxic", "clean", odds.alias("odds"), (odds / F.sqrt(1 / y1 + 1 / y0)).alias("z")).where((F.col("z") >= min_z) & (F.col("odds") >= 2))
    # Each stem has a part of the toxic words of a bounded sample, which bounds their number.
    rows = telling.collect()
    stems = {n: {r["stem"]: r["odds"] for r in rows if r["length"] == n} for n in STEM_LENGTHS}
    inside = sum(r["toxic"] for r in rows if r["length"] == STEM_LENGTHS[0])
    drift = min(-0.01, float(np.log1p(-min(0.9, inside / toxic))))
    model = ToxicityModel(stems, drift)
    points = sample.mapInArrow(_score(model), f"label int, {_SCORED}").select("evidence", "label").toPandas()
    return ToxicityModel(stems, drift, *_calibrate(points["evidence"].to_numpy(), points["label"].to_numpy()))


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve from evidence to the chance of label 1."""
    weights, columns = np.array([0.1, 0.0]), np.stack([np.clip(x, -50, 50), np.ones(len(x))], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-columns @ weights))
        slope = columns.T @ (p - y) + 0.01 * weights
        bend = (columns * (p * (1 - p))[:, None]).T @ columns + 0.01 * np.eye(2)
        weights = weights - np.linalg.solve(bend, slope)
    return float(max(weights[0], 1e-3)), float(weights[1])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: ``doc_id``, ``evidence``, ``score`` (0 to 1) and toxic ``passages``.

    Passages give word positions and their scores.  A null, empty or blank text
    has no passages and scores as a clean one.  Other columns are ignored; one
    row is returned per row.
    """
    return docs.select("doc_id", "text").mapInArrow(_score(model), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_SCORED}")


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """Keep the rows whose text scores below ``limit``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored = [part.column("score") for part in _score(model)(iter([batch.select(["text"])]))]
            yield batch.filter(pc.less(pa.concat_arrays(scored), limit)) if scored else batch

    return docs.mapInArrow(run, docs.schema)

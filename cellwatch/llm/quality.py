"""Document quality learned from preference pairs.

A Bradley-Terry model gives each document a strength; the chance that one is
preferred to another depends on the difference of their strengths.  Strengths
are linear in features of the text and are fitted by logistic loss on feature
differences of pairs of one good and one bad document.  A quantile of the
strengths then separates good from bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from cellwatch.llm.text import text_slices, words
from cellwatch.llm.training import labelled_sample

FEATURES = ("log_words", "letters", "symbols", "capitals", "long_words", "mean_length", "repeated_next", "repeated_second", "distinct", "symbol_words", "all_capitals", "lone_symbols")


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; a text without words has zeros only."""
    index, offsets, distinct = words(texts)
    rows = len(offsets) - 1
    counts = np.diff(offsets)
    doc = np.repeat(np.arange(rows), counts)
    length = pc.utf8_length(distinct).to_numpy(zero_copy_only=False).astype(float)
    letters = length - pc.utf8_length(pc.replace_substring_regex(distinct, r"\pL+", "")).to_numpy(zero_copy_only=False)
    symbols = pc.utf8_length(pc.replace_substring_regex(distinct, r"[\pL\pN.,;:'-]+", "")).to_numpy(zero_copy_only=False).astype(float)
    capitals = length - pc.utf8_length(pc.replace_substring_regex(distinct, r"\p{Lu}+", "")).to_numpy(zero_copy_only=False)
    per_word = [letters, symbols, capitals, length > 25, length, symbols > 0, (capitals > 1) & (capitals == letters), (letters == 0) & (symbols > 0)]
    sums = [np.bincount(doc, weights=np.asarray(v, float)[index], minlength=rows) for v in per_word]

    def repeats(step: int) -> np.ndarray:
        same = (index[step:] == index[:-step]) & (doc[step:] == doc[:-step]) if len(index) > step else np.empty(0, bool)
        return np.bincount(doc[step:][same], minlength=rows)

    different = np.bincount(np.unique(doc * np.int64(len(distinct) + 1) + index) // (len(distinct) + 1), minlength=rows)
    n, chars = np.maximum(counts, 1), np.maximum(sums[4], 1)
    table = [np.log1p(counts), sums[0] / chars, sums[1] / chars, sums[2] / chars, sums[3] / n, sums[4] / n, repeats(1) / n, repeats(2) / n]
    table += [different / n**0.8, sums[5] / n, sums[6] / n, sums[7] / n]
    return np.where(counts[:, None] > 0, np.stack(table, axis=1), 0.0)


@dataclass(frozen=True)
class QualityModel:
    """Weights of standardised features and the strength at which quality begins."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def strength(self, features: np.ndarray) -> np.ndarray:
        """Bradley-Terry strength of each row of features."""
        return np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            yield pa.RecordBatch.from_arrays([pa.array(text_features(part.column("text")).tolist(), pa.list_(pa.float64())), part.column("label")], names=["features", "label"])


def fit(docs: DataFrame, labels: DataFrame, train: Column | None = None, max_rows: int = 20_000, pairs: int = 100_000) -> QualityModel:
    """Learn strengths from ``pairs`` preferences among at most about ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; others are ignored).  The
    cut is the quantile of the sampled strengths that best separates the labels.
    Without documents of both kinds every text gets the same strength, at the
    cut if there are good documents or none, below it if all are bad.
    """
    sample = labelled_sample(docs, labels, "quality", max_rows, train).mapInArrow(_feature_rows, "features array<double>, label int").toPandas()
    width = len(FEATURES)
    x = np.array(sample["features"].tolist(), float).reshape(-1, width)
    y = sample["label"].to_numpy()
    good, bad = np.flatnonzero(y == 1), np.flatnonzero(y == 0)
    if not len(good) or not len(bad):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 1.0 if len(bad) else 0.0)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = np.clip((x - mean) / scale, -8, 8)
    rng = np.random.default_rng(0)
    difference = z[rng.choice(good, pairs)] - z[rng.choice(bad, pairs)]
    weights = np.zeros(width)
    for _ in range(30):
        p = 1 / (1 + np.exp(-difference @ weights))
        slope = -difference.T @ (1 - p) / pairs + 1e-3 * weights
        bend = (difference * (p * (1 - p))[:, None]).T @ difference / pairs + 1e-3 * np.eye(width)
        weights = weights - np.linalg.solve(bend, slope)
    strength = z @ weights
    cuts = np.quantile(strength, np.linspace(0, 1, 1001))
    order = np.sort(strength[bad]), np.sort(strength[good])
    errors = len(bad) - np.searchsorted(order[0], cuts) + np.searchsorted(order[1], cuts)
    best = np.flatnonzero(errors == errors.min())
    return QualityModel(mean, scale, weights, float(cuts[best].mean()))


def score(docs: DataFrame, model: QualityModel, cut_score: float = 0.7) -> DataFrame:
    """Score every whole text: ``doc_id``, ``strength`` and ``score``, from 0 to 1.

    A text at the learned cut scores ``cut_score``.  A null, empty or blank text
    has all features at zero and is scored like any other.  Other columns are
    ignored; one row is returned per row.
    """
    shift = np.log(cut_score / (1 - cut_score))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                strength = model.strength(text_features(part.column("text")))
                value = 1 / (1 + np.exp(-np.clip(strength - model.cut + shift, -500, 500)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(strength), pa.array(value)], names=["doc_id", "strength", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, strength double, score double")

"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, train: Column | None = None) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most about ``max_rows`` labelled documents.

    ``train`` selects the label rows to learn from by their own columns.  The
    sample is drawn by a hash of the id, so it is the same on every run.  Only
    the sampled labels, whose number is bounded, are broadcast.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    if train is not None:
        known = known.where(train)
    known = known.select("doc_id", F.col(label).cast("int").alias("label"))
    share = max_rows / max(1, known.count())
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id", F.lit(label)), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "label")

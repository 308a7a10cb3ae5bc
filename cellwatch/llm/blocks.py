"""Vectors as Arrow batches and matrices, and units of work that are read group by group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` (long) and ``vector`` (doubles) of rows with an id and only finite components.

    Of rows with equal ids, the smallest vector counts.
    """
    finite = "size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    kept = vectors.where("vec_id is not null and embedding is not null").where(finite)
    return kept.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.col("embedding").cast("array<double>")).alias("vector"))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """The runs of rows with equal keys in a partition that is sorted by them."""
    held, unit = [], None
    for batch in batches:
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        if not batch.num_rows:
            continue
        change = np.any([np.diff(c) != 0 for c in columns], axis=0)
        starts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for a, b in zip(starts[:-1], starts[1:]):
            key = tuple(c[a].item() for c in columns)
            if key != unit:
                if held:
                    yield unit, pa.Table.from_batches(held).combine_chunks()
                held, unit = [], key
            held.append(batch.slice(a, b - a))
    if held:
        yield unit, pa.Table.from_batches(held).combine_chunks()

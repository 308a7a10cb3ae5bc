"""Compress vectors to one byte a part with codebooks of whole numbers.

Vectors are cut into parts, and each part is replaced by the number of its nearest
codebook entry.  Codebooks are refined by assigning all parts and averaging them.

Nearest entries are found exactly, in integers.  Parts and entries are padded to a
power of two and Walsh-Hadamard transformed, which multiplies squared distances
by the padded length.  Squared differences are summed in sequency order, where the
first coefficients carry most of a distance, and entries drop out as soon as their
sum exceeds the distance of an entry already known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Too few entries drop out over the first three quarters of the coefficients to sort them out there;
# in the last quarter they do after so many coefficients.
_STEP = 4
# Vectors handled at once; their distances to all entries stay in a processor's cache.
_ROWS = 256


@lru_cache
def sequency_order(size: int) -> np.ndarray:
    """The rows of a Hadamard matrix of a power of two, by their number of sign changes."""
    signs = np.ones((1, 1), np.int8)
    while len(signs) < size:
        signs = np.block([[signs, signs], [signs, -signs]])
    return np.argsort(np.count_nonzero(np.diff(signs, axis=1), axis=1))


def _padded(rows: np.ndarray, width: int) -> np.ndarray:
    full = np.zeros((len(rows), width), rows.dtype)
    full[:, : rows.shape[1]] = rows
    return full


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, padded with zeros to a power of two, in sequency order."""
    size = 1 << max(0, rows.shape[1] - 1).bit_length()
    done = _padded(rows, size)
    half = 1
    while half < size:
        pairs = done.reshape(len(rows), size // (2 * half), 2, half)
        done = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), size)
        half *= 2
    return done[:, sequency_order(size)]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, of equally near ones the first, and its squared distance."""
    x, y = walsh_hadamard(parts), walsh_hadamard(entries)
    most = -(-3 * x.shape[1] // 4)
    total, gap = np.zeros((len(x), len(y)), x.dtype), np.empty((len(x), len(y)), x.dtype)
    for j in range(most):
        np.subtract(x[:, j, None], y[None, :, j], out=gap)
        np.multiply(gap, gap, out=gap)
        total += gap
    limit = ((x - y[total.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(total <= limit[:, None])
    total = total[row, entry]
    for j in range(most, x.shape[1], _STEP):
        total = total + ((x[row, j : j + _STEP] - y[entry, j : j + _STEP]) ** 2).sum(axis=1)
        left = total <= limit[row]
        row, entry, total = row[left], entry[left], total[left]
    # Pairs are still sorted by row and entry, so the first that reaches a row's least distance is its entry.
    starts = np.searchsorted(row, np.arange(len(x)))
    least = np.minimum.reduceat(total, starts)
    best = np.flatnonzero(total == least[row])
    best = best[np.searchsorted(row[best], np.arange(len(x)))]
    return entry[best], least // x.shape[1]


@dataclass
class Codebooks:
    """Entries by part, entry and position, and the scale that turns components into whole numbers.

    ``entries`` holds 64-bit integers, or Python's own where squared distances could exceed them.
    """

    entries: np.ndarray
    scale: int

    def whole(self, vectors: pa.Array) -> np.ndarray:
        """Vectors as whole numbers: by row, part and position, with zeros to fill up the last part."""
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
        if self.entries.dtype == object:
            exact = (x.as_integer_ratio() for x in values.ravel().tolist())
            values = np.array([a * self.scale // b for a, b in exact], object).reshape(values.shape)
        else:
            values = np.floor(values * self.scale).astype(np.int64)
        parts = len(self.entries)
        width = -(-values.shape[1] // parts)
        return _padded(values, parts * width).reshape(len(values), parts, width)

    def assign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        """Runs of rows with their vectors as whole numbers, the entry of each part and its squared distance."""
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(start, _ROWS)
                whole = self.whole(rows.column("embedding"))
                found = [nearest(whole[:, p], self.entries[p]) for p in range(len(self.entries))]
                yield rows, whole, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def usable(vectors: DataFrame, size: int | None = None) -> DataFrame:
    """Rows whose ``embedding`` holds components, all of them finite, and ``size`` of them if that is given."""
    finite = "size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    kept = vectors.where(f"embedding is not null and {finite}")
    return kept if size is None else kept.where(F.size("embedding") == size)


def _refined(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Replace every entry by the rounded-down mean of its parts; an entry without parts stays."""
    shape = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(shape, object), np.zeros(shape[:2], np.int64)
        for _, whole, entry, _ in books.assign(batches):
            for p in range(shape[0]):
                added = np.zeros(shape[1:], whole.dtype)
                np.add.at(added, entry[:, p], whole[:, p])
                sums[p] += added
                counts[p] += np.bincount(entry[:, p], minlength=shape[1])
        n = np.repeat(counts.ravel(), shape[2])
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n[at]), pa.array(sums.ravel()[at].tolist(), pa.decimal128(38, 0))], names=["at", "n", "total"])

    # One row for each component of the codebooks reaches the driver, however many vectors there are.
    found = vectors.select("embedding").mapInArrow(add_up, "at long, n long, total decimal(38, 0)").groupBy("at").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    refined = books.entries.copy().reshape(-1)
    for r in found.collect():
        refined[r["at"]] = int(r["total"]) // r["n"]
    return Codebooks(refined.reshape(shape), books.scale)


def fit(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> Codebooks:
    """Codebooks for the parts of all vectors.

    Reads ``vec_id`` and ``embedding``.  A component x counts as floor(scale * x), for
    a ``scale`` that is a power of two.  Each codebook starts as that part of the vectors
    with the smallest ids (ties: the smaller vector; null ids last) and is refined
    ``rounds`` times.  Vectors that are null, empty or hold a null or non-finite
    component take no part, nor do those of another length than the first.  Where
    the length is no multiple of ``parts``, zeros fill up the last part.  A table
    without usable vectors gives codebooks without entries.
    """
    order = [F.col("vec_id").asc_nulls_last(), F.col("embedding")]
    kept = usable(vectors.select("vec_id", "embedding"))
    first = kept.orderBy(*order).limit(1).collect()
    if not first:
        return Codebooks(np.zeros((parts, 0, 0), np.int64), scale)
    size = len(first[0]["embedding"])
    kept = usable(vectors.select("vec_id", "embedding"), size)
    start = [r["embedding"] for r in kept.orderBy(*order).limit(entries).collect()]
    largest = kept.agg(F.max(F.array_max(F.transform("embedding", F.abs)))).first()[0]
    padded = 2 * -(-size // parts)
    kind = np.int64 if 2 * padded * (largest * scale + 1) < 2.0**31 else object
    books = Codebooks(np.zeros((parts, 0, 0), kind), scale)
    books = Codebooks(np.ascontiguousarray(books.whole(pa.array(start, pa.list_(pa.float64()))).transpose(1, 0, 2)), scale)
    for _ in range(rounds):
        books = _refined(kept, books)
    return books


def encode(vectors: DataFrame, books: Codebooks, keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """Encode every usable vector, as :func:`fit` defines them.

    Returns the columns named in ``keep``, ``code`` (two hexadecimal digits for the entry of
    each part; four where codebooks have more than 256 entries) and ``error``, the
    squared distance between the vector in whole numbers and its entries; one beyond 64
    bits raises an error.  Repeated rows each get a row.
    """
    parts, entries, width = books.entries.shape
    digits = 2 if entries <= 256 else 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, entry, distance in books.assign(batches):
            text = entry.astype(">u1" if digits == 2 else ">u2").tobytes().hex()
            codes = [text[i : i + digits * parts] for i in range(0, len(text), digits * parts)]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in keep), pa.array(codes, pa.string()), pa.array(distance.sum(axis=1).tolist(), pa.int64())], names=[*keep, "code", "error"])

    kinds = [f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in keep]
    fits = usable(vectors.select(*keep, "embedding")).where(F.ceil(F.size("embedding") / parts) == width)
    return fits.mapInArrow(run, ", ".join([*kinds, "code string", "error long"]))

"""Compressed vectors against plain assignment and averaging."""

from __future__ import annotations

import numpy as np
import pytest

from cellwatch.llm import vector_codes


@pytest.mark.parametrize("factor", [1, 10**12])
def test_nearest_entries_match_all_distances(factor):
    rng = np.random.default_rng(0)
    for _ in range(200):
        n, m, width, spread = (int(rng.integers(1, k)) for k in (40, 30, 20, 50))
        kind = np.int64 if factor == 1 else object
        parts, entries = (rng.integers(-spread, spread, (k, width)).astype(kind) * factor for k in (n, m))
        squared = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        entry, distance = vector_codes.nearest(parts, entries)
        assert (entry == squared.argmin(axis=1)).all() and (distance == squared.min(axis=1)).all()


def plain(vectors, parts, entries, rounds):
    """Codes, errors and codebooks of whole vectors, one part after the other."""
    size = -(-vectors.shape[1] // parts)
    cut = np.pad(vectors, ((0, 0), (0, parts * size - vectors.shape[1]))).reshape(len(vectors), parts, size)
    books, codes, errors = [], [], 0
    for p in range(parts):
        book = cut[:entries, p].copy()
        for step in range(rounds + 1):
            squared = ((cut[:, p, None] - book[None]) ** 2).sum(axis=2)
            code = squared.argmin(axis=1)
            if step < rounds:
                for e in np.unique(code):
                    book[e] = cut[code == e, p].sum(axis=0) // np.count_nonzero(code == e)
        books.append(book)
        codes.append(code)
        errors = errors + squared.min(axis=1)
    return np.stack(codes, axis=1), errors, np.stack(books)


# Wide components leave 64 bits behind.
@pytest.mark.parametrize("width,spread", [(8, 0.4), (10, 0.4), (3, 0.4), (8, 4e5)])
def test_codes_match_plain_rounds(spark, width, spread):
    rng = np.random.default_rng(width)
    points = rng.normal(size=(150, width)) * spread
    points[20:40] = points[:20]
    odd = [(900, None), (901, []), (902, [float("nan")] * width), (903, [None] * width), (904, [float("inf")] * width), (905, [1.0] * (width + 9))]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(0, points[0].tolist()), *odd]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, code string").repartition(3)
    books = vector_codes.fit(df, parts=4, entries=16, rounds=3, scale=1024)
    whole = np.floor(np.concatenate([points[:1], points]) * 1024).astype(np.int64)
    whole = whole.astype(object) if spread > 1 else whole
    codes, errors, expected = plain(whole, 4, 16, 3)
    assert (books.entries == expected).all()
    got = sorted(tuple(r) for r in vector_codes.encode(df, books).collect())
    assert got == sorted((i, bytes(c.tolist()).hex(), int(e)) for (i, _), c, e in zip([rows[0], *rows], codes, errors))


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    books = vector_codes.fit(df)
    assert books.entries.size == 0 and vector_codes.encode(df, books).count() == 0

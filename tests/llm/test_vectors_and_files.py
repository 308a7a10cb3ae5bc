"""Vector searches and token files against brute force."""

from __future__ import annotations

import numpy as np

from cellwatch.llm import inner_product, near_vectors, token_files


def odd_vectors(spark):
    """Made-up vectors with close groups, exact copies, and rows that take no part."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 8))
    points = np.concatenate([centres, *(centres[i : i + 1] + rng.normal(size=(6, 8)) * s for i, s in enumerate((0.05, 0.2, 0.4, 0.6)))])
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, points[0].tolist()), (901, points[0].tolist())]
    odd = [(902, None), (903, []), (904, [0.0] * 8), (905, [float("nan")] * 8), (906, [None] * 8), (907, [float("inf")] * 8), (908, [1.0, 2.0])]
    return dict(rows), spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_near_vectors_match_all_pairs(spark):
    good, df = odd_vectors(spark)
    ids, x = np.array(list(good)), np.array(list(good.values()))
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    label = ids.copy()
    for _ in ids:
        label = np.array([min([label[i], *label[near[i]]]) for i in range(len(ids))])
    expected = {int(i): (int(n), int(c), bool(c == i)) for i, n, c in zip(ids, near.sum(axis=1), label)} | {i: (0, i, True) for i in range(902, 909)}
    assert {r[0]: tuple(r[1:]) for r in near_vectors.near_duplicate_vectors(df, 0.9).collect()} == expected
    assert near_vectors.near_duplicate_vectors(df.limit(0)).count() == 0


def test_top_products_match_all_pairs(spark):
    good, df = odd_vectors(spark)
    whole = df.selectExpr("vec_id", "transform(embedding, x -> if(abs(x) < 1e9, double(floor(8 * x)), x)) as embedding")
    got = {}
    for r in inner_product.top_products(whole, whole.where("vec_id % 7 = 0"), k=9).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    points = {i: np.floor(8 * np.array(v)) for i, v in good.items()}
    for q in (i for i in points if i % 7 == 0):
        best = sorted((-float(points[q] @ v), i) for i, v in points.items() if i != q)[:9]
        assert got[q] == {rank: (i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert inner_product.top_products(whole, whole.limit(0)).count() == 0


def test_lengths_in_flat_files(spark, tmp_path):
    files = {"a.bin": [5, 6, 2, 2, *[7] * 30, 2], "b.bin": [*[9] * 17], "empty.bin": [], "c.bin": [2]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    found = token_files.document_lengths(token_files.list_files(spark, str(tmp_path)), end_id=2, block_tokens=4)
    got = sorted((r["path"].rsplit("/", 1)[1], *r[1:]) for r in found.collect())
    assert got == [("a.bin", 0, 0, 3, True), ("a.bin", 1, 3, 1, True), ("a.bin", 2, 4, 31, True), ("b.bin", 0, 0, 17, False), ("c.bin", 0, 0, 1, True)]


def test_near_vectors_skip_cells_far_apart(spark):
    """Clustered vectors in many blocks: all links, and far fewer meetings than every block with every other."""
    rng = np.random.default_rng(5)
    centres = np.linalg.qr(rng.normal(size=(16, 16)))[0]
    x = np.repeat(centres, 40, axis=0) + rng.normal(size=(640, 16)) * 0.06
    x = np.concatenate([x, x[:1].repeat(200, axis=0)])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    got = {r["vec_id"]: r["n_links"] for r in near_vectors.near_duplicate_vectors(df, 0.9).collect()}
    assert got == {i: int(n) - 1 for i, n in enumerate(near.sum(axis=1))}
    plain = df.selectExpr("vec_id", "1L as copies", "embedding as vector").where("vec_id < 640")
    copies, blocks = near_vectors._meetings(plain, 0.9).selectExpr("count(*)", "count(distinct block)").first()
    assert blocks >= near_vectors.LEAST_BLOCKS and copies < 640 * blocks / 2


def test_top_products_over_many_lengths(spark):
    """Lengths that differ widely, ties among them, and queries in several units."""
    rng = np.random.default_rng(8)
    x = np.floor(rng.normal(size=(3000, 6)) * np.exp(rng.normal(size=(3000, 1)) * 1.5) * 4)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {}
    for r in inner_product.top_products(df, df.where("vec_id % 5 = 0"), k=4).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    for q in range(0, 3000, 5):
        best = np.lexsort((np.arange(3000), -scores[q]))[:4]
        assert got[q] == {rank: (int(i), float(scores[q, i])) for rank, i in enumerate(best, 1)}

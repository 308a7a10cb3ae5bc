"""Spelling variants of made-up words against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellwatch.llm import spelling


def near(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(counts):
    form = {}
    rows = {}
    for word, n in counts.items():
        others = [o for o in counts if near(word, o)]
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        if best and counts[best] >= 5 * n:
            form[word] = best
        rows[word] = (n, len(others))
    for word, (n, n_near) in rows.items():
        root = word
        while root in form:
            root = form[root]
        yield word, form.get(word), root, n, n_near, counts.get(form.get(word))


@pytest.mark.parametrize("block", [2048, 16])
def test_variants_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    rng = random.Random(3)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randrange(5, 10))): rng.choice([3, 5, 6, 30, 200, 1200, 9000]) for _ in range(600)}
    df = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    expected = set(variants({w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}))
    assert {tuple(r) for r in spelling.spelling_variants(df).collect()} == expected
    assert spelling.spelling_variants(df.limit(0)).count() == 0


def test_words_of_whole_texts(spark, odd_docs):
    made_up = ["Été-DÉJÀ ×÷straße 東京letters letters", "naïve_LETTERS\nnaïve €uroszone", None, ""]
    df = spark.createDataFrame([(t, 1) for t in made_up], "text string, n long").unionByName(odd_docs.select("text", F.lit(1).cast("long").alias("n")))
    got = {r["word"]: r["n"] for r in spelling.count_words(df, min_length=5).collect()}
    # Only A-Z are lower-cased.
    expected = Counter({"dÉjÀ": 1, "×÷straße": 1, "letters": 3, "naïve": 2, "uroszone": 1, "words": 1, "x" * 50_000: 1})
    assert got == {w: n for w, n in expected.items() if len(w) >= 5}

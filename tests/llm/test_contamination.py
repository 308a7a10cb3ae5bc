"""Benchmark passages in made-up texts, against a search of all places."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from cellwatch.llm import contamination

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def search(text, items, length):
    """Number of words, words inside passages, and the longest match with each item."""
    found, hit, longest = split(text), set(), {}
    for name, item in items:
        item = split(item)
        size = min(length, len(item))
        for o in range(len(item) - size + 1 if item else 0):
            for p in range(len(found) - size + 1):
                if found[p : p + size] == item[o : o + size]:
                    n = size
                    while o + n < len(item) and found[p + n : p + n + 1] == item[o + n : o + n + 1]:
                        n += 1
                    longest[name] = max(n, longest.get(name, 0))
                    hit.update(range(p, p + size))
    return len(found), len(hit), longest


def test_shards_match_a_search_of_all_places():
    rng = random.Random(1)
    for _ in range(300):
        letters = ["a", "B", "é", "x1", "Zz", "q"][: rng.randrange(2, 7)]
        make = lambda n: " ".join(rng.choice(letters) + rng.choice(["", "-", "."]) for _ in range(n))
        items = [(str(i), rng.choice([None, "", make(rng.randrange(1, 12))])) for i in range(rng.randrange(5))]
        texts = [rng.choice([None, "", "--", make(rng.randrange(1, 40))]) for _ in range(rng.randrange(1, 6))]
        length = rng.randrange(1, 6)
        block = contamination.Passages.of([i for i, _ in items], [t for _, t in items], length)
        for text, n, passages, matches in zip(texts, *(c.to_pylist() for c in block.find(pa.array(texts, pa.string())))):
            words, hit, longest = search(text, items, length)
            assert (n, sum(p["stop"] - p["start"] for p in passages)) == (words, hit)
            # Items that repeat a window may have longer matches elsewhere.
            assert {m["item_id"] for m in matches} == set(longest) and all(m["length"] <= longest[m["item_id"]] for m in matches)


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_passages_and_removal(spark, odd_docs, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    passage = " ".join(f"word{i}" for i in range(20, 35))
    items = [(7, f"Before, {passage}; after"), (10, passage.upper()), (8, "two-words"), (9, None), (None, ""), (11, "word33 word34 word35 word36 word37 word38 word39 word40 word41 word42 word43")]
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    rows = {(r["doc_id"], r["n_words"], r["n_hit"], tuple((m["item_id"], m["start"], m["length"]) for m in sorted(r["matches"]))) for r in contamination.find_passages(odd_docs, benchmark).collect()}
    found = (("10", 20, 15), ("11", 33, 11), ("7", 20, 15))
    assert rows == {
        (1, 60, 24, found), (2, 61, 24, found), (3, 60, 24, found), (8, 60, 24, found), (7, 2, 2, (("8", 0, 2),)),
        (4, 0, 0, ()), (5, 0, 0, ()), (6, 0, 0, ()), (9, 40001, 0, ()),
    }
    clean = contamination.drop_contaminated(odd_docs, benchmark)
    assert clean.columns == odd_docs.columns and sorted(r["doc_id"] for r in clean.collect()) == [4, 5, 6, 9]
    assert contamination.find_passages(odd_docs.limit(0), benchmark).count() == 0
    assert contamination.find_passages(odd_docs, benchmark.limit(0)).where("n_hit > 0").count() == 0

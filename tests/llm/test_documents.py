"""Document operators against brute force, round trips and odd rows."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellwatch.llm import mixing, packing, quality, secret_scan, set_join, sharding, tokens, toxicity
from cellwatch.llm.components import materialize
from cellwatch.llm.tokens import tokenizer_file


def shingles(text, length):
    found = (text or "").lower().split()
    return {tuple(found[i : i + length]) for i in range(max(1, len(found) - length + 1))} if found else set()


def groups(texts, length, percent):
    """Smallest id reachable by links, by comparing all pairs."""
    sets, parent = {i: shingles(t, length) for i, t in texts.items()}, {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and parent[b] < parent[a]:
                    parent[a], changed = parent[b], True
    return parent


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    texts = {}
    for family in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(3, 90))]
        for _ in range(rng.randrange(1, 9)):
            copy = [w if rng.random() > 0.02 else f"new{rng.randrange(99)}" for w in base]
            texts[len(texts)] = " ".join(copy)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for length, percent in ((4, 85), (5, 80)):
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in set_join.near_duplicates(df, length, percent).collect()}
        expected = groups(texts, length, percent)
        assert got == {i: (len(shingles(t, length)), expected[i]) for i, t in texts.items()}


def test_near_duplicates_on_odd_rows(spark, odd_docs):
    got = sorted((r["doc_id"], r["component_id"]) for r in set_join.near_duplicates(odd_docs).collect())
    assert got == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 7), (8, 1), (8, 1), (9, 9)]
    kept = set_join.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4, 5, 6, 7, 9]
    assert set_join.near_duplicates(odd_docs.limit(0)).count() == 0


def test_each_text_of_a_shared_id_is_judged_by_itself(spark):
    text = "one two three four five six seven"
    rows = [(1, text, 1), (2, text, 2), (2, "another text that stands alone here", 3), (2, "another text that stands alone here", 3), (None, text, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _copy long").withColumns({"_kept": F.lit("k"), "key": F.lit(0)})
    kept = set_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r)[2:] for r in kept.collect()) == [(1, "k", 0), (3, "k", 0), (4, "k", 0)]


def test_a_key_of_many_sets_goes_on_once():
    rng = np.random.default_rng(3)
    keys = [rng.integers(0, 40, rng.integers(0, 6)) for _ in range(50)]
    keys = [np.unique(k) for k in keys]
    kept, head = set_join.meet(keys)
    assert sorted(np.concatenate(kept)) == sorted(set(np.concatenate(keys).tolist()))
    # A set's keys are now with the set that stands for it.
    assert all(np.isin(own, kept[h]).all() for own, h in zip(keys, head))
    empty, alone = set_join.meet([np.empty(0, np.int64)] * 2)
    assert [len(k) for k in empty] == [0, 0] and alone.tolist() == [0, 1]


def test_meeting_keys_shared_by_linked_sets():
    rng = np.random.default_rng(1)
    for _ in range(300):
        size = int(rng.integers(1, 200))
        a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64) * np.uint64(2))
        b = np.unique(np.concatenate([a[: len(a) - len(a) // 12], rng.integers(0, 2**63, len(a) // 20).astype(np.uint64)]))
        common = len(np.intersect1d(a, b))
        if 100 * common >= 80 * (len(a) + len(b) - common):
            assert np.intersect1d(set_join.meeting_keys(a, 80), set_join.meeting_keys(b, 80)).size


def test_maximal_segments_match_search():
    rng = random.Random(2)
    for _ in range(200):
        scores = [rng.choice([-1.0, -1.0, -1.0, 2.0, 3.5]) for _ in range(rng.randrange(1, 14))]
        at = np.array([i for i, s in enumerate(scores) if s > 0], int)

        def best(a, b):
            """Take the best segment, the shortest of equal ones, then search on both sides."""
            spans = [(sum(scores[i:j]), i - j, -i, i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
            if not spans or max(spans)[0] <= 0:
                return []
            total, _, _, i, j = max(spans)
            return [*best(a, i), total, *best(j, b)]

        found = toxicity.maximal_segments(at, np.array(scores)[at], -1.0)
        assert sum(s for _, _, s in found) == pytest.approx(sum(best(0, len(scores))))


@pytest.mark.parametrize("module,label,cut", [(toxicity, "toxic", 0.5), (quality, "quality", 0.7)])
def test_classifiers_on_held_out_documents(spark, sf_root, odd_docs, module, label, cut):
    docs, labels = (spark.read.parquet(f"{sf_root}/../sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = module.fit(docs, labels, train=F.col("doc_id") % 4 != 0)
    scored = module.score(docs, model).join(labels.where("doc_id % 4 = 0"), "doc_id")
    right = (F.col("score") >= cut).cast("int") == F.col(label)
    assert scored.groupBy(label).agg(F.avg(right.cast("int")).alias("share")).where("share < 0.85").count() == 0
    odd = module.score(odd_docs, model).collect()
    assert len(odd) == 10 and all(0 <= r["score"] <= 1 for r in odd)
    untrained = module.fit(docs, labels.limit(0))
    assert module.score(odd_docs, untrained).count() == 10


def test_dropping_toxic_documents_keeps_long_clean_ones(spark):
    # Made-up texts of several megabytes in all, every third with a word that the model knows as toxic.
    model = toxicity.ToxicityModel({4: {"vile": 12.0}}, -0.05, 1.0, 0.0)
    docs = spark.range(12).coalesce(1).select("id", F.concat(F.repeat(F.lit("plain words "), 100_000), F.when(F.col("id") % 3 == 0, "vile vile vile").otherwise("")).alias("text"))
    assert sorted(r["id"] for r in toxicity.drop_toxic(docs, model).select("id").collect()) == [i for i in range(12) if i % 3]


def test_shards_are_even_and_gapless(spark, odd_docs):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same text").otherwise(F.expr("repeat(cast(id as string), cast(id % 50 as int))")).alias("text"))
    rows = sharding.assign_shards(docs, 8).collect()
    shards = defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r)
    sizes = [sum(r["size"] for r in part) for part in shards.values()]
    assert len(rows) == 4000 and len(shards) == 8 and max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    assert all(sorted(r["slot"] for r in part) == list(range(len(part))) for part in shards.values())
    odd = sharding.assign_shards(odd_docs, 2).collect()
    assert len(odd) == 10 and {r["size"] for r in odd if r["doc_id"] in (4, 5)} == {1}
    assert {r["text_crc32"] for r in odd if r["doc_id"] == 7} == {zlib.crc32(b"two words")}
    assert sharding.assign_shards(odd_docs.limit(0)).count() == 0


def test_mix_stays_within_one_block(spark, odd_docs):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.expr("case when id % 10 < 6 then 'a' when id % 10 < 9 then 'b' end").alias("source"))
    rows = sorted(mixing.mix_sources(docs, cycle=100).collect(), key=lambda r: r["mix_position"])
    assert len(rows) == 3000
    seen = defaultdict(int)
    weight = {r["source"]: r["mix_weight"] for r in rows}
    for n, r in enumerate(rows, 1):
        assert r["mix_position"] == n - 1 and r["mix_release"] <= n - 1 < r["mix_due"]
        seen[r["source"]] += 1
        assert all(abs(seen[s] - w * n) < 1 for s, w in weight.items())
    given = mixing.mix_sources(odd_docs, weights={"a": 3, "b": 1}).collect()
    assert len({r["mix_position"] for r in given}) == 10
    assert mixing.mix_sources(odd_docs.limit(0)).count() == 0


def test_mixing_returns_all_columns_unchanged(spark):
    names = ("_key", "_number", "_weight", "_slot", "_turn", "c0", "n")
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit("a").alias("source"), *(F.concat(F.lit(c), "id").alias(c) for c in names))
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == 50 and all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in names)


def test_blocks_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLOTS", 100)
    docs = spark.range(3950).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.expr("case when id < 10 then 'few' when id < 1500 then 'some' else 'most' end").alias("source"))
    rows = sorted(mixing.mix_sources(docs).collect(), key=lambda r: r["mix_position"])
    assert len({r["mix_position"] for r in rows}) == 3950 and rows[-1]["mix_position"] < 102 * 40
    weight, seen = {r["source"]: r["mix_weight"] for r in rows}, defaultdict(set)
    # Whole blocks of 40 documents: less than one more or less than the weight asks for.
    for r in rows:
        seen[r["source"]].add(r["mix_block"])
        slots = r["mix_position"] // 40 + 1
        assert all(abs(len(seen[s]) - w * slots) < 1 for s, w in weight.items())


def test_rare_sources_last_as_long_as_the_others(spark):
    docs = spark.range(20_011).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.expr("case when id < 4 then 'rare' when id < 33 then 'few' when id < 7000 then 'some' else 'most' end").alias("source"))
    rows = sorted(mixing.mix_sources(docs).select("source", "mix_position").collect(), key=lambda r: r["mix_position"])
    assert [r["mix_position"] for r in rows] == list(range(20_011))
    total = {"rare": 4, "few": 29, "some": 6967, "most": 13_011}
    seen = dict.fromkeys(total, 0)
    for n, r in enumerate(rows, 1):
        seen[r["source"]] += 1
        assert all(abs(seen[s] * len(rows) - k * n) < len(rows) for s, k in total.items())


def test_packing_round_trip(spark, odd_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    pieces = packing.pack_documents(odd_docs.where("doc_id <> 8"), tokenizer_file(), end_id=2, capacity=64).collect()
    texts, sequences = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        texts[p["doc_id"]][p["start"]] = p["ids"]
        sequences[p["sequence_id"]][p["offset"]] = p["length"]
    for r in odd_docs.where("doc_id <> 8").collect():
        ids = np.frombuffer(b"".join(bytes(v) for _, v in sorted(texts[r["doc_id"]].items())), "<u4").tolist()
        assert ids == [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2]
    for parts in sequences.values():
        total = sum(parts.values())
        assert total <= 64 and total & (total - 1) == 0
        assert sorted(parts) == [sum(n for o, n in parts.items() if o < offset) for offset in sorted(parts)]


def test_word_store_keeps_recurring_words(monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_WORDS", 100)
    encoder, encoded = tokens.WordEncoder(tokenizer_file()), []
    tokenizer = encoder.tokenizer

    class Recorder:
        def encode_batch_fast(self, words, **options):
            encoded.extend(words)
            return tokenizer.encode_batch_fast(words, **options)

    encoder.tokenizer = Recorder()
    for n in range(20):
        text = "often seen, " + " ".join(f"once{n}x{i}" for i in range(30))
        (ids,) = encoder.encode(pa.array([text]), end_id=2)
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert len(encoder.known) <= 140
    assert encoded.count("often") == encoded.count("seen") == 1


def test_python_workers_get_few_texts_at_once(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], names=["n"])

    found = materialize(spark.range(0, 1000, 1, 1).mapInArrow(sizes, "n long"), "batch-sizes", 300)
    assert sorted(r["n"] for r in found.collect()) == [100, 300, 300, 300]


def test_secrets(spark, odd_docs):
    # The credentials are made up for this test.
    text = 'é Password = "hunter22x9" AKIA' + "A1B2C3D4E5F6G7H8 token=short pwd: Zr7!kq9$Lw2m pwd: changeme123 " + "0af1" * 9
    found = secret_scan.find_secrets(text)
    assert [(k, text[a:b][:6]) for a, b, k, _ in found] == [("assign", "Passwo"), ("access", "AKIAA1"), ("guess", "Zr7!kq"), ("hex", "0af10a")]
    assert secret_scan.guess_cost("") == 0 and secret_scan.guess_cost("password") < 2 < secret_scan.guess_cost("2023-01-01") < secret_scan.guess_cost("k3v9x1qz")
    df = spark.createDataFrame([(1, text, 0)], "doc_id long, text string, score int").unionByName(odd_docs.drop("source"))
    assert {r["doc_id"]: len(r["secrets"]) for r in secret_scan.scan(df).collect() if r["secrets"]} == {1: 4}
    clean = secret_scan.redact(df)
    assert clean.columns == df.columns and clean.count() == 11 and clean.where("text like '%hunter22%'").count() == 0
    assert clean.where("text is null").count() == 1


@pytest.mark.parametrize(
    "before,value",
    [
        # The credentials are made up for this test.
        ("AWS_SECRET_ACCESS_KEY=", "wJ4lrXUt/nFEMI+K7MD9bPxRfiCYzq3vT8sLk2Qa"),
        ("export DB_PASSWORD=", "Zr7!kq9$Lw2m"),
        ("PGPASSWORD_2: '", "Zr7!kq9$Lw2m"),
        ('{"clientSecretValue": "', "Zr7!kq9$Lw2m"),
        ("spring.mail.pass.main=", "Zr7!kq9$Lw2m"),
        ("Authorization: Bearer ", "q8Zt.v3Kx-91mPw_77"),
        ("auth: Bearer ", "q8Zt.v3Kx-91mPw_77"),
        ("Authorization: Basic ", "cTh6dDp2M2t4OTFt"),
        ("auth: password: ", "Zr7!kq9$Lw2m"),
    ],
)
def test_secrets_behind_longer_names(spark, before, value):
    text = f"first {before}{value}"
    clean = secret_scan.redact(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["text"]
    assert clean.startswith("first ") and value not in clean and clean.endswith("[SECRET]")


def test_secrets_of_letters_and_partly_matched_values(spark):
    # The credentials are made up for this test.
    texts = {"passphrase: qzxjkvbnpwmt": "passphrase: [SECRET]", "password=Summer2024!x9$kQ now": "[SECRET] now", "password=password!a": "[SECRET]"}
    plain = ["The secret is patience", "the password is required", "the access key is understanding", "The passphrase is unavailable."]
    docs = spark.createDataFrame([(t,) for t in [*texts, *plain]], "text string")
    assert [r["text"] for r in secret_scan.redact(docs).collect()] == [*texts.values(), *plain]


@pytest.mark.parametrize(
    "text",
    [
        # Code, addresses and prose, made up for this test.
        "token = self.tokenizer.encode(text)", "auth: https://example.com/docs/login", "the token is deserialized here",
        "password = document.getElementById(field).value", "secret: example.com/docs/v2/login", "api_key = settings.service_credentials",
        "token = base64.b64encode(payload)", "The secret is misunderstanding.",
    ],
)
def test_ordinary_text_is_not_redacted(spark, text):
    docs = spark.createDataFrame([(text,)], "text string")
    assert secret_scan.redact(docs).first()["text"] == text


def test_names_inside_other_words_hold_no_secrets():
    for name in ("secretary", "Compass", "author", "SPINNER", "tokenizer"):
        assert secret_scan.find_secrets(f"{name}: Zr7!kq9$Lw2m") == []


def test_tokenizer_folder_comes_from_the_environment():
    assert tokenizer_file("folder", "name.json") == os.path.join("folder", "name.json")


def test_smoothed_mix_stays_within_one_block_of_its_weights(spark):
    """Until the first source runs out, each prefix holds each source by its weight, less than one block off."""
    sizes = {"a": 3000, "b": 400, "c": 37, None: 5}
    rows = [(i, f"text {i}", s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, block_rows=1, exponent=0.7).orderBy("mix_position").collect()
    assert len({r["mix_position"] for r in mixed}) == len(mixed) == len(rows)
    weight = {r["source"]: r["mix_weight"] for r in mixed}
    whole = {s: round(n**0.7) for s, n in sizes.items()}
    assert weight == {s: w / sum(whole.values()) for s, w in whole.items()}
    seen = dict.fromkeys(sizes, 0)
    for slot, r in enumerate(mixed, 1):
        seen[r["source"]] += 1
        assert r["mix_position"] == slot - 1
        assert all(abs(seen[s] - slot * w) < 1 for s, w in weight.items())
        if seen[r["source"]] == sizes[r["source"]]:
            break
    assert slot > 20

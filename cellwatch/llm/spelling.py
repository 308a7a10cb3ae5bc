"""Spelling variants: frequent words and the more frequent words one letter away.

An edit of one letter leaves the first or the last half of a word alone, so words
are brought together by length and by half.  Within such a group, letter counts
form a matrix; the product of two blocks of it (a Gram matrix) gives the squared
distances between all their words at once.  Words of equal or adjacent length at a
distance of at most two are then compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.blocks import groups
from cellwatch.llm.components import materialize
from cellwatch.llm.text import map_bytes, text_slices, words

# Words of one block; a larger group is compared in units of two blocks.
BLOCK_WORDS = 2048

_LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def letters_only(data: np.ndarray) -> np.ndarray:
    """UTF-8 text with blanks for all but a-z, A-Z (as a-z) and U+00C0 to U+00FF, whose first byte is C3."""
    accented = data == 0xC3
    accented[1:] |= accented[:-1]
    return np.where(_LETTER[data] | accented, _LOWER[data], np.uint8(32))


def count_words(docs: DataFrame, min_length: int = 6) -> DataFrame:
    """``word`` and ``n``: how often each word of at least ``min_length`` letters occurs in all whole texts.

    A word is a run of A-Z, a-z and the characters U+00C0 to U+00FF; A-Z count as
    a-z.  Reads ``text``; a null has no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                index, _, distinct = words(map_bytes(part.column("text"), letters_only))
                n = np.bincount(index, minlength=len(distinct))
                kept = np.flatnonzero(pc.greater_equal(pc.utf8_length(distinct), min_length).to_numpy(zero_copy_only=False) & (n > 0))
                yield pa.RecordBatch.from_arrays([distinct.take(pa.array(kept)), pa.array(n[kept])], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def close_words(a: list[str], b: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs that differ by exactly one letter.

    All words of ``a`` have one length; those of ``b`` have the same or are a letter longer.
    """
    if not a or not b:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    x, y = (np.frombuffer("".join(side).encode("latin-1"), np.uint8).reshape(len(side), -1) for side in (a, b))
    letters = np.unique(np.concatenate([np.unique(x), np.unique(y)]))
    left, right = (np.stack([(m == letter).sum(axis=1) for letter in letters], axis=1).astype(np.float64) for m in (x, y))
    squared = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1)[None, :] - 2 * (left @ right.T)
    i, j = np.nonzero(squared <= 2)
    size = x.shape[1]
    if y.shape[1] == size:
        near = (x[i] != y[j]).sum(axis=1) == 1
    else:
        # Letters equal from the start, and from the end, must together cover the shorter word.
        ahead = np.logical_and.accumulate(x[i] == y[j][:, :-1], axis=1).sum(axis=1)
        behind = np.logical_and.accumulate((x[i] == y[j][:, 1:])[:, ::-1], axis=1).sum(axis=1)
        near = ahead + behind >= size
    return i[near], j[near]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a unit: how many words are near it there, and the most frequent one."""
    for (_, low, high), rows in groups(batches, ["key", "low", "high"]):
        word, n = np.array(rows.column("word").to_pylist(), object), rows.column("n").to_numpy()
        size, block = rows.column("size").to_numpy(), rows.column("block").to_numpy()
        shorter, ends = size == rows.column("shorter").to_numpy(), rows.column("ends").to_numpy(zero_copy_only=False)
        pairs = []
        for first, second in {(low, high), (high, low)}:
            a = np.flatnonzero(shorter & (block == first))
            for longer in (False, True):
                b = np.flatnonzero((shorter != longer) & (block == second))
                if longer or first <= second:
                    i, j = close_words(word[a].tolist(), word[b].tolist())
                    i, j = a[i], b[j]
                    once = (i < j) | longer | (first != second)
                    pairs.append((i[once], j[once]))
        i, j = (np.concatenate(side) for side in zip(*pairs))
        # Words that share their first halves have met by those.
        new = np.fromiter((not ends[p] or word[p][: size[p] // 2] != word[q][: size[p] // 2] for p, q in zip(i, j)), bool, len(i))
        i, j = np.concatenate([i[new], j[new]]), np.concatenate([j[new], i[new]])
        if len(i):
            place = np.empty(len(word), np.int64)
            place[np.argsort(word)] = np.arange(len(word))
            order = np.lexsort((place[j], -n[j], i))
            found, first, count = np.unique(i[order], return_index=True, return_counts=True)
            best = j[order][first]
            columns = [pa.array(word[found], pa.string()), pa.array(count), pa.array(n[best]), pa.array(word[best], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "n_near", "form_n", "form"])


def _near_words(counts: DataFrame, min_length: int) -> DataFrame:
    """``word``, ``n_near`` and ``best``, its most frequent near word, of all words that have near ones."""
    size = F.char_length("word")
    each = counts.select("word", "n", size.alias("size"), F.explode(F.array(size, size - 1)).alias("shorter")).where(F.col("shorter") >= min_length)
    half = F.expr("shorter div 2")
    keyed = each.withColumn("ends", F.explode(F.array(F.lit(False), F.lit(True))))
    keyed = keyed.withColumn("key", F.xxhash64("shorter", "ends", F.when(F.col("ends"), F.expr("right(word, shorter div 2)")).otherwise(F.substring("word", F.lit(1), half))))
    large = keyed.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_WORDS).cast("int").alias("parts")).where("parts > 1")
    units = (
        keyed.join(large, "key", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
        .withColumn("with", F.explode(F.expr("sequence(0, parts - 1)")))
        .select("key", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "word", "n", "size", "shorter", "ends")
    )
    sorted_units = units.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    found = sorted_units.mapInArrow(_compare, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("minus_n"), F.col("form"))).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)


def spelling_variants(counts: DataFrame, min_count: int = 5, min_length: int = 6, ratio: int = 5) -> DataFrame:
    """Group words that occur at least ``min_count`` times with the form that they are variants of.

    ``counts`` has one row for each ``word`` (of the letters that :func:`count_words`
    knows) with its number ``n``.  Two words are near if one inserted, deleted or
    replaced letter turns one into the other.  A word's ``form`` is its most frequent
    near word (ties: the first in code-point order), if that occurs at least ``ratio``
    times as often; else null.  Following forms to the last gives its ``root``, which is
    the word itself where it has no form.

    Returns one row for each word: ``word``, ``form``, ``root``, ``n``, ``n_near`` (near words)
    and ``form_n``.  An empty table gives an empty result; other columns are ignored.
    """
    frequent = materialize(counts.where((F.col("n") >= min_count) & (F.char_length("word") >= min_length)).select("word", "n"), "words")
    near = frequent.join(_near_words(frequent, min_length), "word", "left")
    form_n = -F.col("best.minus_n")
    enough = form_n >= ratio * F.col("n")
    formed = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.form")).alias("form"), F.when(enough, form_n).alias("form_n"))
    formed = materialize(formed, "forms")

    # Each round doubles the steps taken; forms grow more frequent from step to step, so there are few.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = stepped.select("word", "root")
        if not stepped.where("moved").limit(1).count():
            break
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

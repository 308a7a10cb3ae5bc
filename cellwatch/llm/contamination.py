"""Benchmark passages in training texts, found with suffix arrays.

Each slice of the training texts is a shard: its words get a suffix array, the
order of all places by the words that follow them.  Every window of a benchmark
item is looked up in it by binary search, which gives all places where the window
occurs.  Windows that follow each other in an item and in a text join up to
verbatim matches.

The benchmark is cut into blocks of bounded size that travel to the texts, so
texts are never shuffled.  A benchmark of several blocks takes several passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.components import materialize
from cellwatch.llm.text import map_bytes, text_slices, words

# Text of the benchmark that one pass over the training texts looks for.
BLOCK_BYTES = 16 << 20

# Digits, letters and everything beyond ASCII belong to words; A-Z count as a-z.
_WORD_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of each text, as :func:`cellwatch.llm.text.words` returns them."""
    return words(map_bytes(texts, lambda data: _WORD_BYTES[data]))


def suffix_array(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Places of an array of small numbers in order of the ``depth`` or more numbers that start there."""
    rank, reach = tokens.astype(np.int64), 1
    while True:
        # As many ranks as fit into one integer are compared at once.
        bits = max(1, int(rank.max(initial=0)).bit_length())
        steps = max(2, min(62 // bits, -(-depth // reach)))
        key = np.zeros(len(rank), np.int64)
        for i in range(steps):
            key <<= bits
            key[: max(0, len(rank) - i * reach)] |= rank[i * reach :]
        order = np.argsort(key)
        reach *= steps
        if reach >= depth:
            return order
        rank = np.empty(len(key), np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)


def occurrences(tokens: np.ndarray, order: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each window stands in a suffix array: its first place and the one after its last.

    Windows are the rows of a matrix, shorter ones filled up with zeros.  ``tokens``
    ends with as many zeros as the matrix has columns.
    """

    def bound(after: bool) -> np.ndarray:
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(order))
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            sign, same = np.zeros(len(open_), np.int64), np.arange(len(open_))
            for i in range(windows.shape[1]):
                sought = windows[open_[same], i]
                sign[same] = np.where(sought > 0, tokens[order[middle[same]] + i] - sought, 0)
                same = same[(sought > 0) & (sign[same] == 0)]
            below = sign <= 0 if after else sign < 0
            low[open_[below]] = middle[below] + 1
            high[open_[~below]] = middle[~below]
        return low

    return bound(False), bound(True)


def _spread(first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of each range, and the range that each one comes from."""
    n = stop - first
    source = np.repeat(np.arange(len(n)), n)
    return np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[source], source


def _lists(owner: np.ndarray, n: int, fields: dict[str, pa.Array]) -> pa.Array:
    """``n`` lists of structs from rows that are sorted by the list they belong to."""
    upto = np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(upto), pa.StructArray.from_arrays(list(fields.values()), names=list(fields)))


@dataclass
class Passages:
    """The distinct windows of a block of benchmark items, and where the items hold them."""

    vocabulary: pa.Array
    windows: np.ndarray
    names: pa.Array
    ends: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, ids: list[str], texts: list[str | None], length: int) -> Passages:
        index, offsets, vocabulary = text_words(pa.array(texts, pa.string()))
        size = np.diff(offsets)
        place, owner = _spread(np.zeros(len(size), np.int64), np.where(size > 0, np.maximum(size - length, 0) + 1, 0))
        columns = place[:, None] + np.arange(length)
        inside = columns < size[owner][:, None]
        tokens = np.concatenate([index.astype(np.int64) + 1, [0]])
        found = np.where(inside, tokens[np.where(inside, offsets[owner][:, None] + columns, -1)], 0)
        windows, which = np.unique(found, axis=0, return_inverse=True)
        names = sorted(set(ids))
        number = {name: i for i, name in enumerate(names)}
        item = np.array([number[i] for i in ids], np.int64)[owner]
        # An item that repeats a window counts with the first.
        _, first = np.unique(which.reshape(-1) * (len(names) + 1) + item, return_index=True)
        which = which.reshape(-1)[first]
        return cls(vocabulary, windows, pa.array(names, pa.string()), np.searchsorted(which, np.arange(len(windows) + 1)), item[first], place[first])

    def find(self, texts: pa.Array) -> list[pa.Array]:
        """Search a shard for each text's number of words, its passages and its longest match with each item."""
        index, offsets, distinct = text_words(texts)
        known = pc.fill_null(pc.index_in(distinct, value_set=self.vocabulary), len(self.vocabulary)).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        # A zero closes each text, so no match runs on into the next one.
        length = self.windows.shape[1]
        text_of = np.repeat(np.arange(len(texts)), np.diff(offsets))
        tokens = np.zeros(len(index) + len(texts) + length, np.int64)
        tokens[np.arange(len(index)) + text_of] = known[index]
        starts = offsets[:-1] + np.arange(len(texts))
        order = suffix_array(tokens[: len(tokens) - length], length)
        low, high = occurrences(tokens, order, self.windows)
        at, window = _spread(low, high)
        at = order[at]

        size = np.count_nonzero(self.windows, axis=1)
        edges = np.bincount(at, minlength=len(tokens) + 1) - np.bincount(at + size[window], minlength=len(tokens) + 1)
        turns = np.flatnonzero(np.diff(np.cumsum(edges) > 0, prepend=False))
        first, stop = turns[::2], turns[1::2]
        inside = np.searchsorted(starts, first, "right") - 1
        passages = _lists(inside, len(texts), {"start": pa.array(first - starts[inside]), "stop": pa.array(stop - starts[inside])})

        entry, hit = _spread(self.ends[window], self.ends[window + 1])
        text = np.searchsorted(starts, at, "right") - 1
        text, start, item, size = text[hit], (at - starts[text])[hit], self.item[entry], size[window[hit]]
        shift = start - self.place[entry]
        line = np.lexsort((start, shift, item, text))
        text, start, item, size, shift = (c[line] for c in (text, start, item, size, shift))
        joins = (np.diff(text, prepend=-1) == 0) & (np.diff(item, prepend=-1) == 0) & (np.diff(shift, prepend=0) == 0) & (np.diff(start, prepend=0) == 1)
        begins = np.flatnonzero(~joins)
        run = np.diff([*begins, len(text)])
        text, start, item, size = text[begins], start[begins], item[begins], size[begins] + run - 1
        best = np.lexsort((start, -size, item, text))
        best = best[np.flatnonzero((np.diff(text[best], prepend=-1) != 0) | (np.diff(item[best], prepend=-1) != 0))]
        matches = _lists(text[best], len(texts), {"item_id": self.names.take(pa.array(item[best])), "start": pa.array(start[best]), "length": pa.array(size[best])})
        return [pa.array(np.diff(offsets)), passages, matches]


def _blocks(benchmark: DataFrame, length: int) -> tuple[int, Iterator[Passages]]:
    """The benchmark in blocks of about ``BLOCK_BYTES`` of text, of which one at a time is held."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    rows = (items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect() for block in range(blocks))
    return blocks, (Passages.of([r["id"] for r in part], [r["text"] for r in part], length) for part in rows)


def find_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Find benchmark passages in every whole text.

    A passage is ``length`` consecutive words of a benchmark item; an item of
    fewer words is one passage.  Words are runs of letters and digits, where A-Z
    count as a-z and all characters beyond ASCII as letters.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of ``benchmark``.
    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    passages) and ``matches``, each found item's longest verbatim match with the
    number of its first word (from 0) and its length.  Null and empty texts
    have no words; items without words are never found.  Items with equal ids
    count as one, and a null item id as an empty one.
    """
    blocks, parts = _blocks(benchmark, length)
    fields = {"n_words": "long", "passages": "array<struct<start: long, stop: long>>", "matches": "array<struct<item_id: string, start: long, length: long>>"}
    found = docs.select("doc_id", "text", *(F.expr("0L" if kind == "long" else f"cast(array() as {kind})").alias(name) for name, kind in fields.items()))
    for number, block in enumerate(parts, 1):
        kept = found.columns if number < blocks else [c for c in found.columns if c != "text"]
        names = [*kept, *(f"new_{name}" for name in fields)]

        def search(batches: Iterator[pa.RecordBatch], block: Passages = block, kept: list[str] = kept, names: list[str] = names) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch):
                    yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *block.find(part.column("text"))], names=names)

        types = [f"{f.name} {f.dataType.simpleString()}" for f in found.schema if f.name in kept]
        found = found.mapInArrow(search, ", ".join([*types, *(f"new_{name} {kind}" for name, kind in fields.items())]))
        joined = [F.concat(c, f"new_{c}").alias(c) if c in ("passages", "matches") else F.col("new_n_words").alias(c) if c == "n_words" else F.col(c) for c in kept]
        found = found.select(*joined)
        if number < blocks:
            found = materialize(found, "passages")
    # Passages of different blocks may overlap.
    covered = F.expr("""aggregate(array_sort(passages), struct(0L as n, 0L as upto),
        (done, p) -> struct(done.n + greatest(0L, p.stop - greatest(p.start, done.upto)) as n, greatest(p.stop, done.upto) as upto), done -> done.n)""")
    return found.select("doc_id", "n_words", covered.alias("n_hit"), "matches")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Remove the documents that hold a benchmark passage, as :func:`find_passages` defines it.

    Reads ``text``; all columns of the remaining rows stay as they are, whatever their names.
    """
    blocks, parts = _blocks(benchmark, length)
    for number, block in enumerate(parts, 1):

        def clean(batches: Iterator[pa.RecordBatch], block: Passages = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch):
                    matches = block.find(part.column("text"))[2]
                    yield part.filter(pc.equal(pc.list_value_length(matches), 0))

        docs = docs.mapInArrow(clean, docs.schema)
        if number < blocks:
            docs = materialize(docs, "clean-documents")
    return docs

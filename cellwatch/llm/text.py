"""Words and shingles of Arrow text columns, computed a slice of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once; intermediate arrays take about ten times as much memory.
SLICE_BYTES = 4 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about ``SLICE_BYTES`` of text, one row at least.

    After each batch, memory that Arrow no longer uses goes back to the system,
    since a Python worker outlives its tasks and would keep it.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(sizes)]):
        yield batch.slice(start, stop - start)
    pa.default_memory_pool().release_unused()


def map_bytes(texts: pa.Array, change: Callable[[np.ndarray], np.ndarray]) -> pa.Array:
    """Texts whose UTF-8 bytes were changed, all at once, by a function that keeps their number and valid UTF-8; a null becomes empty."""
    texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, width)
    held = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return pa.Array.from_buffers(texts.type, len(texts), [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(change(held))])


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space of each text (null: none).

    Returns the words as indices into their distinct values, the offset at
    which each text's words start (one more at the end), and the distinct values.
    """
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = parts.flatten()
    offsets = parts.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    coded = flat.dictionary_encode()
    index = coded.indices.to_numpy(zero_copy_only=False)
    filled = pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False) > 0
    if not filled.all():
        keep = filled[index]
        offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
        index = index[keep]
    return index, offsets, coded.dictionary


def word_hashes(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    values = distinct.to_numpy(zero_copy_only=False).astype(object)
    return mix(pd.util.hash_array(values, categorize=False)) if len(values) else np.empty(0, np.uint64)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; A-Z count as a-z.

    A shingle is ``length`` consecutive words.  A text with fewer words has its
    whole word sequence as its only shingle; one without words has none.
    """
    index, offsets, distinct = words(pc.ascii_lower(texts))
    hashed = word_hashes(distinct)[index]
    rolled = np.zeros(max(0, len(hashed) - length + 1), np.uint64)
    for i in range(length):
        rolled = rolled * _MULTIPLIER + hashed[i : i + len(rolled)]
    rolled = mix(rolled)
    for start, stop in zip(offsets[:-1], offsets[1:]):
        if stop - start >= length:
            yield np.unique(rolled[start : stop - length + 1])
        elif stop > start:
            whole = np.uint64(stop - start)
            for word in hashed[start:stop]:
                whole = np.uint64((int(whole) * int(_MULTIPLIER) + int(word)) & 0xFFFFFFFFFFFFFFFF)
            yield mix(np.array([whole]))
        else:
            yield np.empty(0, np.uint64)

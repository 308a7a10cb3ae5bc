"""Packing documents into token sequences of equal cost.

The cost of a document in a sequence has a linear part for its tokens and a
quadratic part for attention among them.  Documents are taken by descending
length and each goes to the sequence with the lowest cost so far that has room
for it; when none has, it is cut to fill the one with the most room.  Work is
done in windows of some sequences, and what is left over moves to the next
window, so no sequence but a partition's last few has to be padded.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cellwatch.llm.text import text_slices
from cellwatch.llm.tokens import encoder

WINDOW_SEQUENCES = 64


def balance(lengths: list[int], sequences: int, capacity: int, quadratic: float) -> tuple[list[tuple[int, int, int, int]], list[tuple[int, int]]]:
    """Fill ``sequences`` of ``capacity`` tokens with pieces of documents.

    Returns the placed pieces as (document, start, length, sequence), in order
    of placement, and the rest as (document, start).  The lengths must add up to
    the whole capacity at least, which is then used in full.
    """
    room, cost = np.full(sequences, capacity), np.zeros(sequences)
    waiting = [(-n, doc, 0) for doc, n in enumerate(lengths) if n]
    heapq.heapify(waiting)
    placed, free = [], sequences * capacity
    while free:
        length, doc, start = heapq.heappop(waiting)
        take = min(-length, capacity)
        fits = room >= take
        if fits.any():
            at = int(np.argmin(np.where(fits, cost, np.inf)))
        else:
            at = int(np.argmax(room))
            take = int(room[at])
        placed.append((doc, start, take, at))
        room[at] -= take
        cost[at] += take + quadratic * take * take
        free -= take
        if take < -length:
            heapq.heappush(waiting, (length + take, doc, start + take))
    return placed, sorted((doc, start) for _, doc, start in waiting)


_PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, quadratic: float = 1 / 4096) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``capacity`` tokens.

    Reads ``doc_id`` (long) and ``text``; a null text counts as empty and other
    columns are ignored.  ``end_id`` closes each document.  Returns one row per
    piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``ids``, the token
    ids as little-endian unsigned 32-bit integers.

    Each token lies in exactly one piece; repeated rows are packed as documents of
    their own.  Sequences are full, except that the last tokens of each input
    partition fill sequences whose lengths are powers of two.
    """

    def pack(held: list, base: int, sequences: int, size: int) -> tuple[pa.RecordBatch, list]:
        placed, rest = balance([len(ids) for _, _, ids, _ in held], sequences, size, quadratic)
        used, rows = [0] * sequences, []
        for at, start, length, sequence in placed:
            doc, before, ids, total = held[at]
            rows.append((doc, before + start, length, total, base + sequence, used[sequence], ids[start : start + length].astype("<u4").tobytes()))
            used[sequence] += length
        kept = [(held[at][0], held[at][1] + start, held[at][2][start:], held[at][3]) for at, start in rest]
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), _PIECES)], schema=_PIECES), kept

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, following = encoder(tokenizer), TaskContext.get().partitionId() << 32
        held: list = []
        for batch in batches:
            for part in text_slices(batch):
                for doc, ids in zip(part.column("doc_id").to_pylist(), coder.encode(part.column("text"), end_id)):
                    held.append((doc, 0, ids, len(ids)))
                full = sum(len(ids) for _, _, ids, _ in held) // capacity
                while full >= WINDOW_SEQUENCES:
                    rows, held = pack(held, following, WINDOW_SEQUENCES, capacity)
                    following, full = following + WINDOW_SEQUENCES, full - WINDOW_SEQUENCES
                    yield rows
        left = sum(len(ids) for _, _, ids, _ in held)
        for count, size in [(left // capacity, capacity), *((1, 1 << bit) for bit in reversed(range(capacity.bit_length())) if (left % capacity) >> bit & 1)]:
            if count:
                rows, held = pack(held, following, count, size)
                following += count
                yield rows

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")

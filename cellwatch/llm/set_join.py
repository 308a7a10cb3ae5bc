"""Near-duplicate documents: a Jaccard join on word n-grams that uses relations between sets.

Two documents link when the Jaccard similarity of their distinct word shingles
reaches a percentage.  The join loses no link and compares only sets that can
be linked:

1. One pass over the texts turns each document into meeting keys.  The range of
   shingle hashes is cut into more segments than two linked sets can differ in,
   so linked sets agree on a whole segment.  A key stands for all shingles of a
   segment at once; a passage that many documents share therefore does not
   bring them together.
2. Sets that meet form clusters.  Large clusters are cut into bands of similar
   size and these into blocks; each pair of blocks is one unit of bounded size.
3. Inside a unit, index lists are skipped by position, and a set's overlaps are
   derived from those of the most similar set already done: only the shingles
   in which the two differ are looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.llm.components import TEXTS_AT_ONCE, connected_components, local_components, materialize
from cellwatch.llm.text import mix, shingle_sets, text_slices

# A block of a cluster holds about so many sets and so many shingles.
BLOCK_SETS = 256
BLOCK_SHINGLES = 1_000_000

# Sets meet at once while they have about so many keys.
KEYS_AT_ONCE = 250_000

# Largest set size of each size class.
_LIMITS = [1]
while _LIMITS[-1] < 1 << 40:
    _LIMITS.append(max(_LIMITS[-1] + 1, _LIMITS[-1] * 5 // 4))

_STEP = np.uint64(0xD6E8FEB86659FD93)


def meeting_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a sorted shingle set; any two sets that link have one in common.

    A set takes part in every size class that a linked larger set can be in.
    In a class of sets up to size ``n``, linked sets differ in at most ``far``
    shingles.  Of ``far + 1 + spare`` segments, ``spare + 1`` are thus equal.  Each
    set leaves out its ``spare`` segments with the fewest shingles, which say the
    least; the fullest of the equal segments is never among them.  It is not
    empty unless both sets have more than ``spare`` empty segments; such sparse
    sets also get keys for their first shingles, one of which they share.
    """
    size = len(shingles)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles))])
    level = int(np.searchsorted(_LIMITS, size))
    keys = []
    while True:
        far = 2 * _LIMITS[level] * (100 - percent) // (100 + percent)
        spare = -(-(far + 1) * 35 // 100) if far else 0
        parts = far + 1 + spare
        cuts = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts) if parts > 1 else np.empty(0, np.uint64)
        ends = np.concatenate([[0], np.searchsorted(shingles, cuts), [size]])
        filled = np.diff(ends)
        fullest = np.argsort(filled, kind="stable")[spare:]
        salt = np.arange(parts, dtype=np.uint64) * _STEP + mix(np.array([level + 1], np.uint64))
        keys.append(mix(np.diff(sums[ends]) + salt)[fullest[filled[fullest] > 0]])
        if np.count_nonzero(filled == 0) > spare:
            prefix = size + (-percent * size // 100) + 1
            keys.append(mix(shingles[:prefix] ^ mix(np.array([-1 - level], np.int64).view(np.uint64))))
        if _LIMITS[level] >= size * 100 // percent:
            return np.concatenate(keys)
        level += 1


def _profile(length: int, percent: int):
    numbers = pa.list_(pa.int64())
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()), ("keys", numbers), ("met", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in text_slices(batch):
                sizes, ids, keys, held = [], [], [], 0
                for row, s in enumerate(shingle_sets(part.column("text"), length), 1):
                    sizes.append(len(s))
                    ids.append(set_id(s))
                    new = len(s) > 0 and ids[-1] not in seen
                    seen.add(ids[-1])
                    keys.append(meeting_keys(s, percent).view(np.int64) if new else np.empty(0, np.int64))
                    held += len(keys[-1])
                    if held > KEYS_AT_ONCE or row == part.num_rows:
                        keys, head = meet(keys)
                        columns = [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(keys, numbers), pa.array([ids[i] for i in head], pa.int64())]
                        yield pa.RecordBatch.from_arrays([part.column("doc_id").slice(row - len(ids), len(ids)), *columns], schema=schema)
                        sizes, ids, keys, held = [], [], [], 0

    return run


def meet(keys: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Let sets that are at hand together meet at once, so that each key goes on only once.

    Returns the keys that go on with each set, and the position of the set that stands
    for it from here on: the first one that it meets, directly or through others.
    """
    owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
    distinct, first, key = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    head, holder = np.arange(len(keys)), owner[first][key]
    shared = holder != owner
    nodes, roots = local_components(owner[shared], holder[shared])
    head[nodes] = roots
    bearer = head[owner[first]]
    order = np.argsort(bearer, kind="stable")
    return np.split(distinct[order], np.searchsorted(bearer[order], np.arange(1, len(keys)))), head


def set_id(shingles: np.ndarray) -> int | None:
    """One 64-bit number for a whole shingle set; null for an empty one."""
    if not len(shingles):
        return None
    return int(mix(np.array([np.sum(mix(shingles ^ _STEP))])).view(np.int64)[0])


def linked_sets(sets: list[np.ndarray], percent: int, left: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Links among sorted shingle sets, as two arrays of positions in the list.

    With ``left``, a mask, only links between a marked and an unmarked set count.
    """
    size = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        hit = 100 * common >= percent * (size.sum() - common) and (left is None or left[0] != left[1])
        return (np.array([0]), np.array([1])) if hit else (np.empty(0, int), np.empty(0, int))

    # Number the shingles by frequency, rare ones first; ones in a single set can't match.
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count))
    owner = np.repeat(np.arange(len(sets)), size)
    order = np.lexsort((rank[token], owner))
    token = rank[token][order]
    start = np.concatenate([[0], np.cumsum(size)])
    place = np.arange(len(token)) - start[owner]
    prefix = size + (-percent * size // 100) + 1

    def lists(keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chosen = np.flatnonzero(keep)
        chosen = chosen[np.argsort(token[chosen], kind="stable")]
        return chosen, np.searchsorted(token[chosen], np.arange(len(count) + 1))

    def gather(index: tuple[np.ndarray, np.ndarray], tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        entries, at = index
        n = at[tokens + 1] - at[tokens]
        steps = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return entries[np.repeat(at[tokens], n) + steps], np.repeat(np.arange(len(tokens)), n)

    # Lists for finding candidates stop where a position lies past the set's prefix.
    heads, full = lists(place < prefix[owner]), lists(np.ones(len(token), bool))
    overlap: dict[int, np.ndarray] = {}
    best, nearest = np.zeros(len(sets), int), np.full(len(sets), -1)
    found_x, found_y = [], []
    for x in np.argsort(size, kind="stable") if left is None else np.flatnonzero(left):
        own = token[start[x] : start[x + 1]]
        hits, i = gather(heads, own[: prefix[x]])
        y = owner[hits]
        needed = -(-percent * (size[x] + size[y]) // (100 + percent))
        reach = 1 + np.minimum(size[x] - i - 1, size[y] - place[hits] - 1)
        if not np.any((reach >= needed) & (y != x) & (True if left is None else ~left[y])):
            continue
        near = nearest[x]
        if near >= 0 and 2 * best[x] > size[x]:
            other = token[start[near] : start[near + 1]]
            more = np.setdiff1d(own, other, assume_unique=True)
            fewer = np.setdiff1d(other, own, assume_unique=True)
            row = overlap[near] + np.bincount(owner[gather(full, more)[0]], minlength=len(sets)) - np.bincount(owner[gather(full, fewer)[0]], minlength=len(sets))
        else:
            row = np.bincount(owner[gather(full, own)[0]], minlength=len(sets))
        overlap[x] = row
        closer = row > best
        best[closer], nearest[closer] = row[closer], x
        linked = 100 * row >= percent * (size[x] + size - row)
        linked[x] = False
        linked = np.flatnonzero(linked if left is None else linked & ~left)
        found_x.append(np.full(len(linked), x))
        found_y.append(linked)
    return np.concatenate(found_x or [np.empty(0, int)]), np.concatenate(found_y or [np.empty(0, int)])


def _link_units(length: int, percent: int):
    def links(ids: list[int], sets: list[np.ndarray], left: list[bool], within: bool) -> Iterator[pa.RecordBatch]:
        if len(sets) > 1:
            x, y = linked_sets(sets, percent, None if within else np.array(left))
            if len(x):
                ends = np.array(ids)
                nodes, roots = local_components(ends[x], ends[y])
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(roots)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, held = None, ([], [], [])
        for batch in batches:
            for part in text_slices(batch):
                columns = [part.column(c).to_pylist() for c in ("cluster", "low", "high", "block", "doc_id", "set_id")]
                for cluster, low, high, block, doc, expected, shingles in zip(*columns, shingle_sets(part.column("text"), length)):
                    if (cluster, low, high) != unit:
                        if unit:
                            yield from links(*held, unit[1] == unit[2])
                        unit, held = (cluster, low, high), ([], [], [])
                    if set_id(shingles) == expected:
                        for column, value in zip(held, (doc, shingles, block == low)):
                            column.append(value)
        if unit:
            yield from links(*held, unit[1] == unit[2])

    return run


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets link, directly or through others.

    Reads ``doc_id`` (long) and ``text`` of ``docs``; other columns are ignored.
    Two documents link when ``100 * intersection >= percent * union`` of their
    distinct shingles of ``length`` words.  Returns one row per row of ``docs``:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the group.

    A null, empty or blank text has no shingles and links with nothing.  A text
    shorter than a shingle counts as one shingle.  Rows with equal ids count as one
    document.  A row without an id has no component of its own; it gets the one
    of its exact copies, else null.  An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profile = materialize(texts.mapInArrow(_profile(length, percent), "doc_id long, n_shingles long, set_id long, keys array<long>, met long"), "sets", TEXTS_AT_ONCE)

    keys = profile.select("set_id", F.explode("keys").alias("key"))
    first = F.min("set_id").over(Window.partitionBy("key"))
    meetings = keys.select("set_id", first.alias("first")).unionByName(profile.select("set_id", F.col("met").alias("first")))
    meetings = meetings.where("set_id <> first").distinct()
    clusters = connected_components(meetings).toDF("set_id", "cluster")

    owners = materialize(profile.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("owner"), F.first("n_shingles").alias("size")), "owners")
    members = materialize(owners.join(clusters, "set_id"), "members")
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)).cast("int")
    # Linked sets lie in the same band of sizes or in neighbouring ones, so a large
    # cluster is cut into bands, each of which also sees the sets of the one below.
    band = F.floor(F.log("size") / F.log(F.lit(101.0 / percent))).cast("int")
    large = materialize(members.groupBy("cluster").agg(parts.alias("parts")), "clusters")
    bands = F.explode(F.when(F.col("parts") > 1, F.array(band, band + 1)).otherwise(F.array(F.lit(-1))))
    banded = materialize(members.join(large, "cluster").withColumn("band", bands).select("owner", "set_id", "size", F.col("band").isin(-1) | (F.col("band") == band), F.xxhash64("cluster", "band").alias("cluster")).toDF("owner", "set_id", "size", "native", "cluster"), "bands")
    blocks = materialize(banded.groupBy("cluster").agg(parts.alias("parts"), F.max("native").alias("native")).where("native").drop("native"), "blocks")
    units = (
        banded.join(blocks, "cluster")
        .withColumn("block", F.expr("cast(pmod(xxhash64(set_id), parts) as int)"))
        .withColumn("with", F.explode(F.expr("sequence(0, parts - 1)")))
        .select(F.col("owner").alias("doc_id"), "set_id", "cluster", "block", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
    )
    placed = texts.join(units, "doc_id").repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high")
    # Written first, so that finding links and joining them up don't hold two Python workers a task.
    links = materialize(placed.mapInArrow(_link_units(length, percent), "a long, b long"), "set-links", TEXTS_AT_ONCE)
    groups = connected_components(links).toDF("owner", "component_id")

    return (
        profile.select("doc_id", "n_shingles", "set_id")
        .join(owners.select("set_id", "owner"), "set_id", "left")
        .join(groups, "owner", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "owner", "doc_id").alias("component_id"))
    )


def keep_one_of_each(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, with all its columns.

    Rows that repeat an id and its text are reduced to one.  Where different texts
    share an id, each is judged by itself.  Rows without an id stay, since they cannot be
    told apart from others.
    """
    # Numbered names keep the caller's columns apart from those used here.
    own = {name: f"c{i}" for i, name in enumerate(docs.columns)}
    key = F.xxhash64(own["doc_id"], own["text"])
    rows = docs.toDF(*own.values()).withColumn("key", key)
    named = rows.where(F.col(own["doc_id"]).isNotNull())
    groups = near_duplicates(named.select(F.col("key").alias("doc_id"), F.col(own["text"]).alias("text")), length, percent)
    members = groups.toDF("key", "n_shingles", "group").join(named.select("key", F.col(own["doc_id"]).alias("id")), "key")
    kept = members.groupBy("group").agg(F.min(F.struct("id", "key")).alias("least")).select("least.key")
    copy = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    once = named.join(kept, "key", "left_semi").withColumn("copy", copy).where("copy = 1").drop("copy")
    return once.unionByName(rows.where(F.col(own["doc_id"]).isNull())).select(*(F.col(column).alias(name) for name, column in own.items()))

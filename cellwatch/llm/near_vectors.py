"""Near-duplicate embeddings: every pair within a cosine threshold, by cover trees.

Equal vectors are compared once.  The others are scaled to length one, where a
cosine threshold is a distance.  The top nodes of the tree are cells around
centres that lie far apart; a vector is sent only to cells that its covering
radius bound leaves open, so cells far from each other never meet.  Each block of
a cell gets a cover tree: nested levels whose radii halve.  Two trees are
traversed together from the top.  A pair of nodes is dropped when their centres
lie farther apart than the threshold and both covering radii, and the vectors
below the remaining pairs are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.blocks import groups, matrix, usable_vectors
from cellwatch.llm.components import connected_components, local_components, materialize

VECTORS_PER_BLOCK = 8192
LEAST_BLOCKS = 10
RADII = (0.25, 0.5, 1.0)
# Cell centres are chosen among so many vectors; every vector is then placed in a cell.
CENTRE_SAMPLE = 4096
MOST_CELLS = 512
_PAIRS = 1 << 18
_SLACK = 1e-6


@dataclass
class Level:
    """Nodes of one level: their centres, covering radii, and each lower node's parent."""

    centre: np.ndarray
    radius: np.ndarray
    parent: np.ndarray


def cover_tree(points: np.ndarray) -> list[Level]:
    """Levels from the finest to the coarsest; the lowest nodes are the points themselves."""
    levels: list[Level] = []
    below, reach = np.arange(len(points)), np.zeros(len(points))
    for radius in RADII:
        values = points[below].astype(np.float32)
        parent, free, centres = np.full(len(below), -1), np.arange(len(below)), []
        near = 1 - radius**2 / 2
        while len(free):
            # Take many centres at once: those of a batch that no earlier one covers.
            batch = free[:512]
            cosine = values[batch] @ values[batch].T
            chosen: list[int] = []
            covered = np.zeros(len(batch), bool)
            for i in range(len(batch)):
                if not covered[i]:
                    chosen.append(i)
                    covered |= cosine[i] >= near
            close = values[free] @ values[batch[chosen]].T
            best = close.argmax(axis=1)
            inside = close[np.arange(len(free)), best] >= near
            inside[np.searchsorted(free, batch[chosen])] = True
            best[np.searchsorted(free, batch[chosen])] = np.arange(len(chosen))
            parent[free[inside]] = len(centres) + best[inside]
            centres.extend(batch[chosen].tolist())
            free = free[~inside]
        if len(centres) > 0.8 * len(below) and levels:
            break
        centre = below[centres]
        gap = np.linalg.norm(points[below] - points[centre[parent]], axis=1) + reach
        reach = np.zeros(len(centres))
        np.maximum.at(reach, parent, gap)
        levels.append(Level(centre, reach, parent))
        below = centre
    return levels


def _least_cosine(apart: np.ndarray) -> np.ndarray:
    """Cosine of unit vectors at this distance, less the error of single precision."""
    return 1 - np.minimum(apart, 2) ** 2 / 2 - 1e-5


def close_pairs(a: np.ndarray, b: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of unit vectors, one from each matrix, with at least this cosine."""
    trees = cover_tree(a), cover_tree(b)
    limit = math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-5
    depth = min(len(trees[0]), len(trees[1]))
    kept: np.ndarray | None = None
    for level in reversed(range(depth)):
        x, y = trees[0][level], trees[1][level]
        product = a[x.centre].astype(np.float32) @ b[y.centre].astype(np.float32).T
        # The largest radii rule out most pairs at once; the others are judged by their own.
        near = product >= np.float32(_least_cosine(limit + x.radius.max() + y.radius.max()))
        for at in range(0, len(near), 256):
            u, v = np.nonzero(near[at : at + 256])
            near[at + u, v] = product[at + u, v] >= _least_cosine(limit + x.radius[at + u] + y.radius[v])
        if kept is not None:
            near &= kept[trees[0][level + 1].parent][:, trees[1][level + 1].parent]
        kept = near
    order = [np.argsort(t[0].parent, kind="stable") for t in trees]
    ends = [np.searchsorted(t[0].parent[o], np.arange(len(t[0].centre) + 1)) for t, o in zip(trees, order)]
    p, q = np.nonzero(kept)
    left, right = np.diff(ends[0])[p], np.diff(ends[1])[q]
    upto = np.cumsum(left * right)
    start = 0
    while start < len(p):
        stop = max(start + 1, int(np.searchsorted(upto, (upto[start - 1] if start else 0) + _PAIRS)))
        n = (left * right)[start:stop]
        node = np.repeat(np.arange(start, stop), n)
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        i = order[0][ends[0][p[node]] + step // right[node]]
        j = order[1][ends[1][q[node]] + step % right[node]]
        for at in range(0, len(i), _PAIRS):
            u, v = i[at : at + _PAIRS], j[at : at + _PAIRS]
            hit = np.einsum("ij,ij->i", a[u], b[v]) >= cosine
            yield u[hit], v[hit]
        start = stop


def unit_length(values: np.ndarray) -> np.ndarray:
    """The rows scaled to length one, also where their squares would overflow."""
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def spread_centres(points: np.ndarray, count: int, groups: int) -> np.ndarray:
    """Up to ``count`` of the points, far apart from each other, with those near the same one of the first ``groups`` in a row.

    Each is as far as possible from those taken before it.
    """
    chosen, gap = [0], np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < count and gap.max() > _SLACK:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, np.linalg.norm(points - points[chosen[-1]], axis=1))
    centres = points[chosen]
    return centres[np.argsort(_distances(centres, centres[:groups]).argmin(axis=1), kind="stable")]


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * points @ centres.T))


def _by_dimension(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """The rows of a batch by the dimension of their vectors, with these scaled to length one."""
    sizes = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes).tolist():
        rows = batch.filter(pa.array(sizes == size))
        yield size, rows, unit_length(matrix(rows.column("vector")))


@dataclass
class _Layout:
    """Cells in groups of about one block: the cells' numbers and radii, each group's first cell, and its number of blocks."""

    cells: np.ndarray
    radius: np.ndarray
    starts: np.ndarray
    parts: np.ndarray

    @classmethod
    def of(cls, found: list, room: int) -> _Layout:
        """Small cells share a block, large ones get several; ``found`` has ``cell``, ``n`` and ``radius``."""
        starts, sizes = [], []
        for i, row in enumerate(found):
            if not sizes or sizes[-1] + row["n"] > room:
                starts.append(i)
                sizes.append(0)
            sizes[-1] += row["n"]
        return cls(np.array([r["cell"] for r in found]), np.array([r["radius"] for r in found]), np.array(starts), -(-np.array(sizes) // room))


def _meetings(vectors: DataFrame, cosine: float) -> DataFrame:
    """Copies of the vectors for every pair of blocks that may hold a link: ``low``, ``high``, ``size``, ``block`` and the columns given."""
    limit = math.sqrt(max(0.0, 2 - 2 * cosine)) + _SLACK
    total = vectors.count()
    blocks = max(LEAST_BLOCKS, math.ceil(total / VECTORS_PER_BLOCK))
    sample: dict[int, list] = {}
    for row in vectors.orderBy(F.xxhash64("vec_id")).limit(CENTRE_SAMPLE).select("vector").collect():
        sample.setdefault(len(row[0]), []).append(row[0])
    centres = {size: spread_centres(unit_length(np.array(rows)), MOST_CELLS, blocks) for size, rows in sample.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, rows, points in _by_dimension(batch):
                # Dimensions too rare for the sample have one cell without a bound.
                apart = _distances(points, centres[size]) if size in centres else np.full((len(points), 1), 2.0)
                cell = apart.argmin(axis=1)
                columns = [pa.array(np.full(len(cell), size), pa.int32()), pa.array(cell, pa.int32()), pa.array(apart[np.arange(len(cell)), cell])]
                yield pa.RecordBatch.from_arrays([*rows.columns, *columns], names=[*rows.schema.names, "size", "cell", "gap"])

    columns = "vec_id long, copies long, vector array<double>, size int"
    placed = materialize(vectors.select("vec_id", "copies", "vector").mapInArrow(place, f"{columns}, cell int, gap double"), "vector-cells")
    room = min(VECTORS_PER_BLOCK, math.ceil(total / LEAST_BLOCKS)) or 1
    cells: dict[int, list] = {}
    for row in placed.groupBy("size", "cell").agg(F.count("*").alias("n"), F.max("gap").alias("radius")).orderBy("size", "cell").collect():
        cells.setdefault(row["size"], []).append(row)
    layouts = {size: _Layout.of(found, room) for size, found in cells.items()}

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, rows, points in _by_dimension(batch):
                plan = layouts[size]
                home = np.searchsorted(plan.cells, rows.column("cell").to_numpy())
                own = np.searchsorted(plan.starts, home, side="right") - 1
                mixed = rows.column("vec_id").to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
                block = (np.cumsum(plan.parts) - plan.parts)[own] + (mixed % plan.parts[own].astype(np.uint64)).astype(np.int64)
                # A vector within the limit lies in its cell's radius, and no nearer to this one's centre than to its own.
                reach = np.minimum(plan.radius[None, :], rows.column("gap").to_numpy()[:, None] + limit) + limit + _SLACK
                near = _distances(points, centres[size][plan.cells]) <= reach if size in centres else np.ones((len(points), 1), bool)
                near[np.arange(len(points)), home] = True
                near = np.logical_or.reduceat(near, plan.starts, axis=1)
                group_of = np.repeat(np.arange(len(plan.parts)), plan.parts)
                step = max(1, (1 << 22) // len(group_of))
                for at in range(0, len(points), step):
                    visits = near[at : at + step][:, group_of]
                    ends = np.concatenate([[0], np.cumsum(visits.sum(axis=1))])
                    listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.nonzero(visits)[1], pa.int32()))
                    some = rows.slice(at, step)
                    kept = [some.column(c) for c in ("vec_id", "copies", "vector", "size")]
                    yield pa.RecordBatch.from_arrays([*kept, pa.array(block[at : at + step], pa.int32()), listed], names=["vec_id", "copies", "vector", "size", "block", "visits"])

    met = placed.mapInArrow(meet, f"{columns}, block int, visits array<int>").withColumn("with", F.explode("visits"))
    return met.select(F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "size", "block", "vec_id", "copies", "vector")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link all vectors with at least this cosine, compared in double precision.

    Reads ``vec_id`` and ``embedding``.  Returns one row per row: ``vec_id``, ``n_links``
    (other ids linked directly), ``component_id`` (smallest id reachable by links)
    and ``kept`` (whether that is its own).  Vectors that are null, empty, zero or
    hold a null or non-finite component link with nothing, nor do vectors of
    different dimensions.  Equal vectors always link.  Rows with equal ids share one
    result, for which the smallest vector counts; a null id gives a row with no links
    and no component.
    """
    usable = materialize(usable_vectors(vectors).where("exists(vector, x -> x <> 0)"), "vectors")
    distinct = materialize(usable.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct-vectors")
    keys = ["low", "high", "size"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (low, high, _), rows in groups(batches, keys):
            ids, copies, first = rows.column("vec_id").to_numpy(), rows.column("copies").to_numpy(), rows.column("block").to_numpy() == low
            values = unit_length(matrix(rows.column("vector").combine_chunks() if rows.column("vector").num_chunks != 1 else rows.column("vector").chunk(0)))
            left, right = (np.flatnonzero(first), np.flatnonzero(~first)) if low != high else (np.arange(len(ids)),) * 2
            if not len(left) or not len(right):
                continue
            links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
            for u, v in close_pairs(values[left], values[right], cosine):
                u, v = left[u], right[v]
                u, v = u[u != v], v[u != v]
                np.add.at(links, u, copies[v])
                if low != high:
                    np.add.at(links, v, copies[u])
                if len(u):
                    nodes, roots = local_components(np.concatenate([label[u], np.arange(len(ids))]), np.concatenate([label[v], label]))
                    label[nodes] = roots
            hit = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[hit]), pa.array(links[hit]), pa.array(ids[label[hit]])], names=["vec_id", "links", "root"])

    found = materialize(_meetings(distinct, cosine).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "vec_id long, links long, root long"), "links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    components = connected_components(found.select("vec_id", "root")).toDF("vec_id", "component_id")
    linked = counts.join(components, "vec_id")
    # What holds for the first of several equal vectors holds for all of them.
    repeated = distinct.where("copies > 1").join(linked, "vec_id", "left")
    repeated = repeated.select("vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    single = linked.join(distinct.where("copies = 1").select("vec_id"), "vec_id", "left_semi")
    linked = single.unionByName(usable.join(repeated, "vector").select("vec_id", "n_links", "component_id"))
    return (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"))
        .join(linked, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )

"""Connected components of large graphs, and the shared working tables they need."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.session import session_conf, work_dir

LINKS_AT_ONCE = 1 << 20

# Whole texts sent to a Python worker at once; Spark's usual 10,000 take 50 MB and more, several times over.
TEXTS_AT_ONCE = 2000


def materialize(df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
    """Write a frame to the session's shared folder and read it back.

    This cuts the lineage: a lost executor costs no earlier step, and several
    readers do not repeat the work.  Nothing reads the shuffles behind the frame
    again, so their files are deleted at once instead of at some later time.
    ``rows_at_once`` limits the rows that Python workers get in one batch.
    """
    path = work_dir(df.sparkSession, name)
    with ExitStack() as settings:
        settings.enter_context(session_conf(df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"))
        if rows_at_once:
            settings.enter_context(session_conf(df.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", str(rows_at_once)))
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of a list of links and the smallest node that each one reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[x], label[y])
        new = label.copy()
        for at in (x, y, label[x], label[y]):
            np.minimum.at(new, at, least)
        new = new[new]
        if np.array_equal(new, label):
            return nodes, nodes[label]
        label = new


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace links by links from each node to the smallest one it reaches within the partition.

    Links are read into stars about ``LINKS_AT_ONCE`` at a time.  Stars that have
    shrunk to less than half of that stay to take up the next links.
    """
    held: list[tuple[np.ndarray, np.ndarray]] = []
    count = 0
    for batch in batches:
        held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
        count += batch.num_rows
        if count >= LINKS_AT_ONCE:
            held = [local_components(*map(np.concatenate, zip(*held)))]
            count = len(held[0][0])
            if count > LINKS_AT_ONCE // 2:
                yield _links(*held[0])
                held, count = [], 0
    if count:
        yield _links(*local_components(*map(np.concatenate, zip(*held))))


def _links(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(roots)], names=["id", "other"])


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of a graph with the smallest node it is connected to.

    ``links`` has two long columns without nulls, the ends of each link; a node
    linked only with itself may be given so that it gets a row.  Returns ``id``
    and ``component``, one row per node; an empty graph gives an empty frame.

    Each round gives a node the smallest label among its neighbours, then the
    label of that label.  Links are first reduced to stars within each partition,
    twice, so few links and few rounds remain.
    """
    stars = links.toDF("id", "other")
    for _ in range(2):
        # The second pass sees all links of a node together, which leaves about one for each node.
        stars = stars.mapInArrow(_stars, "id long, other long").repartition("id")
    both = stars.select(F.explode(F.array(F.struct("id", "other"), F.struct(F.col("other").alias("id"), F.col("id").alias("other")))).alias("l"))
    edges = materialize(both.select("l.*").distinct(), "links")
    labels = materialize(edges.groupBy("id").agg(F.min("other").alias("label")).select("id", F.least("id", "label").alias("label")), "labels")
    # Labels already count a node's own; only links between different nodes carry news.
    edges = edges.where("id <> other")
    while True:
        near = edges.join(labels.toDF("other", "label"), "other").groupBy("id").agg(F.min("label").alias("near"))
        met = labels.join(near, "id", "left").select("id", F.least("label", "near").alias("label"), F.col("label").alias("was"))
        met = materialize(met, "labels")
        jumped = met.join(met.select(F.col("id").alias("label"), F.col("label").alias("next")), "label")
        labels = materialize(jumped.select("id", F.least("label", "next").alias("label"), "was"), "labels")
        changed = labels.where("label <> was").limit(1).count()
        labels = labels.select("id", "label")
        if not changed:
            return labels.withColumnRenamed("label", "component")

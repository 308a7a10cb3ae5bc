"""Adding rows to a stored Parquet dataset so that a stop at any moment loses and doubles nothing.

A plain append that stops during its commit leaves some of its files behind, and
nobody can tell which.  Here a batch is first written in full to ``_batches/<id>``
inside the dataset, which readers skip.  A record of what the batch holds, put in
place by one rename, makes it count.  Then its files move to their places; each
has a unique name, so a later run finishes an interrupted move without repeating
any file.  The records stay as the dataset's log.

Only one job at a time may add to a dataset.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

LOG = "_batches"


class _Files:
    """The Hadoop file system that holds ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.fs = self.path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self.fs.exists(self.path(path))

    def matching(self, pattern: str) -> list[str]:
        return [s.getPath().toString() for s in self.fs.globStatus(self.path(pattern)) or ()]

    def below(self, folder: str) -> list[str]:
        """Paths of all files below ``folder``, relative to it."""
        root = self.fs.makeQualified(self.path(folder)).toString() + "/"
        found, listing = [], self.fs.listFiles(self.path(folder), True)
        while listing.hasNext():
            found.append(listing.next().getPath().toString().removeprefix(root))
        return found

    def move(self, source: str, target: str) -> None:
        self.fs.mkdirs(self.path(target).getParent())
        if not self.fs.rename(self.path(source), self.path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def write(self, target: str, text: str) -> None:
        out = self.fs.create(self.path(target), True)
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()


def stage_batch(rows: DataFrame, dataset: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``rows`` beside the dataset's own files, unseen by its readers; returns the batch's folder."""
    batch = f"{dataset.rstrip('/')}/{LOG}/{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(f"{batch}/rows")
    return batch


def commit_batch(spark: SparkSession, dataset: str, batch: str, record: Sequence[str]) -> None:
    """Make a staged batch part of the dataset; ``record`` holds lines that tell later runs what it brought."""
    files = _Files(spark, batch)
    files.write(f"{batch}/unfinished", "".join(f"{line}\n" for line in record))
    files.move(f"{batch}/unfinished", f"{batch}/record")
    finish_batches(spark, dataset)


def finish_batches(spark: SparkSession, dataset: str) -> None:
    """Move the files of all recorded batches into the dataset, also those of a run that was stopped.

    Batches without a record were never finished; they stay unseen.
    """
    dataset = dataset.rstrip("/")
    files = _Files(spark, dataset)
    for rows in files.matching(f"{dataset}/{LOG}/*/rows"):
        batch = rows.removesuffix("/rows")
        if files.exists(f"{batch}/record"):
            for name in files.below(rows):
                if name.endswith(".parquet") and not files.exists(f"{dataset}/{name}"):
                    files.move(f"{rows}/{name}", f"{dataset}/{name}")
            files.move(rows, f"{batch}/moved")


def recorded(spark: SparkSession, dataset: str) -> DataFrame | None:
    """The lines of all records as column ``value``; None where the dataset has no record."""
    found = _Files(spark, dataset).matching(f"{dataset.rstrip('/')}/{LOG}/*/record")
    return spark.read.text(found) if found else None


def data_files(spark: SparkSession, dataset: str) -> bool:
    """True where ``dataset`` directly holds Parquet files."""
    return bool(_Files(spark, dataset).matching(f"{dataset.rstrip('/')}/*.parquet"))


def dataset_exists(spark: SparkSession, dataset: str) -> bool:
    """True where ``dataset`` is a folder or file."""
    return _Files(spark, dataset).exists(dataset)


def is_file(spark: SparkSession, path: str) -> bool:
    """True where ``path`` is one file, not a folder."""
    files = _Files(spark, path)
    return files.exists(path) and files.fs.getFileStatus(files.path(path)).isFile()

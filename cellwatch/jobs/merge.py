"""Bring the stored samples table up to date with newly received samples.

Rebuilding the table from all raw data costs more every day.  A delivery brings
mostly samples of the last days, some late ones of earlier dates and some that
were sent before.  Copies of a sample are equal, so a sample already held lies in the
partition of its own date: only the dates of the delivery are read, and only their
ids.  New samples become new files of their dates; stored files are never rewritten.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.operators.projection import clean_samples
from cellwatch.schemas import CLEAN_SAMPLE_NAMES, clean_samples_schema
from cellwatch.sinks.batches import commit_batch, dataset_exists, finish_batches, stage_batch

log = logging.getLogger(__name__)


def read_samples(spark: SparkSession, table: str) -> DataFrame:
    """The stored table of cleaned samples, one partition per date; empty before the first merge."""
    if not dataset_exists(spark, table):
        return spark.createDataFrame([], clean_samples_schema())
    return spark.read.schema(clean_samples_schema()).parquet(table).select(*CLEAN_SAMPLE_NAMES)


def _rows_by_date(samples: DataFrame) -> dict:
    """Rows per date: one number for each calendar day."""
    return {r["date"]: r["count"] for r in samples.groupBy("date").count().collect()}


def _not_held(new: DataFrame, held: DataFrame) -> DataFrame:
    """Each sample of ``new`` once, without those in ``held``.

    Both steps match by id alone, so whole samples are shuffled once for the two.
    """
    return new.dropDuplicates(["id"]).join(held.select("id"), "id", "left_anti").select(*CLEAN_SAMPLE_NAMES)


def merge_new_arrivals(delivery: DataFrame, table: str) -> DataFrame:
    """Add the raw samples of ``delivery`` that the table at ``table`` lacks, cleaned, each once.

    Returns one row per date of the table: ``date``, ``rows_before``, ``rows_added`` and
    ``rows_after``.  After a stop, a rerun with the same delivery finishes the work;
    a rerun after success adds nothing.  Rows without time or phone are dropped.
    Raises where the stored counts do not add up.
    """
    spark = delivery.sparkSession
    finish_batches(spark, table)
    held, new = read_samples(spark, table), clean_samples(delivery)
    before = _rows_by_date(held)
    dates = [d for (d,) in new.select("date").distinct().collect() if d in before]
    missing = _not_held(new, held.where(F.col("date").isin(dates)))

    # Small dates share tasks; a date with most of the delivery is split over several.
    batch = stage_batch(missing.hint("rebalance", "date"), table, partition_by=["date"])
    staged = spark.read.schema(clean_samples_schema()).parquet(f"{batch}/rows")
    added = _rows_by_date(staged)
    commit_batch(spark, table, batch, [f"{day}\t{rows}" for day, rows in sorted(added.items())])

    after = _rows_by_date(read_samples(spark, table))
    wrong = [day for day in after.keys() | before.keys() if after.get(day, 0) != before.get(day, 0) + added.get(day, 0)]
    if wrong:
        raise RuntimeError(f"{table}: rows of {len(wrong)} dates do not add up, first {min(wrong)}")
    log.info("%s: %d samples added to %d dates", table, sum(added.values()), len(added))
    rows = [(day, before.get(day, 0), added.get(day, 0), n) for day, n in sorted(after.items())]
    return spark.createDataFrame(rows, "date date, rows_before bigint, rows_added bigint, rows_after bigint")

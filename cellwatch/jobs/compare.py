"""Compare two stored copies of a table of samples, such as database and warehouse.

Each row is reduced to its id, date and a fingerprint of all its values before
anything is shuffled, and both copies meet in one grouping by id instead of a join
of wide rows.  Ids are spread evenly, so a phone with many samples fills no task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprints(copy: DataFrame, columns: list[str], first: bool) -> DataFrame:
    """``id``, ``date``, a 64-bit hash of all columns and the copy's side; nulls are hashed by their places."""
    nulls = F.array(*(F.col(c).isNull() for c in columns))
    return copy.select("id", "date", F.xxhash64(nulls, *columns).alias("values"), F.lit(first).alias("first"))


def compare_copies(first: DataFrame, second: DataFrame, output: str) -> DataFrame:
    """Count the samples that ``second`` left out, added, doubled or altered, per date.

    Both copies have ``id`` (without nulls), ``date`` and the same further columns; each id
    occurs once in ``first``.  Null equals null and NaN equals NaN.  Writes to the new folder
    ``output``: ``differences`` (``id``, ``date``, ``kinds``), every sample that differs, and
    ``daily``, which is returned: ``date``, ``first_rows``, ``second_rows``, ``missing``, ``extra``,
    ``doubled`` and ``changed``.  A sample counts for its date in the first copy, if it is there.
    """
    if set(first.columns) != set(second.columns):
        raise ValueError(f"the copies differ in columns: {sorted(set(first.columns) ^ set(second.columns))}")
    rows = _fingerprints(first, first.columns, True).unionByName(_fingerprints(second, first.columns, False))
    ids = rows.groupBy("id").agg(
        F.coalesce(F.min(F.when(F.col("first"), F.col("date"))), F.min("date")).alias("date"),
        F.count_if("first").alias("in_first"),
        F.count_if(~F.col("first")).alias("in_second"),
        (F.min("values") != F.max("values")).alias("unequal"),
    )
    kinds = {
        "missing": F.col("in_second") == 0,
        "extra": F.col("in_first") == 0,
        "doubled": F.col("in_second") > 1,
        "changed": F.col("unequal") & (F.col("in_first") > 0) & (F.col("in_second") > 0),
    }
    spark = first.sparkSession
    found = ids.select("id", "date", "in_first", "in_second", F.array_compact(F.array(*(F.when(c, F.lit(k)) for k, c in kinds.items()))).alias("kinds")).persist()
    try:
        found.where(F.size("kinds") > 0).select("id", "date", "kinds").write.parquet(f"{output}/differences")
        counts = [F.count_if(F.array_contains("kinds", k)).alias(k) for k in kinds]
        daily = found.groupBy("date").agg(F.sum("in_first").alias("first_rows"), F.sum("in_second").alias("second_rows"), *counts)
        daily.write.parquet(f"{output}/daily")
    finally:
        found.unpersist()
    return spark.read.schema(daily.schema).parquet(f"{output}/daily")

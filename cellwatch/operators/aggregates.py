"""Grouped aggregates.

Every aggregate here is decomposable: Spark computes partial results before
the shuffle (map-side combine), so a group holding a large share of the rows
costs one partial row per task, not a hot reducer.  Exact distinct counts
shuffle on (keys, counted column) after a partial de-duplication, which also
collapses a hot key before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_rows(**tables: DataFrame) -> DataFrame:
    """One row per named table: ``table``, ``rows`` and ``columns``.

    The counts are independent single-row aggregates combined with a union, so
    Spark runs them in one job; a plain Parquet count reads only file footers.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.col("rows"), F.lit(len(df.columns)).alias("columns")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def group_count(df: DataFrame, keys: Sequence[str], alias: str = "records") -> DataFrame:
    """Rows per group; null keys form their own group and null measures still count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def group_count_distinct(
    df: DataFrame, keys: Sequence[str], col: str = "device_id", alias: str = "unique_devices"
) -> DataFrame:
    """Exact number of distinct non-null ``col`` values per group."""
    return df.groupBy(*keys).agg(F.count_distinct(F.col(col)).alias(alias))


def group_avg(df: DataFrame, keys: Sequence[str], col: str, alias: str | None = None) -> DataFrame:
    """Mean of the non-null ``col`` values per group, unrounded; null if none, NaN if any NaN."""
    return df.groupBy(*keys).agg(F.avg(F.col(col)).alias(alias or f"avg_{col}"))


def reaggregate(
    view: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str] = (),
    avgs: Sequence[str] = (),
) -> DataFrame:
    """Second-level aggregate of a daily table: ``sum`` of counts and plain ``avg`` of averages.

    Each input row weighs the same in the averages (an unweighted mean of daily
    means).  Distinct counts cannot be summed and are not accepted here.
    """
    measures = [F.sum(F.col(c)).alias(c) for c in sums] + [F.avg(F.col(c)).alias(c) for c in avgs]
    return view.groupBy(*keys).agg(*measures)

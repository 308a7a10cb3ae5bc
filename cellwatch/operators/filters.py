"""Row filters.

All filters are plain column predicates, so the optimizer pushes them into the
Parquet scan (row-group skipping on min/max statistics) and, through joins,
into both sides.
"""

from __future__ import annotations

import datetime as dt
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "==": operator.eq,
    "!=": operator.ne,
}


def not_null(*cols: str) -> Column:
    """True where every column is non-null (NaN counts as a value)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def filter_not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows where any of ``cols`` is null.  NaN is a value and stays (unlike ``dropna``)."""
    return df.where(not_null(*cols))


def filter_equals(df: DataFrame, **values: object) -> DataFrame:
    """Keep rows whose columns equal the given values exactly (case-sensitive, untrimmed); null fails."""
    cond = F.lit(True)
    for c, v in values.items():
        cond = cond & (F.col(c) == F.lit(v))
    return df.where(cond)


def threshold(col: str | Column, op: str, bound: float) -> Column:
    """``col <op> bound`` where NaN and null both fail."""
    c = F.col(col) if isinstance(col, str) else col
    test = _OPS[op](c, F.lit(bound))
    return test & ~F.isnan(c.cast("double"))


def filter_threshold(df: DataFrame, col: str | Column, op: str, bound: float) -> DataFrame:
    """Keep rows passing ``col <op> bound``; a null or NaN value fails."""
    return df.where(threshold(col, op, bound))


def non_empty(col: str) -> Column:
    """True where ``col`` is neither null nor ``''``; blank strings pass."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit(""))


def filter_non_empty(df: DataFrame, col: str = "brand") -> DataFrame:
    """Keep rows whose ``col`` is neither null nor the empty string (no trimming)."""
    return df.where(non_empty(col))


def date_range(col: str, start: dt.date | str | None, end: dt.date | str | None) -> Column:
    """``start <= col <= end``; a missing bound is open on that side."""
    cond = F.col(col).isNotNull()
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end).cast("date"))
    return cond


def filter_date_range(
    df: DataFrame, start: dt.date | str | None = None, end: dt.date | str | None = None, col: str = "date"
) -> DataFrame:
    """Keep rows whose ``col`` lies in ``[start, end]``; on a date-partitioned table this prunes partitions."""
    return df.where(date_range(col, start, end))

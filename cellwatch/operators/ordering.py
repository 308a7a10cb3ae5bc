"""Sorting, top-k and prefixes.

A sort followed by a limit plans as ``TakeOrderedAndProject``: each task keeps
its own k best rows and only those reach the final merge, so no full sort or
shuffle of the input happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, by: str, k: int = 3, tie_break: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``by``; ties broken by ``tie_break`` ascending."""
    return df.orderBy(F.col(by).desc(), *[F.col(c).asc() for c in tie_break]).limit(k)


def order_by_keys(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Full sort by ``keys`` (range-partitioned, so it scales past one task)."""
    return df.orderBy(*keys)


def head_sample(df: DataFrame, n: int, order_by: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order: a preview prefix, not a random sample."""
    return df.orderBy(*order_by).limit(n)

"""Means and rounding.

Rounding is half away from zero.  Spark's ``round`` on a double rounds the
shortest decimal form of the value half up, so a mean such as 16.025 rounds
to 16.03 as written, not to 16.02 as its binary value would.  For integer
measures the mean is computed exactly in decimal arithmetic before rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_metric(value: str | Column, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals; NaN and null pass through."""
    return F.round(_col(value), digits)


def mean_rounded(value: str | Column, digits: int) -> Column:
    """Aggregate: mean of the non-null values, rounded to ``digits``.

    Null when every value is null, NaN when any value is NaN.
    """
    return F.round(F.avg(_col(value)), digits)


def exact_mean_rounded(value: str | Column, digits: int, divisor: int = 1) -> Column:
    """Aggregate: exact mean of a whole-number column divided by ``divisor``, rounded.

    The sum is kept as a long and the division done in decimal arithmetic, so
    the rounding sees the exact quotient (for example mean uptime in hours
    with ``divisor=3600``).  Null when every value is null.
    """
    v = _col(value)
    total = F.sum(v).cast("decimal(20,0)")
    count = (F.count(v) * F.lit(divisor)).cast("decimal(20,0)")
    quotient = F.when(F.count(v) > 0, total / count)
    return F.round(quotient, digits).cast("double")

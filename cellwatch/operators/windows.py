"""Window computations over already aggregated (small) tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def share_of_total(
    df: DataFrame, group: Sequence[str], value: str, alias: str = "pct", digits: int | None = None
) -> DataFrame:
    """Add ``alias`` = 100 * value / (sum of value over the rows of the same group).

    ``digits`` rounds half away from zero; None keeps the exact quotient.
    """
    total = F.sum(F.col(value)).over(Window.partitionBy(*[F.col(g) for g in group]))
    pct = F.lit(100.0) * F.col(value).cast("double") / total.cast("double")
    if digits is not None:
        pct = F.round(pct, digits)
    return df.withColumn(alias, pct)

"""The fact-to-dimension join.

Spark chooses the physical join: a broadcast hash join when the size of the
dimension side is under ``spark.sql.autoBroadcastJoinThreshold``, otherwise a
sort-merge join.  One phone can send a large share of all samples; adaptive
execution then splits that phone's partition at run time
(``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_fact_dimension(
    samples: DataFrame,
    devices: DataFrame,
    dim_cols: Sequence[str] = ("brand",),
    fact_key: str = "device_id",
    dim_key: str = "id",
) -> DataFrame:
    """Inner equi-join ``samples.fact_key = devices.dim_key``.

    Samples whose phone is missing drop out; a phone listed twice in
    ``devices`` repeats its samples.  Only ``dim_cols`` are taken from the
    dimension, so its own ``id`` never clashes with the sample ``id``.
    """
    dim = devices.select(F.col(dim_key).alias("__dim_key"), *[F.col(c) for c in dim_cols])
    return samples.join(dim, samples[fact_key] == dim["__dim_key"], "inner").drop("__dim_key")

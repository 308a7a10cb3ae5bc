"""Battery drain per brand: percent lost per hour between consecutive discharging samples.

A pair is two consecutive samples of one phone (resent copies removed), both
discharging, unplugged and with a level between 0 and 100, taken at most
``max_gap_seconds`` apart.  A pair never skips a sample in between, such as one
taken while charging.  The rate is the total level lost over the total hours, so
pairs seconds apart weigh little.

Consecutive samples of one phone are normally found with a window over the
phone, but one phone can send a large share of all samples and a window
partition is processed by one task.  Samples are therefore windowed per
(phone, time bucket of ``bucket_seconds``): pairs inside a bucket come from
``lag``.  A pair across buckets joins the first sample of a bucket to the last
sample of the phone's previous non-empty bucket; those come from a window per
phone over one row per non-empty bucket (its first and last sample), which is
bounded by the phone's time span divided by the bucket width, not by its
sample count.  Losses and hours are summed per phone, then joined to the phone's brands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.functions.calendar import clock_micros
from cellwatch.operators.filters import non_empty
from cellwatch.plans.sql_common import CLEANED_SAMPLES_CTE


def _samples_in_buckets(samples: DataFrame, bucket_seconds: int) -> DataFrame:
    level = F.col("battery_level")
    t = clock_micros("timestamp")
    draining = (F.col("battery_state") == "Discharging") & (F.col("charger") == "unplugged") & ~F.isnan(level) & level.between(0, 100)
    # Copies of a sample are identical rows, so projecting before removing them
    # gives the same result and shuffles five columns, not all.
    return (
        samples.select("id", "device_id", "battery_level", t.alias("t"), F.coalesce(draining, F.lit(False)).alias("draining"))
        .dropDuplicates(["id"])
        .withColumn("bucket", F.floor(F.col("t") / F.lit(bucket_seconds * 1_000_000)))
    )


def _pairs_within_buckets(q: DataFrame) -> DataFrame:
    w = Window.partitionBy("device_id", "bucket").orderBy("t", "id")
    return q.select(
        "device_id",
        (F.col("t") - F.lag("t").over(w)).alias("gap"),
        (F.lag("battery_level").over(w) - F.col("battery_level")).alias("drop"),
        (F.lag("draining").over(w) & F.col("draining")).alias("both"),
    ).where(F.col("both"))


def _pairs_across_buckets(q: DataFrame) -> DataFrame:
    ends = q.groupBy("device_id", "bucket").agg(
        F.min_by(F.struct("t", "battery_level", "draining"), F.struct("t", "id")).alias("first"),
        F.max_by(F.struct("t", "battery_level", "draining"), F.struct("t", "id")).alias("last"),
    )
    w = Window.partitionBy("device_id").orderBy("bucket")
    return ends.select(
        "device_id",
        (F.col("first.t") - F.lag("last.t").over(w)).alias("gap"),
        (F.lag("last.battery_level").over(w) - F.col("first.battery_level")).alias("drop"),
        (F.lag("last.draining").over(w) & F.col("first.draining")).alias("both"),
    ).where(F.col("both"))


def brand_discharge_rate(
    samples: DataFrame, devices: DataFrame, max_gap_seconds: int = 3600, bucket_seconds: int = 60
) -> DataFrame:
    """Per non-empty brand: phones with pairs, pairs, and percent lost per hour over all pairs (2 decimals).

    Pairs further apart than ``max_gap_seconds`` or at the same instant are
    ignored.  A phone listed twice in ``devices`` weighs twice,
    as in the other brand views.  Ordered by brand.
    """
    q = _samples_in_buckets(samples, bucket_seconds)
    pairs = _pairs_within_buckets(q).unionByName(_pairs_across_buckets(q))
    pairs = pairs.where((F.col("gap") > 0) & (F.col("gap") <= F.lit(max_gap_seconds * 1_000_000)))
    per_phone = pairs.groupBy("device_id").agg(F.sum("drop").alias("lost"), F.sum("gap").alias("micros"), F.count(F.lit(1)).alias("pairs"))
    brands = devices.where(non_empty("brand")).select(F.col("id").alias("dim_id"), "brand")
    joined = per_phone.join(brands, per_phone["device_id"] == F.col("dim_id"), "inner")
    return (
        joined.groupBy("brand")
        .agg(
            F.count_distinct("device_id").alias("phones"),
            F.sum("pairs").alias("pairs"),
            F.round(F.sum("lost") / (F.sum("micros") / F.lit(3_600_000_000.0)), 2).alias("avg_drop_per_hour"),
        )
        .orderBy("brand")
    )


# DuckDB statement for brand_discharge_rate with pairs at most one hour apart.
BRAND_DISCHARGE_RATE_SQL = CLEANED_SAMPLES_CTE + """,
once AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY id) = 1),
q AS (
  SELECT id, device_id, battery_level, epoch_us("timestamp") AS t,
         coalesce(battery_state = 'Discharging' AND charger = 'unplugged' AND NOT isnan(battery_level)
                  AND battery_level BETWEEN 0 AND 100, false) AS draining
  FROM once
),
pairs AS (
  SELECT device_id, t - lag(t) OVER w AS gap, lag(battery_level) OVER w - battery_level AS "drop",
         draining AND lag(draining) OVER w AS both_draining
  FROM q WINDOW w AS (PARTITION BY device_id ORDER BY t, id)
),
per_phone AS (
  SELECT device_id, sum("drop") AS lost, sum(gap) AS micros, count(*) AS pairs
  FROM pairs WHERE both_draining AND gap > 0 AND gap <= 3600000000 GROUP BY device_id
)
SELECT d.brand, COUNT(DISTINCT p.device_id) AS phones, CAST(sum(p.pairs) AS BIGINT) AS pairs,
       round(sum(p.lost) / (sum(p.micros) / 3600000000.0), 2) AS avg_drop_per_hour
FROM per_phone p JOIN devices d ON p.device_id = d.id
WHERE d.brand IS NOT NULL AND d.brand <> ''
GROUP BY d.brand ORDER BY d.brand
"""

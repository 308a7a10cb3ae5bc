"""Brand rankings: which brands most often run low, and which stay up longest.

Both rankings count distinct phones per brand.  Samples are first reduced to
one row per phone (with the uptime sums the mean needs) and only then joined
to the phone dimension, so the join and the final grouping see at most one
row per phone and device row, however many samples a hot phone sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.operators.filters import non_empty, threshold
from cellwatch.operators.ordering import top_k
from cellwatch.plans.sql_common import CLEANED_SAMPLES_CTE


def _brands(devices: DataFrame) -> DataFrame:
    return devices.where(non_empty("brand")).select(F.col("id").alias("dim_id"), "brand")


def brands_low_battery(
    samples: DataFrame,
    devices: DataFrame,
    max_level: float = 15,
    before_hour: int = 18,
    k: int = 3,
) -> DataFrame:
    """Top ``k`` brands by distinct phones seen discharging, unplugged, at or below ``max_level`` before ``before_hour``.

    ``samples`` are cleaned samples.  A null or NaN level fails the test.
    Brands are grouped exactly as stored; ties are broken by brand in
    code-point order.  Columns: ``brand``, ``low_battery_devices``.
    """
    phones = (
        samples.where(
            (F.col("battery_state") == "Discharging")
            & (F.col("charger") == "unplugged")
            & threshold("battery_level", "<=", max_level)
            & (F.col("hour") < before_hour)
        )
        .select("device_id")
        .distinct()
    )
    joined = phones.join(_brands(devices), phones["device_id"] == F.col("dim_id"), "inner")
    counted = joined.groupBy("brand").agg(F.count_distinct("device_id").alias("low_battery_devices"))
    return top_k(counted, "low_battery_devices", k, tie_break=("brand",))


def brands_long_uptime(
    samples: DataFrame,
    devices: DataFrame,
    min_seconds: int = 86400,
    k: int = 3,
) -> DataFrame:
    """Top ``k`` brands by distinct phones seen discharging, unplugged, with uptime over ``min_seconds``.

    ``avg_uptime_hours`` is the mean uptime of the qualifying samples joined to
    their device rows (a repeated sample or device row weighs that many times),
    divided by 3600 and rounded to 1 decimal half away from zero on the exact
    mean.  Columns: ``brand``, ``devices``, ``avg_uptime_hours``.
    """
    per_phone = (
        samples.where(
            (F.col("battery_state") == "Discharging")
            & (F.col("charger") == "unplugged")
            & (F.col("up_time") > min_seconds)
        )
        .groupBy("device_id")
        .agg(F.sum("up_time").alias("uptime_sum"), F.count("up_time").alias("uptime_n"))
    )
    joined = per_phone.join(_brands(devices), per_phone["device_id"] == F.col("dim_id"), "inner")
    per_brand = joined.groupBy("brand").agg(
        F.count_distinct("device_id").alias("devices"),
        F.sum("uptime_sum").cast("decimal(20,0)").alias("s"),
        (F.sum("uptime_n") * F.lit(3600)).cast("decimal(20,0)").alias("n"),
    )
    ranked = per_brand.select(
        "brand", "devices", F.round(F.col("s") / F.col("n"), 1).cast("double").alias("avg_uptime_hours")
    )
    return top_k(ranked, "devices", k, tie_break=("brand",))


# DuckDB statement for brands_low_battery over the raw tables.
BRANDS_LOW_BATTERY_SQL = CLEANED_SAMPLES_CTE + """
SELECT d.brand, COUNT(DISTINCT s.device_id) AS low_battery_devices
FROM samples s JOIN devices d ON s.device_id = d.id
WHERE s.battery_state = 'Discharging' AND s.charger = 'unplugged'
  AND s.battery_level <= 15 AND NOT isnan(s.battery_level) AND s.hour < 18
  AND d.brand IS NOT NULL AND d.brand <> ''
GROUP BY d.brand
ORDER BY low_battery_devices DESC, d.brand
LIMIT 3
"""

# DuckDB statement for brands_long_uptime over the raw tables.
BRANDS_LONG_UPTIME_SQL = CLEANED_SAMPLES_CTE + """
SELECT d.brand, COUNT(DISTINCT s.device_id) AS devices,
       round(CAST(sum(s.up_time) AS DOUBLE) * 10 / (count(s.up_time) * 3600)) / 10 AS avg_uptime_hours
FROM samples s JOIN devices d ON s.device_id = d.id
WHERE s.battery_state = 'Discharging' AND s.charger = 'unplugged' AND s.up_time > 86400
  AND d.brand IS NOT NULL AND d.brand <> ''
GROUP BY d.brand
ORDER BY devices DESC, d.brand
LIMIT 3
"""

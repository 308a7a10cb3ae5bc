"""Hours that phones spend per day in each charger and battery state.

Counting samples favours phones that report often; time does not.  A sample's
state holds until the phone's next sample.  To find that one, each phone and day
is sorted on its own, so a phone with a large share of all samples is spread over
its days.  The first sample of the following day is added to each day as a bare
time, which ends the state of the day's last sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.functions.calendar import clock_micros
from cellwatch.plans.sql_common import CLEANED_SAMPLES_CTE

_DAY = 86_400_000_000


def state_hours_daily(samples: DataFrame, max_gap_seconds: int = 3600) -> DataFrame:
    """Per ``date``, ``charger`` and ``battery_state`` of cleaned samples: ``hours`` of all phones, and ``phones`` that add time.

    A sample followed by none within ``max_gap_seconds`` (a day at most) adds no time.
    Time across midnight is split between the dates.  Samples with a null charger or
    state add no time, but end that of the one before.  Resent copies count once.
    """
    if not 0 < max_gap_seconds <= 86_400:
        raise ValueError("max_gap_seconds must be between 1 and 86400")
    timed = samples.select("id", "device_id", "date", "charger", "battery_state", clock_micros("timestamp").alias("t"))
    next_days = timed.groupBy("device_id", "date").agg(F.min("t").alias("t")).withColumn("date", F.date_sub("date", 1))
    day = Window.partitionBy("device_id", "date").orderBy("t", "id")
    midnight = (F.unix_date("date") + 1).cast("long") * _DAY
    held = (
        timed.dropDuplicates(["id"])
        .unionByName(next_days, allowMissingColumns=True)
        .withColumn("until", F.lead("t").over(day))
        .where(F.col("charger").isNotNull() & F.col("battery_state").isNotNull() & (F.col("until") - F.col("t") <= max_gap_seconds * 1_000_000))
    )
    same_day = F.struct("date", (F.least("until", midnight) - F.col("t")).alias("micros"))
    day_after = F.struct(F.date_add("date", 1).alias("date"), (F.col("until") - midnight).alias("micros"))
    spans = held.select("device_id", "charger", "battery_state", F.inline(F.array(same_day, day_after))).where("micros > 0")
    per_phone = spans.groupBy("date", "charger", "battery_state", "device_id").agg(F.sum("micros").alias("micros"))
    return per_phone.groupBy("date", "charger", "battery_state").agg((F.sum("micros") / 3.6e9).alias("hours"), F.count(F.lit(1)).alias("phones"))


# DuckDB statement for state_hours_daily with a gap of one hour.
STATE_HOURS_DAILY_SQL = CLEANED_SAMPLES_CTE + """,
once AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY id) = 1),
held AS (
  SELECT device_id, charger, battery_state, "timestamp" AS since,
         lead("timestamp") OVER (PARTITION BY device_id ORDER BY "timestamp", id) AS until, date_trunc('day', "timestamp") + INTERVAL 1 DAY AS midnight
  FROM once
),
near AS (SELECT * FROM held WHERE charger IS NOT NULL AND battery_state IS NOT NULL AND until - since <= INTERVAL 1 HOUR),
spans AS (
  SELECT device_id, charger, battery_state, CAST(since AS DATE) AS date, epoch_us(least(until, midnight)) - epoch_us(since) AS micros FROM near
  UNION ALL
  SELECT device_id, charger, battery_state, CAST(midnight AS DATE), epoch_us(until) - epoch_us(midnight) FROM near
)
SELECT date, charger, battery_state, CAST(sum(micros) AS DOUBLE) / 3.6e9 AS hours, count(DISTINCT device_id) AS phones
FROM spans WHERE micros > 0 GROUP BY date, charger, battery_state
"""

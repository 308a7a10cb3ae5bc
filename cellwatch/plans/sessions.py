"""Charging sessions: runs of a phone's consecutive charging samples.

Finding runs needs a phone's samples in time order, but one phone can send a
large share of them all.  Runs are therefore first found within each phone and
day.  Only a day's first and last run can go on in another day, so a second pass
over at most two short rows per phone and day joins those up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.plans.sql_common import CLEANED_SAMPLES_CTE


def _goes_on(charging: str, start: str, before_charging: Column, before_end: Column, gap: str) -> Column:
    """True where a charging sample or run follows another one within ``gap``."""
    near = F.col(start) <= before_end + F.expr(f"INTERVAL {gap}")
    return F.coalesce(F.col(charging) & before_charging & near, F.lit(False))


def charging_sessions(samples: DataFrame, gap: str = "1 HOUR") -> DataFrame:
    """Turn cleaned samples into one row per charging session.

    A session is a longest run of neighbours in a phone's samples (by ``timestamp``,
    then ``id``; resent copies removed) that are all ``Charging`` and each at most
    ``gap`` after the one before.  Returns ``session_id`` (its first sample's id),
    ``device_id``, ``start_time``, ``end_time``, ``samples``, and ``start_level`` and
    ``end_level``: its first and last level from 0 to 100, or null.  Bad clocks stay,
    so a reset clock can give a session in 1970.
    """
    at, level = F.struct("timestamp", "id"), F.col("battery_level")
    charging = F.coalesce(F.col("battery_state") == "Charging", F.lit(False))
    once = samples.select("id", "device_id", "timestamp", "date", level, charging.alias("charging")).dropDuplicates(["id"])

    day = Window.partitionBy("device_id", "date").orderBy("timestamp", "id")
    # Neighbours that do not charge need no telling apart, so they form one run.
    same = ~F.col("charging") & ~F.lag("charging").over(day)
    new = ~(F.coalesce(same, F.lit(False)) | _goes_on("charging", "timestamp", F.lag("charging").over(day), F.lag("timestamp").over(day), gap))
    leveled = F.when(level.between(0, 100) & ~F.isnan(level), F.struct("timestamp", "id", "battery_level"))
    runs = (
        once.withColumn("new", new.cast("int"))
        .withColumn("run", F.sum("new").over(day))
        .groupBy("device_id", "date", "run")
        .agg(
            F.first("charging").alias("charging"),
            F.min(at).alias("first"),
            F.max(at).alias("last"),
            F.count(F.lit(1)).alias("samples"),
            F.min(leveled).alias("first_level"),
            F.max(leveled).alias("last_level"),
        )
        .withColumns({"start": F.col("first.timestamp"), "end": F.col("last.timestamp")})
    )

    # Runs inside a day are whole: each day keeps them apart from those at its ends.
    inside = (F.col("run") > 1) & (F.col("run") < F.max("run").over(Window.partitionBy("device_id", "date")))
    runs = runs.withColumn("inside", F.when(inside, F.col("date")))
    phone = Window.partitionBy("device_id", "inside").orderBy("date", "run")
    joined = _goes_on("charging", "start", F.lag("charging").over(phone), F.lag("end").over(phone), gap) & (F.lag("date").over(phone) < F.col("date"))
    return (
        runs.withColumn("new", (~F.coalesce(joined, F.lit(False))).cast("int"))
        .withColumn("session", F.sum("new").over(phone))
        .where("charging")
        .groupBy("device_id", "inside", "session")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("samples").alias("samples"),
            F.min("first_level").alias("first_level"),
            F.max("last_level").alias("last_level"),
        )
        .select(
            F.col("first.id").alias("session_id"),
            "device_id",
            F.col("first.timestamp").alias("start_time"),
            F.col("last.timestamp").alias("end_time"),
            "samples",
            F.col("first_level.battery_level").alias("start_level"),
            F.col("last_level.battery_level").alias("end_level"),
        )
    )


# DuckDB statement for charging_sessions with a gap of one hour.
CHARGING_SESSIONS_SQL = CLEANED_SAMPLES_CTE + """,
once AS (
  SELECT *, coalesce(battery_state = 'Charging', false) AS charging,
         CASE WHEN battery_level BETWEEN 0 AND 100 AND NOT isnan(battery_level) THEN battery_level END AS level
  FROM samples QUALIFY row_number() OVER (PARTITION BY id) = 1
),
marked AS (
  SELECT *, NOT coalesce(charging AND lag(charging) OVER w AND "timestamp" - lag("timestamp") OVER w <= INTERVAL 1 HOUR, false) AS new
  FROM once WINDOW w AS (PARTITION BY device_id ORDER BY "timestamp", id)
),
numbered AS (
  SELECT *, sum(CAST(new AS INTEGER)) OVER (PARTITION BY device_id ORDER BY "timestamp", id) AS session FROM marked
)
SELECT first(id ORDER BY "timestamp", id) AS session_id, device_id, min("timestamp") AS start_time, max("timestamp") AS end_time,
       count(*) AS samples, first(level ORDER BY "timestamp", id) FILTER (level IS NOT NULL) AS start_level,
       last(level ORDER BY "timestamp", id) FILTER (level IS NOT NULL) AS end_level
FROM numbered WHERE charging GROUP BY device_id, session
"""

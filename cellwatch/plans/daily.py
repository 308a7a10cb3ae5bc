"""Daily views behind the two dashboard tiles, and the tiles themselves.

The daily views group cleaned samples by date (and charger) and battery
state; their output has one row per day and state, so it is small whatever
the input size.  The tiles filter and re-aggregate those rows.  All measures
of one view are computed in one aggregate, so each view is one scan and two
shuffles (the second for the exact distinct count).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.numeric import exact_mean_rounded, mean_rounded
from cellwatch.operators.aggregates import reaggregate
from cellwatch.operators.filters import filter_date_range, not_null
from cellwatch.operators.windows import share_of_total
from cellwatch.plans.sql_common import CLEANED_SAMPLES_CTE, rounded_mean_sql

# Date range of the dashboard tiles when none is given.
TILE_START = dt.date(2023, 4, 1)
TILE_END = dt.date(2023, 6, 30)


def battery_by_charger_daily(samples: DataFrame) -> DataFrame:
    """Per date, charger and battery state: records, distinct phones and mean level (2 decimals).

    Rows need a non-null charger and state; a null level still counts as a
    record.  Columns: ``date``, ``charger``, ``battery_state``, ``records``,
    ``unique_devices``, ``avg_battery_level``.
    """
    return (
        samples.where(not_null("charger", "battery_state", "date"))
        .groupBy("date", "charger", "battery_state")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("device_id").alias("unique_devices"),
            mean_rounded("battery_level", 2).alias("avg_battery_level"),
        )
    )


def battery_level_daily(samples: DataFrame, ordered: bool = True) -> DataFrame:
    """Per date and battery state: mean level, mean uptime in hours, records and distinct phones.

    Rows need a non-null level (NaN counts as a value) and state; a null
    charger does not matter.  Sorted by date and state unless ``ordered`` is
    False (as stored in a view).
    """
    out = (
        samples.where(not_null("battery_level", "battery_state", "date"))
        .groupBy("date", "battery_state")
        .agg(
            mean_rounded("battery_level", 2).alias("avg_battery_level"),
            exact_mean_rounded("up_time", 1, divisor=3600).alias("avg_uptime_hours"),
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("device_id").alias("unique_devices"),
        )
    )
    return out.orderBy("date", "battery_state") if ordered else out


def charger_state_mix(
    charger_daily: DataFrame, start: dt.date | str | None = TILE_START, end: dt.date | str | None = TILE_END
) -> DataFrame:
    """Charger mix tile: records per charger and state in ``[start, end]`` and each state's share of its charger.

    ``pct`` is rounded to 2 decimals; the shares of one charger add to 100
    within rounding.
    """
    in_range = filter_date_range(charger_daily, start, end)
    totals = reaggregate(in_range, ["charger", "battery_state"], sums=["records"])
    return share_of_total(totals, ["charger"], "records", digits=2).select(
        "charger", "battery_state", F.col("records").cast("bigint").alias("records"), "pct"
    )


def battery_level_trend(
    level_daily: DataFrame, start: dt.date | str | None = TILE_START, end: dt.date | str | None = TILE_END
) -> DataFrame:
    """Level trend tile: one point per date and state in ``[start, end]``, ordered by date and state."""
    return (
        filter_date_range(level_daily, start, end)
        .select("date", "battery_state", "avg_battery_level", "unique_devices")
        .orderBy("date", "battery_state")
    )


def approx_daily_unique_devices(samples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: exact record count and a HyperLogLog++ estimate of distinct phones.

    The sketch is merged map-side, so the cost is one pass and a shuffle of one
    small sketch per task and date.  With ``rsd=0.01`` the estimate lies well
    within 5% of the exact count; it is never below 1.
    """
    return samples.groupBy("date").agg(
        F.count(F.lit(1)).alias("records"),
        F.greatest(F.lit(1), F.approx_count_distinct("device_id", rsd)).cast("bigint").alias("approx_unique_devices"),
    )


def level_and_uptime_by_state(samples: DataFrame) -> DataFrame:
    """Per battery state (null its own group): mean level to 2 decimals and mean uptime hours to 1 decimal."""
    return samples.groupBy("battery_state").agg(
        mean_rounded("battery_level", 2).alias("avg_battery_level"),
        exact_mean_rounded("up_time", 1, divisor=3600).alias("avg_uptime_hours"),
    )


def landing_battery_by_charger_daily(landing_clean: DataFrame) -> DataFrame:
    """The daily charger view over the typed text feed (see :func:`battery_by_charger_daily`).

    Battery states and chargers get the raw feed's spelling first, so the two
    feeds can be compared day by day.
    """
    from cellwatch.plans.landing import same_spelling

    return battery_by_charger_daily(same_spelling(landing_clean))


# DuckDB statement for battery_by_charger_daily.
BATTERY_BY_CHARGER_DAILY_SQL = CLEANED_SAMPLES_CTE + f"""
SELECT date, charger, battery_state, count(*) AS records,
       COUNT(DISTINCT device_id) AS unique_devices,
       {rounded_mean_sql("battery_level", 2)} AS avg_battery_level
FROM samples
WHERE charger IS NOT NULL AND battery_state IS NOT NULL
GROUP BY date, charger, battery_state
"""

# DuckDB statement for battery_level_daily.
BATTERY_LEVEL_DAILY_SQL = CLEANED_SAMPLES_CTE + f"""
SELECT date, battery_state,
       {rounded_mean_sql("battery_level", 2)} AS avg_battery_level,
       {rounded_mean_sql("up_time", 1, 3600)} AS avg_uptime_hours,
       count(*) AS records, COUNT(DISTINCT device_id) AS unique_devices
FROM samples
WHERE battery_level IS NOT NULL AND battery_state IS NOT NULL
GROUP BY date, battery_state
ORDER BY date, battery_state
"""

# DuckDB statement for charger_state_mix over 2023-04-01 to 2023-06-30.
CHARGER_STATE_MIX_SQL = f"""
WITH daily AS ({BATTERY_BY_CHARGER_DAILY_SQL}),
mix AS (
  SELECT charger, battery_state, sum(records) AS records
  FROM daily WHERE date BETWEEN DATE '2023-04-01' AND DATE '2023-06-30'
  GROUP BY charger, battery_state
)
SELECT charger, battery_state, CAST(records AS BIGINT) AS records,
       round(records * 10000.0 / sum(records) OVER (PARTITION BY charger)) / 100 AS pct
FROM mix
"""

# DuckDB statement for battery_level_trend over 2023-04-01 to 2023-06-30.
BATTERY_LEVEL_TREND_SQL = f"""
WITH daily AS ({BATTERY_LEVEL_DAILY_SQL})
SELECT date, battery_state, avg_battery_level, unique_devices
FROM daily WHERE date BETWEEN DATE '2023-04-01' AND DATE '2023-06-30'
ORDER BY date, battery_state
"""

def landing_battery_by_charger_daily_sql() -> str:
    """DuckDB statement for landing_battery_by_charger_daily over the view samples_landing."""
    from cellwatch.plans.landing import CLEAN_LANDING_SAMPLES_SQL, SAME_SPELLING_SQL

    return f"""
WITH typed AS (SELECT * {SAME_SPELLING_SQL} FROM ({CLEAN_LANDING_SAMPLES_SQL}))
SELECT date, charger, battery_state, count(*) AS records, COUNT(DISTINCT device_id) AS unique_devices,
       {rounded_mean_sql("battery_level", 2)} AS avg_battery_level
FROM typed WHERE charger IS NOT NULL AND battery_state IS NOT NULL
GROUP BY date, charger, battery_state
"""


# DuckDB statement for level_and_uptime_by_state.
LEVEL_AND_UPTIME_BY_STATE_SQL = CLEANED_SAMPLES_CTE + f"""
SELECT battery_state,
       {rounded_mean_sql("battery_level", 2)} AS avg_battery_level,
       {rounded_mean_sql("up_time", 1, 3600)} AS avg_uptime_hours
FROM samples GROUP BY battery_state
"""

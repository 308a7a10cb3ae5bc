"""Per-phone views: resent samples removed, and daily activity per phone.

A phone may send the same snapshot twice; the copy repeats the whole row,
including its sample ``id``.  De-duplication therefore keys on ``id`` alone and
shuffles by it; ids are spread evenly, so no task receives a hot key even
when one phone sends a large share of the samples.  Daily activity groups by
(phone, date) with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.plans.sql_common import CLEANED_SAMPLES_CTE


def samples_deduplicated(samples: DataFrame) -> DataFrame:
    """Cleaned samples with each sample id kept once (resent copies removed)."""
    return samples.dropDuplicates(["id"])


def device_daily_activity(samples: DataFrame) -> DataFrame:
    """Per phone and date: samples, first and last sample time, lowest and highest battery level.

    Repeated rows count as samples.  Only levels from 0 to 100 count as lowest
    or highest; both are null on a day without any.
    """
    level = F.when(F.col("battery_level").between(0, 100), F.col("battery_level"))
    return samples.groupBy("device_id", "date").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.min(level).alias("min_battery_level"),
        F.max(level).alias("max_battery_level"),
    )


# DuckDB statement for samples_deduplicated.
SAMPLES_DEDUPLICATED_SQL = CLEANED_SAMPLES_CTE + """
SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY id) = 1
"""

# DuckDB statement for device_daily_activity.
DEVICE_DAILY_ACTIVITY_SQL = CLEANED_SAMPLES_CTE + """
SELECT device_id, date, count(*) AS records, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       min(CASE WHEN NOT isnan(battery_level) AND battery_level BETWEEN 0 AND 100 THEN battery_level END) AS min_battery_level,
       max(CASE WHEN NOT isnan(battery_level) AND battery_level BETWEEN 0 AND 100 THEN battery_level END) AS max_battery_level
FROM samples GROUP BY device_id, date
"""

"""Samples with their phone's facts as they stood at sample time.

The phone table keeps a later row when a phone changes, so each of its rows holds
for a span of time.  A sample meets the one row whose span contains it: a plain
join on the phone with a range condition.  The spans are stored first.  Spark then
knows their size, broadcasts them where they are small, and else shuffles both sides
for the join, which lets adaptive execution split the partition of a phone that sends
a large share of the samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.plans.sql_common import CLEANED_SAMPLES_CTE
from cellwatch.session import work_dir


def device_history(devices: DataFrame) -> DataFrame:
    """The spans in which each phone's ``brand``, ``model`` and ``os_version`` held.

    A row holds from its ``updated_at``, else its ``created_at``, until the phone's next
    row; without either time it comes before all others.  The first one also covers
    the time before (``since`` null); the last one has no end (``until`` null).  Of rows that
    start together, the greatest by system version, brand and model counts.
    """
    facts = F.max(F.struct("os_version", "brand", "model")).alias("facts")
    rows = devices.groupBy(F.col("id").alias("phone"), F.coalesce("updated_at", "created_at").alias("since")).agg(facts)
    phone = Window.partitionBy("phone").orderBy(F.col("since").asc_nulls_first())
    first = F.row_number().over(phone) == 1
    return rows.select(
        "phone", F.when(~first, F.col("since")).alias("since"), F.lead("since").over(phone).alias("until"), "facts.brand", "facts.model", "facts.os_version"
    )


def enrich_samples(samples: DataFrame, devices: DataFrame) -> DataFrame:
    """Each cleaned sample once, with the brand, model and system version its phone had then.

    Phones without a ``devices`` row give nulls; repeated rows of a phone never
    multiply its samples.
    """
    once = samples.select("id", "device_id", "timestamp", "date", "battery_state", "charger", "battery_level").dropDuplicates(["id"])
    stored = work_dir(devices.sparkSession, "device-history")
    device_history(devices).write.parquet(stored)
    history = devices.sparkSession.read.parquet(stored)
    begun = F.col("since").isNull() | (F.col("since") <= F.col("timestamp"))
    lasts = F.col("until").isNull() | (F.col("timestamp") < F.col("until"))
    return once.join(history, (F.col("device_id") == F.col("phone")) & begun & lasts, "left").drop("phone", "since", "until")


# DuckDB statement for enrich_samples: ranks all rows of the phone for each sample.
ENRICH_SAMPLES_SQL = CLEANED_SAMPLES_CTE + """,
once AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY id) = 1),
facts AS (SELECT id AS phone, coalesce(updated_at, created_at, TIMESTAMP '0001-01-01') AS since, brand, model, os_version FROM devices)
SELECT id, device_id, "timestamp", date, battery_state, charger, battery_level, brand, model, os_version
FROM once LEFT JOIN facts ON device_id = phone
QUALIFY row_number() OVER (
  PARTITION BY id
  ORDER BY since <= "timestamp" DESC, CASE WHEN since <= "timestamp" THEN since END DESC, since,
           os_version DESC NULLS LAST, brand DESC NULLS LAST, model DESC NULLS LAST
) = 1
"""

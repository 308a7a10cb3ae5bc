"""Column selection and the cleaning projection of raw samples.

Cleaning is a narrow transformation (a filter and a projection), so it never
shuffles and runs inside one whole-stage-codegen span next to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.calendar import date_parts, to_calendar_date
from cellwatch.schemas import MEASURE_RENAMES, RAW_SAMPLE_NAMES


def project_rename(df: DataFrame, columns: list[str] | None = None, renames: dict[str, str] | None = None) -> DataFrame:
    """Keep ``columns`` in order (default: the 38 raw sample columns), renaming per ``renames``."""
    columns = RAW_SAMPLE_NAMES if columns is None else columns
    renames = MEASURE_RENAMES if renames is None else renames
    return df.select(*[F.col(c).alias(renames.get(c, c)) for c in columns])


def clean_samples(raw: DataFrame) -> DataFrame:
    """Cleaned samples: the 42-column fact table.

    Keeps raw rows whose ``timestamp`` and ``device_id`` are both non-null;
    repeated rows stay and no value is range-checked.  Adds ``date``,
    ``year``, ``month`` and ``hour`` from the stored clock after
    ``timestamp`` and renames ``usage``, ``memory_user``, ``free`` and
    ``total`` to ``cpu_usage``, ``memory_used``, ``storage_free`` and
    ``storage_total``.
    """
    parts = date_parts("timestamp")
    calendar = [
        to_calendar_date("timestamp").alias("date"),
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["hour"].alias("hour"),
    ]
    rest = [F.col(c).alias(MEASURE_RENAMES.get(c, c)) for c in RAW_SAMPLE_NAMES[3:]]
    kept = raw.where(F.col("timestamp").isNotNull() & F.col("device_id").isNotNull())
    return kept.select(F.col("id"), F.col("device_id"), F.col("timestamp"), *calendar, *rest)


# The cleaning statement as Spark SQL text over a view named ``samples_raw``.
CLEAN_SAMPLES_SPARK_SQL = """
SELECT id, device_id, timestamp,
       to_date(timestamp) AS date,
       year(timestamp) AS year,
       month(timestamp) AS month,
       hour(timestamp) AS hour,
       battery_state, charger, battery_level, health, voltage, temperature,
       usage AS cpu_usage,
       memory_active, memory_inactive, memory_free,
       memory_user AS memory_used,
       free AS storage_free,
       total AS storage_total,
       free_system, total_system, up_time, sleep_time,
       network_status, network_type, mobile_network_type, mobile_data_status,
       mobile_data_activity, wifi_status, wifi_signal_strength, wifi_link_speed,
       screen_on, screen_brightness, roaming_enabled, bluetooth_enabled,
       location_enabled, power_saver_enabled, nfc_enabled, developer_mode,
       timezone, country_code
FROM samples_raw
WHERE timestamp IS NOT NULL AND device_id IS NOT NULL
"""

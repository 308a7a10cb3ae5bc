"""Shared pieces of the DuckDB statements that state what the plans return.

Each statement is a complete query over views named ``samples_raw``, ``devices``
and ``samples_landing``.  Tests run them in DuckDB and compare the results with
the Spark plans.  Rounding half away from zero on the exact mean is written as
``round(sum * 10^d / count) / 10^d`` so DuckDB does not round the binary value.
"""

# Cleaned samples (the 42-column fact table) as a common table expression.
CLEANED_SAMPLES_CTE = """
WITH samples AS (
  SELECT id, device_id, "timestamp",
         CAST("timestamp" AS DATE) AS date,
         CAST(year("timestamp") AS INTEGER) AS year,
         CAST(month("timestamp") AS INTEGER) AS month,
         CAST(hour("timestamp") AS INTEGER) AS hour,
         battery_state, charger, battery_level, health, voltage, temperature,
         usage AS cpu_usage, memory_active, memory_inactive, memory_free,
         memory_user AS memory_used, free AS storage_free, total AS storage_total,
         free_system, total_system, up_time, sleep_time, network_status, network_type,
         mobile_network_type, mobile_data_status, mobile_data_activity, wifi_status,
         wifi_signal_strength, wifi_link_speed, screen_on, screen_brightness,
         roaming_enabled, bluetooth_enabled, location_enabled, power_saver_enabled,
         nfc_enabled, developer_mode, timezone, country_code
  FROM samples_raw
  WHERE "timestamp" IS NOT NULL AND device_id IS NOT NULL
)
"""


def rounded_mean_sql(col: str, digits: int, divisor: int = 1) -> str:
    """DuckDB text: mean of ``col`` / divisor rounded half away from zero on the exact value."""
    scale = 10**digits
    return (
        f"CASE WHEN count({col}) = 0 THEN NULL "
        f"WHEN bool_or(isnan(CAST({col} AS DOUBLE))) THEN CAST('NaN' AS DOUBLE) "
        f"ELSE round(CAST(sum({col}) AS DOUBLE) * {scale} / (count({col}) * {divisor})) / {scale} END"
    )



"""Cloud-style job: processed Parquet to lake, external tables, laid-out tables and daily views.

Stages: publish to the lake only the processed files it lacks (so a rerun
publishes nothing), register external tables over the lake files in place,
build the native tables (samples partitioned by date and sorted by battery
state and charger within each date; devices sorted by brand), and define the
two daily views over the native samples table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwatch.sinks.files import publish_new_files
from cellwatch.sinks.tables import create_or_replace_view, ctas_clustered, ctas_partitioned_clustered
from cellwatch.sources.catalog import external_table, refresh_table

# Daily charger view, as stored in the catalog (Spark SQL over the native samples table).
V_BATTERY_BY_CHARGER_DAILY = """
SELECT date, charger, battery_state,
       COUNT(*) AS records,
       COUNT(DISTINCT device_id) AS unique_devices,
       ROUND(AVG(battery_level), 2) AS avg_battery_level
FROM {samples}
WHERE charger IS NOT NULL AND battery_state IS NOT NULL AND date IS NOT NULL
GROUP BY date, charger, battery_state
"""

# Daily level view, as stored in the catalog (Spark SQL over the native samples table).
V_BATTERY_LEVEL_DAILY = """
SELECT date, battery_state,
       ROUND(AVG(battery_level), 2) AS avg_battery_level,
       CAST(ROUND(CAST(SUM(up_time) AS DECIMAL(20,0)) / CAST(COUNT(up_time) * 3600 AS DECIMAL(20,0)), 1) AS DOUBLE)
         AS avg_uptime_hours,
       COUNT(*) AS records,
       COUNT(DISTINCT device_id) AS unique_devices
FROM {samples}
WHERE battery_level IS NOT NULL AND battery_state IS NOT NULL AND date IS NOT NULL
GROUP BY date, battery_state
"""


def build_warehouse(
    spark: SparkSession,
    processed_samples: str,
    processed_devices: str,
    lake: str,
    database: str,
    max_files: int | None = None,
) -> DataFrame:
    """Run the warehouse job; return one row per object: ``object``, ``kind`` and ``rows`` of a full read."""
    lake_samples = f"{lake.rstrip('/')}/samples"
    lake_devices = f"{lake.rstrip('/')}/devices"
    publish_new_files(spark, processed_samples, lake_samples, max_files=max_files)
    publish_new_files(spark, processed_devices, lake_devices)

    def q(t: str) -> str:
        return f"`{database}`.`{t}`"

    samples_ext = external_table(spark, q("samples_external"), lake_samples)
    devices_ext = external_table(spark, q("devices_external"), lake_devices)
    samples_ext = refresh_table(spark, q("samples_external"))
    devices_ext = refresh_table(spark, q("devices_external"))

    samples = ctas_partitioned_clustered(samples_ext.drop("source_file"), q("samples"))
    devices = ctas_clustered(devices_ext.drop("source_file"), q("devices"))
    v1 = create_or_replace_view(
        spark, q("v_battery_by_charger_daily"), V_BATTERY_BY_CHARGER_DAILY.format(samples=q("samples"))
    )
    v2 = create_or_replace_view(spark, q("v_battery_level_daily"), V_BATTERY_LEVEL_DAILY.format(samples=q("samples")))
    objects = [
        ("samples_external", "external", samples_ext),
        ("devices_external", "external", devices_ext),
        ("samples", "table", samples),
        ("devices", "table", devices),
        ("v_battery_by_charger_daily", "view", v1),
        ("v_battery_level_daily", "view", v2),
    ]
    rows = [(name, kind, df.count()) for name, kind, df in objects]
    return spark.createDataFrame(rows, "object string, kind string, rows bigint")

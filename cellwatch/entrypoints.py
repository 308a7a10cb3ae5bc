"""Runnable queries over a dataset root.

Each function takes a ``SparkSession`` and the root folder holding
``samples_raw.parquet``, ``devices.parquet``, ``samples_landing.parquet`` and
``sample_receipts.parquet``, runs one query or job over the whole tables and returns its result as a
DataFrame.  Jobs that write (tables, files, databases, streams) write into a
fresh folder under the session's shared folder (``spark.checkpoint.dir``) and
return what they wrote, read back.

Where SQL can state a query's result, a DuckDB statement over views named
``samples_raw``, ``devices``, ``samples_landing`` and ``sample_receipts`` sits
next to it; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch import tables
from cellwatch.functions import calendar
from cellwatch.jobs.curate import curate_and_load as _curate_and_load
from cellwatch.jobs.explore import explore_dataset as _explore_dataset
from cellwatch.jobs import quarantine
from cellwatch.operators import aggregates, filters, ordering, windows
from cellwatch.operators.joins import join_fact_dimension as _join_fact_dimension
from cellwatch.operators.projection import CLEAN_SAMPLES_SPARK_SQL, project_rename as _project_rename
from cellwatch.plans import activity, arrivals, brands, daily, discharge, enriched, landing, phones, sessions, state_hours
from cellwatch.plans.sql_common import CLEANED_SAMPLES_CTE
from cellwatch.profiling import columns as profile
from cellwatch.schemas import CLEAN_SAMPLE_NAMES, DEVICE_NAMES, RAW_SAMPLE_COLUMNS, clean_samples_schema, devices_schema
from cellwatch.session import work_database, work_dir
from cellwatch.sinks import files as file_sinks
from cellwatch.sinks import jdbc as jdbc_sinks
from cellwatch.sinks import tables as table_sinks
from cellwatch.sources.catalog import sql_over_temp_view as _sql_over_temp_view
from cellwatch.streaming import clean as stream_clean
from cellwatch.streaming import daily as stream_daily

# Date range used by the range filter and the dashboard tiles.
RANGE_START = dt.date(2023, 4, 1)
RANGE_END = dt.date(2023, 6, 30)


# Session setting naming the database the JDBC queries load into.
DATABASE_URL_SETTING = "cellwatch.jdbc.url"


def local_database_url(name: str) -> str:
    """URL of an embedded in-memory Derby database visible only to this JVM (local runs and tests)."""
    return f"jdbc:derby:memory:{name}_{uuid.uuid4().hex[:8]};create=true"


def database_url(spark: SparkSession, name: str) -> str:
    """The database of the JDBC queries: the session's ``cellwatch.jdbc.url``.

    Without that setting a local session gets a fresh embedded in-memory
    database; a cluster session must name a database every executor reaches.
    """
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    if url:
        return url
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {DATABASE_URL_SETTING} to the database the JDBC queries load into")
    return local_database_url(name)


# ---------------------------------------------------------------- cleaning


def clean_samples(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned samples: raw rows with time and device, calendar columns added, four measures renamed (42 columns)."""
    return tables.cleaned_samples(spark, root)


CLEAN_SAMPLES_SQL = CLEANED_SAMPLES_CTE + "SELECT * FROM samples"


def sql_over_temp_view(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning statement as SQL text over the raw table registered as the temp view ``samples_raw``."""
    return _sql_over_temp_view(spark, CLEAN_SAMPLES_SPARK_SQL, samples_raw=tables.samples_raw(spark, root))


SQL_OVER_TEMP_VIEW_SQL = CLEAN_SAMPLES_SQL


def project_rename(spark: SparkSession, root: str) -> DataFrame:
    """The 38 raw columns in order with ``usage``, ``memory_user``, ``free`` and ``total`` renamed."""
    return _project_rename(tables.samples_raw(spark, root))


PROJECT_RENAME_SQL = (
    "SELECT * RENAME (usage AS cpu_usage, memory_user AS memory_used, free AS storage_free, total AS storage_total) "
    "FROM samples_raw"
)


def clean_landing_samples(spark: SparkSession, root: str) -> DataFrame:
    """The text feed typed into the 13-column cleaned table; rows with unparseable time or device dropped."""
    return landing.clean_landing_samples(tables.samples_landing(spark, root))


CLEAN_LANDING_SAMPLES_SQL = landing.CLEAN_LANDING_SAMPLES_SQL


def unified_samples(spark: SparkSession, root: str) -> DataFrame:
    """Both sample feeds in one typed table with a feed column, resent copies kept once."""
    return landing.unified_samples(tables.cleaned_samples(spark, root), tables.samples_landing(spark, root))


UNIFIED_SAMPLES_SQL = landing.unified_samples_sql()


def feed_overlap_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per date: phones seen in both feeds, only in the raw feed, only in the text feed."""
    return landing.feed_overlap_daily(tables.cleaned_samples(spark, root), tables.samples_landing(spark, root))


FEED_OVERLAP_DAILY_SQL = landing.feed_overlap_daily_sql()


def cast_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Every text-feed row with its stored timestamp text and the parsed timestamp (null when invalid)."""
    return landing.parse_landing_timestamps(tables.samples_landing(spark, root))


CAST_TIMESTAMP_SQL = landing.PARSE_LANDING_TIMESTAMPS_SQL


# ------------------------------------------------------------ brand rankings


def brands_low_battery(spark: SparkSession, root: str) -> DataFrame:
    """Top 3 brands by distinct phones seen discharging, unplugged, at or below 15% before 18:00."""
    return brands.brands_low_battery(tables.cleaned_samples(spark, root), tables.devices(spark, root))


BRANDS_LOW_BATTERY_SQL = brands.BRANDS_LOW_BATTERY_SQL


def brands_long_uptime(spark: SparkSession, root: str) -> DataFrame:
    """Top 3 brands by distinct phones seen discharging, unplugged, up over 24 hours, with mean uptime hours."""
    return brands.brands_long_uptime(tables.cleaned_samples(spark, root), tables.devices(spark, root))


BRANDS_LONG_UPTIME_SQL = brands.BRANDS_LONG_UPTIME_SQL


def brand_discharge_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per brand: phones, pairs of consecutive discharging samples at most an hour apart, mean percent lost per hour."""
    return discharge.brand_discharge_rate(tables.cleaned_samples(spark, root), tables.devices(spark, root))


BRAND_DISCHARGE_RATE_SQL = discharge.BRAND_DISCHARGE_RATE_SQL


# ------------------------------------------------------------ daily views and tiles


def battery_by_charger_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily records, distinct phones and mean level per charger and battery state."""
    return daily.battery_by_charger_daily(tables.cleaned_samples(spark, root))


BATTERY_BY_CHARGER_DAILY_SQL = daily.BATTERY_BY_CHARGER_DAILY_SQL


def battery_level_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean level, mean uptime hours, records and distinct phones per battery state, ordered."""
    return daily.battery_level_daily(tables.cleaned_samples(spark, root))


BATTERY_LEVEL_DAILY_SQL = daily.BATTERY_LEVEL_DAILY_SQL


def charger_state_mix(spark: SparkSession, root: str) -> DataFrame:
    """Charger mix tile for 2023-04-01 to 2023-06-30: records and percentage share per charger and state."""
    charger_daily = daily.battery_by_charger_daily(tables.cleaned_samples(spark, root))
    return daily.charger_state_mix(charger_daily, RANGE_START, RANGE_END)


CHARGER_STATE_MIX_SQL = daily.CHARGER_STATE_MIX_SQL


def battery_level_trend(spark: SparkSession, root: str) -> DataFrame:
    """Level trend tile for 2023-04-01 to 2023-06-30: one point per date and state."""
    level_daily = daily.battery_level_daily(tables.cleaned_samples(spark, root), ordered=False)
    return daily.battery_level_trend(level_daily, RANGE_START, RANGE_END)


BATTERY_LEVEL_TREND_SQL = daily.BATTERY_LEVEL_TREND_SQL


def approx_daily_unique_devices(spark: SparkSession, root: str) -> DataFrame:
    """Per date: exact records and a sketch estimate of distinct phones (within 5%)."""
    return daily.approx_daily_unique_devices(tables.cleaned_samples(spark, root))


def round_metric(spark: SparkSession, root: str) -> DataFrame:
    """Per battery state: mean level rounded to 2 decimals and mean uptime hours rounded to 1."""
    return daily.level_and_uptime_by_state(tables.cleaned_samples(spark, root))


ROUND_METRIC_SQL = daily.LEVEL_AND_UPTIME_BY_STATE_SQL


def reaggregate(spark: SparkSession, root: str) -> DataFrame:
    """Over all dates of the daily charger view: summed records and the plain mean of daily mean levels."""
    charger_daily = daily.battery_by_charger_daily(tables.cleaned_samples(spark, root))
    return aggregates.reaggregate(
        charger_daily, ["charger", "battery_state"], sums=["records"], avgs=["avg_battery_level"]
    ).select("charger", "battery_state", F.col("records").cast("bigint").alias("records"), "avg_battery_level")


REAGGREGATE_SQL = f"""
WITH daily AS ({daily.BATTERY_BY_CHARGER_DAILY_SQL})
SELECT charger, battery_state, CAST(sum(records) AS BIGINT) AS records, avg(avg_battery_level) AS avg_battery_level
FROM daily GROUP BY charger, battery_state
"""


def share_of_total(spark: SparkSession, root: str) -> DataFrame:
    """Each daily charger row's records as a percentage of its date and charger total, unrounded."""
    charger_daily = daily.battery_by_charger_daily(tables.cleaned_samples(spark, root))
    return windows.share_of_total(
        charger_daily.select("date", "charger", "battery_state", "records"), ["date", "charger"], "records"
    )


SHARE_OF_TOTAL_SQL = CLEANED_SAMPLES_CTE + """,
daily AS (
  SELECT date, charger, battery_state, count(*) AS records FROM samples
  WHERE charger IS NOT NULL AND battery_state IS NOT NULL GROUP BY date, charger, battery_state
)
SELECT date, charger, battery_state, records,
       100.0 * records / sum(records) OVER (PARTITION BY date, charger) AS pct
FROM daily
"""


def materialize_daily_views(spark: SparkSession, root: str) -> DataFrame:
    """Store both daily aggregates as tables in a fresh database; return the stored charger table."""
    db, _ = work_database(spark, "dashboards")
    names = (f"`{db}`.battery_by_charger_daily", f"`{db}`.battery_level_daily")
    charger, _level = table_sinks.materialize_daily_views(tables.cleaned_samples(spark, root), *names)
    return charger


MATERIALIZE_DAILY_VIEWS_SQL = daily.BATTERY_BY_CHARGER_DAILY_SQL


def samples_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned samples with resent copies (equal sample id) kept once."""
    return activity.samples_deduplicated(tables.cleaned_samples(spark, root))


SAMPLES_DEDUPLICATED_SQL = activity.SAMPLES_DEDUPLICATED_SQL


def device_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per phone and date: samples, first and last sample time, lowest and highest level."""
    return activity.device_daily_activity(tables.cleaned_samples(spark, root))


DEVICE_DAILY_ACTIVITY_SQL = activity.DEVICE_DAILY_ACTIVITY_SQL


def landing_battery_by_charger_daily(spark: SparkSession, root: str) -> DataFrame:
    """The daily charger view over the typed text feed."""
    return daily.landing_battery_by_charger_daily(landing.clean_landing_samples(tables.samples_landing(spark, root)))


LANDING_BATTERY_BY_CHARGER_DAILY_SQL = daily.landing_battery_by_charger_daily_sql()


def charging_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each phone's charging sessions: runs of charging samples at most an hour apart."""
    return sessions.charging_sessions(tables.cleaned_samples(spark, root))


CHARGING_SESSIONS_SQL = sessions.CHARGING_SESSIONS_SQL


def state_hours_daily(spark: SparkSession, root: str) -> DataFrame:
    """Hours that phones spend per date in each charger and battery state, and the phones that add time."""
    return state_hours.state_hours_daily(tables.cleaned_samples(spark, root))


STATE_HOURS_DAILY_SQL = state_hours.STATE_HOURS_DAILY_SQL


def clean_devices(spark: SparkSession, root: str) -> DataFrame:
    """Devices with one row per phone and one spelling per brand, stored as a table in brand order; a full read."""
    db, _ = work_database(spark, "phones")
    return table_sinks.ctas_clustered(phones.clean_devices(tables.devices(spark, root)), f"`{db}`.devices").select(*DEVICE_NAMES)


CLEAN_DEVICES_SQL = phones.CLEAN_DEVICES_SQL


def late_arrival_share(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival date: samples, and those that arrived more than a day after their stored clock."""
    return arrivals.late_arrival_share(tables.samples_raw(spark, root), tables.sample_receipts(spark, root))


LATE_ARRIVAL_SHARE_SQL = arrivals.LATE_ARRIVAL_SHARE_SQL


def phone_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per month in which phones first reported: how many still report in each later month."""
    return arrivals.phone_retention(tables.samples_raw(spark, root), tables.sample_receipts(spark, root))


PHONE_RETENTION_SQL = arrivals.PHONE_RETENTION_SQL


def enrich_samples(spark: SparkSession, root: str) -> DataFrame:
    """The serving table of samples with their phone's facts at sample time, stored by date; a full read."""
    db, _ = work_database(spark, "serving")
    wide = enriched.enrich_samples(tables.cleaned_samples(spark, root), tables.devices(spark, root))
    return table_sinks.ctas_partitioned_clustered(wide, f"`{db}`.samples_enriched").select(*wide.columns)


ENRICH_SAMPLES_SQL = enriched.ENRICH_SAMPLES_SQL


def quarantine_samples(spark: SparkSession, root: str) -> DataFrame:
    """Raw samples split into passed and quarantined ones; the quarantine with its reasons."""
    out = work_dir(spark, "checked")
    _passed, held = quarantine.quarantine_samples(tables.samples_raw(spark, root), tables.devices(spark, root), out)
    return held.select("id", "device_id", "timestamp", "battery_level", "reasons")


QUARANTINE_SAMPLES_SQL = quarantine.QUARANTINE_SQL


# ------------------------------------------------------------ relational building blocks


def filter_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose battery level and state are both non-null (NaN stays)."""
    raw = tables.samples_raw(spark, root)
    return filters.filter_not_null(raw, "battery_level", "battery_state").select(
        "id", "device_id", "battery_state", "battery_level"
    )


FILTER_NOT_NULL_SQL = (
    "SELECT id, device_id, battery_state, battery_level FROM samples_raw "
    "WHERE battery_level IS NOT NULL AND battery_state IS NOT NULL"
)


def filter_equals(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows that are exactly 'Discharging' and 'unplugged'."""
    raw = tables.samples_raw(spark, root)
    return filters.filter_equals(raw, battery_state="Discharging", charger="unplugged").select(
        "id", "device_id", "timestamp", "battery_state", "charger"
    )


FILTER_EQUALS_SQL = (
    'SELECT id, device_id, "timestamp", battery_state, charger FROM samples_raw '
    "WHERE battery_state = 'Discharging' AND charger = 'unplugged'"
)


def filter_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with battery level at most 15 and stored hour before 18."""
    raw = tables.samples_raw(spark, root)
    kept = filters.filter_threshold(raw, "battery_level", "<=", 15)
    kept = filters.filter_threshold(kept, F.hour("timestamp"), "<", 18)
    return kept.select("id", "device_id", "timestamp", "battery_level")


FILTER_THRESHOLD_SQL = (
    'SELECT id, device_id, "timestamp", battery_level FROM samples_raw '
    'WHERE battery_level <= 15 AND NOT isnan(battery_level) AND hour("timestamp") < 18'
)


def filter_non_empty(spark: SparkSession, root: str) -> DataFrame:
    """Devices whose brand is neither null nor empty."""
    return filters.filter_non_empty(tables.devices(spark, root), "brand")


FILTER_NON_EMPTY_SQL = "SELECT * FROM devices WHERE brand IS NOT NULL AND brand <> ''"


def filter_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned samples dated 2023-04-01 to 2023-06-30 inclusive."""
    cleaned = tables.cleaned_samples(spark, root)
    return filters.filter_date_range(cleaned, RANGE_START, RANGE_END).select("id", "device_id", "timestamp", "date")


FILTER_DATE_RANGE_SQL = CLEANED_SAMPLES_CTE + (
    "SELECT id, device_id, \"timestamp\", date FROM samples "
    "WHERE date BETWEEN DATE '2023-04-01' AND DATE '2023-06-30'"
)


def join_fact_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned samples joined to devices on the phone id, with brand and system version."""
    cleaned = tables.cleaned_samples(spark, root).select("id", "device_id", "timestamp", "battery_state")
    return _join_fact_dimension(cleaned, tables.devices(spark, root), dim_cols=("brand", "os_version"))


JOIN_FACT_DIMENSION_SQL = CLEANED_SAMPLES_CTE + (
    "SELECT s.id, s.device_id, s.\"timestamp\", s.battery_state, d.brand, d.os_version "
    "FROM samples s JOIN devices d ON s.device_id = d.id"
)


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the raw tables and of cleaned samples."""
    raw = tables.samples_raw(spark, root)
    return aggregates.count_rows(samples_raw=raw, devices=tables.devices(spark, root), samples=tables.cleaned_samples(spark, root))


COUNT_ROWS_SQL = CLEANED_SAMPLES_CTE + """
SELECT 'samples_raw' AS "table", count(*) AS rows, 38 AS columns FROM samples_raw
UNION ALL SELECT 'devices', count(*), 9 FROM devices
UNION ALL SELECT 'samples', count(*), 42 FROM samples
"""


def group_count(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows per date and battery state (null state its own group)."""
    return aggregates.group_count(tables.cleaned_samples(spark, root), ["date", "battery_state"])


GROUP_COUNT_SQL = CLEANED_SAMPLES_CTE + "SELECT date, battery_state, count(*) AS records FROM samples GROUP BY date, battery_state"


def group_count_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct phones per battery state of cleaned samples."""
    return aggregates.group_count_distinct(tables.cleaned_samples(spark, root), ["battery_state"])


GROUP_COUNT_DISTINCT_SQL = CLEANED_SAMPLES_CTE + (
    "SELECT battery_state, COUNT(DISTINCT device_id) AS unique_devices FROM samples GROUP BY battery_state"
)


def group_avg(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded mean battery level per charger of cleaned samples."""
    return aggregates.group_avg(tables.cleaned_samples(spark, root), ["charger"], "battery_level", "avg_battery_level")


GROUP_AVG_SQL = CLEANED_SAMPLES_CTE + "SELECT charger, avg(battery_level) AS avg_battery_level FROM samples GROUP BY charger"


def top_k(spark: SparkSession, root: str) -> DataFrame:
    """The 3 phones with the most cleaned samples, ties by phone id."""
    counted = aggregates.group_count(tables.cleaned_samples(spark, root), ["device_id"])
    return ordering.top_k(counted, "records", 3, tie_break=("device_id",))


TOP_K_SQL = CLEANED_SAMPLES_CTE + (
    "SELECT device_id, count(*) AS records FROM samples GROUP BY device_id ORDER BY records DESC, device_id LIMIT 3"
)


def order_by_keys(spark: SparkSession, root: str) -> DataFrame:
    """Devices sorted by id, then by last update with nulls first."""
    return ordering.order_by_keys(tables.devices(spark, root), F.col("id").asc(), F.col("updated_at").asc_nulls_first())


ORDER_BY_KEYS_SQL = "SELECT * FROM devices ORDER BY id, updated_at NULLS FIRST"


def head_sample(spark: SparkSession, root: str) -> DataFrame:
    """The first 5 raw samples by id: a preview prefix."""
    return ordering.head_sample(tables.samples_raw(spark, root), 5, ["id"])


HEAD_SAMPLE_SQL = "SELECT * FROM samples_raw ORDER BY id LIMIT 5"


# ------------------------------------------------------------ scalar functions


def to_calendar_date(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned sample's id, timestamp and calendar date as stored."""
    cleaned = tables.samples_raw(spark, root).where(filters.not_null("timestamp", "device_id"))
    return cleaned.select("id", "timestamp", calendar.to_calendar_date("timestamp").alias("date"))


TO_CALENDAR_DATE_SQL = (
    'SELECT id, "timestamp", CAST("timestamp" AS DATE) AS date FROM samples_raw '
    'WHERE "timestamp" IS NOT NULL AND device_id IS NOT NULL'
)


def date_parts_query(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned sample's id with year, month and hour of the stored clock."""
    cleaned = tables.samples_raw(spark, root).where(filters.not_null("timestamp", "device_id"))
    parts = calendar.date_parts("timestamp")
    return cleaned.select("id", *[parts[k].alias(k) for k in ("year", "month", "hour")])


DATE_PARTS_SQL = (
    'SELECT id, CAST(year("timestamp") AS INTEGER) AS year, CAST(month("timestamp") AS INTEGER) AS month, '
    'CAST(hour("timestamp") AS INTEGER) AS hour FROM samples_raw '
    'WHERE "timestamp" IS NOT NULL AND device_id IS NOT NULL'
)


def seconds_to_hours_query(spark: SparkSession, root: str) -> DataFrame:
    """Each raw sample's id, uptime seconds and uptime in hours."""
    raw = tables.samples_raw(spark, root)
    return raw.select("id", "up_time", calendar.seconds_to_hours("up_time").alias("up_time_hours"))


SECONDS_TO_HOURS_SQL = "SELECT id, up_time, up_time / 3600.0 AS up_time_hours FROM samples_raw"


# ------------------------------------------------------------ profiling


def describe_schema(spark: SparkSession, root: str) -> DataFrame:
    """Position, name and SQL type of each raw sample column."""
    return profile.describe_schema(tables.samples_raw(spark, root))


DESCRIBE_SCHEMA_SQL = profile.describe_schema_sql(RAW_SAMPLE_COLUMNS)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Percent missing (null, or NaN in doubles) per raw sample column, largest first."""
    return profile.null_profile(tables.samples_raw(spark, root))


NULL_PROFILE_SQL = profile.null_profile_sql(RAW_SAMPLE_COLUMNS)


def partition_key_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Raw sample columns named like time, with type and the first non-null value by id."""
    return profile.partition_key_candidates(tables.samples_raw(spark, root), order_by="id")


PARTITION_KEY_CANDIDATES_SQL = profile.partition_key_candidates_sql(RAW_SAMPLE_COLUMNS)


def cluster_key_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Raw sample columns with 2 to 50 distinct non-null values, and that count."""
    return profile.cluster_key_candidates(tables.samples_raw(spark, root))


CLUSTER_KEY_CANDIDATES_SQL = profile.cluster_key_candidates_sql(RAW_SAMPLE_COLUMNS)


def top_values(spark: SparkSession, root: str) -> DataFrame:
    """The 3 most frequent values of each raw clustering candidate column."""
    return profile.top_values(tables.samples_raw(spark, root))


TOP_VALUES_SQL = profile.top_values_sql(RAW_SAMPLE_COLUMNS)


def column_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per raw sample column: non-null and distinct counts, top value, mean, minimum and maximum."""
    return profile.column_summary(tables.samples_raw(spark, root))


COLUMN_SUMMARY_SQL = profile.column_summary_sql(RAW_SAMPLE_COLUMNS)


def explore_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Exploration report of the dataset root and its raw samples and devices."""
    return _explore_dataset(
        spark, root, {"samples_raw": tables.samples_raw(spark, root), "devices": tables.devices(spark, root)}
    )


# ------------------------------------------------------------ sinks


def write_parquet_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned samples written twice in overwrite mode (and devices once); the samples dataset read back."""
    out = work_dir(spark, "processed")
    cleaned = tables.cleaned_samples(spark, root)
    file_sinks.write_parquet_overwrite(cleaned, f"{out}/samples")
    file_sinks.write_parquet_overwrite(cleaned, f"{out}/samples")
    file_sinks.write_parquet_overwrite(tables.devices(spark, root), f"{out}/devices")
    return spark.read.parquet(f"{out}/samples")


WRITE_PARQUET_OVERWRITE_SQL = CLEAN_SAMPLES_SQL


def ctas_partitioned_clustered(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned samples as a table partitioned by date and sorted by state and charger; a full read, in cleaned column order."""
    db, _ = work_database(spark, "warehouse")
    cleaned = tables.cleaned_samples(spark, root)
    table = table_sinks.ctas_partitioned_clustered(cleaned, f"`{db}`.samples")
    return table.select(*CLEAN_SAMPLE_NAMES)


CTAS_PARTITIONED_CLUSTERED_SQL = CLEAN_SAMPLES_SQL


def ctas_clustered(spark: SparkSession, root: str) -> DataFrame:
    """Devices as a table stored in brand order; a full read."""
    db, _ = work_database(spark, "warehouse")
    return table_sinks.ctas_clustered(tables.devices(spark, root), f"`{db}`.devices").select(*DEVICE_NAMES)


CTAS_CLUSTERED_SQL = "SELECT * FROM devices"


def create_or_replace_view(spark: SparkSession, root: str) -> DataFrame:
    """The daily charger aggregate stored as a persistent view over a cleaned samples table; a read of the view."""
    from cellwatch.jobs.warehouse import V_BATTERY_BY_CHARGER_DAILY

    db, _ = work_database(spark, "views")
    tables.cleaned_samples(spark, root).write.mode("overwrite").format("parquet").saveAsTable(f"`{db}`.samples")
    name = f"`{db}`.v_battery_by_charger_daily"
    table_sinks.create_or_replace_view(spark, name, V_BATTERY_BY_CHARGER_DAILY.format(samples=f"`{db}`.samples"))
    return table_sinks.create_or_replace_view(spark, name, V_BATTERY_BY_CHARGER_DAILY.format(samples=f"`{db}`.samples"))


CREATE_OR_REPLACE_VIEW_SQL = daily.BATTERY_BY_CHARGER_DAILY_SQL


def sorted_lookup_layout(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned samples written ordered by battery state then time; the dataset read back."""
    out = work_dir(spark, "lookup")
    file_sinks.sorted_lookup_layout(tables.cleaned_samples(spark, root), out)
    return spark.read.parquet(out)


SORTED_LOOKUP_LAYOUT_SQL = CLEAN_SAMPLES_SQL


def range_partitioned_table(spark: SparkSession, root: str) -> DataFrame:
    """The typed 8-column samples table partitioned by month; rows missing time or device refused."""
    back, _refused = table_sinks.range_partitioned_table(tables.samples_raw(spark, root), work_dir(spark, "monthly"))
    return back


RANGE_PARTITIONED_TABLE_SQL = (
    "SELECT timezone('UTC', \"timestamp\") AS \"timestamp\", CAST(device_id AS VARCHAR) AS device_id, "
    "battery_state, charger, battery_level, usage AS cpu_usage, memory_free, memory_user AS memory_used "
    "FROM samples_raw WHERE \"timestamp\" IS NOT NULL AND device_id IS NOT NULL"
)


def export_csv(spark: SparkSession, root: str) -> DataFrame:
    """Devices written as one CSV dataset with a header row; read back under the devices schema."""
    out = work_dir(spark, "csv")
    file_sinks.export_csv(tables.devices(spark, root), out)
    return file_sinks.read_csv(spark, out, devices_schema())


EXPORT_CSV_SQL = "SELECT * FROM devices"


def _id_bounds(df: DataFrame) -> tuple[int, int] | None:
    """The range of ids, by which a database table is read in parallel parts."""
    low, high = df.agg(F.min("id"), F.max("id")).first()
    return None if low is None else (low, high + 1)


def jdbc_replace(spark: SparkSession, root: str) -> DataFrame:
    """Devices written to a database table that is dropped and recreated; the table read back."""
    url = database_url(spark, "devices")
    devices = tables.devices(spark, root)
    jdbc_sinks.jdbc_replace(devices, url, "devices", batch_size=1000)
    return jdbc_sinks.read_jdbc(spark, url, "devices", schema=devices_schema(), partition_column="id", bounds=_id_bounds(devices))


JDBC_REPLACE_SQL = "SELECT * FROM devices"


def jdbc_batched_append(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned samples loaded into a database table that is recreated empty; the table read back."""
    url = database_url(spark, "samples")
    cleaned = tables.cleaned_samples(spark, root)
    jdbc_sinks.jdbc_batched_append(cleaned, url, "samples", batch_size=5000, writers=8)
    return jdbc_sinks.read_jdbc(spark, url, "samples", schema=clean_samples_schema(), partition_column="id", bounds=_id_bounds(cleaned))


JDBC_BATCHED_APPEND_SQL = CLEAN_SAMPLES_SQL


def curate_and_load(spark: SparkSession, root: str) -> DataFrame:
    """The local job: row counts per stage and table."""
    processed = work_dir(spark, "curated")
    url = database_url(spark, "curated")
    return _curate_and_load(spark, tables.samples_raw(spark, root), tables.devices(spark, root), processed, url)


CURATE_AND_LOAD_SQL = CLEANED_SAMPLES_CTE + """
SELECT stage, "table", rows FROM (
  SELECT 'raw' AS stage, 'samples' AS "table", (SELECT count(*) FROM samples_raw) AS rows
  UNION ALL SELECT 'raw', 'devices', (SELECT count(*) FROM devices)
  UNION ALL SELECT 'processed', 'samples', (SELECT count(*) FROM samples)
  UNION ALL SELECT 'processed', 'devices', (SELECT count(*) FROM devices)
  UNION ALL SELECT 'database', 'samples', (SELECT count(*) FROM samples)
  UNION ALL SELECT 'database', 'devices', (SELECT count(*) FROM devices)
)
"""


# ------------------------------------------------------------ streaming


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_dir(spark, name)
    return f"{base}/output", f"{base}/checkpoint"


def _raw_samples(root: str) -> str:
    """The raw sample table, one file or a folder of part files."""
    return f"{root.rstrip('/')}/samples_raw.parquet"


def streaming_clean_samples(spark: SparkSession, root: str) -> DataFrame:
    """Raw samples cleaned as a file stream into an appended Parquet table; the table after all input."""
    output, checkpoint = _stream_dirs(spark, "stream-clean")
    stream_clean.stream_clean_samples(spark, _raw_samples(root), output, checkpoint).awaitTermination()
    return spark.read.parquet(output).select(*CLEAN_SAMPLE_NAMES)


STREAMING_CLEAN_SAMPLES_SQL = CLEAN_SAMPLES_SQL


def streaming_battery_by_charger_daily(spark: SparkSession, root: str) -> DataFrame:
    """The daily charger aggregate kept by a stream over the raw samples; its state after all input."""
    output, checkpoint = _stream_dirs(spark, "stream-charger")
    stream_daily.stream_battery_by_charger_daily(spark, _raw_samples(root), output, checkpoint).awaitTermination()
    return stream_daily.read_charger_daily_state(spark, output)


STREAMING_BATTERY_BY_CHARGER_DAILY_SQL = daily.BATTERY_BY_CHARGER_DAILY_SQL


def streaming_battery_level_daily(spark: SparkSession, root: str) -> DataFrame:
    """The daily level aggregate kept by a stream over the raw samples; its state after all input."""
    output, checkpoint = _stream_dirs(spark, "stream-level")
    stream_daily.stream_battery_level_daily(spark, _raw_samples(root), output, checkpoint).awaitTermination()
    return stream_daily.read_level_daily_state(spark, output)


STREAMING_BATTERY_LEVEL_DAILY_SQL = daily.BATTERY_LEVEL_DAILY_SQL


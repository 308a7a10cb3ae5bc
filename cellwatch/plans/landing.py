"""Typing the text feed of samples.

The landing feed carries every measure as text.  Parsing is a narrow,
JVM-side projection (regular expressions and safe casts), so it runs in the
scan's codegen stage and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.calendar import date_parts, to_calendar_date
from cellwatch.functions.parsing import parse_decimal, parse_device_id, parse_timestamp


def parse_landing_timestamps(landing: DataFrame) -> DataFrame:
    """Every landing row with ``id``, ``timestamp_text`` (as stored) and the parsed ``timestamp`` (null when invalid)."""
    return landing.select(
        "id", F.col("timestamp").alias("timestamp_text"), parse_timestamp("timestamp").alias("timestamp")
    )


def _typed_landing(landing: DataFrame) -> DataFrame:
    """The text feed parsed and filtered, keeping its sample ``id``."""
    typed = landing.select(
        "id",
        parse_timestamp("timestamp").alias("timestamp"),
        parse_device_id("device_id").alias("device_id"),
        "battery_state",
        "charger",
        parse_decimal("battery_level").alias("battery_level"),
        parse_decimal("cpu_usage").alias("cpu_usage"),
        parse_decimal("memory_free").alias("memory_free"),
        parse_decimal("memory_used").alias("memory_used"),
        "network_type",
    ).where(F.col("timestamp").isNotNull() & F.col("device_id").isNotNull())
    parts = date_parts("timestamp")
    return typed.select(
        "id",
        "timestamp",
        to_calendar_date("timestamp").alias("date"),
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["hour"].alias("hour"),
        *TYPED_COLUMNS[5:],
    )


# The 13 typed columns shared by both feeds, in order.
TYPED_COLUMNS = [
    "timestamp", "date", "year", "month", "hour", "device_id", "battery_state", "charger",
    "battery_level", "cpu_usage", "memory_free", "memory_used", "network_type",
]


def clean_landing_samples(landing: DataFrame) -> DataFrame:
    """Type the text feed into the 13-column cleaned table.

    Rows whose timestamp or device id cannot be parsed are dropped; repeats
    stay.  Measures that are not decimal numbers become null.  Text columns
    pass exactly as stored, untrimmed.
    """
    return _typed_landing(landing).select(*TYPED_COLUMNS)


def same_spelling(typed: DataFrame) -> DataFrame:
    """Battery states and chargers of the text feed spelled as in the raw feed: trimmed, states capitalised, chargers lower case."""
    state, charger = F.lower(F.btrim("battery_state")), F.lower(F.btrim("charger"))
    return typed.withColumns({"battery_state": F.concat(F.upper(F.substring(state, 1, 1)), F.substr(state, F.lit(2))), "charger": charger})


# DuckDB text that gives the states and chargers of a typed text feed the raw feed's spelling.
SAME_SPELLING_SQL = """REPLACE (upper(lower(trim(battery_state, ' '))[1]) || lower(trim(battery_state, ' '))[2:] AS battery_state,
           lower(trim(charger, ' ')) AS charger)"""


def unified_samples(samples: DataFrame, landing: DataFrame) -> DataFrame:
    """Both feeds in one typed table: ``feed`` ('raw' or 'landing'), ``id`` and the 13 typed columns.

    ``samples`` are cleaned raw samples; ``landing`` is the text feed as
    stored; its battery states and chargers get the raw feed's spelling.  Resent copies (equal ``id`` within a feed) are kept once; the
    shuffle is on (feed, id), which spreads evenly.
    """
    raw = samples.select(F.lit("raw").alias("feed"), "id", *TYPED_COLUMNS)
    text = same_spelling(_typed_landing(landing)).select(F.lit("landing").alias("feed"), "id", *TYPED_COLUMNS)
    return raw.unionByName(text).dropDuplicates(["feed", "id"])


# DuckDB text: the parsed timestamp of the trimmed text ``s`` (null unless it has the accepted shape and is real).
_PARSED_TIMESTAMP_SQL = r"""CASE WHEN regexp_full_match(coalesce(s, ''), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
   AND CAST(substr(s, 12, 2) AS INT) <= 23 AND CAST(substr(s, 15, 2) AS INT) <= 59
   AND CAST(substr(s, 18, 2) AS INT) <= 59
  THEN try(make_timestamp(CAST(substr(s, 1, 4) AS BIGINT), CAST(substr(s, 6, 2) AS BIGINT),
       CAST(substr(s, 9, 2) AS BIGINT), CAST(substr(s, 12, 2) AS BIGINT), CAST(substr(s, 15, 2) AS BIGINT),
       CAST(substr(s, 18, 2) AS DOUBLE)))
       + to_microseconds(CAST(rpad(coalesce(nullif(replace(replace(substr(s, 21), 'Z', ''), '.', ''), ''), '0'), 6, '0') AS BIGINT))
  END"""


def _number_sql(col: str) -> str:
    t = f"trim({col}, ' ')"
    return (
        rf"CASE WHEN regexp_full_match(coalesce({t}, ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


# DuckDB statement for parse_landing_timestamps over the view samples_landing.
PARSE_LANDING_TIMESTAMPS_SQL = f"""
WITH t AS (SELECT id, "timestamp" AS timestamp_text, trim("timestamp", ' ') AS s FROM samples_landing)
SELECT id, timestamp_text, {_PARSED_TIMESTAMP_SQL} AS "timestamp" FROM t
"""

# DuckDB statement of the typed text feed with its sample id, over the view samples_landing.
TYPED_LANDING_SQL = f"""
WITH t AS (SELECT *, trim("timestamp", ' ') AS s, trim(device_id, ' ') AS d FROM samples_landing),
p AS (
  SELECT id, {_PARSED_TIMESTAMP_SQL} AS ts,
         CASE WHEN regexp_full_match(coalesce(d, ''), '[0-9]+') THEN TRY_CAST(d AS BIGINT) END AS dev,
         battery_state, charger, {_number_sql("battery_level")} AS battery_level, {_number_sql("cpu_usage")} AS cpu_usage,
         {_number_sql("memory_free")} AS memory_free, {_number_sql("memory_used")} AS memory_used, network_type
  FROM t
)
SELECT id, ts AS "timestamp", CAST(ts AS DATE) AS date, CAST(year(ts) AS INTEGER) AS year,
       CAST(month(ts) AS INTEGER) AS month, CAST(hour(ts) AS INTEGER) AS hour, dev AS device_id, battery_state,
       charger, battery_level, cpu_usage, memory_free, memory_used, network_type
FROM p WHERE ts IS NOT NULL AND dev IS NOT NULL
"""

# DuckDB statement for clean_landing_samples over the view samples_landing.
CLEAN_LANDING_SAMPLES_SQL = f"SELECT * EXCLUDE (id) FROM ({TYPED_LANDING_SQL})"


def unified_samples_sql() -> str:
    """DuckDB statement for unified_samples over the views samples_raw and samples_landing."""
    from cellwatch.plans.sql_common import CLEANED_SAMPLES_CTE

    cols = ", ".join(f'"{c}"' for c in TYPED_COLUMNS)
    return CLEANED_SAMPLES_CTE + f""",
typed AS ({TYPED_LANDING_SQL}),
both_feeds AS (
  SELECT 'raw' AS feed, id, {cols} FROM samples
  UNION ALL SELECT 'landing' AS feed, id, {cols} FROM (SELECT * {SAME_SPELLING_SQL} FROM typed)
)
SELECT * FROM both_feeds QUALIFY row_number() OVER (PARTITION BY feed, id) = 1
"""


def feed_overlap_daily(samples: DataFrame, landing: DataFrame) -> DataFrame:
    """Per date: phones seen in both feeds, only in the raw feed, and only in the text feed.

    Each feed is first reduced to its distinct (date, phone) pairs, so a phone
    sending many samples is one row per day before the full outer join.
    """
    raw = samples.select("date", "device_id").distinct().withColumn("in_raw", F.lit(True))
    text = _typed_landing(landing).select("date", "device_id").distinct().withColumn("in_text", F.lit(True))
    both = raw.join(text, ["date", "device_id"], "full_outer")
    return both.groupBy("date").agg(
        F.count_if(F.col("in_raw").isNotNull() & F.col("in_text").isNotNull()).alias("both_feeds"),
        F.count_if(F.col("in_text").isNull()).alias("raw_only"),
        F.count_if(F.col("in_raw").isNull()).alias("text_only"),
    )


def feed_overlap_daily_sql() -> str:
    """DuckDB statement for feed_overlap_daily over the views samples_raw and samples_landing."""
    from cellwatch.plans.sql_common import CLEANED_SAMPLES_CTE

    return CLEANED_SAMPLES_CTE + f""",
typed AS ({TYPED_LANDING_SQL}),
r AS (SELECT DISTINCT date, device_id FROM samples),
t AS (SELECT DISTINCT date, device_id FROM typed)
SELECT coalesce(r.date, t.date) AS date,
       count_if(r.device_id IS NOT NULL AND t.device_id IS NOT NULL) AS both_feeds,
       count_if(t.device_id IS NULL) AS raw_only,
       count_if(r.device_id IS NULL) AS text_only
FROM r FULL OUTER JOIN t ON r.date = t.date AND r.device_id = t.device_id
GROUP BY 1
"""

"""Column layouts of the telemetry tables.

The raw sample table has 38 columns; cleaning adds four calendar columns and
renames four measures, giving 42.  Declared schemas are used wherever a reader
must not infer types (streams, CSV round trips).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 38 raw sample columns, in stored order, with their Spark SQL types.
RAW_SAMPLE_COLUMNS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("device_id", "bigint"),
    ("timestamp", "timestamp_ntz"),
    ("battery_state", "string"),
    ("charger", "string"),
    ("battery_level", "double"),
    ("health", "string"),
    ("voltage", "double"),
    ("temperature", "double"),
    ("usage", "double"),
    ("memory_active", "bigint"),
    ("memory_inactive", "bigint"),
    ("memory_free", "double"),
    ("memory_user", "double"),
    ("free", "bigint"),
    ("total", "bigint"),
    ("free_system", "bigint"),
    ("total_system", "bigint"),
    ("up_time", "bigint"),
    ("sleep_time", "bigint"),
    ("network_status", "string"),
    ("network_type", "string"),
    ("mobile_network_type", "string"),
    ("mobile_data_status", "string"),
    ("mobile_data_activity", "string"),
    ("wifi_status", "string"),
    ("wifi_signal_strength", "int"),
    ("wifi_link_speed", "int"),
    ("screen_on", "boolean"),
    ("screen_brightness", "int"),
    ("roaming_enabled", "boolean"),
    ("bluetooth_enabled", "boolean"),
    ("location_enabled", "boolean"),
    ("power_saver_enabled", "boolean"),
    ("nfc_enabled", "boolean"),
    ("developer_mode", "boolean"),
    ("timezone", "string"),
    ("country_code", "string"),
]

# The 9 columns of the phone dimension.
DEVICE_COLUMNS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("uuid", "string"),
    ("model", "string"),
    ("manufacturer", "string"),
    ("brand", "string"),
    ("os_version", "string"),
    ("is_root", "boolean"),
    ("created_at", "timestamp_ntz"),
    ("updated_at", "timestamp_ntz"),
]

# Measures renamed by cleaning: raw name -> cleaned name.
MEASURE_RENAMES: dict[str, str] = {
    "usage": "cpu_usage",
    "memory_user": "memory_used",
    "free": "storage_free",
    "total": "storage_total",
}

# Calendar columns that cleaning inserts after ``timestamp``.
CALENDAR_COLUMNS: list[tuple[str, str]] = [
    ("date", "date"),
    ("year", "int"),
    ("month", "int"),
    ("hour", "int"),
]

# The 13-column typed table documented for the text feed.
LANDING_CLEAN_COLUMNS: list[tuple[str, str]] = [
    ("timestamp", "timestamp_ntz"),
    ("date", "date"),
    ("year", "int"),
    ("month", "int"),
    ("hour", "int"),
    ("device_id", "bigint"),
    ("battery_state", "string"),
    ("charger", "string"),
    ("battery_level", "double"),
    ("cpu_usage", "double"),
    ("memory_free", "double"),
    ("memory_used", "double"),
    ("network_type", "string"),
]


_TYPES: dict[str, T.DataType] = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _struct(columns: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in columns])


def ddl(columns: list[tuple[str, str]]) -> str:
    """A DDL string such as ``id bigint, ts timestamp_ntz`` for a column list."""
    return ", ".join(f"`{n}` {t}" for n, t in columns)


RAW_SAMPLE_NAMES: list[str] = [n for n, _ in RAW_SAMPLE_COLUMNS]
DEVICE_NAMES: list[str] = [n for n, _ in DEVICE_COLUMNS]

CLEAN_SAMPLE_COLUMNS: list[tuple[str, str]] = (
    RAW_SAMPLE_COLUMNS[:3]
    + CALENDAR_COLUMNS
    + [(MEASURE_RENAMES.get(n, n), t) for n, t in RAW_SAMPLE_COLUMNS[3:]]
)
CLEAN_SAMPLE_NAMES: list[str] = [n for n, _ in CLEAN_SAMPLE_COLUMNS]

SAMPLES_RAW_DDL = ddl(RAW_SAMPLE_COLUMNS)
DEVICES_DDL = ddl(DEVICE_COLUMNS)
CLEAN_SAMPLES_DDL = ddl(CLEAN_SAMPLE_COLUMNS)


def samples_raw_schema() -> T.StructType:
    """Declared schema of the raw sample table (38 columns, all nullable)."""
    return _struct(RAW_SAMPLE_COLUMNS)


def devices_schema() -> T.StructType:
    """Declared schema of the phone dimension (9 columns, all nullable)."""
    return _struct(DEVICE_COLUMNS)


def clean_samples_schema() -> T.StructType:
    """Declared schema of cleaned samples (42 columns)."""
    return _struct(CLEAN_SAMPLE_COLUMNS)

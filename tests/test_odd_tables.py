"""The main queries on the odd tables (nulls, repeated rows, repeated keys) against their DuckDB statements."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same_rows
from tests.test_duckdb_statements import CASES

ODD_CASES = [
    "clean_samples", "brands_low_battery", "brands_long_uptime", "battery_by_charger_daily", "battery_level_daily",
    "charger_state_mix", "battery_level_trend", "round_metric", "reaggregate", "join_fact_dimension",
    "group_count_distinct", "top_k", "filter_threshold", "filter_non_empty", "samples_deduplicated",
    "device_daily_activity", "brand_discharge_rate", "clean_landing_samples", "cast_timestamp",
    "landing_battery_by_charger_daily", "null_profile", "cluster_key_candidates", "top_values", "export_csv",
    "column_summary", "unified_samples", "feed_overlap_daily",
    "charging_sessions", "late_arrival_share", "phone_retention", "enrich_samples", "quarantine_samples",
    "state_hours_daily", "clean_devices",
]


@pytest.fixture(scope="module")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_root):
    import duckdb

    con = duckdb.connect()
    for t in ("samples_raw", "devices", "samples_landing", "sample_receipts"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_root}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_tables(spark, odd_duck, odd_root, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, odd_root).collect(), odd_duck.sql(sql).fetchall())

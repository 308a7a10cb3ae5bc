"""Each query with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from cellwatch import entrypoints as E
from tests.conftest import assert_same_rows

# Query functions and the DuckDB statement that states their result.
CASES = {
    "clean_samples": (E.clean_samples, E.CLEAN_SAMPLES_SQL),
    "sql_over_temp_view": (E.sql_over_temp_view, E.SQL_OVER_TEMP_VIEW_SQL),
    "project_rename": (E.project_rename, E.PROJECT_RENAME_SQL),
    "brands_low_battery": (E.brands_low_battery, E.BRANDS_LOW_BATTERY_SQL),
    "brands_long_uptime": (E.brands_long_uptime, E.BRANDS_LONG_UPTIME_SQL),
    "battery_by_charger_daily": (E.battery_by_charger_daily, E.BATTERY_BY_CHARGER_DAILY_SQL),
    "battery_level_daily": (E.battery_level_daily, E.BATTERY_LEVEL_DAILY_SQL),
    "charger_state_mix": (E.charger_state_mix, E.CHARGER_STATE_MIX_SQL),
    "battery_level_trend": (E.battery_level_trend, E.BATTERY_LEVEL_TREND_SQL),
    "round_metric": (E.round_metric, E.ROUND_METRIC_SQL),
    "reaggregate": (E.reaggregate, E.REAGGREGATE_SQL),
    "share_of_total": (E.share_of_total, E.SHARE_OF_TOTAL_SQL),
    "filter_not_null": (E.filter_not_null, E.FILTER_NOT_NULL_SQL),
    "filter_equals": (E.filter_equals, E.FILTER_EQUALS_SQL),
    "filter_threshold": (E.filter_threshold, E.FILTER_THRESHOLD_SQL),
    "filter_non_empty": (E.filter_non_empty, E.FILTER_NON_EMPTY_SQL),
    "filter_date_range": (E.filter_date_range, E.FILTER_DATE_RANGE_SQL),
    "join_fact_dimension": (E.join_fact_dimension, E.JOIN_FACT_DIMENSION_SQL),
    "count_rows": (E.count_rows, E.COUNT_ROWS_SQL),
    "group_count": (E.group_count, E.GROUP_COUNT_SQL),
    "group_count_distinct": (E.group_count_distinct, E.GROUP_COUNT_DISTINCT_SQL),
    "group_avg": (E.group_avg, E.GROUP_AVG_SQL),
    "top_k": (E.top_k, E.TOP_K_SQL),
    "head_sample": (E.head_sample, E.HEAD_SAMPLE_SQL),
    "to_calendar_date": (E.to_calendar_date, E.TO_CALENDAR_DATE_SQL),
    "date_parts": (E.date_parts_query, E.DATE_PARTS_SQL),
    "seconds_to_hours": (E.seconds_to_hours_query, E.SECONDS_TO_HOURS_SQL),
    "samples_deduplicated": (E.samples_deduplicated, E.SAMPLES_DEDUPLICATED_SQL),
    "device_daily_activity": (E.device_daily_activity, E.DEVICE_DAILY_ACTIVITY_SQL),
    "brand_discharge_rate": (E.brand_discharge_rate, E.BRAND_DISCHARGE_RATE_SQL),
    "clean_landing_samples": (E.clean_landing_samples, E.CLEAN_LANDING_SAMPLES_SQL),
    "cast_timestamp": (E.cast_timestamp, E.CAST_TIMESTAMP_SQL),
    "landing_battery_by_charger_daily": (E.landing_battery_by_charger_daily, E.LANDING_BATTERY_BY_CHARGER_DAILY_SQL),
    "describe_schema": (E.describe_schema, E.DESCRIBE_SCHEMA_SQL),
    "null_profile": (E.null_profile, E.NULL_PROFILE_SQL),
    "partition_key_candidates": (E.partition_key_candidates, E.PARTITION_KEY_CANDIDATES_SQL),
    "cluster_key_candidates": (E.cluster_key_candidates, E.CLUSTER_KEY_CANDIDATES_SQL),
    "top_values": (E.top_values, E.TOP_VALUES_SQL),
    "export_csv": (E.export_csv, E.EXPORT_CSV_SQL),
    "column_summary": (E.column_summary, E.COLUMN_SUMMARY_SQL),
    "unified_samples": (E.unified_samples, E.UNIFIED_SAMPLES_SQL),
    "feed_overlap_daily": (E.feed_overlap_daily, E.FEED_OVERLAP_DAILY_SQL),
    "charging_sessions": (E.charging_sessions, E.CHARGING_SESSIONS_SQL),
    "state_hours_daily": (E.state_hours_daily, E.STATE_HOURS_DAILY_SQL),
    "clean_devices": (E.clean_devices, E.CLEAN_DEVICES_SQL),
    "late_arrival_share": (E.late_arrival_share, E.LATE_ARRIVAL_SHARE_SQL),
    "phone_retention": (E.phone_retention, E.PHONE_RETENTION_SQL),
    "enrich_samples": (E.enrich_samples, E.ENRICH_SAMPLES_SQL),
    "quarantine_samples": (E.quarantine_samples, E.QUARANTINE_SAMPLES_SQL),
}

# Ordered results: the row order is part of the answer.
ORDERED = {
    "order_by_keys": (E.order_by_keys, E.ORDER_BY_KEYS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, duck, sf_root, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, sf_root).collect(), duck.sql(sql).fetchall())


def test_level_trend_is_ordered(spark, duck, sf_root):
    rows = E.battery_level_trend(spark, sf_root).collect()
    keys = [(r.date, r.battery_state) for r in rows]
    assert keys == sorted(keys)
    assert_same_rows(rows, duck.sql(E.BATTERY_LEVEL_TREND_SQL).fetchall(), ordered=True)


def test_order_by_keys_order(spark, duck, sf_root):
    rows = E.order_by_keys(spark, sf_root).collect()
    keys = [(r.id, r.updated_at is not None, r.updated_at or 0) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1], k[2] if k[1] else 0))
    assert_same_rows(rows, duck.sql(E.ORDER_BY_KEYS_SQL).fetchall())


def test_brand_ties_break_by_code_point(spark, duck, sf_root):
    rows = E.brands_low_battery(spark, sf_root).collect()
    assert_same_rows(rows, duck.sql(E.BRANDS_LOW_BATTERY_SQL).fetchall(), ordered=True)


def test_daily_invariants(spark, sf_root):
    from pyspark.sql import functions as F

    charger = E.battery_by_charger_daily(spark, sf_root)
    assert charger.where(F.col("unique_devices") > F.col("records")).count() == 0
    mix = E.charger_state_mix(spark, sf_root)
    for row in mix.groupBy("charger").agg(F.sum("pct").alias("s")).collect():
        assert abs(row.s - 100) < 0.05 * 10

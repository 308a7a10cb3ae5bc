"""Hand-built rows on the query boundaries: thresholds, nulls, ties and a repeated device row."""

from __future__ import annotations

import datetime as dt

import pytest

from cellwatch.operators.projection import clean_samples
from cellwatch.plans import brands, daily
from cellwatch.schemas import RAW_SAMPLE_NAMES, devices_schema, samples_raw_schema
from tests.conftest import assert_same_rows

T = dt.datetime
# Made-up samples: id, device_id, timestamp, battery_state, charger, battery_level, up_time.
SAMPLES = [
    (1, 1, T(2024, 3, 1, 17, 59, 59), "Discharging", "unplugged", 15.0, 86400),
    (2, 1, T(2024, 3, 1, 9), "Discharging", "unplugged", 40.0, 90000),
    (3, 2, T(2024, 3, 1, 8), "Discharging", "unplugged", 5.0, 180000),
    (4, 3, T(2024, 3, 1, 8), "Discharging", "unplugged", 16.0, 86401),
    (5, 3, T(2024, 3, 2, 18), "Discharging", "unplugged", 1.0, None),
    (6, 4, T(2024, 3, 2, 8), "Discharging", "unplugged", 2.0, 100800),
    (7, 5, T(2024, 3, 2, 8), "Discharging", "unplugged", 3.0, 100800),
    (8, 99, T(2024, 3, 2, 8), "Discharging", "unplugged", 4.0, 100800),
    (9, 6, T(2024, 3, 2, 10), "Discharging", "unplugged", 7.0, 108000),
    (10, 7, T(2024, 3, 2, 11), "Discharging", "unplugged", 8.0, 144000),
    (11, 1, T(2024, 3, 1, 20), "Charging", "ac", None, 3600),
    (12, 2, T(2024, 3, 1, 21), "Charging", None, 50.0, 7200),
    (13, 2, T(2024, 3, 2, 21), None, "usb", 60.0, 7200),
    (14, 3, T(1970, 1, 3, 19, 27, 22), "Full", "ac", 100.0, 60),
    (15, None, T(2024, 3, 1, 1), "Discharging", "unplugged", 1.0, 90000),
    (16, 1, None, "Discharging", "unplugged", 1.0, 90000),
    (17, 3, T(2024, 3, 2, 12), "Discharging", "usb", 9.0, 90000),
    (18, 7, T(2024, 3, 2, 13), "Not charging", "usb", 80.0, 3600),
]
# Made-up devices: id and brand; id 2 is listed twice, 4 has an empty brand, 5 none.
DEVICES = [(1, "Acme"), (2, "Acme"), (2, "Acme"), (3, "Borealis"), (4, ""), (5, None), (6, "acme"), (7, "Cirrus"), (8, "Unused")]


def raw_frame(spark, rows):
    full = []
    for r in rows:
        values = dict(zip(["id", "device_id", "timestamp", "battery_state", "charger", "battery_level", "up_time"], r))
        full.append(tuple(values.get(n) for n in RAW_SAMPLE_NAMES))
    return spark.createDataFrame(full, samples_raw_schema())


@pytest.fixture(scope="module")
def samples(spark):
    return clean_samples(raw_frame(spark, SAMPLES))


@pytest.fixture(scope="module")
def devices(spark):
    return spark.createDataFrame([(i, None, None, None, b, None, None, None, None) for i, b in DEVICES], devices_schema())


def test_cleaning_drops_missing_time_or_device(samples):
    assert sorted(r.id for r in samples.collect()) == [i for i in range(1, 19) if i not in (15, 16)]


def test_brands_low_battery(samples, devices):
    rows = brands.brands_low_battery(samples, devices).collect()
    assert [tuple(r) for r in rows] == [("Acme", 2), ("Cirrus", 1), ("acme", 1)]


def test_brands_long_uptime_weighs_repeated_device_rows(samples, devices):
    rows = brands.brands_long_uptime(samples, devices).collect()
    assert [tuple(r) for r in rows] == [("Acme", 2, 41.7), ("Borealis", 1, 24.0), ("Cirrus", 1, 40.0)]


def test_battery_by_charger_daily(samples):
    expected = [
        (dt.date(1970, 1, 3), "ac", "Full", 1, 1, 100.0),
        (dt.date(2024, 3, 1), "ac", "Charging", 1, 1, None),
        (dt.date(2024, 3, 1), "unplugged", "Discharging", 4, 3, 19.0),
        (dt.date(2024, 3, 2), "unplugged", "Discharging", 6, 6, 4.17),
        (dt.date(2024, 3, 2), "usb", "Discharging", 1, 1, 9.0),
        (dt.date(2024, 3, 2), "usb", "Not charging", 1, 1, 80.0),
    ]
    assert_same_rows(daily.battery_by_charger_daily(samples).collect(), expected)


def test_battery_level_daily(samples):
    expected = [
        (dt.date(1970, 1, 3), "Full", 100.0, 0.0, 1, 1),
        (dt.date(2024, 3, 1), "Charging", 50.0, 2.0, 1, 1),
        (dt.date(2024, 3, 1), "Discharging", 19.0, 30.8, 4, 3),
        (dt.date(2024, 3, 2), "Discharging", 4.86, 29.8, 7, 6),
        (dt.date(2024, 3, 2), "Not charging", 80.0, 1.0, 1, 1),
    ]
    assert_same_rows(daily.battery_level_daily(samples).collect(), expected, ordered=True)


def test_charger_state_mix(samples):
    expected = [
        ("ac", "Charging", 1, 100.0),
        ("unplugged", "Discharging", 10, 100.0),
        ("usb", "Discharging", 1, 50.0),
        ("usb", "Not charging", 1, 50.0),
    ]
    mix = daily.charger_state_mix(daily.battery_by_charger_daily(samples), "2024-03-01", "2024-03-02")
    assert_same_rows(mix.collect(), expected)


def test_rounding_is_half_away_from_zero_on_the_exact_mean(spark):
    # Made-up levels whose mean is exactly 16.025 and -2.5: both round away from zero.
    rows = [(1, 1, T(2024, 1, 1), "Full", "ac", v, 1) for v in [16.0, 16.05]]
    rows += [(2, 2, T(2024, 1, 2), "Full", "ac", v, 1) for v in [-2.0, -3.0]]
    out = daily.battery_by_charger_daily(clean_samples(raw_frame(spark, rows))).orderBy("date").collect()
    assert [r.avg_battery_level for r in out] == [16.03, -2.5]


def test_nan_level_makes_mean_nan_and_is_not_null(spark):
    rows = [(1, 1, T(2024, 1, 1), "Full", "ac", float("nan"), 1), (2, 1, T(2024, 1, 1), "Full", "ac", 10.0, 1)]
    out = daily.battery_level_daily(clean_samples(raw_frame(spark, rows))).collect()
    assert len(out) == 1 and out[0].records == 2
    assert out[0].avg_battery_level != out[0].avg_battery_level


def test_uptime_hours_rounds_exact_quotient(spark):
    # 3 samples averaging 5580 s = 1.55 h exactly: rounds up to 1.6.
    rows = [(i, 1, T(2024, 1, 1), "Full", "ac", 1.0, s) for i, s in enumerate([5000, 5580, 6160])]
    out = daily.battery_level_daily(clean_samples(raw_frame(spark, rows))).collect()
    assert out[0].avg_uptime_hours == 1.6


def test_join_scans_the_facts_once(spark, samples, devices):
    from cellwatch.operators.joins import join_fact_dimension

    joined = join_fact_dimension(samples, devices, dim_cols=("brand",))
    assert joined.count() == 18
    assert joined._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1


def test_discharge_pairs_across_bucket_edges(spark, devices):
    from cellwatch.plans.discharge import brand_discharge_rate

    # Made-up discharging samples of phone 1 (brand Acme): pairs straddle the 10:00 bucket edge.
    rows = [
        (1, 1, T(2024, 3, 1, 9, 50), "Discharging", "unplugged", 50.0, 1),
        (2, 1, T(2024, 3, 1, 10, 20), "Discharging", "unplugged", 49.0, 1),
        (3, 1, T(2024, 3, 1, 10, 50), "Discharging", "unplugged", 47.0, 1),
        (3, 1, T(2024, 3, 1, 10, 50), "Discharging", "unplugged", 47.0, 1),
        (4, 1, T(2024, 3, 1, 12, 0), "Discharging", "unplugged", 40.0, 1),
        (5, 1, T(2024, 3, 1, 12, 30), "Charging", "ac", 60.0, 1),
        (6, 1, T(2024, 3, 1, 12, 45), "Discharging", "unplugged", 39.0, 1),
    ]
    out = brand_discharge_rate(clean_samples(raw_frame(spark, rows)), devices).collect()
    # Pairs: 9:50->10:20 (1 lost) and 10:20->10:50 (2 lost), 3 in one hour.  10:50->12:00 is over an
    # hour, and a charging sample lies between 12:00 and 12:45.
    assert [tuple(r) for r in out] == [("Acme", 1, 2, 3.0)]


def test_top_k_breaks_ties_at_the_cut(spark):
    from cellwatch.operators.aggregates import group_count
    from cellwatch.operators.ordering import top_k

    # Made-up phones: 9 and 4 tie for third place with 2 samples each.
    ids = [7, 7, 7, 5, 5, 5, 9, 9, 4, 4, 1]
    df = spark.createDataFrame([(i,) for i in ids], "device_id bigint")
    out = top_k(group_count(df, ["device_id"]), "records", 3, tie_break=("device_id",)).collect()
    assert [tuple(r) for r in out] == [(5, 3), (7, 3), (4, 2)]


def test_date_range_bounds_are_inclusive_and_optional(spark):
    from cellwatch.operators.filters import filter_date_range

    days = [dt.date(2023, 3, 31), dt.date(2023, 4, 1), dt.date(2023, 6, 30), dt.date(2023, 7, 1), None]
    df = spark.createDataFrame([(d,) for d in days], "date date")
    def kept(start, end):
        return sorted(r.date for r in filter_date_range(df, start, end).collect())
    assert kept("2023-04-01", "2023-06-30") == [dt.date(2023, 4, 1), dt.date(2023, 6, 30)]
    assert kept(None, "2023-04-01") == [dt.date(2023, 3, 31), dt.date(2023, 4, 1)]
    assert kept("2023-06-30", None) == [dt.date(2023, 6, 30), dt.date(2023, 7, 1)]
    assert len(kept(None, None)) == 4


def test_group_avg_skips_nulls_and_keeps_nan(spark):
    from cellwatch.operators.aggregates import group_avg

    rows = [("ac", 10.0), ("ac", None), ("ac", 20.0), ("usb", None), ("wireless", float("nan")), ("wireless", 1.0), (None, -1.0)]
    df = spark.createDataFrame(rows, "charger string, battery_level double")
    out = {r.charger: r.avg_battery_level for r in group_avg(df, ["charger"], "battery_level", "avg_battery_level").collect()}
    assert out["ac"] == 15.0 and out["usb"] is None and out[None] == -1.0
    assert out["wireless"] != out["wireless"]


def test_reaggregate_weighs_each_day_once(spark):
    from cellwatch.operators.aggregates import reaggregate

    rows = [(dt.date(2024, 1, 1), "ac", "Full", 10, 50.0), (dt.date(2024, 1, 2), "ac", "Full", 1, 100.0), (dt.date(2024, 1, 3), "ac", "Full", 5, None)]
    df = spark.createDataFrame(rows, "date date, charger string, battery_state string, records bigint, avg_battery_level double")
    out = reaggregate(df, ["charger", "battery_state"], sums=["records"], avgs=["avg_battery_level"]).collect()
    assert [tuple(r) for r in out] == [("ac", "Full", 16, 75.0)]


def test_daily_activity_ignores_impossible_levels(spark):
    from cellwatch.plans.activity import device_daily_activity

    # Made-up levels of one phone on one day.
    rows = [(i, 1, T(2024, 3, 1, 9, i), "Full", "ac", level, 1) for i, level in enumerate([-1.0, 20.0, float("nan"), 80.0, None])]
    out = device_daily_activity(clean_samples(raw_frame(spark, rows))).collect()
    assert [(r.records, r.min_battery_level, r.max_battery_level) for r in out] == [(5, 20.0, 80.0)]

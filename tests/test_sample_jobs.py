"""Arrivals, charging sessions, phone facts and quarantine on small tables with odd rows."""

from __future__ import annotations

import datetime as dt

import pytest

from cellwatch import tables
from cellwatch.jobs import compare_copies, quarantine_samples
from cellwatch.jobs.merge import _not_held
from cellwatch.operators.projection import clean_samples
from cellwatch.plans.arrivals import late_arrival_share, phone_retention
from cellwatch.plans.enriched import enrich_samples
from cellwatch.plans.phones import clean_devices
from cellwatch.plans.sessions import charging_sessions
from cellwatch.plans.state_hours import state_hours_daily
from cellwatch.schemas import RAW_SAMPLE_NAMES, devices_schema, samples_raw_schema
from cellwatch.session import session_conf
from tests.conftest import assert_same_rows, data_root

T0 = dt.datetime(2023, 5, 1, 23, 0)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


@pytest.fixture
def raw(spark):
    """Raw samples from (id, device_id, timestamp, battery_state, battery_level); other columns are null."""

    def make(rows):
        blank = dict.fromkeys(RAW_SAMPLE_NAMES)
        names = ("id", "device_id", "timestamp", "battery_state", "battery_level")
        return spark.createDataFrame([{**blank, **dict(zip(names, r))} for r in rows], samples_raw_schema())

    return make


def receipts(spark, rows):
    return spark.createDataFrame(rows, "sample_id bigint, received_at timestamp_ntz")


def test_sessions_cross_midnight_and_end_at_gaps_and_other_states(spark, raw):
    rows = [
        (1, 7, at(0), "Charging", None), (2, 7, at(50), "Charging", 40.0), (3, 7, at(110), "Charging", 60.0),
        (3, 7, at(110), "Charging", 60.0), (4, 7, at(111), None, 61.0), (5, 7, at(112), "Charging", float("nan")),
        (6, 7, at(172), "Charging", 101.0), (7, 7, at(233), "Charging", 70.0),
        # Two days apart, each the only run of its day; and a phone that never charges.
        (8, 8, at(0), "Charging", 5.0), (9, 8, at(2880), "Charging", 6.0), (10, 9, at(0), "Full", 100.0), (11, None, at(0), "Charging", 1.0),
    ]
    got = charging_sessions(clean_samples(raw(rows))).collect()
    assert_same_rows(got, [
        (1, 7, at(0), at(110), 3, 40.0, 60.0), (5, 7, at(112), at(172), 2, None, None), (7, 7, at(233), at(233), 1, 70.0, 70.0),
        (8, 8, at(0), at(0), 1, 5.0, 5.0), (9, 8, at(2880), at(2880), 1, 6.0, 6.0),
    ])


def test_first_and_last_run_of_one_day_stay_apart(spark, raw):
    rows = [(i, 1, at(60 + i), "Full" if i == 3 else "Charging", 50.0) for i in range(1, 6)]
    assert [(r.session_id, r.samples) for r in charging_sessions(clean_samples(raw(rows))).orderBy("session_id").collect()] == [(1, 2), (4, 2)]


def test_a_session_can_last_for_days(spark, raw):
    rows = [(i, 1, at(50 * i), "Charging", 1.0 * (i % 100)) for i in range(200)]
    got = charging_sessions(clean_samples(raw(rows))).collect()
    assert_same_rows(got, [(0, 1, at(0), at(50 * 199), 200, 0.0, 99.0)])


def test_state_hours_split_at_midnight_and_stop_at_gaps(raw):
    from pyspark.sql import functions as F

    rows = [
        (1, 7, at(30), "Charging", None), (1, 7, at(30), "Charging", None), (2, 7, at(90), "Charging", None), (3, 7, at(105), None, None),
        (4, 7, at(120), "Full", None), (5, 7, at(181), "Full", None), (6, 7, at(181), "Full", None), (7, 8, at(30), "Charging", None), (8, 8, at(60), "Full", None),
    ]
    cleaned = clean_samples(raw(rows)).withColumn("charger", F.lit("ac"))
    first, second = dt.date(2023, 5, 1), dt.date(2023, 5, 2)
    assert_same_rows(state_hours_daily(cleaned).collect(), [(first, "ac", "Charging", 1.0, 2), (second, "ac", "Charging", 0.75, 1)])
    assert state_hours_daily(cleaned.limit(0)).collect() == []


def test_clean_devices_keeps_the_latest_row_and_one_spelling(spark):
    def phone(i, brand, os_version=None, created=None, updated=None):
        return (i, None, None, None, brand, os_version, None, created, updated)

    rows = [
        phone(1, "Old", "9", at(0), at(5)), phone(1, "Ørbit\u00a0", "8", at(9), None), phone(2, "ØRBIT"), phone(3, " Ørbit"), phone(3, " Ørbit"),
        phone(4, "Ze\u0301phyr"), phone(5, "ZÉPHYR"), phone(6, " \t"), phone(7, None), phone(8, "Two  Words", "1"), phone(8, "Z", None), phone(9, "two words"),
    ]
    devices = spark.createDataFrame(rows, devices_schema())
    got = {r.id: r.brand for r in clean_devices(devices).collect()}
    assert got == {1: "Ørbit", 2: "Ørbit", 3: "Ørbit", 4: "ZÉPHYR", 5: "ZÉPHYR", 6: None, 7: None, 8: "Two  Words", 9: "two words"}
    assert clean_devices(devices.limit(0)).collect() == []


def test_compare_copies_finds_each_kind_of_difference(spark, tmp_path):
    nan, day, later = float("nan"), dt.date(2023, 5, 1), dt.date(2023, 5, 2)
    make = lambda rows: spark.createDataFrame(rows, "id bigint, date date, x double, y double")
    first = make([(1, day, None, 1.0), (2, day, nan, None), (3, day, nan, 1.0), (4, day, 0.0, 1.0), (5, later, 1.0, 1.0), (6, later, 1.0, 1.0)])
    second = make([(1, day, 1.0, None), (2, day, nan, None), (3, day, None, 1.0), (4, day, -0.0, 1.0), (4, day, 0.0, 1.0), (6, day, 1.0, 1.0), (7, None, 1.0, 1.0)])
    got = compare_copies(first, second, str(tmp_path / "out")).collect()
    assert_same_rows(got, [(day, 4, 5, 0, 0, 1, 2), (later, 2, 1, 1, 0, 0, 1), (None, 0, 1, 0, 1, 0, 0)])
    stored = {r.id: r.kinds for r in spark.read.parquet(str(tmp_path / "out/differences")).collect()}
    assert stored == {1: ["changed"], 3: ["changed"], 4: ["doubled"], 5: ["missing"], 6: ["changed"], 7: ["extra"]}
    with pytest.raises(ValueError):
        compare_copies(first, second.drop("y"), str(tmp_path / "other"))


def test_late_share_counts_only_more_than_a_day(spark, raw):
    day = 1440
    samples = raw([(1, 1, at(0), None, None), (2, 1, at(0), None, None), (3, None, dt.datetime(1970, 1, 2), None, None), (4, 1, None, None, None), (5, 1, at(9 * day), None, None)])
    log = receipts(spark, [(1, at(day)), (2, at(day + 1)), (2, at(5 * day)), (2, None), (3, at(day)), (4, at(day)), (5, at(day)), (99, at(day))])
    # Exactly a day is not late; a minute more is; so is a reset clock; a clock ahead is not.
    assert_same_rows(late_arrival_share(samples, log).collect(), [(dt.date(2023, 5, 2), 4, 2, 1, 0.5)])
    assert late_arrival_share(samples.limit(0), log).collect() == []


def test_retention_lets_phones_pause(spark, raw):
    samples = raw([(i, phone, None, None, None) for i, phone in enumerate((1, 1, 1, 2, 2, None))])
    log = receipts(spark, list(enumerate([dt.datetime(2022, 12, 31), dt.datetime(2023, 2, 1), dt.datetime(2023, 2, 2), dt.datetime(2022, 12, 1), None, dt.datetime(2023, 1, 1)])))
    assert_same_rows(phone_retention(samples, log).collect(), [(dt.date(2022, 12, 1), 0, 2, 1.0), (dt.date(2022, 12, 1), 2, 1, 0.5)])


def phones(spark, rows):
    names = "id bigint, updated_at timestamp_ntz, created_at timestamp_ntz, os_version string, brand string, model string"
    return spark.createDataFrame(rows, names)


def test_facts_as_they_stood(spark, raw):
    devices = phones(spark, [
        (1, at(10), at(0), "9", "b", "m"), (1, at(10), at(0), "10", None, "z"), (1, None, at(5), "8", "b", "m"),
        (2, None, None, "7", "x", None), (2, at(10), None, "8", "x", None), (2, at(10), None, "8", "x", None),
    ])
    samples = raw([(1, 1, at(0), None, None), (2, 1, at(9), None, None), (3, 1, at(10), None, None), (4, 2, at(1), None, None), (5, 2, at(11), None, None), (5, 2, at(11), None, None), (6, 3, at(0), None, None)])
    rows = enrich_samples(clean_samples(samples), devices).select("id", "brand", "model", "os_version").collect()
    assert_same_rows(rows, [(1, "b", "m", "8"), (2, "b", "m", "8"), (3, "b", "m", "9"), (4, "x", None, "7"), (5, "x", None, "8"), (6, None, None, None)])


def test_a_phone_with_most_samples_is_split(spark, tmp_path):
    """Without a broadcast, the join divides the partition of a phone with most of the samples."""
    root = data_root("sf0.01")
    many = tables.cleaned_samples(spark, root).selectExpr("* except (device_id)", "if(id % 10 < 7, 3, device_id) as device_id")
    devices = tables.devices(spark, root)
    expected = enrich_samples(many, devices).count()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        wide = enrich_samples(many, devices)
        assert len(wide.collect()) == expected
        assert "SortMergeJoin(skew=true)" in wide._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_quarantine_splits_all_rows(spark, raw, tmp_path):
    ok = (1, 1, at(0), None, 50.0)
    rows = [ok, ok, (2, 1, None, None, None), (3, None, dt.datetime(1970, 1, 1), None, -1.0), (4, 5, at(0), None, float("nan")), (5, 1, at(0), None, 100.0), (6, None, None, None, 100.5)]
    devices = phones(spark, [(1, None, None, None, None, None)] * 2)
    passed, held = quarantine_samples(raw(rows), devices, str(tmp_path / "checked"))
    assert_same_rows(held.select("id", "reasons").collect(), [(2, "no_time"), (3, "no_device,bad_level,reset_clock"), (4, "unknown_device,bad_level"), (6, "no_time,no_device,bad_level")])
    assert held.columns == [*RAW_SAMPLE_NAMES, "reasons"]
    assert_same_rows(passed.collect(), raw([ok, ok, (5, 1, at(0), None, 100.0)]).collect())
    for part in quarantine_samples(raw([]), devices, str(tmp_path / "checked")):
        assert part.count() == 0


def test_quarantine_fails_where_rows_are_missing(spark, raw, tmp_path, monkeypatch):
    monkeypatch.setattr("cellwatch.jobs.quarantine.check_samples", lambda raw, devices: raw.selectExpr("*", "'x' AS reasons").where("id > 1"))
    with pytest.raises(RuntimeError, match="0 passed and 1 quarantined rows of 2"):
        quarantine_samples(raw([(1, 1, at(0), None, None), (2, 1, at(0), None, None)]), phones(spark, []), str(tmp_path / "checked"))


def test_merge_shuffles_whole_samples_once(spark, capsys):
    samples = clean_samples(tables.samples_raw(spark, data_root("sf0.001")))
    with session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        _not_held(samples, samples.where("id % 2 = 0")).explain()
    plan = capsys.readouterr().out
    # One shuffle of the new samples and one of the ids held.
    assert plan.count("Exchange hashpartitioning(") == 2

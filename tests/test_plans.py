"""Physical plans: filters reach the scans, scans read only needed columns, shuffles stay few."""

from __future__ import annotations

import re

from cellwatch import entrypoints as E


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def exchanges(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, flags=re.M))


def test_cleaning_is_narrow(spark, sf_root, capsys):
    plan = plan_of(E.clean_samples(spark, sf_root), capsys)
    assert exchanges(plan) == 0
    assert "IsNotNull(timestamp), IsNotNull(device_id)" in plan


def test_brand_ranking_pushes_filters_and_prunes(spark, sf_root, capsys):
    plan = plan_of(E.brands_low_battery(spark, sf_root), capsys)
    assert "EqualTo(battery_state,Discharging)" in plan and "EqualTo(charger,unplugged)" in plan
    assert "LessThanOrEqual(battery_level,15.0)" in plan
    samples_schema, devices_schema = read_schemas(plan)
    assert samples_schema == "device_id:bigint,timestamp:timestamp_ntz,battery_state:string,charger:string,battery_level:double"
    assert devices_schema == "id:bigint,brand:string"
    assert "TakeOrderedAndProject" in plan
    assert "Sort " not in plan


def test_daily_view_reads_five_columns_in_one_scan(spark, sf_root, capsys):
    plan = plan_of(E.battery_by_charger_daily(spark, sf_root), capsys)
    schemas = read_schemas(plan)
    assert len(schemas) == 1
    assert set(c.split(":")[0] for c in schemas[0].split(",")) == {
        "device_id", "timestamp", "charger", "battery_state", "battery_level"
    }
    assert exchanges(plan) == 2
    assert "Expand" not in plan


def test_top_k_and_preview_do_not_sort_everything(spark, sf_root, capsys):
    for df in (E.top_k(spark, sf_root), E.head_sample(spark, sf_root)):
        plan = plan_of(df, capsys)
        assert "TakeOrderedAndProject" in plan
        assert "rangepartitioning" not in plan


def test_tile_date_range_reaches_the_scan(spark, sf_root, capsys):
    plan = plan_of(E.charger_state_mix(spark, sf_root), capsys)
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "GreaterThanOrEqual(timestamp,2023-04-01T00:00)" in pushed
    assert "LessThan(timestamp,2023-07-01T00:00)" in pushed
    assert len(read_schemas(plan)) == 1


def test_discharge_window_is_split_by_time_bucket(spark, sf_root, capsys):
    plan = plan_of(E.brand_discharge_rate(spark, sf_root), capsys)
    partitionings = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert any(p.startswith("device_id") and "bucket" in p for p in partitionings)
    assert "Window" in plan

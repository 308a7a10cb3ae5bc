"""End-to-end jobs on the smallest tables, each run twice to show a rerun changes nothing."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellwatch import tables
from cellwatch.jobs import build_warehouse, explore_dataset
from cellwatch.plans.daily import battery_by_charger_daily, battery_level_daily
from tests.conftest import data_root


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.001")


def test_build_warehouse_publishes_once(spark, root, tmp_path):
    processed = tmp_path / "processed"
    (processed / "samples").mkdir(parents=True)
    (processed / "devices").mkdir(parents=True)
    clean = tables.cleaned_samples(spark, root).withColumn("part", F.pmod("id", F.lit(3)))
    for n in range(3):
        clean.where(F.col("part") == n).drop("part").coalesce(1).write.parquet(str(tmp_path / f"tmp{n}"))
        src = next((tmp_path / f"tmp{n}").glob("part-*.parquet"))
        src.rename(processed / "samples" / f"part-{n:04d}.parquet")
    pq.write_table(pq.read_table(f"{root}/devices.parquet"), processed / "devices" / "part-0000.parquet")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS t_wh LOCATION '{tmp_path}/db'")
    args = (spark, str(processed / "samples"), str(processed / "devices"), str(tmp_path / "lake"), "t_wh")
    build_warehouse(*args)
    rows = {r.object: (r.kind, r.rows) for r in build_warehouse(*args).collect()}
    samples = tables.cleaned_samples(spark, root)
    n_dev = pq.read_table(f"{root}/devices.parquet").num_rows
    assert rows == {
        "samples_external": ("external", samples.count()),
        "devices_external": ("external", n_dev),
        "samples": ("table", samples.count()),
        "devices": ("table", n_dev),
        "v_battery_by_charger_daily": ("view", battery_by_charger_daily(samples).count()),
        "v_battery_level_daily": ("view", battery_level_daily(samples).count()),
    }
    assert len(list((tmp_path / "lake" / "samples").glob("*.parquet"))) == 3
    assert "source_file" not in spark.table("t_wh.samples").columns


def test_explore_dataset_reports_every_section(spark, root):
    report = explore_dataset(spark, root, {"samples_raw": tables.samples_raw(spark, root), "devices": tables.devices(spark, root)})
    sections = {(r.section, r.table) for r in report.select("section", "table").distinct().collect()}
    for table in ("samples_raw", "devices"):
        for section in ("schema", "null_pct", "partition_key", "cluster_key", "top_value"):
            assert (section, table) in sections
    assert ("files", "") in sections
    rows = {r.item: r.value for r in report.where("section = 'file_rows'").collect()}
    assert rows["devices.parquet"] == str(tables.devices(spark, root).count())

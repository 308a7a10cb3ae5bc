"""Round trips through every sink, run twice where a rerun must not duplicate rows."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellwatch import tables
from cellwatch.schemas import CLEAN_SAMPLE_NAMES, DEVICE_NAMES
from cellwatch.sinks import tables as TS
from tests.conftest import assert_same_rows, data_root


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.001")


@pytest.fixture(scope="module")
def cleaned(spark, root):
    return tables.cleaned_samples(spark, root)


def physical_plan(df, capsys) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_partitioned_table_prunes_and_replaces(spark, cleaned, tmp_path, capsys):
    db = "t_ctas"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{tmp_path}/db'")
    TS.ctas_partitioned_clustered(cleaned, f"{db}.samples")
    table = TS.ctas_partitioned_clustered(cleaned, f"{db}.samples")
    assert_same_rows(table.select(*CLEAN_SAMPLE_NAMES).collect(), cleaned.collect())
    dates = {r.date for r in cleaned.select("date").distinct().collect()}
    folders = [d for d in os.listdir(tmp_path / "db" / "samples") if d.startswith("date=")]
    assert len(folders) == len(dates)
    one_day = table.where(F.col("date") == dt.date(2023, 4, 2))
    plan = physical_plan(one_day, capsys)
    assert "PartitionFilters: [isnotnull(date" in plan and "2023-04-02" in plan
    for folder in folders:
        for f in glob.glob(str(tmp_path / "db" / "samples" / folder / "*.parquet")):
            rows = pq.read_table(f, columns=["battery_state", "charger"]).to_pylist()
            keys = [((r["battery_state"] is not None, r["battery_state"] or ""), (r["charger"] is not None, r["charger"] or "")) for r in rows]
            assert keys == sorted(keys)


def test_clustered_table_sorted_by_brand(spark, root, tmp_path):
    db = "t_clustered"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{tmp_path}/db'")
    devices = tables.devices(spark, root)
    TS.ctas_clustered(devices, f"{db}.devices")
    table = TS.ctas_clustered(devices, f"{db}.devices")
    assert_same_rows(table.select(*DEVICE_NAMES).collect(), devices.collect())
    brands = []
    for f in sorted(glob.glob(str(tmp_path / "db" / "devices" / "part-*.parquet"))):
        brands += [b for b in pq.read_table(f, columns=["brand"]).column("brand").to_pylist()]
    keys = [(b is not None, (b or "").encode("utf-8")) for b in brands]
    assert keys == sorted(keys)


def test_view_reads_the_replaced_base_table(spark, cleaned, tmp_path):
    from cellwatch.jobs.warehouse import V_BATTERY_BY_CHARGER_DAILY
    from cellwatch.plans.daily import battery_by_charger_daily

    db = "t_view"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{tmp_path}/db'")
    cleaned.write.mode("overwrite").format("parquet").saveAsTable(f"{db}.samples")
    sql = V_BATTERY_BY_CHARGER_DAILY.format(samples=f"{db}.samples")
    TS.create_or_replace_view(spark, f"{db}.v", sql)
    view = TS.create_or_replace_view(spark, f"{db}.v", sql)
    assert_same_rows(view.collect(), battery_by_charger_daily(cleaned).collect())
    fewer = cleaned.where(F.col("charger") == "ac")
    fewer.write.mode("overwrite").format("parquet").saveAsTable(f"{db}.samples")
    assert_same_rows(spark.table(f"{db}.v").collect(), battery_by_charger_daily(fewer).collect())
    persistent = {r.viewName for r in spark.sql(f"SHOW VIEWS IN {db}").collect() if not r.isTemporary}
    assert persistent == {"v"}


def test_range_partitioned_table_refuses_missing_keys(spark, root, tmp_path):
    raw = tables.samples_raw(spark, root)
    back, refused = TS.range_partitioned_table(raw, str(tmp_path / "monthly"))
    missing = raw.where(F.col("timestamp").isNull() | F.col("device_id").isNull()).count()
    assert refused == missing and back.count() == raw.count() - missing
    months = [d for d in os.listdir(tmp_path / "monthly") if d.startswith("part=")]
    expected = raw.where(F.col("timestamp").isNotNull() & F.col("device_id").isNotNull()).select(
        F.date_trunc("month", "timestamp")
    ).distinct().count()
    assert len(months) == expected
    sample = back.where(F.col("device_id").isNotNull()).orderBy("timestamp").first()
    assert sample.timestamp is not None and isinstance(sample.device_id, str)
    first_file = sorted(glob.glob(str(tmp_path / "monthly" / "part=*" / "*.parquet")))[0]
    column = pq.ParquetFile(first_file).metadata.row_group(0).column(0)
    assert column.physical_type == "INT64" and column.statistics.has_min_max

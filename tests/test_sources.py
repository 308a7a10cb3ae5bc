"""Readers over folders the test builds: part files, globs, first-n scans and external tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from cellwatch.sources import catalog, parquet
from tests.conftest import assert_same_rows, data_root


@pytest.fixture(scope="module")
def raw():
    return pq.read_table(f"{data_root('sf0.001')}/samples_raw.parquet")


def write_parts(raw, folder, parts=6):
    folder.mkdir(parents=True, exist_ok=True)
    ids = raw.column("id").to_pylist()
    for n in range(parts):
        pq.write_table(raw.filter([i % parts == n for i in ids]), folder / f"part-{n:04d}.parquet")


def test_scan_dir_reads_every_part(spark, raw, tmp_path):
    write_parts(raw, tmp_path / "samples")
    (tmp_path / "samples" / "_SUCCESS").write_text("")
    df = parquet.scan_parquet_dir(spark, str(tmp_path / "samples"))
    assert df.columns == raw.column_names
    assert_same_rows(df.collect(), [tuple(r.values()) for r in raw.to_pylist()])


def test_glob_recursive_and_not(spark, raw, tmp_path):
    folder = tmp_path / "samples"
    write_parts(raw, folder)
    (folder / "late").mkdir()
    (folder / "part-0005.parquet").rename(folder / "late" / "part-0005.parquet")
    (folder / "notes.txt").write_text("not parquet")
    deep = parquet.scan_parquet_glob(spark, str(folder), "*.parquet", recursive=True, with_file_name=True)
    assert deep.count() == raw.num_rows
    names = {r.file_name for r in deep.select("file_name").distinct().collect()}
    assert names == {f"part-{n:04d}.parquet" for n in range(6)}
    shallow = parquet.scan_parquet_glob(spark, str(folder), "*.parquet", recursive=False)
    assert shallow.count() == sum(1 for i in raw.column("id").to_pylist() if i % 6 != 5)


def test_first_n_files_in_name_order(spark, raw, tmp_path):
    folder = tmp_path / "samples"
    write_parts(raw, folder)
    ids = raw.column("id").to_pylist()
    assert parquet.scan_first_n_files(spark, str(folder), 4).count() == sum(1 for i in ids if i % 6 < 4)
    assert parquet.scan_first_n_files(spark, str(folder), 50).count() == raw.num_rows


def test_first_n_files_fails_without_parquet(spark, tmp_path):
    empty = tmp_path / "empty"
    empty.mkdir()
    (empty / "notes.txt").write_text("no tables here")
    with pytest.raises(FileNotFoundError):
        parquet.scan_first_n_files(spark, str(empty), 3)
    with pytest.raises(FileNotFoundError):
        parquet.scan_first_n_files(spark, str(tmp_path / "missing"), 3)


def test_external_table_sees_new_files_after_refresh_and_drop_keeps_files(spark, raw, tmp_path):
    folder = tmp_path / "lake"
    write_parts(raw, folder)
    hidden = tmp_path / "hidden"
    hidden.mkdir()
    (folder / "part-0005.parquet").rename(hidden / "part-0005.parquet")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS t_ext LOCATION '{tmp_path}/db'")
    catalog.external_table(spark, "t_ext.samples", str(folder))
    table = catalog.external_table(spark, "t_ext.samples", str(folder))
    before = table.count()
    (hidden / "part-0005.parquet").rename(folder / "part-0005.parquet")
    assert catalog.refresh_table(spark, "t_ext.samples").count() == raw.num_rows > before
    spark.sql("DROP TABLE t_ext.samples")
    assert (folder / "part-0005.parquet").exists()


def test_sql_over_temp_view_replaces_name(spark):
    first = spark.createDataFrame([(1,)], "x int")
    second = spark.createDataFrame([(2,), (3,)], "x int")
    assert catalog.sql_over_temp_view(spark, "SELECT count(*) FROM t_view_name", t_view_name=first).first()[0] == 1
    assert catalog.sql_over_temp_view(spark, "SELECT count(*) FROM t_view_name", t_view_name=second).first()[0] == 2

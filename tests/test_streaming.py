"""Streams over files that arrive in two waves, with a stop and a restart in between."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from cellwatch import entrypoints as E
from cellwatch import tables
from cellwatch.operators.projection import clean_samples
from cellwatch.plans.daily import battery_by_charger_daily, battery_level_daily
from cellwatch.streaming import clean as SC
from cellwatch.streaming import daily as SD
from tests.conftest import assert_same_rows, data_root


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.001")


def split_files(root, folder, waves):
    """Write samples_raw as numbered files; wave w gets the files with n % waves == w."""
    raw = pq.read_table(f"{root}/samples_raw.parquet")
    ids = raw.column("id").to_pylist()
    paths = {w: [] for w in range(waves)}
    for n in range(6):
        target = folder / f"part-{n:04d}.parquet"
        paths[n % waves].append((raw.filter([i % 6 == n for i in ids]), target))
    return paths


def write_wave(paths):
    for table, target in paths:
        pq.write_table(table, target)


def test_clean_stream_survives_restart(spark, root, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    waves = split_files(root, src, 2)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    write_wave(waves[0])
    SC.stream_clean_samples(spark, str(src), out, ckpt).awaitTermination()
    first = spark.read.parquet(out).count()
    write_wave(waves[1])
    SC.stream_clean_samples(spark, str(src), out, ckpt).awaitTermination()
    SC.stream_clean_samples(spark, str(src), out, ckpt).awaitTermination()
    expected = clean_samples(tables.samples_raw(spark, root))
    assert 0 < first < expected.count()
    assert_same_rows(spark.read.parquet(out).collect(), expected.collect())


@pytest.mark.parametrize("kind,snapshot_every", [("charger", 20), ("level", 20), ("charger", 1), ("level", 2)])
def test_daily_stream_counts_late_rows_once(spark, root, tmp_path, kind, snapshot_every):
    src = tmp_path / "src"
    src.mkdir()
    waves = split_files(root, src, 3)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    start = SD.stream_battery_by_charger_daily if kind == "charger" else SD.stream_battery_level_daily
    read = SD.read_charger_daily_state if kind == "charger" else SD.read_level_daily_state
    for w in range(3):
        write_wave(waves[w])
        start(spark, str(src), out, ckpt, snapshot_every=snapshot_every).awaitTermination()
    start(spark, str(src), out, ckpt, snapshot_every=snapshot_every).awaitTermination()
    cleaned = clean_samples(tables.samples_raw(spark, root))
    expected = battery_by_charger_daily(cleaned) if kind == "charger" else battery_level_daily(cleaned, ordered=False)
    assert_same_rows(read(spark, out).collect(), expected.collect())


def test_reader_starts_from_the_newest_snapshot(spark, root, tmp_path, capsys):
    import os

    src = tmp_path / "src"
    src.mkdir()
    waves = split_files(root, src, 3)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for w in range(3):
        write_wave(waves[w])
        SD.stream_battery_level_daily(spark, str(src), out, ckpt, snapshot_every=1).awaitTermination()
    assert sorted(os.listdir(tmp_path / "out" / "_snapshots")) == ["upto=1", "upto=2"]
    capsys.readouterr()
    SD.read_level_daily_state(spark, out).explain("formatted")
    plan = capsys.readouterr().out
    assert "(batch_id#" in plan and "> 2)" in plan


def test_restart_between_snapshot_and_commit(spark, root, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    waves = split_files(root, src, 3)
    out, ckpt = str(tmp_path / "out"), tmp_path / "ckpt"
    for w in range(3):
        write_wave(waves[w])
        SD.stream_battery_level_daily(spark, str(src), out, str(ckpt), snapshot_every=1).awaitTermination()
    # The last batch and its snapshot are written, but its commit is lost.
    for name in ("2", ".2.crc"):
        (ckpt / "commits" / name).unlink(missing_ok=True)
    SD.stream_battery_level_daily(spark, str(src), out, str(ckpt), snapshot_every=1).awaitTermination()
    expected = battery_level_daily(clean_samples(tables.samples_raw(spark, root)), ordered=False)
    assert_same_rows(SD.read_level_daily_state(spark, out).collect(), expected.collect())


@pytest.fixture(scope="module")
def folder_root(root, tmp_path_factory):
    """The raw samples as a folder of part files instead of one file."""
    top = tmp_path_factory.mktemp("tables")
    folder = top / "samples_raw.parquet"
    folder.mkdir()
    for wave in split_files(root, folder, 2).values():
        write_wave(wave)
    return str(top)


def test_charger_stream_reads_a_folder_of_part_files(spark, folder_root):
    assert_same_rows(E.streaming_battery_by_charger_daily(spark, folder_root).collect(), E.battery_by_charger_daily(spark, folder_root).collect())


def test_level_stream_reads_a_folder_of_part_files(spark, folder_root):
    assert_same_rows(E.streaming_battery_level_daily(spark, folder_root).collect(), E.battery_level_daily(spark, folder_root).collect())


def test_cleaning_stream_reads_a_folder_of_part_files(spark, folder_root):
    assert_same_rows(E.streaming_clean_samples(spark, folder_root).collect(), E.clean_samples(spark, folder_root).collect())

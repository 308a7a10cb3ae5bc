"""Adding to stored datasets: a stop at any moment loses and doubles nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cellwatch import tables
from cellwatch.jobs import merge_new_arrivals
from cellwatch.jobs.merge import read_samples
from cellwatch.operators.projection import clean_samples
from cellwatch.sinks import batches
from tests.conftest import assert_same_rows, data_root

DAYS = (dt.datetime(2023, 5, 1), dt.datetime(2023, 5, 8))


@pytest.fixture(scope="module")
def raw(spark):
    """A week of raw samples, with one sample sent twice."""
    week = tables.samples_raw(spark, data_root("sf0.01")).where(F.col("timestamp").between(*DAYS))
    return week.unionByName(week.orderBy("id").limit(1))


class Stopped(Exception):
    """Stands for a lost driver."""


def stop_at_move(monkeypatch, number: int) -> None:
    """Make the ``number``-th file move of a run fail, as if the driver were lost."""
    moves, move = [], batches._Files.move

    def failing(self, source, target):
        moves.append(target)
        if len(moves) == number:
            raise Stopped
        move(self, source, target)

    monkeypatch.setattr(batches._Files, "move", failing)


# The first move records the batch; the others bring its files into the dataset.
@pytest.mark.parametrize("number", [1, 2, 4])
def test_merge_survives_a_stop(spark, raw, tmp_path, monkeypatch, number):
    table = str(tmp_path / "samples")
    merge_new_arrivals(raw.where("id % 3 <> 0"), table)
    with monkeypatch.context() as patch:
        stop_at_move(patch, number)
        with pytest.raises(Stopped):
            merge_new_arrivals(raw.where("id % 3 <> 1"), table)
    merge_new_arrivals(raw.where("id % 3 <> 1"), table)
    assert_same_rows(read_samples(spark, table).collect(), clean_samples(raw).dropDuplicates(["id"]).collect())
    again = merge_new_arrivals(raw, table).collect()
    assert sum(r.rows_added for r in again) == 0 and all(r.rows_before == r.rows_after for r in again)


def test_merge_leaves_other_dates_alone(spark, raw, tmp_path):
    table = tmp_path / "samples"
    merge_new_arrivals(raw.where("id % 3 <> 0"), str(table))
    files = {p: p.stat().st_mtime_ns for p in table.glob("date=*/*.parquet")}
    late = raw.where(F.to_date("timestamp") == dt.date(2023, 5, 3))
    rows = {r.date: r for r in merge_new_arrivals(late, str(table)).collect()}
    assert rows[dt.date(2023, 5, 3)].rows_added > 0 and sum(r.rows_added > 0 for r in rows.values()) == 1
    now = {p: p.stat().st_mtime_ns for p in table.glob("date=*/*.parquet")}
    assert files.items() <= now.items()
    assert {p.parent.name for p in now.keys() - files.keys()} == {"date=2023-05-03"}


def test_merge_of_nothing(spark, raw, tmp_path):
    table = str(tmp_path / "samples")
    assert merge_new_arrivals(raw.limit(0), table).collect() == []
    no_keys = raw.limit(5).withColumn("device_id", F.lit(None).cast("bigint"))
    assert merge_new_arrivals(no_keys, table).collect() == []
    assert read_samples(spark, table).count() == 0

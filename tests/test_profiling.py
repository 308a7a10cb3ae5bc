"""Profiles against pandas over the whole table, and file profiles over a tree the test builds."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from cellwatch import tables
from cellwatch.profiling import columns as P
from cellwatch.profiling import files as PF
from tests.conftest import data_root


@pytest.fixture(scope="module")
def raw_root():
    return data_root("sf0.001")


@pytest.fixture(scope="module")
def raw_pandas(raw_root):
    return pq.read_table(f"{raw_root}/samples_raw.parquet").to_pandas()


def as_text(v) -> str | None:
    """Python statement of Spark's cast to string for the value types of the raw table."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        assert 1e-3 <= abs(v) < 1e7 or v == 0, v
        return repr(v)
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, dt.datetime):
        s = v.strftime("%Y-%m-%d %H:%M:%S")
        return s + (f".{v.microsecond:06d}".rstrip("0") if v.microsecond else "")
    return str(v)


@pytest.fixture(scope="module")
def raw_columns(raw_root):
    table = pq.read_table(f"{raw_root}/samples_raw.parquet")
    return {name: table.column(name).to_pylist() for name in table.column_names}


def test_describe_schema(spark, raw_root):
    rows = P.describe_schema(tables.samples_raw(spark, raw_root)).collect()
    assert len(rows) == 38 and rows[0].position == 1 and rows[2].data_type == "timestamp_ntz"


def test_null_profile(spark, raw_root, raw_pandas):
    got = {r.column_name: r.null_pct for r in P.null_profile(tables.samples_raw(spark, raw_root)).collect()}
    expected = {}
    for c in raw_pandas.columns:
        missing = raw_pandas[c].isna().sum()
        if missing:
            expected[c] = round(100 * missing / len(raw_pandas) + 1e-12, 2)
    assert got == expected


def test_cluster_and_top_values(spark, raw_root, raw_columns):
    df = tables.samples_raw(spark, raw_root)
    got = {r.column_name: r.distinct_values for r in P.cluster_key_candidates(df).collect()}
    expected = {}
    texts = {}
    for c, column in raw_columns.items():
        values = [as_text(v) for v in column if v is not None]
        texts[c] = values
        n = len(set(values))
        if 2 <= n <= 50:
            expected[c] = n
    assert got == expected
    tops = P.top_values(df).collect()
    for c in expected:
        counts = pd.Series(texts[c]).value_counts()
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:3]
        mine = sorted([(r["rank"], r["value"], r["count"]) for r in tops if r.column_name == c])
        assert mine == [(i + 1, v, n) for i, (v, n) in enumerate(ranked)], c


def test_partition_key_candidates(spark, raw_root, raw_pandas):
    rows = {r.column_name: r for r in P.partition_key_candidates(tables.samples_raw(spark, raw_root)).collect()}
    assert set(rows) == {"timestamp", "up_time", "sleep_time", "timezone"}
    ordered = raw_pandas.sort_values("id")
    first_tz = ordered["timezone"].dropna().iloc[0]
    assert rows["timezone"].first_value == first_tz
    assert rows["up_time"].first_value == str(int(ordered["up_time"].dropna().iloc[0]))


def test_column_summary_counts(spark, raw_root, raw_pandas):
    rows = {r.column_name: r for r in P.column_summary(tables.samples_raw(spark, raw_root)).collect()}
    assert len(rows) == 38
    assert rows["id"].non_null == len(raw_pandas)
    assert rows["device_id"].distinct_values == raw_pandas["device_id"].nunique()
    assert rows["battery_state"].top_value == raw_pandas["battery_state"].value_counts().idxmax()
    assert rows["id"].min_value == str(raw_pandas["id"].min())
    assert rows["battery_state"].mean is None


def test_column_summary_has_no_join_on_counts(spark):
    plan = P.column_summary(spark.range(9).selectExpr("id", "id % 2 AS odd"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1
    assert [r.top_value for r in P.column_summary(spark.range(9).selectExpr("id", "id % 2 AS odd")).collect()] == ["0", "0"]


@pytest.fixture(scope="module")
def tree(tmp_path_factory, raw_root):
    root = tmp_path_factory.mktemp("tree")
    table = pq.read_table(f"{raw_root}/samples_raw.parquet")
    (root / "samples").mkdir()
    ids = table.column("id").to_pylist()
    for n in range(3):
        keep = [i % 3 == n for i in ids]
        pq.write_table(table.filter(keep), root / "samples" / f"part-{n:04d}.parquet")
    (root / "devices").mkdir()
    pq.write_table(pq.read_table(f"{raw_root}/devices.parquet"), root / "devices" / "part-0000.parquet")
    (root / "docs").mkdir()
    (root / "docs" / "notes.txt").write_text("notes\n")
    (root / "empty").mkdir()
    data = (root / "samples" / "part-0000.parquet").read_bytes()
    (root / "samples" / "part-0009.parquet").write_bytes(data[: len(data) // 2])
    return root


def test_file_inventory(spark, tree):
    rows = {r.path: r.size_mib for r in PF.file_inventory(spark, str(tree), 30).collect()}
    expected = {}
    for dirpath, _, names in os.walk(tree):
        for n in names:
            full = os.path.join(dirpath, n)
            expected[os.path.relpath(full, tree)] = round(os.path.getsize(full) / 1048576 + 1e-12, 2)
    assert rows == expected


def test_file_summary_reports_unreadable(spark, tree):
    rows = {r.file_name: r for r in PF.file_summary(spark, str(tree)).collect()}
    assert rows["samples/part-0009.parquet"].readable is False
    assert rows["samples/part-0009.parquet"].rows is None
    good = rows["samples/part-0001.parquet"]
    assert good.readable and good.columns == 38 and good.rows == pq.ParquetFile(tree / "samples" / "part-0001.parquet").metadata.num_rows


def test_folder_summary(spark, tree):
    rows = {r.folder: tuple(r)[1:] for r in PF.folder_summary(spark, str(tree)).collect()}
    assert set(rows) == {"samples", "devices"}
    assert rows["devices"][:3] == (1, "part-0000.parquet", 9)


def test_load_progress(spark, tree, raw_root):
    import shutil

    folder = tree / "progress"
    folder.mkdir()
    for n in range(3):
        shutil.copy(tree / "samples" / f"part-{n:04d}.parquet", folder / f"part-{n:04d}.parquet")
    rows = PF.load_progress(spark, str(folder)).orderBy("position").collect()
    assert [r.position for r in rows] == [1, 2, 3] and all(r.files == 3 for r in rows)
    total = pq.ParquetFile(f"{raw_root}/samples_raw.parquet").metadata.num_rows
    assert rows[-1].cumulative_rows == total


def _order_key(v):
    """The column's own order: numbers with NaN above all, false < true, strings by code point."""
    if isinstance(v, bool):
        return (0, int(v))
    if isinstance(v, float) and math.isnan(v):
        return (1, 0)
    if isinstance(v, str):
        return (0, v.encode("utf-8"))
    return (0, v)


def test_column_summary_matches_python(spark, raw_root, raw_columns):
    rows = {r.column_name: r for r in P.column_summary(tables.samples_raw(spark, raw_root)).collect()}
    for name, column in raw_columns.items():
        values = [v for v in column if v is not None]
        r = rows[name]
        assert r.non_null == len(values), name
        texts = [as_text(v) for v in values]
        assert r.distinct_values == len(set(texts)), name
        if not values:
            assert r.top_value is None and r.min_value is None and r.max_value is None
            continue
        counts = {}
        for v, t in zip(values, texts):
            counts.setdefault(t, [0, v])[0] += 1
        best = max(n for n, _ in counts.values())
        top = min((v for n, v in counts.values() if n == best), key=_order_key)
        assert r.top_value == as_text(top), name
        assert r.min_value == as_text(min(values, key=_order_key)), name
        assert r.max_value == as_text(max(values, key=_order_key)), name
        numeric = all(isinstance(v, int | float) and not isinstance(v, bool) for v in values)
        if numeric:
            expected = sum(values) / len(values)
            assert (math.isnan(expected) and math.isnan(r.mean)) or math.isclose(r.mean, expected, rel_tol=1e-9), name
        else:
            assert r.mean is None, name


def test_profiles_on_made_up_odd_rows(spark):
    # Made-up rows: an all-null column, NaN, a blank string and case variants.
    rows = [
        (3, None, float("nan"), "a", dt.datetime(2023, 1, 2, 3, 4, 5)),
        (1, None, 1.5, "A", None),
        (2, None, 1.5, " ", dt.datetime(2023, 1, 1)),
        (2, None, None, "a", dt.datetime(2023, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "id bigint, empty_time string, level double, label string, created timestamp_ntz")
    nulls = {r.column_name: r.null_pct for r in P.null_profile(df).collect()}
    assert nulls == {"empty_time": 100.0, "level": 50.0, "created": 25.0}
    firsts = {r.column_name: r.first_value for r in P.partition_key_candidates(df, "id").collect()}
    assert firsts == {"empty_time": "N/A", "created": "2023-01-01 00:00:00"}
    clusters = {r.column_name: r.distinct_values for r in P.cluster_key_candidates(df).collect()}
    assert clusters == {"id": 3, "level": 2, "label": 3, "created": 2}
    tops = {(r["column_name"], r["rank"]): (r["value"], r["count"]) for r in P.top_values(df).collect()}
    assert tops[("label", 1)] == ("a", 2) and tops[("label", 2)] == (" ", 1) and tops[("label", 3)] == ("A", 1)
    assert tops[("level", 1)] == ("1.5", 2) and tops[("level", 2)] == ("NaN", 1)


def test_damaged_footers_are_reported_and_the_rest_go_on(spark, tmp_path):
    spark.range(5).coalesce(1).write.parquet(str(tmp_path / "t"))
    whole = next((tmp_path / "t").glob("part-*.parquet")).read_bytes()
    size = int.from_bytes(whole[-8:-4], "little")
    damage = {
        "cut": whole[: len(whole) // 2], "empty": b"", "short": b"PAR1", "no-footer": whole[:-size - 8] + b"\xff" * size + whole[-8:],
        "long-footer": whole[:-8] + b"\xff\xff\xff\x7fPAR1", "text": b"not a Parquet file",
    }
    (tmp_path / "t" / "named 100%25 é.parquet").write_bytes(whole)
    for name, content in damage.items():
        (tmp_path / "t" / f"{name}.parquet").write_bytes(content)
    rows = {r.file_name: r for r in PF.file_summary(spark, str(tmp_path / "t")).collect()}
    bad = {f"{name}.parquet" for name in damage}
    assert {name for name, r in rows.items() if not r.readable} == bad
    assert [(r.columns, r.column_names, r.rows) for name, r in rows.items() if name not in bad] == [(1, ["id"], 5)] * 2
    assert all((rows[name].columns, rows[name].column_names, rows[name].rows) == (None, None, None) for name in bad)


def test_unsupported_file_system_is_an_error():
    with pytest.raises(Exception, match="[Uu]nrecognized filesystem"):
        PF._read_footer("dbfs:/lake/part-0000.parquet")

"""Text parsing against a plain-Python statement of the accepted formats."""

from __future__ import annotations

import datetime as dt
import re

from cellwatch.functions.parsing import parse_decimal, parse_device_id, parse_timestamp

# Made-up timestamp texts, valid and invalid, as a text export might carry them.
TIMESTAMPS = [
    "2023-03-01 01:44:34", "2023-03-01T03:13:31", "  2023-03-01T08:44:56 ", "2023-03-01 01:44:34.5",
    "2023-03-01 01:44:34.123456", "2023-03-01 01:44:34Z", "2023-03-01T01:44:34.000001Z",
    "2023-02-30 10:00:00", "2023-03-01 24:00:00", "2023-03-01 23:60:00", "2023-03-01 23:59:60",
    "0000-00-00 00:00:00", "01/03/2023 10:00:00", "01-03-2023 10:00:00", "", "null", "NaT", "N/A",
    "2023-03-01 01:44:34.1234567", "2023-03-01", "2024-02-29 12:00:00", "2023-02-29 12:00:00",
    "\t2023-03-01 01:44:34", "2023-03-01  01:44:34", "x" * 300, None,
]
IDS = ["3", "0003", " 42 ", "dev-3", "", "-5", "+5", "5.0", "9223372036854775807", "9223372036854775808", "1e3", None]
NUMBERS = ["69.0", "52", " 7.92 ", "-3.5", "+2", "1e3", "2.5E-2", ".5", "5.", "NaN", "null", "-", "n/a", "1,5", "", "abc", None]

_TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?Z?\Z")


def expected_timestamp(text):
    if text is None:
        return None
    m = _TS.match(text.strip(" "))
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = m.group(7)
    micro = int((frac[1:] + "000000")[:6]) if frac else 0
    try:
        return dt.datetime(y, mo, d, h, mi, s, micro)
    except ValueError:
        return None


def expected_id(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[0-9]+", t):
        return None
    v = int(t)
    return v if v < 2**63 else None


def expected_number(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


def test_timestamps(spark):
    df = spark.createDataFrame([(t,) for t in TIMESTAMPS], "t string")
    got = [r[0] for r in df.select(parse_timestamp("t")).collect()]
    assert got == [expected_timestamp(t) for t in TIMESTAMPS]


def test_device_ids(spark):
    df = spark.createDataFrame([(t,) for t in IDS], "t string")
    got = [r[0] for r in df.select(parse_device_id("t")).collect()]
    assert got == [expected_id(t) for t in IDS]


def test_numbers(spark):
    df = spark.createDataFrame([(t,) for t in NUMBERS], "t string")
    got = [r[0] for r in df.select(parse_decimal("t")).collect()]
    assert got == [expected_number(t) for t in NUMBERS]


def test_landing_feed_matches_python_parse(spark, sf_root):
    import pyarrow.parquet as pq

    from cellwatch import tables
    from cellwatch.plans.landing import clean_landing_samples

    table = pq.read_table(f"{sf_root}/samples_landing.parquet").to_pylist()
    expected = []
    for r in table:
        ts, dev = expected_timestamp(r["timestamp"]), expected_id(r["device_id"])
        if ts is None or dev is None:
            continue
        expected.append((
            ts, ts.date(), ts.year, ts.month, ts.hour, dev, r["battery_state"], r["charger"],
            expected_number(r["battery_level"]), expected_number(r["cpu_usage"]),
            expected_number(r["memory_free"]), expected_number(r["memory_used"]), r["network_type"],
        ))
    got = [tuple(r) for r in clean_landing_samples(tables.samples_landing(spark, sf_root)).collect()]
    key = repr
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_landing_daily_view_matches_python(spark, sf_root):
    import collections

    import pyarrow.parquet as pq

    from cellwatch import entrypoints

    groups = collections.defaultdict(lambda: [0, set(), []])
    for r in pq.read_table(f"{sf_root}/samples_landing.parquet").to_pylist():
        ts, dev = expected_timestamp(r["timestamp"]), expected_id(r["device_id"])
        if ts is None or dev is None or r["charger"] is None or r["battery_state"] is None:
            continue
        g = groups[(ts.date(), r["charger"].strip(" ").lower(), r["battery_state"].strip(" ").capitalize())]
        g[0] += 1
        g[1].add(dev)
        level = expected_number(r["battery_level"])
        if level is not None:
            g[2].append(level)
    got = {(r.date, r.charger, r.battery_state): (r.records, r.unique_devices) for r in entrypoints.landing_battery_by_charger_daily(spark, sf_root).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in groups.items()}


def test_text_ending_in_a_line_break_is_refused(spark):
    from pyspark.sql import functions as F

    from cellwatch.functions import parsing

    df = spark.createDataFrame([("2023-03-01 10:00:00\n", "12\n", "1.5\n")], "t string, i string, n string")
    row = df.select(parsing.parse_timestamp("t"), parsing.parse_device_id("i"), parsing.parse_decimal("n")).first()
    assert tuple(row) == (None, None, None)


def test_long_battery_states_keep_their_ends(spark):
    from cellwatch.plans.landing import same_spelling

    states = spark.createDataFrame([("x" * 2000 + end, "ac") for end in "ab"], "battery_state string, charger string")
    assert {r["battery_state"] for r in same_spelling(states).collect()} == {"X" + "x" * 1999 + end for end in "ab"}

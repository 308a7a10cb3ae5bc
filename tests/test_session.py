"""Session helpers and the command line."""

from __future__ import annotations

from cellwatch import __main__ as cli
from cellwatch import session


def test_work_dirs_are_fresh_and_under_the_shared_root(spark):
    root = session.shared_root(spark)
    a, b = session.work_dir(spark, "x"), session.work_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_work_database_has_its_own_location(spark):
    db, location = session.work_database(spark, "t")
    assert location.startswith(session.shared_root(spark))
    assert db in [d.name for d in spark.catalog.listDatabases()]


def test_session_conf_restores_the_earlier_value(spark):
    key = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(key)
    with session.session_conf(spark, key, "TIMESTAMP_MILLIS"):
        assert spark.conf.get(key) == "TIMESTAMP_MILLIS"
    assert spark.conf.get(key) == before


def test_command_line_lists_the_queries():
    names = cli.available()
    assert {"brands_low_battery", "battery_by_charger_daily", "charger_state_mix", "brand_discharge_rate"} <= set(names)
    assert "local_database_url" not in names and "database_url" not in names


def test_database_url_prefers_the_session_setting(spark):
    from cellwatch import entrypoints

    assert entrypoints.database_url(spark, "x").startswith("jdbc:derby:memory:")
    spark.conf.set(entrypoints.DATABASE_URL_SETTING, "jdbc:derby:memory:named;create=true")
    try:
        assert entrypoints.database_url(spark, "x") == "jdbc:derby:memory:named;create=true"
    finally:
        spark.conf.unset(entrypoints.DATABASE_URL_SETTING)

"""When samples reached the server: delivery delays and how long phones keep reporting.

A sample sent again has several receipts; it arrived with the earliest one.
Receipts are reduced to one time per sample before the join, on the same key,
so both sides are shuffled once and no phone, however many samples it sends,
gathers in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_arrivals(receipts: DataFrame) -> DataFrame:
    """``id`` and ``arrived_at``, the earliest known receipt of each sample; receipts without a time do not count."""
    known = receipts.where(F.col("received_at").isNotNull())
    return known.groupBy(F.col("sample_id").alias("id")).agg(F.min("received_at").alias("arrived_at"))


def delivered_since(raw: DataFrame, receipts: DataFrame, since: dt.datetime) -> DataFrame:
    """The raw rows with any receipt at or after ``since``, resent samples included."""
    recent = receipts.where(F.col("received_at") >= F.lit(since).cast("timestamp_ntz"))
    return raw.join(recent.select(F.col("sample_id").alias("id")), "id", "left_semi").select(*raw.columns)


def late_arrival_share(raw: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per arrival date: samples, those whose clock lies over 24 hours behind, and their share.

    Samples without a time or a receipt are left out; resent copies count once.
    ``reset_clock_samples`` are the late ones dated 1970: a phone's clock was
    reset, the delivery was not slow.  A clock ahead of the arrival is not late.
    """
    timed = raw.where(F.col("timestamp").isNotNull()).select("id", "timestamp").dropDuplicates(["id"])
    late = F.expr("arrived_at > timestamp + INTERVAL '24' HOUR")
    counts = (
        timed.join(first_arrivals(receipts), "id")
        .groupBy(F.to_date("arrived_at").alias("arrival_date"))
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.count_if(late).alias("late_samples"),
            F.count_if(late & (F.year("timestamp") == 1970)).alias("reset_clock_samples"),
        )
    )
    return counts.withColumn("late_share", F.col("late_samples") / F.col("samples"))


def phone_retention(raw: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per month in which phones first reported: how many report again each month after.

    Months go by arrival, as phone clocks can be reset.  ``months_since`` counts
    from ``cohort_month``; ``retention`` is the share of the cohort's phones, 1 in
    its first month.  A phone may skip months.  Samples are reduced to each
    phone's set of months before anything else is computed.
    """
    arrived = raw.where(F.col("device_id").isNotNull()).select("id", "device_id").join(first_arrivals(receipts), "id")
    months = arrived.groupBy("device_id").agg(F.collect_set(F.trunc(F.to_date("arrived_at"), "month")).alias("months"))
    reports = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    counts = reports.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(F.count(F.lit(1)).alias("phones"))
    cohort = F.max(F.when(F.col("months_since") == 0, F.col("phones"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("retention", F.col("phones") / cohort)


ARRIVALS_CTE = """
WITH arrivals AS (
  SELECT sample_id AS id, min(received_at) AS arrived_at FROM sample_receipts WHERE received_at IS NOT NULL GROUP BY sample_id
)
"""

# DuckDB statement for late_arrival_share.
LATE_ARRIVAL_SHARE_SQL = ARRIVALS_CTE + """,
timed AS (
  SELECT arrived_at, "timestamp", arrived_at - "timestamp" > INTERVAL 24 HOURS AS late
  FROM (SELECT DISTINCT id, "timestamp" FROM samples_raw) JOIN arrivals USING (id) WHERE "timestamp" IS NOT NULL
)
SELECT CAST(arrived_at AS DATE) AS arrival_date, count(*) AS samples, count(*) FILTER (late) AS late_samples,
       count(*) FILTER (late AND year("timestamp") = 1970) AS reset_clock_samples, count(*) FILTER (late) / count(*) AS late_share
FROM timed GROUP BY 1
"""

# DuckDB statement for phone_retention.
PHONE_RETENTION_SQL = ARRIVALS_CTE + """,
reports AS (
  SELECT DISTINCT device_id, date_trunc('month', arrived_at)::DATE AS month
  FROM samples_raw JOIN arrivals USING (id) WHERE device_id IS NOT NULL
),
cohorts AS (SELECT device_id, min(month) AS cohort_month FROM reports GROUP BY device_id),
sizes AS (SELECT cohort_month, count(*) AS size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS phones,
       count(*) / any_value(size) AS retention
FROM reports JOIN cohorts USING (device_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2
"""

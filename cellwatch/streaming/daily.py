"""Streaming daily aggregates that stay exact under late data.

Streaming aggregation cannot count distinct values directly, so the state is
kept one level finer: per (day keys, phone) the stream holds the record count
and the level and uptime sums.  Every micro-batch writes the state rows it
changed (update mode) into a folder named by its batch id, overwriting that
folder if the batch is retried, so each batch lands exactly once.  Reading
keeps the newest version of each state row and rolls them up to the daily
result: records are summed, phones counted once, means taken from the sums.

Every ``snapshot_every`` batches the stream also writes the newest version of
every state row as a snapshot (``_snapshots/upto=N``) and marks it as finished
(``_finished/upto=N``).  A snapshot is built from earlier finished ones only, and
a retried batch keeps a finished one, so a stop at any point is harmless.  A
reader starts from the newest finished snapshot and reads only the
batch folders after it, which partition pruning selects, so reading costs the
state size plus recent changes, not the whole history of changes.

No watermark is set, so rows weeks late or with reset clocks still count.  The
state grows with the number of (day, state, phone) combinations; for very
long histories use the RocksDB state store provider.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellwatch.operators.filters import not_null
from cellwatch.operators.projection import clean_samples
from cellwatch.streaming.source import raw_sample_stream

CHARGER_KEYS = ("date", "charger", "battery_state")
LEVEL_KEYS = ("date", "battery_state")
# A first run takes a long backlog in batches of so many files, so a stop repeats one of them at most.
FILES_AT_ONCE = 1000


def _phone_state(cleaned: DataFrame, keys: Sequence[str], required: Sequence[str]) -> DataFrame:
    level = F.col("battery_level")
    finite = F.when(~F.isnan(level), level)
    return (
        cleaned.where(not_null(*required))
        .groupBy(*keys, "device_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum(finite).alias("level_sum"),
            F.count(finite).alias("level_n"),
            F.count_if(F.isnan(level)).alias("level_nan"),
            F.sum("up_time").alias("uptime_sum"),
            F.count("up_time").alias("uptime_n"),
        )
    )


def _start(
    state: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool,
    keys: Sequence[str],
    snapshot_every: int | None,
) -> StreamingQuery:
    root = output.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
        spark = batch.sparkSession
        if snapshot_every and batch_id > 0 and batch_id % snapshot_every == 0 and _newest_snapshot(spark, root, batch_id) != batch_id:
            newest = _latest_state(spark, root, keys, upto=batch_id)
            newest.drop("batch_id").write.mode("overwrite").parquet(f"{root}/_snapshots/upto={batch_id}")
            spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{root}/_finished/upto={batch_id}")

    writer = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_battery_by_charger_daily(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    available_now: bool = True,
    snapshot_every: int | None = 20,
    max_files_per_trigger: int | None = FILES_AT_ONCE,
) -> StreamingQuery:
    """Start the stream keeping the daily charger and battery state aggregate; read it with :func:`read_charger_daily_state`."""
    cleaned = clean_samples(raw_sample_stream(spark, source, pattern, max_files_per_trigger))
    state = _phone_state(cleaned, CHARGER_KEYS, ("charger", "battery_state"))
    return _start(state, output, checkpoint, available_now, CHARGER_KEYS, snapshot_every)


def stream_battery_level_daily(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    available_now: bool = True,
    snapshot_every: int | None = 20,
    max_files_per_trigger: int | None = FILES_AT_ONCE,
) -> StreamingQuery:
    """Start the stream keeping the daily battery level aggregate; read it with :func:`read_level_daily_state`."""
    cleaned = clean_samples(raw_sample_stream(spark, source, pattern, max_files_per_trigger))
    state = _phone_state(cleaned, LEVEL_KEYS, ("battery_level", "battery_state"))
    return _start(state, output, checkpoint, available_now, LEVEL_KEYS, snapshot_every)


_KEY_TYPES = {"date": "date", "charger": "string", "battery_state": "string"}
_STATE_DDL = (
    "device_id bigint, records bigint, level_sum double, level_n bigint, level_nan bigint, "
    "uptime_sum bigint, uptime_n bigint, batch_id bigint"
)


def _newest_snapshot(spark: SparkSession, root: str, upto: int | None) -> int | None:
    """Batch id of the newest finished snapshot (at most ``upto``), from the listing of the marks."""
    try:
        listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{root}/_finished")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    ids = listing.select(F.regexp_extract("path", r"/upto=(\d+)/", 1).cast("bigint").alias("upto")).where(
        F.col("upto").isNotNull()
    )
    if upto is not None:
        ids = ids.where(F.col("upto") <= upto)
    return ids.agg(F.max("upto")).first()[0]


def _latest_state(spark: SparkSession, output: str, keys: Sequence[str], upto: int | None = None) -> DataFrame:
    root = output.rstrip("/")
    key_ddl = ", ".join(f"{k} {_KEY_TYPES[k]}" for k in keys)
    versions = spark.read.schema(f"{key_ddl}, {_STATE_DDL}").parquet(root)
    snapshot = _newest_snapshot(spark, root, upto)
    if snapshot is not None:
        versions = versions.where(F.col("batch_id") > snapshot)
        base = spark.read.schema(f"{key_ddl}, {_STATE_DDL.replace(', batch_id bigint', '')}").parquet(
            f"{root}/_snapshots/upto={snapshot}"
        )
        versions = versions.unionByName(base.withColumn("batch_id", F.lit(snapshot).cast("bigint")))
    if upto is not None:
        versions = versions.where(F.col("batch_id") <= upto)
    state_cols = [c for c in versions.columns if c not in (*keys, "device_id", "batch_id")]
    newest = versions.groupBy(*keys, "device_id").agg(F.max_by(F.struct(*state_cols), "batch_id").alias("s"))
    return newest.select(*keys, "device_id", "s.*")


def _level_mean(digits: int) -> F.Column:
    mean = F.col("level_sum_all") / F.col("level_n_all")
    return F.when(F.col("level_nan_all") > 0, F.lit(float("nan"))).when(F.col("level_n_all") > 0, F.round(mean, digits))


def _rollup(state: DataFrame, keys: Sequence[str]) -> DataFrame:
    return state.groupBy(*keys).agg(
        F.sum("records").alias("records"),
        F.count(F.lit(1)).alias("unique_devices"),
        F.sum("level_sum").alias("level_sum_all"),
        F.sum("level_n").alias("level_n_all"),
        F.sum("level_nan").alias("level_nan_all"),
        F.sum("uptime_sum").cast("decimal(20,0)").alias("uptime_sum_all"),
        (F.sum("uptime_n") * F.lit(3600)).cast("decimal(20,0)").alias("uptime_div_all"),
    )


def read_charger_daily_state(spark: SparkSession, output: str) -> DataFrame:
    """The current daily charger aggregate: ``date``, ``charger``, ``battery_state``, ``records``, ``unique_devices``, ``avg_battery_level``."""
    rolled = _rollup(_latest_state(spark, output, CHARGER_KEYS), CHARGER_KEYS)
    return rolled.select(
        *CHARGER_KEYS,
        F.col("records").cast("bigint").alias("records"),
        F.col("unique_devices").cast("bigint").alias("unique_devices"),
        _level_mean(2).alias("avg_battery_level"),
    )


def read_level_daily_state(spark: SparkSession, output: str) -> DataFrame:
    """The current daily level aggregate: ``date``, ``battery_state``, ``avg_battery_level``, ``avg_uptime_hours``, ``records``, ``unique_devices``."""
    rolled = _rollup(_latest_state(spark, output, LEVEL_KEYS), LEVEL_KEYS)
    hours = F.when(F.col("uptime_div_all") > 0, F.round(F.col("uptime_sum_all") / F.col("uptime_div_all"), 1)).cast("double")
    return rolled.select(
        *LEVEL_KEYS,
        _level_mean(2).alias("avg_battery_level"),
        hours.alias("avg_uptime_hours"),
        F.col("records").cast("bigint").alias("records"),
        F.col("unique_devices").cast("bigint").alias("unique_devices"),
    )

"""Session settings and shared work folders.

Jobs that write intermediate or published data need a folder every executor
can reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``;
this module reads it from the session and never invents a machine-local one
there.  Only a local-mode session without that setting gets a fresh temporary
folder, which is how tests and laptops run.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Session settings the jobs are written for: adaptive execution coalesces
# shuffle partitions and splits skewed join partitions at run time.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "cellwatch", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session.

    Reads the session's checkpoint folder (``spark.checkpoint.dir``).  When a
    local session has none, a fresh temporary folder is created and set as the
    checkpoint folder; a cluster session without one is an error.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
            found = spark.sparkContext.getCheckpointDir() or found
    if not found:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cellwatch-ckpt-"))
        found = spark.sparkContext.getCheckpointDir()
    return str(found).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root, for one run of one job."""
    return f"{shared_root(spark)}/cellwatch/{name}-{uuid.uuid4().hex[:12]}"


def work_database(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh catalog database with its own location under the shared root.

    Returns ``(database, location)``.  Each run gets its own database so that
    table names of concurrent runs never collide.
    """
    db = f"{name}_{uuid.uuid4().hex[:10]}"
    location = work_dir(spark, f"db-{name}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location}'")
    return db, location


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set one SQL setting for the duration of a block, then restore the earlier value."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)

"""Session set-up and the shared work area for jobs that write.

Jobs that materialize intermediate results, keep streaming checkpoints or
write tables put them under the folder named by ``spark.checkpoint.dir``,
which on a cluster must be a shared file system (HDFS, S3, ...).  Only a
local-mode session without that setting gets a fresh local temporary
folder, which is what tests and single-machine trials use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def create_session(master: str | None = None, app_name: str = "viewpulse",
                   conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs rely on.

    All jobs read and write times in UTC; the ANSI mode makes overflowing
    arithmetic visible, which the scoring code handles with ``try_*``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: dates of timestamps are UTC dates."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context).  When neither is set, a local-mode session gets a new
    temporary folder; any other session raises, because a machine-local
    folder is not visible to every executor.
    """
    sc = spark.sparkContext
    base = _configured_checkpoint_dir(spark) or sc.getCheckpointDir()
    if base is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on a shared file system")
        base = tempfile.mkdtemp(prefix="viewpulse-work-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/viewpulse/{label}-{uuid.uuid4().hex[:12]}"

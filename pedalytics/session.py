"""Spark session settings and the shared folder for checkpoints and written tables."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the library relies on. Timestamps in the data are UTC wall-clock
# values without zone, so the session zone is pinned to UTC and never shifts them.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "pedalytics", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings.

    On a cluster leave ``master`` unset so that spark-submit decides. The shuffle partition count
    should be sized so that one partition of the largest shuffle fits an executor core's memory
    (about 128-256 MB); AQE coalesces small partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, state and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir`` as configured, not the per-application folder
    Spark creates below it, so state kept there (published snapshots, stream progress) outlives
    one application. A checkpoint folder set on the running context is used when nothing is
    configured. Only when neither exists and Spark runs in local mode does the library choose a
    fresh local folder; on a cluster that is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on this cluster")
    folder = tempfile.mkdtemp(prefix="pedalytics-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder, for a table that one run writes."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def state_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder below the shared folder where ``job`` keeps state for the tables in ``data_dir``."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark).rstrip('/')}/pedalytics/{job}/{digest}"

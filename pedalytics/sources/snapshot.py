"""The published readings snapshot: guarded, versioned publishing and reading with fallback.

Layout under a snapshot folder::

    versions/<version>/year=YYYY/part-*.parquet   one complete copy per successful run
    published/part-*.json                          one record per published version (append only)
    job_log/part-*.json                            one job-log row per run (append only)

A version becomes visible only when its record is appended to ``published`` after all its data
files are committed, so a reader sees either the old or the new snapshot, never a mix. Nothing is
deleted or overwritten: a failed run leaves at most an unpublished version folder behind, and old
versions stay readable until an operator removes them.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalytics.schemas import READINGS

SNAPSHOT_COLUMNS = [f.name for f in READINGS.fields]

PUBLISHED = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("latest_day", T.DateType()),
    T.StructField("published_at", T.TimestampNTZType()),
])

JOB_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("life_state", T.StringType()),
    T.StructField("result_state", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("duration_s", T.DoubleType()),
    T.StructField("max_data_ts", T.TimestampNTZType()),
    T.StructField("rows_total", T.LongType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("written_at", T.TimestampNTZType()),
])


class EmptySnapshotError(RuntimeError):
    """A run produced no rows; the previous snapshot stays published."""


class NoSourceError(RuntimeError):
    """No readings source could be read."""


def _utcnow() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _append_record(spark: SparkSession, rows: list[tuple], schema: T.StructType, path: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").json(path)


def publish_snapshot(readings: DataFrame, target: str, job_name: str = "readings_snapshot") -> dict:
    """Writes ``readings`` as a new snapshot version and publishes it, unless it holds no rows.

    Returns the run report: version, rows, latest_day, duration_s. The row count and latest day
    are observed while the data is written, so publishing reads the data once; an empty result
    leaves an unpublished version folder and raises :class:`EmptySnapshotError`.
    """
    spark = readings.sparkSession
    started = _utcnow()
    t0 = time.monotonic()
    base = target.rstrip("/")
    version = started.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    obs = Observation("snapshot")
    data = readings.select(*SNAPSHOT_COLUMNS)
    try:
        observed = data.observe(obs, F.count(F.lit(1)).alias("rows"), F.max("day").alias("latest_day"),
                                F.max("ts").alias("max_ts"))
        # AQE's rebalance groups rows by year without a sampling pass and splits a large year into
        # several tasks; sorting within tasks gives files tight station and time ranges for pruning.
        (observed.withColumn("year", F.year("day"))
         .hint("rebalance", "year").sortWithinPartitions("year", "station", "ts")
         .write.mode("errorifexists").partitionBy("year").parquet(f"{base}/versions/{version}"))
        stats = obs.get
        if not stats.get("rows"):
            raise EmptySnapshotError("the refresh wrote no rows; the previous snapshot stays published")
        _append_record(spark, [(version, int(stats["rows"]), stats["latest_day"], _utcnow())], PUBLISHED,
                       f"{base}/published")
        duration = time.monotonic() - t0
        _append_record(spark, [(version, job_name, "TERMINATED", "SUCCESS", started, _utcnow(), duration,
                                stats["max_ts"], int(stats["rows"]), None, _utcnow())], JOB_LOG, f"{base}/job_log")
        return {"version": version, "rows": int(stats["rows"]), "latest_day": stats["latest_day"],
                "duration_s": duration}
    except Exception as err:
        _append_record(spark, [(version, job_name, "TERMINATED", "FAILED", started, _utcnow(),
                                time.monotonic() - t0, None, None, str(err), _utcnow())], JOB_LOG,
                       f"{base}/job_log")
        raise


def published_version(spark: SparkSession, target: str) -> str | None:
    """The newest published version of a snapshot folder, or None when nothing is published."""
    rows = (spark.read.schema(PUBLISHED).json(f"{target.rstrip('/')}/published")
            .orderBy(F.col("published_at").desc(), F.col("version").desc()).limit(1).collect())
    return rows[0]["version"] if rows else None


def read_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """The current published snapshot with the readings columns; ``day`` normalised from ``ts``."""
    version = published_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"no snapshot published under {target}")
    df = spark.read.parquet(f"{target.rstrip('/')}/versions/{version}")
    return df.select("station", "ts", F.to_date("ts").alias("day"), "riders", "lat", "lon")


def job_log(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(JOB_LOG).json(f"{target.rstrip('/')}/job_log")


def load_with_fallback(sources: Sequence[tuple[str, Callable[[], DataFrame]]]) -> DataFrame:
    """Rows of the first source that can be read and holds a row, with ``data_source`` naming it.

    Each source is a (name, loader) pair tried in order; a loader that raises or yields an empty
    frame is skipped. When none works, the error names every source and why it was skipped.
    """
    reasons = []
    for name, loader in sources:
        try:
            df = loader()
            if df.isEmpty():
                reasons.append(f"{name}: empty")
                continue
            return df.withColumn("data_source", F.lit(name))
        except Exception as err:
            reasons.append(f"{name}: {type(err).__name__}: {err}")
    raise NoSourceError("no readings source could be used; tried " + "; ".join(reasons))

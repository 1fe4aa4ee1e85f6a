"""Incremental jobs over fact files as they arrive in a landing folder.

Both jobs read the facts with Structured Streaming's file source, which remembers in its
checkpoint which files were processed, and write each micro-batch through ``foreachBatch``:

* the batch's output goes to a fresh folder ``data/batch=<id>/attempt=<uuid>``;
* only after that write succeeds is a commit record appended to the commit log.

Readers take exactly the committed attempts, one per batch. A batch replayed
after a crash finds its commit and is skipped, or, if the crash came before the commit, writes a
new attempt; files of an uncommitted attempt are never read. So a stop at any point followed by a
restart neither loses nor duplicates rows, and nothing is deleted.

The log is kept in groups of ``GROUP`` batches. The first batch of a new group brings everything
committed so far together in one table, which the group's first record names. Readers and later
batches need the newest group alone, so their cost doesn't grow with the number of batches.

No watermark is used: late facts, however late, are ingested like any other.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalytics.operators.counters import join_stations
from pedalytics.schemas import COUNT_FACTS, READINGS

GROUP = 100

COMMITS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("merged", T.BooleanType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("rows_added", T.LongType()),
    T.StructField("rows_total", T.LongType()),
    T.StructField("max_data_ts", T.TimestampNTZType()),
])


class ChangedFile(RuntimeError):
    """A fact file that was already read has been delivered again with other content."""


def fact_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Fact files of a landing folder, or of all paths under a pattern, as a stream with the declared schema."""
    reader = spark.readStream.schema(COUNT_FACTS).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def check_delivered(spark: SparkSession, source: str, target: str) -> None:
    """Fail if a file that an earlier run has seen has changed in size or time; log new files.

    A file stream reads each path once, so rows that a file gains later would be missed without a word.
    """
    log = f"{target.rstrip('/')}/files"
    now = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(source)
           .select("path", "length", F.unix_millis("modificationTime").alias("modified")))
    spark.createDataFrame([], now.schema).write.mode("append").json(log)
    seen = spark.read.schema(now.schema).json(log).withColumnsRenamed({"length": "old_length", "modified": "old_modified"}).checkpoint(eager=True)
    changed = now.join(seen, "path").where("length != old_length or modified != old_modified").select("path").first()
    if changed:
        raise ChangedFile(f"{changed['path']} has changed since it was read; rebuild {target} in a new folder")
    now.join(seen, "path", "left_anti").write.mode("append").json(log)


def _log_path(target: str, group: int) -> str:
    return f"{target.rstrip('/')}/commits" + (f"-{group}" if group else "")


def _log(spark: SparkSession, target: str, group: int) -> DataFrame | None:
    """The commit records of a group, or None before it has any.

    A batch is committed once; should two records ever exist, the one with the smaller attempt id
    is used, so every reader picks the same complete attempt.
    """
    try:
        log = spark.read.schema(COMMITS).json(_log_path(target, group), mode="FAILFAST")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    merged = F.coalesce("merged", F.lit(False))
    first = log.groupBy("batch_id", merged.alias("merged")).agg(F.min_by(F.struct(*COMMITS.names), "attempt").alias("c"))
    return first.select("c.*")


def _newest_group(spark: SparkSession, target: str) -> int:
    """Number of the newest group. Groups follow each other without gaps, so few of them are looked up."""
    low, high = 0, 1
    while _log(spark, target, high) is not None:
        low, high = high, 2 * high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if _log(spark, target, middle) is not None else (low, middle)
    return low


def commits(spark: SparkSession, target: str) -> DataFrame:
    """The commit record of every batch under ``target``, of all groups (empty when there is none)."""
    logs = [_log(spark, target, group) for group in range(_newest_group(spark, target) + 1)]
    every = spark.createDataFrame([], COMMITS)
    for log in logs:
        every = every if log is None else every.unionByName(log.where("merged is not true"))
    return every


def _data(spark: SparkSession, target: str, records: list, schema: T.StructType) -> DataFrame:
    """The rows that commit records name: at most one merged table and the batches of one group."""
    folder = {True: "merged", False: "batch"}
    paths = [f"{target.rstrip('/')}/data/{folder[bool(r['merged'])]}={r['batch_id']}/attempt={r['attempt']}" for r in records]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def committed_data(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """All committed rows, read with ``schema``."""
    log = _log(spark, target, _newest_group(spark, target))
    return _data(spark, target, log.collect() if log is not None else [], schema)


def _append(spark: SparkSession, target: str, group: int, record: dict) -> None:
    row = spark.createDataFrame([tuple(record[c] for c in COMMITS.names)], COMMITS)
    row.coalesce(1).write.mode("append").json(_log_path(target, group))


def _start_group(spark: SparkSession, target: str, group: int, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]) -> list:
    """Brings all rows committed before ``group`` together in one table and opens the group with it."""
    last = _newest_group(spark, target)
    log = _log(spark, target, last)
    records = log.collect() if log is not None else []
    merged = {"batch_id": group, "merged": True, "attempt": uuid.uuid4().hex, "rows_added": 0,
              "rows_total": _total(records), "max_data_ts": _latest(records)}
    merge(_data(spark, target, records, schema)).write.mode("errorifexists").parquet(
        f"{target.rstrip('/')}/data/merged={group}/attempt={merged['attempt']}")
    _append(spark, target, group, merged)
    return [merged]


def _total(records: list) -> int:
    return max((r["rows_total"] for r in records), default=0)


def _latest(records: list):
    return max((r["max_data_ts"] for r in records if r["max_data_ts"] is not None), default=None)


def _commit_batch(target: str, schema: T.StructType, transform: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame],
                  stats: list):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, group = batch.sparkSession, batch_id // GROUP
        log = _log(spark, target, group)
        # a group holds few records: one merged table and its batches
        records = log.collect() if log is not None else _start_group(spark, target, group, schema, merge)
        if any(r["batch_id"] == batch_id and not r["merged"] for r in records):
            return
        attempt = uuid.uuid4().hex
        seen = Observation(f"batch_{batch_id}_{attempt[:8]}")
        transform(batch).observe(seen, *stats).write.mode("errorifexists").parquet(
            f"{target.rstrip('/')}/data/batch={batch_id}/attempt={attempt}")
        added = int(seen.get.get("rows") or 0)
        latest = [t for t in (_latest(records), seen.get.get("max_ts")) if t is not None]
        _append(spark, target, group, {"batch_id": batch_id, "merged": False, "attempt": attempt, "rows_added": added,
                                       "rows_total": _total(records) + added, "max_data_ts": max(latest, default=None)})

    return handle


def _run(stream: DataFrame, target: str, handler, checkpoint: str | None) -> None:
    # an empty append creates the commit log folder, so reading it never hits a missing path
    stream.sparkSession.createDataFrame([], COMMITS).write.mode("append").json(_log_path(target, 0))
    cp = checkpoint or f"{target.rstrip('/')}/_checkpoint"
    q = stream.writeStream.foreachBatch(handler).option("checkpointLocation", cp).trigger(availableNow=True).start()
    q.awaitTermination()


def incremental_refresh(facts: DataFrame, stations: DataFrame, target: str, checkpoint: str | None = None) -> DataFrame:
    """Appends the readings of newly arrived facts to the snapshot under ``target``.

    ``facts`` is a streaming frame (see :func:`fact_stream`); ``stations`` a static table joined to
    every batch. Runs until all available files are processed and returns the committed snapshot,
    which always equals a full reload of the same files. Each batch logs rows_added, rows_total and
    max_data_ts in its commit record.
    """
    def transform(batch: DataFrame) -> DataFrame:
        return join_stations(batch, stations)

    stats = [F.count(F.lit(1)).alias("rows"), F.max("ts").alias("max_ts")]
    _run(facts, target, _commit_batch(target, READINGS, transform, lambda merged: merged, stats), checkpoint)
    return committed_data(facts.sparkSession, target, READINGS)


DAILY_PARTIALS = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("total", T.DoubleType()),
])


def stream_daily_totals(facts: DataFrame, stations: DataFrame, target: str, checkpoint: str | None = None) -> DataFrame:
    """Daily rider totals per station maintained from the fact stream.

    Every batch contributes partial sums per station and day, committed like the snapshot. The
    current totals are the sum of all committed partials, so a late fact simply adds to its day,
    and no unbounded streaming state is kept. Partials brought together are summed, so they stay at
    one row per station and day.
    """
    def transform(batch: DataFrame) -> DataFrame:
        r = join_stations(batch, stations).where(F.col("riders").isNotNull())
        return r.groupBy("station", "day").agg(F.sum("riders").alias("total"))

    def summed(partials: DataFrame) -> DataFrame:
        return partials.groupBy("station", "day").agg(F.sum("total").alias("total"))

    stats = [F.count(F.lit(1)).alias("rows"), F.max("day").cast("timestamp_ntz").alias("max_ts")]
    _run(facts, target, _commit_batch(target, DAILY_PARTIALS, transform, summed, stats), checkpoint)
    return summed(committed_data(facts.sparkSession, target, DAILY_PARTIALS))


def batch_log(spark: SparkSession, target: str) -> DataFrame:
    """One row per committed batch: batch_id, rows_added, rows_total, max_data_ts."""
    return commits(spark, target).select("batch_id", "rows_added", "rows_total", "max_data_ts")

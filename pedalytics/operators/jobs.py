"""Refresh-job status: the newest job-log row and readable scheduler run records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.functions.formatting import EM_DASH, epoch_millis_to_utc, local_time_text, round_half_even

RUNNING_TEXT = "läuft…"


def latest_job_run(job_runs: DataFrame) -> DataFrame:
    """The newest log row by written_at, with local times, a status text and a success flag.

    Ties go to the greatest run_id, then to a row with a result, then to the latest end; rows that are
    equal in all that follow the order of their other columns. An empty log gives no row.

    Spark keeps the best row per partition and merges them, so the log is never sorted whole.
    """
    order = [F.col("written_at").desc(), F.col("run_id").desc(), F.col("result_state").isNull(), F.col("end_time").desc_nulls_last(),
             *[F.col(c).asc_nulls_last() for c in ("life_state", "job_id", "job_name", "result_state", "start_time", "duration_s",
                                                   "max_data_ts", "rows_added", "rows_total", "error_message")]]
    top = job_runs.orderBy(*order).limit(1)
    return top.select(
        "run_id", "job_id", "job_name", "life_state", "result_state",
        local_time_text("start_time").alias("start_time"), local_time_text("end_time").alias("end_time"),
        "duration_s", local_time_text("max_data_ts").alias("max_data_ts"), "rows_added", "rows_total",
        "error_message", local_time_text("written_at").alias("written_at"),
        F.concat(F.col("life_state"), F.lit(" "), F.coalesce(F.col("result_state"), F.lit(""))).alias("status"),
        F.coalesce(F.col("result_state") == F.lit("SUCCESS"), F.lit(False)).alias("ok"),
    )


def run_status(run_events: DataFrame) -> DataFrame:
    """Local start and end, duration text and displayed state of every scheduler run record."""
    ended = F.col("end_ms").isNotNull() & (F.col("end_ms") > 0)
    d = (F.col("end_ms") - F.col("start_ms")) / F.lit(1000.0)
    m = F.floor(d / 60)
    s = round_half_even(d - F.lit(60) * m, 0)
    return run_events.select(
        "run_id",
        local_time_text(epoch_millis_to_utc("start_ms")).alias("start_local"),
        F.when(ended, local_time_text(epoch_millis_to_utc("end_ms"))).otherwise(F.lit(EM_DASH)).alias("end_local"),
        F.when(ended, F.format_string("%d min %d s", m.cast("long"), s.cast("long"))).otherwise(F.lit(RUNNING_TEXT)).alias("duration"),
        F.coalesce("result_state", "life_state").alias("state"),
        "life_state",
    )

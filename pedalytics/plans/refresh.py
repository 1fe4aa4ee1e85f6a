"""Ingest and refresh jobs over a data folder: text results, snapshots, streams and job status.

Jobs that keep state (the published snapshot, the incremental targets) default to folders below
the session's shared folder, one per data folder, so repeated runs continue where the last one
stopped instead of starting over.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from pedalytics.operators import jobs as J
from pedalytics.operators.counters import join_stations
from pedalytics.operators.numbering import assign_row_ids as number_rows
from pedalytics.session import scratch_path, state_dir
from pedalytics.sources import cells as CE
from pedalytics.sources import snapshot as SN
from pedalytics.sources.tables import load
from pedalytics.streaming import refresh as ST

LOG = logging.getLogger("pedalytics")


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site file numbered densely from 1 in stored order."""
    return number_rows(load(spark, data_dir, "sites"))


ASSIGN_ROW_IDS_SQL = "SELECT CAST(row_number() OVER () AS BIGINT) AS row_id, * FROM sites"


def parse_reading_cells(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None,
                        counts: Observation | None = None) -> DataFrame:
    """Typed readings from all-text result rows.

    Rows whose day cannot be read are written to ``quarantine_dir``, by default a new folder below
    the shared one, and the counts of parsed, null-count and quarantined rows are logged. Pass an
    Observation as ``counts`` to read them from there as well.
    """
    counts = counts or Observation()
    quarantine_dir = quarantine_dir or scratch_path(spark, "reading-cells-quarantine")
    parsed, quarantine = CE.parse_reading_cells(load(spark, data_dir, "reading_cells"), counts)
    # writing the quarantine runs over every row, which fills the observation
    quarantine.write.mode("errorifexists").parquet(quarantine_dir)
    LOG.info("reading cells: %s; set aside in %s", counts.get, quarantine_dir)
    return parsed


_DAY_SQL = r"""CASE WHEN regexp_full_match(trim(day_text, ' ' || chr(9) || chr(13) || chr(10)),
                 '(\d{4}-\d{2}-\d{2})([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?Z?)?')
  THEN CAST(try_strptime(substr(trim(day_text, ' ' || chr(9) || chr(13) || chr(10)), 1, 10), '%Y-%m-%d') AS DATE) END"""


def _number_sql(c: str) -> str:
    t = f"trim({c}, ' ' || chr(9) || chr(13) || chr(10))"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


PARSE_READING_CELLS_SQL = f"""
SELECT row_offset, station, day, riders, lat, lon FROM (
  SELECT row_offset, station, {_DAY_SQL} AS day, {_number_sql('riders_text')} AS riders,
         {_number_sql('lat_text')} AS lat, {_number_sql('lon_text')} AS lon
  FROM reading_cells) WHERE day IS NOT NULL
"""


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All result chunks of the stored text result written as one table, which must hold every row.

    The chunks are counted where they come in and the rows where the written table is read back.
    """
    cells = load(spark, data_dir, "reading_cells")
    sizes = CE.chunk_sizes(cells)
    path = scratch_path(spark, "reading-cells")
    cells.write.mode("errorifexists").parquet(path)
    result = spark.read.parquet(path)
    LOG.info("reading cells: %s", CE.check_rows(result, sum(sizes.values()), sizes))
    return result


UNION_BATCHES_SQL = "SELECT * FROM reading_cells"


def _live_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_stations(load(spark, data_dir, "count_facts"), load(spark, data_dir, "stations"))


def snapshot_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Joins facts to stations and publishes the readings snapshot; returns the published rows.

    An empty join fails the run and leaves the previous snapshot published.
    """
    target = target or state_dir(spark, "readings_snapshot", data_dir)
    SN.publish_snapshot(_live_readings(spark, data_dir), target)
    return SN.read_snapshot(spark, target)


SNAPSHOT_REFRESH_SQL = """
SELECT s.station, f.ts, CAST(f.ts AS DATE) AS day, f.riders, s.lat, s.lon
FROM count_facts f JOIN stations s ON f.station_id = s.station_id
"""


def readings_load_with_fallback(spark: SparkSession, data_dir: str, snapshot: str | None = None) -> DataFrame:
    """Readings from the published snapshot when there is one, else from the live join."""
    snapshot = snapshot or state_dir(spark, "readings_snapshot", data_dir)
    return SN.load_with_fallback([
        ("snapshot", lambda: SN.read_snapshot(spark, snapshot)),
        ("live", lambda: _live_readings(spark, data_dir)),
    ])


def _fact_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # a pattern for one name, so that the stream takes a single file and a folder of part files alike
    return ST.fact_stream(spark, _facts_path(data_dir))


def _facts_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/count_facts.parque[t]"


def incremental_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Ingests newly arrived facts into the readings snapshot, restartable without loss or repeats."""
    target = target or state_dir(spark, "incremental_readings", data_dir)
    ST.check_delivered(spark, _facts_path(data_dir), target)
    return ST.incremental_refresh(_fact_stream(spark, data_dir), load(spark, data_dir, "stations"), target)


INCREMENTAL_REFRESH_SQL = SNAPSHOT_REFRESH_SQL


def stream_daily_totals(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Daily totals per station maintained from the fact stream, late facts included."""
    target = target or state_dir(spark, "stream_daily_totals", data_dir)
    ST.check_delivered(spark, _facts_path(data_dir), target)
    return ST.stream_daily_totals(_fact_stream(spark, data_dir), load(spark, data_dir, "stations"), target)


STREAM_DAILY_TOTALS_SQL = """
SELECT s.station, CAST(f.ts AS DATE) AS day, sum(f.riders) AS total
FROM count_facts f JOIN stations s ON f.station_id = s.station_id
WHERE f.riders IS NOT NULL GROUP BY 1, 2
"""


def latest_job_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status panel of the refresh job from the job log."""
    return J.latest_job_run(load(spark, data_dir, "job_runs"))


def _local_sql(c: str) -> str:
    return (f"coalesce(strftime(timezone('Europe/Berlin', timezone('UTC', {c})), '%d.%m.%Y %H:%M:%S'), '—')")


LATEST_JOB_RUN_SQL = f"""
WITH top AS (SELECT * FROM job_runs
             ORDER BY written_at DESC, run_id DESC, result_state IS NULL, end_time DESC NULLS LAST,
                      life_state, job_id, job_name, result_state, start_time, duration_s, max_data_ts, rows_added, rows_total, error_message LIMIT 1)
SELECT run_id, job_id, job_name, life_state, result_state, {_local_sql('start_time')} AS start_time,
       {_local_sql('end_time')} AS end_time, duration_s, {_local_sql('max_data_ts')} AS max_data_ts,
       rows_added, rows_total, error_message, {_local_sql('written_at')} AS written_at,
       life_state || ' ' || coalesce(result_state, '') AS status, coalesce(result_state = 'SUCCESS', false) AS ok
FROM top
"""


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable status of the scheduler's run records."""
    return J.run_status(load(spark, data_dir, "run_events"))


RUN_STATUS_SQL = f"""
WITH r AS (SELECT *, (end_ms - start_ms) / 1000.0 AS d, end_ms IS NOT NULL AND end_ms > 0 AS ended FROM run_events)
SELECT run_id, {_local_sql('make_timestamp(start_ms * 1000)')} AS start_local,
       CASE WHEN ended THEN {_local_sql('make_timestamp(end_ms * 1000)')} ELSE '—' END AS end_local,
       CASE WHEN ended THEN CAST(CAST(floor(d / 60) AS BIGINT) AS VARCHAR) || ' min '
                            || CAST(CAST(round_even(d - 60 * floor(d / 60), 0) AS BIGINT) AS VARCHAR) || ' s'
            ELSE 'läuft…' END AS duration,
       coalesce(result_state, life_state) AS state, life_state
FROM r
"""

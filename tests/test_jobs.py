"""Readers, writers, refresh jobs, streams and the shape of the physical plans."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import sf_dir
from pedalytics.operators import counters as C
from pedalytics.operators.jobs import run_status
from pedalytics.operators.numbering import assign_row_ids
from pedalytics.plans import accidents, counters, hotspots, refresh
from pedalytics.schemas import COUNT_FACTS, READING_CELLS, RUN_EVENTS, SITES, STATIONS
from pedalytics.sources import cells as CE
from pedalytics.session import shared_dir
from pedalytics.sources.files import export_csv, read_csv, read_geojson, read_sites
from pedalytics.sources.snapshot import NoSourceError, load_with_fallback
from pedalytics.sources.tables import MissingColumnError, read_table
from pedalytics.streaming import refresh as ST


def test_parse_cells_rules(spark):
    # made-up text cells in the shapes a warehouse result delivers, good and bad
    rows = [
        (0, 1, "2024-02-29", "12", "A", "49.5", "8.4"),
        (0, 2, " 2024-03-01 00:00:00 ", "12.0", "A", "NA", "8.4"),
        (0, 3, "2024-03-02T00:00:00.000Z", "1.2e3", "A", "49.5", None),
        (0, 4, "2023-02-30", "5", "A", "49.5", "8.4"),
        (1, 5, "31.12.2021", "5", "A", "49.5", "8.4"),
        (1, 6, "2024-03-03+01:00", "5", "A", "49.5", "8.4"),
        (1, 7, "2024-03-04", "12,5", "B", "49.5", "8.4"),
        (1, 8, "2024-03-05", "n/a", "B", "-", "8.4"),
        (1, 9, None, "1", "B", "1", "1"),
        (1, 10, "2024-03-06", " -3.5 ", "B", "NaN", ""),
    ]
    cells = spark.createDataFrame(rows, READING_CELLS)
    parsed, quarantine = CE.parse_reading_cells(cells)
    got = {r["row_offset"]: (r["day"], r["riders"], r["lat"], r["lon"]) for r in parsed.collect()}
    assert got == {
        1: (dt.date(2024, 2, 29), 12.0, 49.5, 8.4),
        2: (dt.date(2024, 3, 1), 12.0, None, 8.4),
        3: (dt.date(2024, 3, 2), 1200.0, 49.5, None),
        7: (dt.date(2024, 3, 4), None, 49.5, 8.4),
        8: (dt.date(2024, 3, 5), None, None, 8.4),
        10: (dt.date(2024, 3, 6), -3.5, None, None),
    }
    assert sorted(r["row_offset"] for r in quarantine.collect()) == [4, 5, 6, 9]
    counts = CE.parse_counts(cells).collect()[0].asDict()
    assert counts == {"parsed": 6, "null_counts": 2, "quarantined": 4}


def test_ingest_jobs_report_counts(spark, scratch):
    from pyspark.sql import Observation
    d = sf_dir("sf0.01")
    obs = Observation()
    n = accidents.accident_ingest(spark, d, counts=obs).count()
    assert obs.get["rows"] == n
    cells_obs = Observation()
    parsed = refresh.parse_reading_cells(spark, d, quarantine_dir=f"{scratch}/quarantine", counts=cells_obs)
    got = cells_obs.get
    assert got["parsed"] == parsed.count()
    assert got["quarantined"] == spark.read.parquet(f"{scratch}/quarantine").count()
    assert got["parsed"] + got["quarantined"] == spark.read.parquet(f"{d}/reading_cells.parquet").count()


def test_union_keeps_repeats_and_checks_counts(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k long, v string")
    b = spark.createDataFrame([(2, "y")], "k long, v string")
    out, report = CE.union_batches([a, b, b])
    assert out.count() == 4
    assert report == {"chunk_rows": 4, "output_rows": 4, "chunks": 3}
    with pytest.raises(CE.RowCountMismatch):
        CE.check_rows(out, 5, {})


def test_row_ids_follow_stored_order_across_files(spark, scratch):
    rows = [("S1", 50.0, 9.0, 1), ("S1", 50.0, 9.0, 1), ("S2", None, None, 2)]
    for i in range(3):
        spark.createDataFrame(rows[: i + 1], SITES).coalesce(1).write.parquet(f"{scratch}/sites/part{i}")
    df = spark.read.schema(SITES).parquet(f"{scratch}/sites/part0", f"{scratch}/sites/part1", f"{scratch}/sites/part2")
    first = sorted((r["row_id"], r["station"], r["channels"]) for r in assign_row_ids(df).collect())
    assert [i for i, _, _ in first] == list(range(1, 7))
    # files in path order: part0 holds row 1, part1 rows 2-3, part2 rows 4-6 (S2 last)
    assert first[-1][1] == "S2" and first[2][1] == "S1"
    reread = spark.read.schema(SITES).parquet(f"{scratch}/sites/part0", f"{scratch}/sites/part1", f"{scratch}/sites/part2")
    assert sorted((r["row_id"], r["station"], r["channels"]) for r in assign_row_ids(reread).collect()) == first


def test_declared_schema_fails_on_missing_column(spark, scratch):
    spark.createDataFrame([(1, "A")], "station_id long, station string").write.parquet(f"{scratch}/stations")
    with pytest.raises(MissingColumnError):
        read_table(spark, f"{scratch}/stations", STATIONS)


def test_catalog_readings_and_report_columns(spark):
    from pedalytics.sources.tables import read_readings_table, report_columns
    spark.createDataFrame([("A", dt.datetime(2024, 1, 1, 23, 0), 3.0)], "station string, ts timestamp_ntz, riders double") \
        .createOrReplaceTempView("readings_catalog")
    r = read_readings_table(spark, "readings_catalog").collect()[0]
    assert (r["day"], r["riders"]) == (dt.date(2024, 1, 1), 3.0)
    out = report_columns(spark.table("readings_catalog"), {"riders": "Radfahrende", "station": "Standort"})
    assert out.columns == ["Radfahrende", "Standort"]


def test_csv_readers_keep_quoted_commas(spark, scratch):
    os.makedirs(f"{scratch}/csv")
    with open(f"{scratch}/csv/info.csv", "w", encoding="utf-8") as fh:
        fh.write('street,road_class,districts,length_km\n"Große Straße",primary,"Nord, Süd",1.5\nWeg,tertiary,,x\n')
    with open(f"{scratch}/csv/sites.csv", "w", encoding="utf-8") as fh:
        fh.write("station;lat;lon;channels\nAm Fluss;49.4;8.6;2\n")
    from pedalytics.schemas import STREET_INFO
    info = {r["street"]: r for r in read_csv(spark, f"{scratch}/csv/info.csv", STREET_INFO).collect()}
    assert info["Große Straße"]["districts"] == "Nord, Süd" and info["Weg"]["length_km"] is None
    assert read_sites(spark, f"{scratch}/csv/sites.csv").collect()[0]["station"] == "Am Fluss"


def test_geojson_line_and_multiline(spark, scratch):
    fc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "id": 7, "properties": {"name": "Ring"},
         "geometry": {"type": "LineString", "coordinates": [[8.1, 49.1], [8.2, 49.2]]}},
        {"type": "Feature", "properties": {"name": None},
         "geometry": {"type": "MultiLineString", "coordinates": [[[8.0, 49.0], [8.0, 49.1]], [[8.3, 49.3], [8.4, 49.4]]]}},
    ]}
    with open(f"{scratch}/streets.geojson", "w") as fh:
        json.dump(fc, fh)
    rows = {r["feature_id"]: r for r in read_geojson(spark, f"{scratch}/streets.geojson").collect()}
    assert rows[7]["street"] == "Ring" and len(rows[7]["lines"]) == 1
    assert rows[7]["lines"][0][1]["lat"] == 49.2
    assert rows[2]["street"] is None and len(rows[2]["lines"]) == 2


def test_export_writes_dated_csv_and_never_replaces(spark, scratch):
    df = spark.createDataFrame([(1, "ä")], "id int, t string")
    target = export_csv(df, scratch, "report", dt.date(2025, 1, 31), single_file=True)
    assert target.endswith("report_2025-01-31")
    back = spark.read.csv(target, header=True).collect()
    assert back[0]["t"] == "ä"
    with pytest.raises(Exception):
        export_csv(df, scratch, "report", dt.date(2025, 1, 31))


def test_exported_texts_come_back_unchanged(spark, scratch):
    rows = [(1, "  padded "), (2, 'said "no", then left'), (3, "two\nlines"), (4, "back\\slash"), (5, None)]
    df = spark.createDataFrame(rows, "id int, t string")
    back = read_csv(spark, export_csv(df, scratch, "texts", dated=False), df.schema)
    assert sorted(map(tuple, back.collect())) == rows


def test_reports_write_their_files_without_being_told_where(spark):
    d = sf_dir("sf0.001")
    before = set(os.listdir(shared_dir(spark).removeprefix("file:")))
    report = accidents.top_streets_report(spark, d)
    accidents.top_streets_report(spark, d)
    new = sorted(set(os.listdir(shared_dir(spark).removeprefix("file:"))) - before)
    folders = [f"{shared_dir(spark)}/{x}" for x in new if x.startswith("reports-")]
    assert len(folders) == 2
    for folder in folders:
        written = spark.read.csv(f"{folder}/top_streets", header=True)
        assert len(written.inputFiles()) <= 1
        assert [int(r["rank"]) for r in written.collect()] == list(range(1, report.count() + 1))


def test_report_jobs_export(spark, scratch):
    d = sf_dir("sf0.01")
    counters.monthly_matrix_report(spark, d, export_dir=f"{scratch}/out", as_of=dt.date(2026, 12, 1))
    wide = spark.read.csv(f"{scratch}/out/monthly_matrix_2026-12-01", header=True)
    assert wide.columns[0] == "station" and wide.columns[1] > wide.columns[2]
    accidents.fatal_accident_report(spark, d, export_dir=f"{scratch}/out", as_of=dt.date(2026, 12, 1))
    hotspots.accident_hotspot_report(spark, d, export_dir=f"{scratch}/out", as_of=dt.date(2026, 12, 1))
    accidents.top_streets_report(spark, d, export_dir=f"{scratch}/out")
    assert sorted(os.listdir(f"{scratch}/out")) == [
        "fatal_accidents_2026-12-01", "hotspots_2026-12-01", "monthly_matrix_2026-12-01", "top_streets",
        "top_streets_geometry"]


def test_fallback_order_and_errors(spark, scratch):
    d = sf_dir("sf0.01")
    target = f"{scratch}/snap"
    refresh.snapshot_refresh(spark, d, target=target)
    used = refresh.readings_load_with_fallback(spark, d, snapshot=target)
    assert {r[0] for r in used.select("data_source").distinct().collect()} == {"snapshot"}
    live = refresh.readings_load_with_fallback(spark, d, snapshot=f"{scratch}/missing")
    assert used.drop("data_source").exceptAll(live.drop("data_source")).count() == 0
    empty = spark.createDataFrame([], "a int")
    with pytest.raises(NoSourceError, match="first: empty; second: RuntimeError"):
        load_with_fallback([("first", lambda: empty), ("second", lambda: (_ for _ in ()).throw(RuntimeError("down")))])


def _landing(spark, scratch, facts, n_files):
    """Splits facts into files by arrival time, oldest first, as a landing folder receives them."""
    ordered = facts.withColumn("part", F.ntile(n_files).over(Window.orderBy("loaded_at")))
    paths = []
    for i in range(1, n_files + 1):
        p = f"{scratch}/landing_src/file{i:02d}"
        ordered.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_incremental_refresh_restarts_without_loss_or_repeats(spark, scratch):
    d = sf_dir("sf0.01")
    facts = spark.read.schema(COUNT_FACTS).parquet(f"{d}/count_facts.parquet")
    stations = spark.read.schema(STATIONS).parquet(f"{d}/stations.parquet")
    parts = _landing(spark, scratch, facts, 3)
    landing, target = f"{scratch}/landing", f"{scratch}/snapshot"
    os.makedirs(landing)
    # the first two files arrive, the job runs, then the third arrives and the job restarts
    for p in parts[:2]:
        src = [f for f in os.listdir(p) if f.endswith(".parquet")][0]
        os.link(f"{p}/{src}", f"{landing}/{os.path.basename(p)}.parquet")
    first = ST.incremental_refresh(ST.fact_stream(spark, landing, max_files_per_trigger=1), stations, target)
    n_first = first.count()
    src = [f for f in os.listdir(parts[2]) if f.endswith(".parquet")][0]
    os.link(f"{parts[2]}/{src}", f"{landing}/{os.path.basename(parts[2])}.parquet")
    final = ST.incremental_refresh(ST.fact_stream(spark, landing, max_files_per_trigger=1), stations, target)
    full = C.join_stations(facts, stations)
    assert n_first < final.count() == full.count()
    assert final.exceptAll(full).count() == 0 and full.exceptAll(final).count() == 0
    log = ST.batch_log(spark, target).orderBy("batch_id").collect()
    assert [r["batch_id"] for r in log] == [0, 1, 2]
    assert log[-1]["rows_total"] == full.count()
    assert sum(r["rows_added"] for r in log) == full.count()
    again = ST.incremental_refresh(ST.fact_stream(spark, landing), stations, target)
    assert again.count() == full.count()


def _as_folder(spark, folder, parts):
    """The small data folder with its facts as a folder of part files."""
    for name in ("count_facts", "stations"):
        spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet").repartition(parts).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_streams_read_facts_stored_as_a_folder(spark, scratch):
    d = _as_folder(spark, f"{scratch}/data", 3)
    got, want = refresh.incremental_refresh(spark, d, f"{scratch}/a"), refresh.snapshot_refresh(spark, d, f"{scratch}/b")
    assert want.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    totals, daily = refresh.stream_daily_totals(spark, d, f"{scratch}/c"), C.daily_totals(want)
    assert totals.count() > 0 and totals.exceptAll(daily).count() == 0 and daily.exceptAll(totals).count() == 0


def test_a_fact_file_delivered_again_with_more_rows_stops_the_refresh(spark, scratch):
    d = _as_folder(spark, f"{scratch}/data", 1)
    refresh.incremental_refresh(spark, d, f"{scratch}/a")
    assert refresh.incremental_refresh(spark, d, f"{scratch}/a").count() > 0
    part = next(f for f in os.listdir(f"{d}/count_facts.parquet") if f.endswith(".parquet"))
    facts = spark.read.parquet(f"{d}/count_facts.parquet")
    facts.unionByName(facts).coalesce(1).write.parquet(f"{scratch}/more")
    more = next(f for f in os.listdir(f"{scratch}/more") if f.endswith(".parquet"))
    os.replace(f"{scratch}/more/{more}", f"{d}/count_facts.parquet/{part}")
    with pytest.raises(ST.ChangedFile):
        refresh.incremental_refresh(spark, d, f"{scratch}/a")


def test_many_batches_are_brought_together(spark, scratch, monkeypatch):
    monkeypatch.setattr(ST, "GROUP", 2)
    d = _as_folder(spark, f"{scratch}/data", 7)
    stations = spark.read.schema(STATIONS).parquet(f"{d}/stations.parquet")
    stream = lambda: ST.fact_stream(spark, f"{d}/count_facts.parquet", max_files_per_trigger=1)
    want = C.join_stations(spark.read.schema(COUNT_FACTS).parquet(f"{d}/count_facts.parquet"), stations)
    got = ST.incremental_refresh(stream(), stations, f"{scratch}/a")
    assert want.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # seven batches in groups of two: the newest group holds one merged table and the last batch
    folders = {os.path.basename(os.path.dirname(os.path.dirname(f))) for f in got.inputFiles()}
    assert folders == {"merged=3", "batch=6"}
    log = ST.batch_log(spark, f"{scratch}/a").orderBy("batch_id").collect()
    assert [r["batch_id"] for r in log] == list(range(7))
    assert log[-1]["rows_total"] == sum(r["rows_added"] for r in log) == want.count()
    totals, daily = ST.stream_daily_totals(stream(), stations, f"{scratch}/b"), C.daily_totals(want)
    assert totals.exceptAll(daily).count() == 0 and daily.exceptAll(totals).count() == 0


def test_a_fact_file_of_equal_size_with_new_content_stops_the_refresh(spark, scratch):
    d = _as_folder(spark, f"{scratch}/data", 1)
    refresh.incremental_refresh(spark, d, f"{scratch}/a")
    part = next(f for f in os.listdir(f"{d}/count_facts.parquet") if f.endswith(".parquet"))
    later = os.stat(f"{d}/count_facts.parquet/{part}").st_mtime + 60
    os.utime(f"{d}/count_facts.parquet/{part}", (later, later))
    with pytest.raises(ST.ChangedFile):
        refresh.incremental_refresh(spark, d, f"{scratch}/a")


def test_a_damaged_commit_log_is_an_error(spark, scratch):
    d = _as_folder(spark, f"{scratch}/data", 1)
    refresh.incremental_refresh(spark, d, f"{scratch}/a")
    with open(f"{scratch}/a/commits/part-damaged.json", "w") as f:
        f.write('{"batch_id": 1, "att')  # cut off on purpose
    with pytest.raises(Exception):
        refresh.incremental_refresh(spark, d, f"{scratch}/a").count()


def test_stream_daily_totals_equal_batch(spark, scratch):
    d = sf_dir("sf0.01")
    facts = spark.read.schema(COUNT_FACTS).parquet(f"{d}/count_facts.parquet")
    stations = spark.read.schema(STATIONS).parquet(f"{d}/stations.parquet")
    parts = _landing(spark, scratch, facts, 3)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for p in parts:
        src = [f for f in os.listdir(p) if f.endswith(".parquet")][0]
        os.link(f"{p}/{src}", f"{landing}/{os.path.basename(p)}.parquet")
    got = ST.stream_daily_totals(ST.fact_stream(spark, landing, max_files_per_trigger=1), stations, f"{scratch}/daily")
    want = C.daily_totals(C.join_stations(facts, stations))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_run_status_text(spark):
    ev = spark.createDataFrame([(1, 1711846799000, 1711846799000 + 125_500, "TERMINATED", None),
                                (2, 1711846800000, 0, "RUNNING", None)], RUN_EVENTS)
    got = {r["run_id"]: r for r in run_status(ev).collect()}
    assert got[1]["start_local"] == "31.03.2024 01:59:59" and got[1]["duration"] == "2 min 6 s"
    assert got[1]["state"] == "TERMINATED"
    assert got[2]["end_local"] == "—" and got[2]["duration"] == "läuft…"


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


from test_empty import JOBS as ALL_JOBS

# global aggregates end in one partition, after each task has reduced its rows to one
ONE_ROW_AGGREGATES = {"data_freshness", "station_overview_panel", "cycling_trend_index"}


@pytest.mark.parametrize("name", sorted(ALL_JOBS))
def test_plans_stay_in_the_jvm(spark, scratch, name):
    kwargs = {"target": f"{scratch}/state"} if name in {"snapshot_refresh", "incremental_refresh",
                                                        "stream_daily_totals"} else {}
    df = ALL_JOBS[name](spark, sf_dir("sf0.001"), **kwargs)
    df.write.format("noop").mode("overwrite").save()
    text = plan_text(df).split("== Initial Plan ==")[0]
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    if name not in ONE_ROW_AGGREGATES:
        assert "SinglePartition" not in text


def test_date_range_reaches_the_scan(spark):
    r = counters.readings(spark, sf_dir("sf0.01"))
    plan = plan_text(C.filter_date_range(r, "2025-01-01", "2025-01-31").groupBy("station").count())
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in plan
    assert "ReadSchema: struct<station_id:bigint,ts:timestamp_ntz>" in plan


@pytest.mark.parametrize("name", ["daily_totals", "year_to_date_comparison", "cumulative_year_comparison", "monthly_totals"])
def test_facts_are_added_up_before_the_station_join(spark, name):
    plan = getattr(counters, name)(spark, sf_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    below_join = plan[plan.index("Join Inner"):]  # the plan lists parents first
    assert "Aggregate [station_id#" in below_join[:below_join.index("Relation")]


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from compare import assert_same, duck
    d = sf_dir("sf0.01")
    con = duck(d)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(counters.calendar_keys(spark, d), con, counters.CALENDAR_KEYS_SQL)
        assert_same(refresh.latest_job_run(spark, d), con, refresh.LATEST_JOB_RUN_SQL)
        assert_same(refresh.run_status(spark, d), con, refresh.RUN_STATUS_SQL)
        assert_same(counters.compare_stations_by_month(spark, d), con, counters.COMPARE_STATIONS_BY_MONTH_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_command_line_runs_a_job(spark, scratch):
    from pedalytics.__main__ import jobs, main
    assert {"year_to_date_comparison", "dbscan", "snapshot_refresh", "run_status"} <= set(jobs())
    out = main(["station_coverage", sf_dir("sf0.01"), f"{scratch}/coverage", "--format", "csv"])
    back = spark.read.csv(out, header=True)
    assert back.columns == ["station", "first_day", "last_day", "readings", "rank"]
    assert back.count() == counters.station_coverage(spark, sf_dir("sf0.01")).count()


def test_filter_choices_come_from_one_scan(spark):
    df = accidents.accident_facets(spark, sf_dir())
    df.collect()
    assert plan_text(df).split("== Initial Plan ==")[0].count("Scan parquet") == 1

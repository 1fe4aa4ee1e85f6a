"""Hand-worked cases for the semantic rules the generated tables rarely reach."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pedalytics.functions.formatting import local_time_text
from pedalytics.operators import accidents as A
from pedalytics.operators import counters as C
from pedalytics.operators import streets as S
from pedalytics.operators.assignment import assign_streets
from pedalytics.operators.clustering import cluster_locations, grid_dbscan, location_pairs
from pedalytics.operators.hotspots import hotspot_link, hotspot_summary
from pedalytics.operators.jobs import latest_job_run
from pedalytics.plans.accidents import accident_ingest
from pedalytics.plans.counters import raw_series
from pedalytics.schemas import ACCIDENTS, COUNT_FACTS, JOB_RUNS, READINGS, STATIONS, STREET_GEOMETRY
from pedalytics.sources.snapshot import EmptySnapshotError, publish_snapshot, read_snapshot


def readings(spark, rows, station="A"):
    """rows: (day text, riders) or (station, day text, riders)."""
    out = []
    for r in rows:
        st, day, riders = (station, *r) if len(r) == 2 else r
        d = dt.date.fromisoformat(day)
        out.append((st, dt.datetime(d.year, d.month, d.day, 8), d, riders, 50.0, 9.0))
    return spark.createDataFrame(out, READINGS)


def as_set(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_null_counts_drop_from_totals_but_stay_in_reports(spark):
    r = readings(spark, [("2023-05-01", 10.0), ("2024-05-01", None)])
    assert as_set(C.yearly_totals(r), "year", "total") == {(2023, 10.0)}
    assert as_set(C.station_month_ranking(r, "2024-05"), "station", "total", "rounded") == {("A", 0.0, 0.0)}
    assert as_set(C.station_coverage(r), "station", "readings") == {("A", 2)}


LEAP = [("2023-01-01", 5.0), ("2023-03-01", 7.0), ("2023-03-02", 100.0),
        ("2024-01-01", 1.0), ("2024-02-29", 2.0), ("2024-03-01", 50.0)]


def test_running_totals_align_by_day_of_year(spark):
    r = readings(spark, LEAP)
    cum = sorted((x["year"], x["doy"], x["cumulative"]) for x in C.cumulative_by_year(r).collect())
    assert [c for _, _, c in cum] == [5.0, 12.0, 112.0, 1.0, 3.0, 53.0]
    ytd = C.year_to_date_totals(r)
    assert as_set(ytd, "year", "total", "cutoff_doy") == {(2023, 12.0, 60), (2024, 3.0, 60)}
    assert as_set(ytd.where("is_current"), "year") == {(2024,)}


def test_same_period_rows_cut_at_day_60(spark):
    r = readings(spark, LEAP + [("2024-03-05", None)])
    kept = sorted(str(x["day"]) for x in C.same_period_rows(r).collect())
    assert kept == ["2023-01-01", "2023-03-01", "2024-01-01", "2024-02-29"]
    # the any-row anchor is 5 March (day 65), so the cutoff is day 64 and 5 March itself stays out
    assert len(C.same_period_rows(r, anchor="any_row").collect()) == 6


def test_anchor_variants(spark):
    r = readings(spark, LEAP + [("2024-03-05", None)])
    assert {x["cutoff_doy"] for x in C.cumulative_to_date(r).collect()} == {60}
    any_row = C.cumulative_to_date(r, anchor="any_row").collect()
    assert {x["cutoff_doy"] for x in any_row} == {64}
    last = {}
    for x in any_row:
        last[x["year"]] = max(last.get(x["year"], 0), x["cumulative"])
    assert last == {2023: 112.0, 2024: 53.0}


def test_cutoff_clamped_on_first_of_january(spark):
    r = readings(spark, [("2023-01-01", 5.0), ("2023-01-02", 9.0), ("2024-01-01", 1.0)])
    assert as_set(C.year_to_date_totals(r), "year", "total", "cutoff_doy") == {(2023, 5.0, 1), (2024, 1.0, 1)}


def test_month_cut_at_day_before_latest(spark):
    rows = [("2023-03-01", 10.0), ("2023-03-02", 20.0), ("2023-03-03", 40.0),
            ("2024-03-01", 1.0), ("2024-03-02", 2.0), ("2024-03-03", 4.0)]
    assert as_set(C.month_across_years(readings(spark, rows), 3), "year", "total", "cut_day") == {(2023, 30.0, 2), (2024, 3.0, 2)}
    assert C.month_across_years(readings(spark, rows[:4]), 3).count() == 0


def test_recent_days_across_new_year(spark):
    r = readings(spark, [("2023-12-30", 3.0), ("2024-01-02", 4.0), ("2024-12-30", 5.0), ("2025-01-05", 6.0)])
    w = C.rank_years_by_last_value(C.last_days_by_year(r, 14))
    assert as_set(w, "year", "position", "total") == {(2023, 8, 3.0), (2024, 8, 5.0), (2024, 11, 4.0), (2025, 14, 6.0)}
    order = sorted({(x["year_rank"], x["year"]) for x in w.collect()})
    assert [y for _, y in order] == [2025, 2024, 2023]


def test_monthly_matrix_trailing_months_and_rounding(spark):
    r = readings(spark, [("A", "2023-03-14", 9000.0), ("A", "2023-03-15", 2500.0), ("A", "2025-03-01", 1500.0),
                         ("B", "2025-03-02", 500.0)])
    m = C.monthly_matrix(r, "2025-03-15", 24)
    assert as_set(m, "station", "year_month", "col_index", "total") == {
        ("A", "2025-03", 1, 2000.0), ("A", "2023-03", 2, 2000.0), ("B", "2025-03", 1, 0.0), ("B", "2023-03", 2, 0.0)}
    wide = C.monthly_matrix_wide(C.monthly_cells(r, "2025-03-15", 24))
    assert wide.columns == ["station", "2025-03", "2023-03"]


def points(spark, xy):
    """Locations in metres with weight 1, ids in the given order."""
    return spark.createDataFrame([(i + 1, 1, float(x), float(y)) for i, (x, y) in enumerate(xy)],
                                 "loc long, weight long, x double, y double")


def roles(spark, xy, eps, min_pts):
    locs = points(spark, xy)
    by_pairs = cluster_locations(locs, location_pairs(locs, eps), F.lit(min_pts))
    by_grid = grid_dbscan(locs, F.lit(float(eps)), F.lit(min_pts))
    got = {r["loc"]: (r["cluster"], r["is_core"]) for r in by_pairs.collect()}
    assert got == {r["loc"]: (r["cluster"], r["is_core"]) for r in by_grid.collect()}
    return got


def test_dbscan_border_and_noise(spark):
    got = roles(spark, [(0, 0), (20, 0), (40, 0), (500, 0)], 25, 3)
    assert [got[i][0] for i in (1, 2, 3, 4)] == [1, 1, 1, 0]
    assert [got[i][1] for i in (1, 2, 3, 4)] == [False, True, False, False]


def test_dbscan_shared_border_takes_lower_cluster(spark):
    xs = [48, 60, 65, 70, 24, 0, -10, -15, -20]
    got = roles(spark, [(x, 0) for x in xs], 25, 4)
    assert [got[i][0] for i in range(1, 10)] == [1, 1, 1, 1, 1, 2, 2, 2, 2]


def test_dbscan_long_chain_is_one_cluster(spark):
    got = roles(spark, [(10 * i, 0) for i in range(60)], 10, 3)
    assert {c for c, _ in got.values()} == {1}


def test_hotspot_summary_mode_and_years(spark):
    rows = [(i, y, 1, None, "s", None, t, None, None, 1, 0, 0, None, 50.0, 9.0)
            for i, (t, y) in enumerate([("b", 2021), ("a", 2019), ("b", 2021), ("a", 2019), (None, 2021)], start=1)]
    acc = spark.createDataFrame(rows, ACCIDENTS).withColumn("cluster", F.lit(1))
    s = hotspot_summary(acc).collect()[0]
    assert (s["accidents"], s["top_type"], s["years"]) == (5, "a", "2019, 2021")


def test_top_streets_sort_on_rounded_rate(spark):
    rates = spark.createDataFrame([("X", 10, 1.6), ("Y", 11, 0.8), ("Z", 9, 0.04)],
                                  "street string, accidents long, length_km double")
    rates = rates.withColumn("per_km", S.per_km(F.col("accidents"), F.col("length_km")))
    top = S.top_streets(rates, 25, 10).collect()
    assert [(r["street"], r["per_km"], r["rank"]) for r in top] == [("Y", 13.8, 1), ("X", 6.2, 2)]


def test_zero_length_gives_null_rate(spark):
    rates = spark.createDataFrame([("X", 10, 0.0), ("Y", 10, None)], "street string, accidents long, length_km double")
    assert [r[0] for r in rates.select(S.per_km(F.col("accidents"), F.col("length_km"))).collect()] == [None, None]


def test_grid_cells_in_double_arithmetic(spark):
    df = spark.createDataFrame([(49.41, -0.0005)], "lat double, lon double")
    r = A.grid_cells(df).collect()[0]
    assert (r["lat_cell"], r["lon_cell"]) == (49409, -1)


def test_heat_spreads_a_single_accident(spark):
    df = spark.createDataFrame([(1, 49.4005, 8.4005)], "accident_id long, lat double, lon double")
    heat = A.heat_density(df).collect()
    assert len(heat) == 25
    assert math.isclose(sum(r["heat"] for r in heat), 1.0)
    centre = [r["heat"] for r in heat if (r["lat_cell"], r["lon_cell"]) == (49400, 8400)]
    assert centre == [36 / 256]


def test_street_assignment_nearest_ties_and_all(spark):
    # one unit is 2^-13 degree; with a mean latitude of exactly 0 every projected coordinate and
    # distance below is exact, so the second accident is a true tie between P and Q
    u = 2.0 ** -13
    unit_m = u * 111320.0

    def deg(x, y):
        return {"lon": x * u, "lat": y * u}

    geometry = spark.createDataFrame([
        (1, "P", [[deg(0, 0), deg(100, 0)]]),
        (2, "Q", [[deg(50, -50), deg(50, 50)]]),
    ], STREET_GEOMETRY)
    acc = spark.createDataFrame(
        [(i, 2024, 1, None, "s", None, None, None, None, 1, 0, 0, None, y * u, x * u)
         for i, (x, y) in enumerate([(47, 6), (55, 5), (111, 0), (1000, -11)], start=1)], ACCIDENTS)
    nearest = {r["accident_id"]: (r["street"], r["distance_m"] / unit_m)
               for r in assign_streets(acc, geometry, max_m=10 * unit_m).collect()}
    assert nearest == {1: ("Q", 3.0), 2: ("P", 5.0)}
    every = as_set(assign_streets(acc, geometry, max_m=10 * unit_m, mode="all"), "accident_id", "street")
    assert every == {(1, "P"), (1, "Q"), (2, "P"), (2, "Q")}


def test_local_time_text_across_daylight_saving(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 0, 59, 59),), (dt.datetime(2024, 3, 31, 1, 0, 0),), (None,)],
                               "t timestamp_ntz")
    got = [r[0] for r in df.select(local_time_text("t")).collect()]
    assert got == ["31.03.2024 01:59:59", "31.03.2024 03:00:00", "—"]


def test_empty_snapshot_keeps_previous(spark, scratch):
    target = f"{scratch}/snap"
    three = readings(spark, [("2024-01-01", 1.0), ("2024-01-02", 2.0), ("2024-01-03", None)])
    report = publish_snapshot(three, target)
    assert report["rows"] == 3
    with pytest.raises(EmptySnapshotError):
        publish_snapshot(three.where(F.lit(False)), target)
    assert read_snapshot(spark, target).count() == 3


def test_hotspot_link_uses_the_exact_mean(spark):
    # the mean latitude is 49.4000004999..., just below a tie of its seventh decimal; single values round up
    at = [(49.4000005, 8.4000004), (49.4000005, 8.4000004), (49.40000049, 8.4000009)]
    members = spark.createDataFrame([(1, lat, lon, 1, 0, "t", 2024) for lat, lon in at],
                                    "cluster int, lat double, lon double, is_bike int, is_pedestrian int, type_name string, year int")
    link = hotspot_link(hotspot_summary(members)).collect()[0]["link"]
    assert link == "https://www.openstreetmap.org/?mlat=49.400000&mlon=8.400001#map=18/49.400000/8.400001"


def test_newest_job_run_on_ties(spark):
    at = dt.datetime(2024, 5, 1)
    run = lambda state, end, job=1, name="j": (7, job, name, "TERMINATED", state, at, end, None, None, None, None, None, at)
    rows = [run(None, at), run("FAILED", at), run("SUCCESS", at + dt.timedelta(hours=1), name="k"), run("SUCCESS", at + dt.timedelta(hours=1), name="l"), run("CANCELED", None)]
    got = latest_job_run(spark.createDataFrame(rows, JOB_RUNS)).collect()[0]
    assert (got["result_state"], got["job_name"], got["ok"]) == ("SUCCESS", "k", True)


def test_default_series_without_readings_of_the_first_station(spark, tmp_path):
    at = dt.datetime(2024, 5, 1)
    spark.createDataFrame([(1, "Z", None, None), (2, "B", None, None), (3, "B", None, None), (4, "A", None, None)], STATIONS).write.parquet(f"{tmp_path}/stations.parquet")
    spark.createDataFrame([(2, at, 1.0, at), (3, at, None, at), (9, at, 1.0, at)], COUNT_FACTS).write.parquet(f"{tmp_path}/count_facts.parquet")
    assert [(r["seq"], r["station"], r["riders"]) for r in raw_series(spark, str(tmp_path)).orderBy("seq").collect()] == [(1, "B", 1.0), (2, "B", None)]


def test_ingest_logs_its_row_count(spark, tmp_path, caplog):
    spark.createDataFrame([(i,) + (None,) * 14 for i in range(3)], ACCIDENTS).write.parquet(f"{tmp_path}/accidents.parquet")
    with caplog.at_level("INFO", logger="pedalytics"):
        accident_ingest(spark, str(tmp_path))
    assert "accidents: 3 rows" in caplog.text


def test_day_readings_add_up_each_station_id_and_keep_days_without_counts(spark):
    facts = spark.createDataFrame(
        [(1, "2024-05-01 08:00:00", 2.0), (1, "2024-05-01 23:59:59", 3.0), (1, "2024-05-01 09:00:00", None), (1, "2024-05-02 00:00:00", None),
         (2, "2024-05-01 10:00:00", 7.0), (3, "2024-05-01 10:00:00", 1.0)], "station_id long, ts string, riders double"
    ).withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    stations = spark.createDataFrame([(1, "A", 1.0, 2.0), (2, "A", 1.5, 2.0)], "station_id long, station string, lat double, lon double")
    days = C.day_readings(facts, stations)
    assert sorted((str(r["ts"]), r["lat"], r["riders"]) for r in days.collect()) == [
        ("2024-05-01 00:00:00", 1.0, 5.0), ("2024-05-01 00:00:00", 1.5, 7.0), ("2024-05-02 00:00:00", 1.0, None)]
    assert as_set(C.daily_totals(days), "station", "total") == {("A", 12.0)}
    assert days.columns == C.join_stations(facts, stations).columns

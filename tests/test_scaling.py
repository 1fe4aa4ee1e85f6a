"""What jobs send through one process must not grow with their tables."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from pedalytics.operators import clustering, joining
from pedalytics.operators.assignment import segment_cells
from pedalytics.operators.cleaning import hourly_riders
from pedalytics.plans import hotspots, patterns, safety
from pedalytics.schemas import TABLES

# Tables with these keys have a row per partition, group of accidents or setting.
FEW_ROWS = {"_part", "grp", "eps_m", "min_pts"}


@pytest.fixture(scope="module")
def accident_dir(spark, tmp_path_factory):
    rnd = random.Random(3)
    folder = str(tmp_path_factory.mktemp("accidents"))
    # made-up accidents around one junction, on one made-up street
    accidents = [(i, 2024, 1, 8, "s", 1, "t", "k", "Rad", 1, i % 2, 0, None, 50 + rnd.randint(0, 900) * 1e-6, 9 + rnd.randint(0, 900) * 1e-6) for i in range(1, 121)]
    rows = {"accidents": accidents, "street_assignment": [(i, "Straße 1") for i in range(1, 100)],
            "street_geometry": [(1, "Straße 1", [[{"lon": 9.0, "lat": 50.0}, {"lon": 9.001, "lat": 50.001}]])]}
    for name, values in rows.items():
        spark.createDataFrame(values, TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    hotspots.dbscan,
    hotspots.hotspot_summary,
    hotspots.hotspot_streets,
    hotspots.hotspot_parameter_sweep,
    hotspots.accident_hotspot_report,
    hotspots.hotspot_markers,
    hotspots.hotspot_year_counts,
    hotspots.rank_hotspots,
    hotspots.hotspots_by_group,
    safety.street_assignment_audit,
], ids=lambda job: job.__name__)
def test_accidents_are_not_broadcast(spark, accident_dir, monkeypatch, job):
    plans = []
    planned = lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString())
    checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, **kw: planned(df) or checkpoint(df, **kw))
    monkeypatch.setattr(clustering, "MANY_EDGES", -1, raising=False)
    result = job(spark, accident_dir)
    planned(result)
    keys = [set(re.findall(r"(\w+)#", k)) for k in re.findall(r"BroadcastHashJoin \[(.*?)\]", "\n".join(plans))]
    assert [k for k in keys if not k or not k <= FEW_ROWS] == []
    assert "BroadcastNestedLoopJoin" not in "\n".join(plans)


def test_street_cells_are_not_collected(spark):
    ends = [(0.0, 0.0, 95.0, 40.0), (5.0, 5.0, 5.0, 5.0), (30.0, -20.0, 30.0, 60.0), (70.0, 10.0, -15.0, 10.0), (60.0, 50.0, 1.0, -33.0)]
    segments = spark.createDataFrame([(i, *e) for i, e in enumerate(ends)], "seg int, ax double, ay double, bx double, by double")
    cells = segment_cells(segments, 10.0, 4.0)
    assert "Aggregate" not in cells._jdf.queryExecution().executedPlan().toString()
    got = [(r["seg"], r["cx"], r["cy"]) for r in cells.collect()]
    assert len(got) == len(set(got))
    # every place within 4 m of a point of a segment lies in one of its cells
    for i, (ax, ay, bx, by) in enumerate(ends):
        for t in range(101):
            x, y = ax + (bx - ax) * t / 100, ay + (by - ay) * t / 100
            assert {(i, (x + dx) // 10, (y + dy) // 10) for dx, dy in ((0, 0), (4, 0), (-4, 0), (0, 4), (0, -4), (2.8, 2.8), (-2.8, 2.8))} <= set(got)


def test_facts_get_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(joining, "ROWS_PER_TASK", 50, raising=False)
    stations = spark.createDataFrame([(1, "A", None, None)], TABLES["stations"])
    # every hour is counted twice, by the same fact
    facts = spark.range(2000).select((F.col("id") % 1 + 1).alias("station_id"), F.timestamp_add("HOUR", F.col("id") % 1000, F.lit("2024-01-01").cast("timestamp_ntz")).alias("ts"),
                                     F.lit(3.0).alias("riders"))
    hours = hourly_riders(facts, stations)
    assert re.search(r"hashpartitioning\(station_id#\d+L?, ts#\d+, 40\)", hours._jdf.queryExecution().executedPlan().toString())
    assert [tuple(r) for r in hours.agg(F.count("riders"), F.sum("riders")).collect()] == [(1000, 3000.0)]


def test_trend_index_gives_facts_more_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(joining, "ROWS_PER_TASK", 50, raising=False)
    # made-up hourly counts of one station
    facts = [(1, dt.datetime(2024, 1, 1) + dt.timedelta(hours=h), 3.0, None) for h in range(1000)]
    for name, rows in {"count_facts": facts, "stations": [(1, "A", None, None)]}.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    index = patterns.cycling_trend_index(spark, str(tmp_path))
    assert re.search(r"hashpartitioning\(station_id#\d+L?, ts#\d+, 20\)", index._jdf.queryExecution().executedPlan().toString())
    assert [tuple(r) for r in index.collect()] == [(2024, 0, None, 100.0)]


def test_facts_are_dealt_by_their_number_alone(spark, monkeypatch):
    # four tasks are fewer than the session's shuffle partitions, which Spark could merge into one
    monkeypatch.setattr(joining, "ROWS_PER_TASK", 500)
    facts = spark.range(2000).select((F.col("id") % 2).alias("station_id"), F.timestamp_add("HOUR", F.col("id"), F.lit("2024-01-01").cast("timestamp_ntz")).alias("ts"))
    held = joining.dealt(facts, "station_id", "ts").groupBy("station_id", "ts").count().groupBy(F.spark_partition_id()).count().collect()
    assert len(held) == 4 and sum(r["count"] for r in held) == 2000

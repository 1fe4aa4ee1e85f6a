"""Distributed operators against straightforward single-machine versions on random inputs."""

import math
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pedalytics.operators import clustering
from pedalytics.operators.assignment import assign_streets
from pedalytics.operators.clustering import (cluster_locations, connected_components, grid_dbscan, location_pairs,
                                             neighbor_pairs)
from pedalytics.operators.numbering import row_number_global
from pedalytics.schemas import ACCIDENTS, STREET_GEOMETRY

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def brute_dbscan(pts, eps, min_pts):
    """Plain sequential DBSCAN: pts maps id -> (x, y, weight); weight counts points at one place."""
    ids = sorted(pts)
    nb = {i: [j for j in ids if math.dist(pts[i][:2], pts[j][:2]) <= eps] for i in ids}
    core = {i for i in ids if sum(pts[j][2] for j in nb[i]) >= min_pts}
    comp = {}
    for i in sorted(core):
        if i in comp:
            continue
        stack, comp[i] = [i], i
        while stack:
            a = stack.pop()
            for b in nb[a]:
                if b in core and b not in comp:
                    comp[b] = i
                    stack.append(b)
    number = {c: n for n, c in enumerate(sorted(set(comp.values())), start=1)}
    out = {}
    for i in ids:
        if i in core:
            out[i] = (number[comp[i]], True)
        else:
            cs = [number[comp[j]] for j in nb[i] if j in core]
            out[i] = (min(cs) if cs else 0, False)
    return out


point = st.tuples(st.integers(0, 300), st.integers(0, 60), st.integers(1, 3))


@SLOW
@given(st.lists(point, min_size=1, max_size=40), st.sampled_from([10, 25]), st.integers(2, 5))
def test_dbscan_equals_sequential_version(spark, raw, eps, min_pts):
    # integer coordinates keep every distance comparison exact
    pts = {i + 1: (float(x), float(y), w) for i, (x, y, w) in enumerate(raw)}
    locs = spark.createDataFrame([(i, w, x, y) for i, (x, y, w) in pts.items()], "loc long, weight long, x double, y double")
    want = brute_dbscan(pts, eps, min_pts)
    by_pairs = {r["loc"]: (r["cluster"], r["is_core"])
                for r in cluster_locations(locs, location_pairs(locs, eps), F.lit(min_pts)).collect()}
    assert by_pairs == want
    by_grid = {r["loc"]: (r["cluster"], r["is_core"])
               for r in grid_dbscan(locs, F.lit(float(eps)), F.lit(min_pts)).collect()}
    assert by_grid == want


dense_point = st.tuples(st.integers(0, 120), st.integers(0, 40), st.integers(1, 4))


@SLOW
@given(st.lists(dense_point, min_size=20, max_size=90), st.sampled_from([10, 25]), st.integers(2, 4),
       st.sampled_from([0, 0, 1]))
def test_grid_dbscan_on_dense_areas(spark, raw, eps, min_pts, pairs_per_point):
    # crowded integer points make most cells dense, which exercises the links between their parts
    pts = {i + 1: (float(x), float(y), w) for i, (x, y, w) in enumerate(raw)}
    locs = spark.createDataFrame([(i, w, x, y) for i, (x, y, w) in pts.items()], "loc long, weight long, x double, y double")
    with pytest.MonkeyPatch.context() as patch:
        # without point pairs to compare, boxes are divided until they decide every link
        patch.setattr(clustering, "PAIRS_PER_POINT", pairs_per_point)
        got = {r["loc"]: (r["cluster"], r["is_core"])
               for r in grid_dbscan(locs, F.lit(float(eps)), F.lit(min_pts)).collect()}
    assert got == brute_dbscan(pts, eps, min_pts)


def test_crowds_about_eps_apart_compare_few_points(spark, monkeypatch):
    """Two crowds whose every pair lies within a few centimetres of eps are told apart without comparing all pairs."""
    crowd = [(0.0, i / 100) for i in range(150)]
    compared = []
    placed = clustering._placed
    monkeypatch.setattr(clustering, "_placed", lambda pairs, keys: compared.append(pairs.agg(F.sum(F.col("a.n") * F.col("b.n"))).first()[0]) or placed(pairs, keys))
    for gap, clusters in ((25.001, {1, 2}), (25.0, {1})):
        at = crowd + [(x + gap, y) for x, y in crowd]
        locs = spark.createDataFrame([(i, 1, x, y) for i, (x, y) in enumerate(at, 1)], "loc long, weight long, x double, y double")
        compared.clear()
        assert {r["cluster"] for r in grid_dbscan(locs, F.lit(25.0), F.lit(3)).collect()} == clusters
        assert not compared or compared[-1] <= 4 * len(at) < len(crowd) ** 2


@SLOW
@given(st.lists(st.tuples(st.integers(0, 80), st.integers(0, 80)), min_size=1, max_size=60))
def test_connected_components_label_by_smallest_node(spark, edges):
    nodes = sorted({n for e in edges for n in e})
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    want = {n: find(n) for n in nodes}
    ndf = spark.createDataFrame([(n,) for n in nodes], "node long")
    edf = spark.createDataFrame(edges, "u long, v long")
    got = {r["node"]: r["component"] for r in connected_components(ndf, edf).collect()}
    assert got == want


def accident_rows(coords):
    return [(i, 2024, 1, None, "s", None, None, None, None, 1, 0, 0, None, lat, lon)
            for i, (lat, lon) in enumerate(coords, start=1)]


def test_neighbor_pairs_equal_brute_force(spark):
    rnd = random.Random(7)
    # made-up accident positions around one junction, with repeats and a missing coordinate
    coords = [(50.1 + rnd.randint(0, 900) * 1e-6, 9.0 + rnd.randint(0, 900) * 1e-6) for _ in range(120)]
    coords += [coords[0]] * 4 + [(None, 9.0)]
    acc = spark.createDataFrame(accident_rows(coords), ACCIDENTS)
    got = {(r["a_id"], r["b_id"]) for r in neighbor_pairs(acc, 25.0).collect()}
    valid = [(i, c) for i, c in enumerate(coords, start=1) if c[0] is not None]
    lat0 = sum(c[0] for _, c in valid) / len(valid)
    k = math.cos(lat0 * math.pi / 180) * 111320
    xy = {i: (c[1] * k, c[0] * 111320) for i, c in valid}
    want = {(a, b) for a in xy for b in xy if math.dist(xy[a], xy[b]) <= 25.0}
    assert got == want


def test_assignment_equals_brute_force(spark):
    rnd = random.Random(11)
    lines = []
    for f in range(12):
        pts = [{"lon": 9.0 + rnd.uniform(0, 0.01), "lat": 50.0 + rnd.uniform(0, 0.01)} for _ in range(rnd.randint(2, 6))]
        lines.append((f + 1, f"Straße {f % 7}", [pts]))
    geometry = spark.createDataFrame(lines, STREET_GEOMETRY)
    coords = [(50.0 + rnd.uniform(0, 0.01), 9.0 + rnd.uniform(0, 0.01)) for _ in range(300)]
    acc = spark.createDataFrame(accident_rows(coords), ACCIDENTS)
    got = {r["accident_id"]: (r["street"], r["distance_m"]) for r in assign_streets(acc, geometry, 30.0).collect()}

    lat0 = sum(c[0] for c in coords) / len(coords)
    k = math.cos(lat0 * math.pi / 180) * 111320

    def seg_dist(p, a, b):
        dx, dy = b[0] - a[0], b[1] - a[1]
        l2 = dx * dx + dy * dy
        t = 0.0 if l2 == 0 else min(1.0, max(0.0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / l2))
        return math.dist(p, (a[0] + t * dx, a[1] + t * dy))

    want = {}
    for i, (lat, lon) in enumerate(coords, start=1):
        p = (lon * k, lat * 111320)
        best = None
        for _, street, ls in lines:
            for line in ls:
                q = [(v["lon"] * k, v["lat"] * 111320) for v in line]
                d = min(seg_dist(p, q[j], q[j + 1]) for j in range(len(q) - 1))
                if d <= 30.0 and (best is None or (d, street) < best):
                    best = (d, street)
        if best:
            want[i] = (best[1], best[0])
    assert set(got) == set(want)
    for i in want:
        assert got[i][0] == want[i][0]
        assert math.isclose(got[i][1], want[i][1], abs_tol=1e-6)


def test_global_numbering_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("v"))
    out = row_number_global(df, [F.col("v").desc()], "n").collect()
    pairs = sorted((r["n"], r["v"]) for r in out)
    assert [n for n, _ in pairs] == list(range(1, 5001))
    assert [v for _, v in pairs] == sorted((v for _, v in pairs), reverse=True)


def test_numbering_shuffles_once(spark, monkeypatch):
    from pyspark.sql.classic.dataframe import DataFrame
    plans = []
    checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, **kw: plans.append(df._jdf.queryExecution().executedPlan().toString()) or checkpoint(df, **kw))
    numbered = row_number_global(spark.range(1000, numPartitions=5).withColumn("v", F.hash("id")), [F.col("v"), F.col("id")], "n")
    assert [r["n"] for r in numbered.orderBy("v", "id").collect()] == list(range(1, 1001))
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert len(plans) == 1 and plans[0].count("Exchange rangepartitioning") == plans[0].count("Exchange") == 1
    assert "Exchange hashpartitioning" not in plan and "Window" not in plans[0] + plan

"""Where streets cross, and the accidents that happen there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.operators.accidents import mean_latitude, project_meters, with_coordinates
from pedalytics.operators.assignment import segment_cells, street_segments
from pedalytics.operators.clustering import connected_components, location_pairs
from pedalytics.operators.numbering import row_number_global
from pedalytics.operators.proximity import points_within
from pedalytics.session import shared_dir

# Rounding allowed for where two segments meet, as a share of their lengths.
TOLERANCE = 1e-9


def _meeting_point(a: str, b: str) -> Column:
    """The only point that two segments share, or null if they share none or more than one."""
    def at(segment: str, end: str) -> tuple[Column, Column]:
        return F.col(f"{segment}.{end}x"), F.col(f"{segment}.{end}y")

    def minus(p, q):
        return p[0] - q[0], p[1] - q[1]

    cross = lambda p, q: p[0] * q[1] - p[1] * q[0]
    dot = lambda p, q: p[0] * q[0] + p[1] * q[1]
    one, other = minus(at(a, "b"), at(a, "a")), minus(at(b, "b"), at(b, "a"))
    between = minus(at(b, "a"), at(a, "a"))
    turn = cross(one, other)
    parallel = F.abs(turn) <= TOLERANCE * F.sqrt(dot(one, one) * dot(other, other))
    along, across = F.try_divide(cross(between, other), turn), F.try_divide(cross(between, one), turn)
    inside = lambda t: t.between(-TOLERANCE, 1 + TOLERANCE)
    point = lambda x, y: F.struct(x.alias("x"), y.alias("y"))
    crossing = F.when(inside(along) & inside(across), point(at(a, "a")[0] + along * one[0], at(a, "a")[1] + along * one[1]))
    # segments on one line share a single point if they end in it from opposite sides
    ends = [F.when((at(a, i)[0] == at(b, j)[0]) & (at(a, i)[1] == at(b, j)[1])
                   & (dot(minus(at(a, k), at(a, i)), minus(at(b, m), at(b, j))) < 0), point(*at(a, i)))
            for i, k in ("ab", "ba") for j, m in ("ab", "ba")]
    return F.when(parallel, F.coalesce(*ends)).otherwise(crossing)


def street_crossings(segments: DataFrame, cell_m: float = 50.0) -> DataFrame:
    """street_a, street_b, x and y of the points where segments of two streets share exactly one point.

    Segments meet in the grid cells that they pass; those that run along each other don't cross.
    """
    real = segments.where("ax != bx or ay != by")
    placed = segment_cells(real, cell_m, 0.01).select("cx", "cy", "street", "seg", F.struct("ax", "ay", "bx", "by").alias("ends"))
    first = placed.select("cx", "cy", F.col("street").alias("street_a"), F.col("seg").alias("seg_a"), F.col("ends").alias("a"))
    second = placed.select("cx", "cy", F.col("street").alias("street_b"), F.col("seg").alias("seg_b"), F.col("ends").alias("b"))
    pairs = first.join(second, ["cx", "cy"]).where("street_a < street_b")
    met = pairs.select("street_a", "street_b", _meeting_point("a", "b").alias("at")).where("at is not null")
    return met.select("street_a", "street_b", "at.x", "at.y").distinct()


def street_junctions(segments: DataFrame, apart_m: float = 50.0) -> DataFrame:
    """Crossings with the junction they belong to: street_a, street_b, part, x, y.

    Crossings of the same two streets at most ``apart_m`` from each other, directly or through others,
    are one junction. ``part`` numbers the junctions of two streets from south to north.
    """
    shared_dir(segments.sparkSession)
    keys = ["street_a", "street_b"]
    crossings = (street_crossings(segments).withColumns({"loc": F.monotonically_increasing_id(), "weight": F.lit(1)})
                 .checkpoint(eager=True))
    links = location_pairs(crossings, apart_m, keys).select(*keys, F.col("a").alias("u"), F.col("b").alias("v"))
    joined = connected_components(crossings.select(*keys, F.col("loc").alias("node")), links, keys)
    found = crossings.join(joined.withColumnRenamed("node", "loc"), [*keys, "loc"])
    south = found.groupBy(*keys, "component").agg(F.min(F.struct("y", "x")).alias("south"))
    part = F.row_number().over(Window.partitionBy(*keys).orderBy("south"))
    return found.join(south.withColumn("part", part), [*keys, "component"]).select(*keys, "part", "x", "y")


def junction_accidents(accidents: DataFrame, geometry: DataFrame, severe: Column, radius_m: float = 25.0) -> DataFrame:
    """Junctions by the accidents within ``radius_m`` of one of their crossings, the most first.

    Columns: street_a, street_b, part, rank, accidents, severe (those for which ``severe`` holds), and
    lat and lon, the mean position of the accidents. An accident counts once at every junction it is
    near. Accidents at one place are counted before they are joined to the crossings.
    """
    located = with_coordinates(accidents)
    lat0 = mean_latitude(located) or 0.0
    junctions = street_junctions(street_segments(geometry, lat0))
    places = project_meters(located.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"), F.count_if(severe).alias("bad")), lat0).drop("lat0")
    keys = ["street_a", "street_b", "part"]
    near = points_within(places, junctions, radius_m).select(*keys, "lat", "lon", "n", "bad").distinct()
    mean = lambda c: (F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c)
    found = near.groupBy(*keys).agg(F.sum("n").alias("accidents"), F.sum("bad").alias("severe"), mean("lat"), mean("lon"))
    ranked = row_number_global(found, [F.desc("accidents"), F.desc("severe"), *map(F.asc, keys)], "rank")
    return ranked.select(*keys, F.col("rank").cast("int"), "accidents", "severe", "lat", "lon")

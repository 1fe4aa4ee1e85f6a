"""Distance join of accident points to street lines: the accident-to-street assignment.

Points and street vertices share one local metre projection. Each street segment is copied to the
grid cells within ``max_m`` of it, a narrow band even where it is long and diagonal. Points and
segments then meet in an equi-join on the cell, and the exact clamped point-to-segment distance decides. Accidents at identical coordinates are paired
once, as one location.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.operators.accidents import METRES_PER_DEGREE, mean_latitude, with_coordinates
from pedalytics.operators.clustering import locations, projected_points
from pedalytics.operators.joining import shuffled


def street_segments(geometry: DataFrame, lat0) -> DataFrame:
    """Segments of all named features: street, seg (unique id), ax, ay, bx, by in metres.

    A polyline of one vertex becomes a zero-length segment at that point.
    """
    kx = F.cos(F.lit(lat0) * F.lit(math.pi) / F.lit(180.0)) * F.lit(METRES_PER_DEGREE)
    named = geometry.where(F.col("street").isNotNull()).select("feature_id", "street", F.posexplode("lines").alias("li", "line"))
    pairs = F.when(F.size("line") == 1, F.array(F.struct(F.col("line")[0].alias("a"), F.col("line")[0].alias("b")))).otherwise(
        F.arrays_zip(F.slice("line", 1, F.greatest(F.size("line") - 1, F.lit(1))).alias("a"),
                     F.slice("line", 2, F.greatest(F.size("line") - 1, F.lit(1))).alias("b")))
    segs = named.select("feature_id", "street", "li", F.posexplode(pairs).alias("si", "s"))
    return segs.select(
        "street",
        F.struct("feature_id", "li", "si").alias("seg"),
        (F.col("s.a.lon") * kx).alias("ax"), (F.col("s.a.lat") * F.lit(METRES_PER_DEGREE)).alias("ay"),
        (F.col("s.b.lon") * kx).alias("bx"), (F.col("s.b.lat") * F.lit(METRES_PER_DEGREE)).alias("by"),
    ).where(F.col("ax").isNotNull() & F.col("ay").isNotNull() & F.col("bx").isNotNull() & F.col("by").isNotNull())


def segment_cells(segs: DataFrame, cell_m: float, max_m: float) -> DataFrame:
    """Every segment once per cell (cx, cy) that lies within ``max_m`` of it, with its own columns.

    In each column of cells, the segment is cut to the stretch that passes within ``max_m`` of the
    column, so a long diagonal segment covers a narrow band of cells. No cell comes twice, hence none
    have to be collected. A street file is small and read by one task, but its cells are many; the
    segments are therefore dealt to all tasks first.
    """
    g, pad = F.lit(float(cell_m)), F.lit(max_m + 1e-6)
    index = lambda metres: F.floor(metres / g)
    tasks = int(segs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = (segs.repartition(tasks, "seg")
               .withColumn("cx", F.explode(F.sequence(index(F.least("ax", "bx") - pad), index(F.greatest("ax", "bx") + pad)))))
    part = lambda x: F.when(F.col("ax") == F.col("bx"), None).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), (x - F.col("ax")) / (F.col("bx") - F.col("ax")))))
    at = lambda t, upright: F.col("ay") + (F.col("by") - F.col("ay")) * F.coalesce(t, F.lit(upright))
    y0, y1 = at(part(F.col("cx") * g - pad), 0.0), at(part((F.col("cx") + 1) * g + pad), 1.0)
    return columns.withColumn("cy", F.explode(F.sequence(index(F.least(y0, y1) - pad), index(F.greatest(y0, y1) + pad))))


def point_segment_distance(px, py, ax, ay, bx, by):
    """Euclidean distance from P to segment AB, clamping the projection; a zero-length AB is A."""
    dx = bx - ax
    dy = by - ay
    len2 = dx * dx + dy * dy
    t = F.when(len2 == 0, F.lit(0.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), ((px - ax) * dx + (py - ay) * dy) / len2)))
    qx = ax + t * dx
    qy = ay + t * dy
    return F.sqrt(F.pow(px - qx, 2) + F.pow(py - qy, 2))


def assign_streets(accidents: DataFrame, geometry: DataFrame, max_m: float = 10.0, mode: str = "nearest",
                   cell_m: float | None = None) -> DataFrame:
    """accident_id, street, distance_m for accidents within ``max_m`` metres of a street line.

    ``mode='nearest'`` keeps the nearest street per accident, ties to the street first in binary
    order; ``mode='all'`` keeps every street in range with its smallest distance. lat0 is the mean
    latitude of all accidents with coordinates. Accidents out of range or without coordinates give
    no row.
    """
    if mode not in ("nearest", "all"):
        raise ValueError("mode must be 'nearest' or 'all'")
    # wider cells than max_m: fewer copies of a street, and still few streets per cell
    cell = float(cell_m or 4 * max(max_m, 1.0))
    lat0 = mean_latitude(with_coordinates(accidents))
    if lat0 is None:
        return accidents.sparkSession.createDataFrame([], "accident_id bigint, street string, distance_m double")
    pts = projected_points(accidents, lat0=lat0)
    locs = locations(pts)
    seg_cells = segment_cells(street_segments(geometry, lat0), cell, max_m)
    g = F.lit(cell)
    loc_cells = locs.select("loc", "lat", "lon", "x", "y", F.floor(F.col("x") / g).alias("cx"), F.floor(F.col("y") / g).alias("cy"))
    dist = point_segment_distance(F.col("x"), F.col("y"), F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"))
    near = (shuffled(loc_cells).join(seg_cells, ["cx", "cy"]).select("loc", "street", dist.alias("d"))
            .where(F.col("d") <= F.lit(float(max_m)))
            .groupBy("loc", "street").agg(F.min("d").alias("distance_m")))
    if mode == "nearest":
        near = (near.groupBy("loc").agg(F.min(F.struct("distance_m", "street")).alias("best"))
                .select("loc", "best.street", "best.distance_m"))
    at = shuffled(pts).join(locs.select("lat", "lon", "loc"), ["lat", "lon"]).select("loc", "accident_id")
    return shuffled(at).join(near, "loc").select("accident_id", "street", "distance_m")


def street_distances(entries: DataFrame, segments: DataFrame) -> DataFrame:
    """Distance of every (street, x, y) to the nearest segment of exactly that street, however far.

    A street has few segments, so each place listed for it is compared with all of them; the smallest
    distance is taken before rows leave their task.
    """
    dist = point_segment_distance(F.col("x"), F.col("y"), F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"))
    return (entries.select("street", "x", "y").distinct().join(shuffled(segments.drop("seg")), "street")
            .groupBy("street", "x", "y").agg(F.min(dist).alias("distance_m")))


def audit_assignment(accidents: DataFrame, assignment: DataFrame, geometry: DataFrame, max_m: float = 10.0) -> DataFrame:
    """Every distinct entry of a delivered accident-to-street list with a verdict, and the entries it lacks.

    ``listed`` counts how often the entry stands in the list. The verdict is the first that applies:
    'unknown accident', 'no position', 'unknown street' (no line has that name), 'too far' (over
    ``max_m`` metres) or 'ok'. An accident near several streets may be listed for each. An accident near
    a street that the list doesn't mention at all is added with its nearest street, ``listed`` 0 and
    verdict 'missing'. ``distance_m`` is that to the entry's street, rounded to centimetres.
    """
    lat0 = mean_latitude(with_coordinates(accidents)) or 0.0
    segments = street_segments(geometry, lat0)
    listed = assignment.groupBy("accident_id", "street").agg(F.count(F.lit(1)).alias("listed"))
    at = projected_points(accidents, lat0=lat0).select("accident_id", "x", "y")
    known = accidents.select("accident_id", F.lit(True).alias("known"))
    entries = shuffled(listed).join(known, "accident_id", "left").join(shuffled(at), "accident_id", "left")
    judged = (shuffled(entries).join(street_distances(entries.where("x is not null"), segments), ["street", "x", "y"], "left")
              .withColumn("verdict", F.when(F.col("known").isNull(), "unknown accident").when(F.col("x").isNull(), "no position")
                          .when(F.col("distance_m").isNull(), "unknown street").when(F.col("distance_m") > max_m, "too far").otherwise("ok")))
    missing = (shuffled(assign_streets(accidents, geometry, max_m)).join(assignment, "accident_id", "left_anti")
               .withColumns({"listed": F.lit(0).cast("long"), "verdict": F.lit("missing")}))
    columns = ["accident_id", "street", "listed", "verdict", F.round("distance_m", 2).alias("distance_m")]
    return judged.select(*columns).unionByName(missing.select(*columns))

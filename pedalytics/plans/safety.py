"""Jobs that set accidents in relation: to the riders counted nearby, to their street, to their circumstances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.functions.labels import road_class_label
from pedalytics.operators.accidents import FATAL, TRIM_CHARS, mean_latitude, project_meters, with_coordinates
from pedalytics.operators.assignment import audit_assignment
from pedalytics.operators.cleaning import COUNTED_SQL, counted_readings
from pedalytics.operators.junctions import junction_accidents
from pedalytics.operators.proximity import points_within
from pedalytics.plans.accidents import ROAD_CLASS_CASE_SQL, STREET_DISTANCES_SQL
from pedalytics.sources.tables import load

SEVERE = (FATAL, "Unfall mit Schwerverletzten")


def _is_severe() -> Column:
    return F.btrim("severity", F.lit(TRIM_CHARS)).isin(*SEVERE)


def counter_exposure_report(spark: SparkSession, data_dir: str, radius_m: float = 500.0) -> DataFrame:
    """Bicycle accidents near each counter per million riders it has counted.

    An accident belongs to every station with a position within ``radius_m``, once, if that station
    counted riders in the month of the accident. A station that moved has several positions. Accidents
    at one place and month are counted before the distance join.
    """
    accidents, stations = with_coordinates(load(spark, data_dir, "accidents")), load(spark, data_dir, "stations")
    lat0 = mean_latitude(accidents)
    places = accidents.where("is_bike = 1").groupBy("lat", "lon", "year", "month").agg(F.count(F.lit(1)).alias("n"))
    positions = project_meters(with_coordinates(stations), lat0).select("station", "x", "y")
    near = (points_within(project_meters(places, lat0).drop("lat0"), positions, radius_m)
            .select("station", "lat", "lon", "year", "month", "n").distinct()
            .groupBy("station", "year", "month").agg(F.sum("n").alias("accidents")))
    months = (counted_readings(load(spark, data_dir, "count_facts"), stations)
              .groupBy("station", F.year("ts").alias("year"), F.month("ts").alias("month")).agg(F.sum("riders").alias("riders"))
              .join(positions.select("station").distinct(), "station", "left_semi"))
    return (months.join(near, ["station", "year", "month"], "left").groupBy("station")
            .agg(F.count(F.lit(1)).alias("months"), F.sum("riders").alias("riders"), F.coalesce(F.sum("accidents"), F.lit(0)).alias("accidents"))
            .withColumn("per_million", F.try_divide("accidents", "riders") * 1_000_000))


COUNTER_EXPOSURE_REPORT_SQL = f"""
WITH {COUNTED_SQL},
ref AS (SELECT avg(lat) AS lat0 FROM accidents WHERE lat IS NOT NULL AND lon IS NOT NULL),
pos AS (SELECT station, lon * cos(lat0 * pi() / 180) * 111320 AS x, lat * 111320 AS y FROM stations, ref WHERE lat IS NOT NULL AND lon IS NOT NULL),
acc AS (SELECT accident_id, year, month, lon * cos(lat0 * pi() / 180) * 111320 AS x, lat * 111320 AS y FROM accidents, ref
        WHERE lat IS NOT NULL AND lon IS NOT NULL AND is_bike = 1),
m AS (SELECT station, year(ts) AS year, month(ts) AS month, sum(riders) AS riders FROM counted WHERE station IN (SELECT station FROM pos) GROUP BY 1, 2, 3),
near AS (SELECT DISTINCT m.station, a.accident_id FROM acc a JOIN pos p ON sqrt(pow(a.x - p.x, 2) + pow(a.y - p.y, 2)) <= 500
         JOIN m ON m.station = p.station AND m.year = a.year AND m.month = a.month),
r AS (SELECT station, count(*) AS months, sum(riders) AS riders FROM m GROUP BY 1)
SELECT r.*, count(n.accident_id) AS accidents, count(n.accident_id) / nullif(riders, 0) * 1000000 AS per_million
FROM r LEFT JOIN near n ON n.station = r.station GROUP BY r.station, r.months, r.riders
"""


def street_assignment_audit(spark: SparkSession, data_dir: str, max_m: float = 10.0) -> DataFrame:
    """The delivered accident-to-street list checked against the street lines, with what it misses."""
    return audit_assignment(load(spark, data_dir, "accidents"), load(spark, data_dir, "street_assignment"),
                            load(spark, data_dir, "street_geometry"), max_m)


STREET_ASSIGNMENT_AUDIT_SQL = f"""
WITH {STREET_DISTANCES_SQL},
near AS (SELECT accident_id, street, min(dist) AS dist FROM dd GROUP BY 1, 2),
listed AS (SELECT accident_id, street, count(*) AS listed FROM street_assignment GROUP BY 1, 2),
best AS (SELECT accident_id, arg_min(street, (dist, street)) AS street, min(dist) AS dist FROM near WHERE dist <= 10 GROUP BY 1)
SELECT l.accident_id, l.street, l.listed,
       CASE WHEN a.accident_id IS NULL THEN 'unknown accident' WHEN a.lat IS NULL OR a.lon IS NULL THEN 'no position'
            WHEN l.street NOT IN (SELECT street FROM s) THEN 'unknown street' WHEN n.dist > 10 THEN 'too far' ELSE 'ok' END AS verdict,
       round(n.dist, 2) AS distance_m
FROM listed l LEFT JOIN accidents a ON a.accident_id = l.accident_id LEFT JOIN near n ON n.accident_id = l.accident_id AND n.street = l.street
UNION ALL SELECT accident_id, street, 0, 'missing', round(dist, 2) FROM best WHERE accident_id NOT IN (SELECT accident_id FROM listed)
"""


def severity_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of severe accidents per circumstance, and how it compares with the other accidents.

    Circumstances are the accident type, the kind of collision, the hour, the parties, and the classes of
    the streets it is listed for. ``relative_risk`` divides the severe share of a value by that of the
    accidents that have some other value of the same facet, but not this one.
    """
    accidents = load(spark, data_dir, "accidents")
    classes = (load(spark, data_dir, "street_assignment").join(load(spark, data_dir, "street_info"), "street")
               .groupBy("accident_id").agg(F.collect_set(road_class_label("road_class")).alias("classes")))
    parties = F.regexp_replace(F.lower("involved"), r"\s+", "")
    texts = {"type_code": F.col("type_code"), "kind": F.col("kind"), "hour": F.col("hour"), "involved": parties}
    facets = {**{name: F.array_compact(F.array(c.cast("string"))) for name, c in texts.items()}, "road_class": F.coalesce("classes", F.array())}
    severe = _is_severe().alias("severe")
    # an extra null value stands for all accidents that have some value of the facet
    values = F.array(*[F.struct(F.lit(name).alias("facet"), F.when(F.size(v) > 0, F.array_append(v, F.lit(None))).alias("values")) for name, v in facets.items()])
    counts = (accidents.join(classes, "accident_id", "left").select(severe, F.inline(values)).select("severe", "facet", F.explode("values").alias("value"))
              .groupBy("facet", "value").agg(F.count(F.lit(1)).alias("accidents"), F.count_if("severe").alias("severe")))
    every = counts.where("value is null").select("facet", F.col("accidents").alias("all_accidents"), F.col("severe").alias("all_severe"))
    others = F.try_divide(F.col("all_severe") - F.col("severe"), F.col("all_accidents") - F.col("accidents"))
    share = F.col("severe") / F.col("accidents")
    return (counts.where("value is not null").join(every, "facet")
            .select("facet", "value", "accidents", "severe", share.alias("share"), F.try_divide(share, others).alias("relative_risk")))


SEVERITY_RISK_REPORT_SQL = f"""
WITH a AS (SELECT *, trim(severity, ' ' || chr(9) || chr(10) || chr(13)) IN ('Unfall mit Getöteten', 'Unfall mit Schwerverletzten') AS severe FROM accidents),
f AS (SELECT accident_id, severe, 'type_code' AS facet, CAST(type_code AS VARCHAR) AS value FROM a
      UNION ALL SELECT accident_id, severe, 'kind', kind FROM a UNION ALL SELECT accident_id, severe, 'hour', CAST(hour AS VARCHAR) FROM a
      UNION ALL SELECT accident_id, severe, 'involved', regexp_replace(lower(involved), '\\s+', '', 'g') FROM a
      UNION ALL (SELECT DISTINCT accident_id, severe, 'road_class', {ROAD_CLASS_CASE_SQL} FROM a JOIN street_assignment USING (accident_id) JOIN street_info USING (street))),
k AS (SELECT * FROM f WHERE value IS NOT NULL),
v AS (SELECT facet, value, count(*) AS accidents, count(*) FILTER (WHERE severe) AS severe FROM k GROUP BY 1, 2),
t AS (SELECT facet, count(DISTINCT accident_id) AS n, count(DISTINCT accident_id) FILTER (WHERE severe) AS s FROM k GROUP BY 1)
SELECT v.*, v.severe / v.accidents AS share, (v.severe / v.accidents) / nullif((t.s - v.severe) / nullif(t.n - v.accidents, 0), 0) AS relative_risk
FROM v JOIN t USING (facet)
"""


def junction_accident_report(spark: SparkSession, data_dir: str, radius_m: float = 25.0) -> DataFrame:
    """Street junctions ranked by the accidents near them, named by their two streets."""
    return junction_accidents(load(spark, data_dir, "accidents"), load(spark, data_dir, "street_geometry"), _is_severe(), radius_m)


JUNCTION_ACCIDENT_REPORT_SQL = f"""
WITH RECURSIVE {STREET_DISTANCES_SQL},
g AS (SELECT street, x0, y0, x1, y1, x1 - x0 AS dx, y1 - y0 AS dy FROM s WHERE x0 <> x1 OR y0 <> y1),
i AS (SELECT a.*, b.street AS street_b, b.x0 AS u0, b.y0 AS v0, b.x1 AS u1, b.y1 AS v1, a.dx * b.dy - a.dy * b.dx AS turn,
             (b.x0 - a.x0) * b.dy - (b.y0 - a.y0) * b.dx AS m, (b.x0 - a.x0) * a.dy - (b.y0 - a.y0) * a.dx AS k,
             sqrt((a.dx * a.dx + a.dy * a.dy) * (b.dx * b.dx + b.dy * b.dy)) AS len
      FROM g a JOIN g b ON a.street < b.street),
e AS (SELECT * FROM i, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) q(p, r) WHERE abs(turn) <= 1e-9 * len),
h AS (SELECT street, street_b, CASE p WHEN 0 THEN x0 ELSE x1 END AS x, CASE p WHEN 0 THEN y0 ELSE y1 END AS y,
             CASE p WHEN 0 THEN x1 ELSE x0 END AS xo, CASE p WHEN 0 THEN y1 ELSE y0 END AS yo, CASE r WHEN 0 THEN u0 ELSE u1 END AS u,
             CASE r WHEN 0 THEN v0 ELSE v1 END AS v, CASE r WHEN 0 THEN u1 ELSE u0 END AS uo, CASE r WHEN 0 THEN v1 ELSE v0 END AS vo FROM e),
c AS (SELECT row_number() OVER (ORDER BY a, b, y, x) AS id, * FROM (
        SELECT DISTINCT street AS a, street_b AS b, x0 + m / turn * dx AS x, y0 + m / turn * dy AS y FROM i
        WHERE abs(turn) > 1e-9 * len AND m / turn BETWEEN -1e-9 AND 1 + 1e-9 AND k / turn BETWEEN -1e-9 AND 1 + 1e-9
        UNION SELECT street, street_b, x, y FROM h WHERE x = u AND y = v AND (xo - x) * (uo - u) + (yo - y) * (vo - v) < 0)),
l AS (SELECT c1.id AS f, c2.id AS t FROM c c1 JOIN c c2 ON c1.a = c2.a AND c1.b = c2.b AND sqrt(pow(c1.x - c2.x, 2) + pow(c1.y - c2.y, 2)) <= 50),
reach(f, t) AS (SELECT id, id FROM c UNION SELECT reach.f, l.t FROM reach JOIN l ON l.f = reach.t),
z AS (SELECT f AS id, min(t) AS first FROM reach GROUP BY 1),
j AS (SELECT c.*, dense_rank() OVER (PARTITION BY a, b ORDER BY first) AS part FROM c JOIN z USING (id)),
hit AS (SELECT DISTINCT j.a, j.b, j.part, p.accident_id FROM j JOIN p ON sqrt(pow(j.x - p.x, 2) + pow(j.y - p.y, 2)) <= 25),
o AS (SELECT a AS street_a, b AS street_b, part, count(*) AS accidents,
             count(*) FILTER (WHERE trim(severity, ' ' || chr(9) || chr(10) || chr(13)) IN ('Unfall mit Getöteten', 'Unfall mit Schwerverletzten')) AS severe,
             avg(lat) AS lat, avg(lon) AS lon FROM hit JOIN accidents USING (accident_id) GROUP BY 1, 2, 3)
SELECT street_a, street_b, CAST(part AS INTEGER) AS part,
       CAST(row_number() OVER (ORDER BY accidents DESC, severe DESC, street_a, street_b, part) AS INTEGER) AS rank, accidents, severe, lat, lon FROM o
"""

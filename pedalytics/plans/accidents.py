"""Accident jobs over a data folder: selection, facets, map markers, fatal list, densities, streets.

Facet parameters default to "all". Beside each job stands SQL stating the same result over tables
registered under their own names; the test suite runs it in DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pedalytics.operators import accidents as A
from pedalytics.operators import streets as S
from pedalytics.session import scratch_path
from pedalytics.sources.files import export_csv, write_table
from pedalytics.sources.tables import load

LOG = logging.getLogger("pedalytics")


def selected(spark: SparkSession, data_dir: str, **facets) -> DataFrame:
    """The accidents table narrowed by the facet filters (all accidents when none are given)."""
    return A.filter_accidents(load(spark, data_dir, "accidents"), **facets)


TYPE_LABEL_CASE_SQL = """CASE type_code WHEN 1 THEN 'Fahrunfall (F)' WHEN 2 THEN 'Abbiege-Unfall (AB)'
  WHEN 3 THEN 'Einbiegen/Kreuzen-Unfall (EK)' WHEN 4 THEN 'Überschreiten-Unfall (ÜS)'
  WHEN 5 THEN 'Unfall durch ruhenden Verkehr (RV)' WHEN 6 THEN 'Unfall im Längsverkehr (LV)'
  WHEN 7 THEN 'Sonstiger Unfall (SO)' END"""

ROAD_CLASS_CASE_SQL = """CASE road_class WHEN 'primary' THEN 'Hauptverkehrsstraße (B-Straße)'
  WHEN 'secondary' THEN 'Hauptverkehrsstraße' WHEN 'tertiary' THEN 'Sammelstraße' ELSE road_class END"""

PER_KM_SQL = """CASE WHEN length_km IS NULL OR length_km = 0 THEN NULL
  ELSE round_even(CAST(accidents AS DOUBLE) / length_km * 10, 0) / 10 END"""


def accident_ingest(spark: SparkSession, data_dir: str, counts: Observation | None = None) -> DataFrame:
    """Every accident record as stored, with the accident-type label added.

    The read fails when a declared column is missing. The row count is logged; it comes from the files'
    footers, without reading the rows. With an Observation as ``counts`` it is recorded there instead,
    while the returned frame is computed.
    """
    accidents = load(spark, data_dir, "accidents")
    if counts is not None:
        return A.with_type_label(accidents).observe(counts, F.count(F.lit(1)).alias("rows"))
    LOG.info("accidents: %d rows", accidents.count())
    return A.with_type_label(accidents)


ACCIDENT_INGEST_SQL = f"SELECT *, {TYPE_LABEL_CASE_SQL} AS type_label FROM accidents"


def filter_accidents(spark: SparkSession, data_dir: str, group: str | None = "bike",
                     years: Iterable[int] | None = (2023, 2024), severity: str | None = None,
                     type_code: int | None = None, involved: Iterable[str] = ("Rad+Pkw", "Rad+Lkw"),
                     kind: str | None = None) -> DataFrame:
    """Accidents passing every given facet; by default bicycle accidents of 2023 and 2024 with a
    car or a lorry."""
    return selected(spark, data_dir, group=group, years=years, severity=severity, type_code=type_code,
                    involved=involved, kind=kind)


FILTER_ACCIDENTS_SQL = """
SELECT * FROM accidents WHERE is_bike = 1 AND year IN (2023, 2024) AND involved IN ('Rad+Pkw', 'Rad+Lkw')
"""


def accident_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choice lists of the accident filters in display order."""
    return A.accident_facets(load(spark, data_dir, "accidents"))


ACCIDENT_FACETS_SQL = f"""
WITH f AS (
  SELECT 'year' AS facet, CAST(year AS VARCHAR) AS value, NULL AS label, -year AS k_num, '' AS k_str
  FROM (SELECT DISTINCT year FROM accidents WHERE year IS NOT NULL AND year <> 2026)
  UNION ALL
  SELECT 'severity', severity, NULL, min(accident_id), '' FROM accidents GROUP BY severity
  UNION ALL
  SELECT 'type_code', CAST(type_code AS VARCHAR), {TYPE_LABEL_CASE_SQL}, type_code, ''
  FROM (SELECT DISTINCT type_code FROM accidents WHERE type_code IS NOT NULL)
  UNION ALL
  SELECT 'involved', involved, NULL, 0, involved FROM (SELECT DISTINCT involved FROM accidents WHERE involved IS NOT NULL)
  UNION ALL
  SELECT 'kind', kind, NULL, 0, kind FROM (SELECT DISTINCT kind FROM accidents WHERE kind IS NOT NULL)
)
SELECT facet, CAST(row_number() OVER (PARTITION BY facet ORDER BY k_num, k_str) AS INTEGER) AS position, value, label
FROM f
"""


def accident_map_points(spark: SparkSession, data_dir: str, **facets) -> DataFrame:
    """Map markers of the selected accidents with plain-text labels."""
    return A.map_points(selected(spark, data_dir, **facets))


ACCIDENT_MAP_POINTS_SQL = """
SELECT accident_id, lat, lon, severity AS category,
  concat_ws(chr(10),
    'Datum (Monat/Jahr): ' || coalesce(CAST(month AS VARCHAR), 'NA') || '.' || coalesce(CAST(year AS VARCHAR), 'NA')
      || ' um ' || coalesce(CAST(hour AS VARCHAR), 'NA') || ':00 Uhr',
    'Category: ' || coalesce(severity, 'NA'), 'Beteiligte: ' || coalesce(involved, 'NA'),
    'Typ: ' || coalesce(type_name, 'NA'), 'Art: ' || coalesce(kind, 'NA'), coalesce(comment, 'NA')) AS label
FROM accidents
"""


def fatal_accident_report(spark: SparkSession, data_dir: str, export_dir: str | None = None,
                          as_of: dt.date | None = None) -> DataFrame:
    """Fatal accidents that harmed a cyclist; also exported as a dated CSV."""
    out = A.fatal_accidents(load(spark, data_dir, "accidents"))
    export_csv(out, export_dir or scratch_path(spark, "reports"), "fatal_accidents", as_of)
    return out


def _shortest_sql(c: str) -> str:
    return f"coalesce(regexp_replace(CAST({c} AS VARCHAR), '\\.0$', ''), 'NA')"


FATAL_ACCIDENT_REPORT_SQL = f"""
SELECT accident_id, year, lpad(CAST(month AS VARCHAR), 2, '0') || '.' || CAST(year AS VARCHAR) AS date,
  comment AS description,
  'https://www.openstreetmap.org/?mlat=' || {_shortest_sql('lat')} || '&mlon=' || {_shortest_sql('lon')}
    || '#map=18/' || {_shortest_sql('lat')} || '/' || {_shortest_sql('lon')} AS link
FROM accidents
WHERE trim(severity, ' ' || chr(9) || chr(13) || chr(10)) = 'Unfall mit Getöteten' AND bike_affected = 1
"""


def grid_density(spark: SparkSession, data_dir: str, cell_deg: float = 0.001, **facets) -> DataFrame:
    """Accident counts per 0.001-degree cell with bounds."""
    return A.grid_density(selected(spark, data_dir, **facets), cell_deg)


GRID_DENSITY_SQL = """
WITH g AS (SELECT CAST(floor(lat / CAST(0.001 AS DOUBLE)) AS BIGINT) AS lat_cell,
                  CAST(floor(lon / CAST(0.001 AS DOUBLE)) AS BIGINT) AS lon_cell, count(*) AS accidents
           FROM accidents WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2)
SELECT lat_cell, lon_cell, accidents, lat_cell * CAST(0.001 AS DOUBLE) AS lat_min,
       lat_cell * CAST(0.001 AS DOUBLE) + CAST(0.001 AS DOUBLE) AS lat_max,
       lon_cell * CAST(0.001 AS DOUBLE) AS lon_min, lon_cell * CAST(0.001 AS DOUBLE) + CAST(0.001 AS DOUBLE) AS lon_max
FROM g
"""


def grid_cell_markers(spark: SparkSession, data_dir: str, cell_deg: float = 0.001, **facets) -> DataFrame:
    """Map rectangles of the non-empty grid cells with their count as a plain-text label."""
    from pedalytics.functions.formatting import grid_cell_label
    g = A.grid_density(selected(spark, data_dir, **facets), cell_deg)
    return g.select("lat_cell", "lon_cell", "lat_min", "lat_max", "lon_min", "lon_max", "accidents",
                    grid_cell_label("accidents").alias("label"))


GRID_CELL_MARKERS_SQL = """
WITH g AS (SELECT CAST(floor(lat / CAST(0.001 AS DOUBLE)) AS BIGINT) AS lat_cell,
                  CAST(floor(lon / CAST(0.001 AS DOUBLE)) AS BIGINT) AS lon_cell, count(*) AS accidents
           FROM accidents WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2)
SELECT lat_cell, lon_cell, lat_cell * CAST(0.001 AS DOUBLE) AS lat_min,
       lat_cell * CAST(0.001 AS DOUBLE) + CAST(0.001 AS DOUBLE) AS lat_max,
       lon_cell * CAST(0.001 AS DOUBLE) AS lon_min, lon_cell * CAST(0.001 AS DOUBLE) + CAST(0.001 AS DOUBLE) AS lon_max,
       accidents, accidents || ' Unfälle' AS label
FROM g
"""


def grid_density_by_year(spark: SparkSession, data_dir: str, cell_deg: float = 0.001) -> DataFrame:
    """Accident counts per cell and year."""
    return A.grid_density_by_year(load(spark, data_dir, "accidents"), cell_deg)


GRID_DENSITY_BY_YEAR_SQL = """
SELECT year, CAST(floor(lat / CAST(0.001 AS DOUBLE)) AS BIGINT) AS lat_cell,
       CAST(floor(lon / CAST(0.001 AS DOUBLE)) AS BIGINT) AS lon_cell, count(*) AS accidents
FROM accidents WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2, 3
"""


def heat_density(spark: SparkSession, data_dir: str, cell_deg: float = 0.001, **facets) -> DataFrame:
    """Grid counts smoothed with the 5x5 binomial kernel."""
    return A.heat_density(selected(spark, data_dir, **facets), cell_deg)


HEAT_DENSITY_SQL = """
WITH g AS (SELECT CAST(floor(lat / CAST(0.001 AS DOUBLE)) AS BIGINT) AS i,
                  CAST(floor(lon / CAST(0.001 AS DOUBLE)) AS BIGINT) AS j, count(*) AS n
           FROM accidents WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2),
w AS (SELECT * FROM (VALUES (-2, 1), (-1, 4), (0, 6), (1, 4), (2, 1)) AS t(d, w)),
k AS (SELECT a.d AS di, b.d AS dj, CAST(a.w * b.w AS DOUBLE) / 256 AS w FROM w a, w b)
SELECT i + di AS lat_cell, j + dj AS lon_cell, sum(n * k.w) AS heat FROM g, k GROUP BY 1, 2 HAVING sum(n * k.w) > 0
"""


def project_meters(spark: SparkSession, data_dir: str, **facets) -> DataFrame:
    """Selected accidents in local metres around their mean latitude."""
    return A.project_meters(selected(spark, data_dir, **facets)).select("accident_id", "x", "y", "lat0")


PROJECT_METERS_SQL = """
WITH r AS (SELECT avg(lat) AS lat0 FROM accidents)
SELECT accident_id, lon * cos(lat0 * pi() / 180) * 111320 AS x, lat * 111320 AS y, lat0 FROM accidents, r
"""


# ---------------------------------------------------------------- streets

def _streets(spark: SparkSession, data_dir: str):
    return load(spark, data_dir, "street_assignment"), load(spark, data_dir, "street_info")


def street_rates(spark: SparkSession, data_dir: str, **facets) -> DataFrame:
    """Accidents per street and per km."""
    assignment, info = _streets(spark, data_dir)
    return S.street_rates(selected(spark, data_dir, **facets), assignment, info)


STREET_COUNTS_SQL = """c AS (SELECT sa.street, count(*) AS accidents
  FROM street_assignment sa JOIN accidents a ON a.accident_id = sa.accident_id GROUP BY sa.street)"""

STREET_RATES_SQL = f"""
WITH {STREET_COUNTS_SQL},
r AS (SELECT c.street, i.road_class, i.districts, i.length_km, c.accidents FROM c JOIN street_info i ON i.street = c.street)
SELECT street, road_class, districts, length_km, accidents, {PER_KM_SQL} AS per_km FROM r
"""


def road_class_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per km by road class."""
    return S.road_class_rates(street_rates(spark, data_dir))


ROAD_CLASS_RATES_SQL = f"""
WITH {STREET_COUNTS_SQL},
r AS (SELECT {ROAD_CLASS_CASE_SQL} AS road_class, count(*) AS streets, sum(c.accidents) AS accidents,
             sum(i.length_km) AS length_km
      FROM c JOIN street_info i ON i.street = c.street GROUP BY 1)
SELECT road_class, streets, CAST(accidents AS BIGINT) AS accidents, length_km, {PER_KM_SQL} AS per_km FROM r
"""


def district_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per district from the streets' district lists."""
    return S.district_rates(street_rates(spark, data_dir))


DISTRICT_ACCIDENTS_SQL = f"""
WITH {STREET_COUNTS_SQL},
s AS (SELECT c.street, c.accidents, i.length_km, i.districts FROM c JOIN street_info i ON i.street = c.street),
d AS (SELECT DISTINCT street, accidents, length_km, trim(part, ' ') AS district
      FROM (SELECT *, unnest(string_split(districts, ',')) AS part FROM s WHERE districts IS NOT NULL)
      WHERE trim(part, ' ') <> ''),
r AS (SELECT district, count(*) AS streets, sum(accidents) AS accidents, sum(length_km) AS length_km FROM d GROUP BY district)
SELECT district, streets, CAST(accidents AS BIGINT) AS accidents, length_km, {PER_KM_SQL} AS per_km FROM r
"""


def top_streets(spark: SparkSession, data_dir: str, n: int = 25, min_accidents: int = 10) -> DataFrame:
    """The n streets with the highest rounded accidents per km among those with enough accidents."""
    return S.top_streets(street_rates(spark, data_dir), n, min_accidents).select(
        "rank", "street", "accidents", "length_km", "per_km")


TOP_STREETS_SQL = f"""
WITH {STREET_COUNTS_SQL},
r AS (SELECT c.street, c.accidents, i.length_km, {PER_KM_SQL} AS per_km FROM c JOIN street_info i ON i.street = c.street
      WHERE c.accidents >= 10)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY per_km DESC NULLS LAST, street) AS INTEGER) AS rank,
                      street, accidents, length_km, per_km FROM r) WHERE rank <= 25
"""


def join_street_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents with their delivered street; unassigned ones vanish, multiple ones multiply."""
    return S.join_street_assignment(load(spark, data_dir, "accidents"), load(spark, data_dir, "street_assignment"))


JOIN_STREET_ASSIGNMENT_SQL = """
SELECT a.accident_id, sa.street, a.year, a.severity, a.involved, a.lat, a.lon
FROM accidents a JOIN street_assignment sa ON a.accident_id = sa.accident_id
"""


def _groups(accidents: DataFrame) -> DataFrame:
    """One row per accident and target group it belongs to; an accident may be in both."""
    grp = F.explode(F.array_compact(F.array(F.when(F.col("is_bike") == 1, F.lit("bike")),
                                             F.when(F.col("is_pedestrian") == 1, F.lit("pedestrian")))))
    return accidents.select("*", grp.alias("grp"))


def top_streets_by_group(spark: SparkSession, data_dir: str, n: int = 25, min_accidents: int = 10) -> DataFrame:
    """Top streets computed separately for bicycle and for pedestrian accidents."""
    assignment, info = _streets(spark, data_dir)
    acc = _groups(load(spark, data_dir, "accidents").select("accident_id", "is_bike", "is_pedestrian"))
    top = S.top_streets_per_group(acc, assignment, info, "grp", n, min_accidents)
    return top.select("grp", "rank", "street", "accidents", "per_km")


def _top_per_group_sql(group_expr: str, group_name: str, source: str) -> str:
    return f"""
WITH g AS ({source}),
c AS (SELECT g.{group_name}, sa.street, count(*) AS accidents
      FROM street_assignment sa JOIN g ON g.accident_id = sa.accident_id GROUP BY 1, 2),
r AS (SELECT c.{group_name}, c.street, c.accidents, {PER_KM_SQL} AS per_km
      FROM c JOIN street_info i ON i.street = c.street WHERE c.accidents >= 10),
k AS (SELECT {group_expr}, CAST(row_number() OVER (PARTITION BY {group_name} ORDER BY per_km DESC NULLS LAST, street) AS INTEGER) AS rank,
             street, accidents, per_km FROM r)
SELECT * FROM k WHERE rank <= 25
"""


TOP_STREETS_BY_GROUP_SQL = _top_per_group_sql(
    "grp", "grp",
    "SELECT accident_id, 'bike' AS grp FROM accidents WHERE is_bike = 1 "
    "UNION ALL SELECT accident_id, 'pedestrian' FROM accidents WHERE is_pedestrian = 1")


def top_streets_by_year(spark: SparkSession, data_dir: str, n: int = 25, min_accidents: int = 10) -> DataFrame:
    """The top-streets ranking repeated for every accident year."""
    assignment, info = _streets(spark, data_dir)
    top = S.top_streets_per_group(load(spark, data_dir, "accidents"), assignment, info, "year", n, min_accidents)
    return top.select("year", "rank", "street", "accidents", "per_km")


TOP_STREETS_BY_YEAR_SQL = _top_per_group_sql("year", "year", "SELECT accident_id, year FROM accidents")


def top_streets_report(spark: SparkSession, data_dir: str, n: int = 25, min_accidents: int = 10,
                       export_dir: str | None = None, as_of: dt.date | None = None, **facets) -> DataFrame:
    """Ranked streets of the selected accidents with labels and feature counts.

    The list is also written to ``export_dir`` as one CSV file in order of rank, and the streets'
    geometry as Parquet; without it, to a new folder below the shared one.
    """
    if not 5 <= n <= 50:
        raise ValueError("n must lie in 5..50")
    assignment, info = _streets(spark, data_dir)
    geometry = load(spark, data_dir, "street_geometry")
    top = S.top_streets(S.street_rates(selected(spark, data_dir, **facets), assignment, info), n, min_accidents)
    report = (top.withColumn("road_class", S.road_class_label("road_class"))
              .join(S.feature_counts(geometry), "street", "left")
              .select("rank", "street", "road_class", "districts", "length_km", "accidents", "per_km",
                      F.coalesce("features", F.lit(0).cast("long")).alias("features")))
    folder = export_dir or scratch_path(spark, "reports")
    export_csv(report.orderBy("rank"), folder, "top_streets", as_of, dated=False, single_file=True)
    write_table(S.top_street_geometry(top, geometry), f"{folder.rstrip('/')}/top_streets_geometry")
    return report


TOP_STREETS_REPORT_SQL = f"""
WITH {STREET_COUNTS_SQL},
r AS (SELECT c.street, i.road_class, i.districts, i.length_km, c.accidents, {PER_KM_SQL} AS per_km
      FROM c JOIN street_info i ON i.street = c.street WHERE c.accidents >= 10),
k AS (SELECT *, CAST(row_number() OVER (ORDER BY per_km DESC NULLS LAST, street) AS INTEGER) AS rank FROM r),
f AS (SELECT street, count(*) AS features FROM street_geometry WHERE street IS NOT NULL GROUP BY street)
SELECT k.rank, k.street, {ROAD_CLASS_CASE_SQL} AS road_class, k.districts, k.length_km, k.accidents, k.per_km,
       coalesce(f.features, 0) AS features
FROM k LEFT JOIN f ON f.street = k.street WHERE k.rank <= 25
"""


def top_street_geometry(spark: SparkSession, data_dir: str, n: int = 25, min_accidents: int = 10) -> DataFrame:
    """Line geometry of the top-ranked streets with map labels."""
    top = S.top_streets(street_rates(spark, data_dir), n, min_accidents)
    return S.top_street_geometry(top, load(spark, data_dir, "street_geometry"))


TOP_STREET_GEOMETRY_SQL = f"""
WITH {STREET_COUNTS_SQL},
r AS (SELECT c.street, c.accidents, {PER_KM_SQL} AS per_km FROM c JOIN street_info i ON i.street = c.street
      WHERE c.accidents >= 10),
k AS (SELECT *, CAST(row_number() OVER (ORDER BY per_km DESC NULLS LAST, street) AS INTEGER) AS rank FROM r)
SELECT g.feature_id, g.street, k.rank, k.accidents, k.per_km,
       g.street || ': ' || CAST(k.accidents AS VARCHAR) || ' Unfälle (' || {_shortest_sql('k.per_km')} || ' pro km)' AS label,
       g.lines
FROM street_geometry g JOIN k ON k.street = g.street WHERE k.rank <= 25
"""


def street_info_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The street dimension with German road-class labels and district arrays."""
    return S.street_info_labelled(load(spark, data_dir, "street_info"))


STREET_INFO_INGEST_SQL = f"""
SELECT street, {ROAD_CLASS_CASE_SQL} AS road_class,
  CASE WHEN districts IS NULL THEN NULL ELSE
    list_filter(list_transform(string_split(districts, ','), lambda p: trim(p, ' ')), lambda p: p <> '') END AS districts,
  length_km
FROM street_info
"""


def street_geometry_ingest(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Named street features with line count, vertex count and length; unnamed ones set aside."""
    named, unnamed = S.geometry_features(load(spark, data_dir, "street_geometry"))
    write_table(unnamed, quarantine_dir or scratch_path(spark, "street-geometry-quarantine"))
    return named


STREET_GEOMETRY_INGEST_SQL = """
WITH pts AS (SELECT feature_id, street, li, pi, p.lon AS lon, p.lat AS lat
             FROM (SELECT feature_id, street, li, unnest(line) AS p, generate_subscripts(line, 1) AS pi
                   FROM (SELECT feature_id, street, unnest(lines) AS line, generate_subscripts(lines, 1) AS li
                         FROM street_geometry))),
r AS (SELECT avg(lat) AS lat0 FROM pts),
seg AS (SELECT a.feature_id,
               sqrt(pow((b.lon - a.lon) * cos(r.lat0 * pi() / 180) * 111320, 2) + pow((b.lat - a.lat) * 111320, 2)) AS m
        FROM pts a JOIN pts b ON a.feature_id = b.feature_id AND a.li = b.li AND b.pi = a.pi + 1, r),
len AS (SELECT feature_id, sum(m) AS m FROM seg GROUP BY feature_id)
SELECT g.feature_id, g.street, CAST(len(g.lines) AS INTEGER) AS lines,
       CAST((SELECT count(*) FROM pts WHERE pts.feature_id = g.feature_id) AS INTEGER) AS vertices,
       coalesce(len.m, 0) / 1000 AS length_km
FROM street_geometry g LEFT JOIN len ON len.feature_id = g.feature_id
WHERE g.street IS NOT NULL
"""


def assign_streets(spark: SparkSession, data_dir: str, max_m: float = 10.0, mode: str = "nearest",
                   output: str | None = None) -> DataFrame:
    """The accident-to-street table: each accident to its nearest street line within ``max_m``.

    The table is written as Parquet to ``output``, by default a new folder below the shared one.
    """
    from pedalytics.operators.assignment import assign_streets as assign
    out = assign(load(spark, data_dir, "accidents"), load(spark, data_dir, "street_geometry"), max_m, mode)
    return spark.read.parquet(write_table(out, output or scratch_path(spark, "street-assignment")))


STREET_DISTANCES_SQL = """pts AS (SELECT accident_id, lat, lon FROM accidents WHERE lat IS NOT NULL AND lon IS NOT NULL),
ref AS (SELECT avg(lat) AS lat0 FROM pts),
p AS (SELECT accident_id, lon * cos(lat0 * pi() / 180) * 111320 AS x, lat * 111320 AS y FROM pts, ref),
v AS (SELECT feature_id, street, li, pi, pt.lon AS lon, pt.lat AS lat
      FROM (SELECT feature_id, street, li, unnest(line) AS pt, generate_subscripts(line, 1) AS pi
            FROM (SELECT feature_id, street, unnest(lines) AS line, generate_subscripts(lines, 1) AS li
                  FROM street_geometry WHERE street IS NOT NULL))),
n AS (SELECT feature_id, li, count(*) AS cnt FROM v GROUP BY 1, 2),
s AS (SELECT a.street, a.lon * cos(lat0 * pi() / 180) * 111320 AS x0, a.lat * 111320 AS y0,
             b.lon * cos(lat0 * pi() / 180) * 111320 AS x1, b.lat * 111320 AS y1
      FROM v a JOIN n USING (feature_id, li)
      JOIN v b ON b.feature_id = a.feature_id AND b.li = a.li AND (b.pi = a.pi + 1 OR (n.cnt = 1 AND b.pi = a.pi)), ref),
d AS (SELECT p.accident_id, s.street,
             CASE WHEN (x1 - x0) * (x1 - x0) + (y1 - y0) * (y1 - y0) = 0 THEN 0.0
                  ELSE least(1.0, greatest(0.0, ((x - x0) * (x1 - x0) + (y - y0) * (y1 - y0))
                                                / ((x1 - x0) * (x1 - x0) + (y1 - y0) * (y1 - y0)))) END AS t,
             x, y, x0, y0, x1, y1 FROM p, s),
dd AS (SELECT accident_id, street, sqrt(pow(x - (x0 + t * (x1 - x0)), 2) + pow(y - (y0 + t * (y1 - y0)), 2)) AS dist FROM d)"""

ASSIGN_STREETS_SQL = f"""
WITH {STREET_DISTANCES_SQL},
m AS (SELECT accident_id, street, min(dist) AS distance_m FROM dd WHERE dist <= 10.0 GROUP BY 1, 2)
SELECT accident_id, arg_min(street, (distance_m, street)) AS street, min(distance_m) AS distance_m FROM m GROUP BY accident_id
"""

"""Hotspot jobs over a data folder: DBSCAN labels, pair queries, summaries, ranks and reports.

The reference SQL beside the jobs states DBSCAN directly: a distance self-join, a degree count,
and the connected components of core points as a recursive reachability query. It is meant for
small test tables; the Spark jobs use the grid join and star contraction instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pedalytics.operators import clustering as CL
from pedalytics.operators import hotspots as H
from pedalytics.operators.accidents import filter_accidents
from pedalytics.session import scratch_path
from pedalytics.sources.files import export_csv
from pedalytics.sources.tables import load


def _accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "accidents")


def dbscan(spark: SparkSession, data_dir: str, eps_m: float = 25.0, min_pts: int = 3) -> DataFrame:
    """DBSCAN cluster and core flag of every accident."""
    return CL.dbscan(_accidents(spark, data_dir), eps_m, min_pts)


def neighbor_pairs(spark: SparkSession, data_dir: str, eps_m: float = 25.0) -> DataFrame:
    """All ordered accident pairs within ``eps_m`` metres with their distance."""
    return CL.neighbor_pairs(_accidents(spark, data_dir), eps_m)


def _summary(spark: SparkSession, data_dir: str, eps_m: float = 25.0, min_pts: int = 3, **facets):
    acc = filter_accidents(_accidents(spark, data_dir), **facets)
    m = H.members(acc, CL.dbscan(acc, eps_m, min_pts))
    return m, H.hotspot_summary(m)


def hotspot_summary(spark: SparkSession, data_dir: str, eps_m: float = 25.0, min_pts: int = 3) -> DataFrame:
    """One summary row per hotspot."""
    _, s = _summary(spark, data_dir, eps_m, min_pts)
    return s.select("cluster", "accidents", "lat", "lon", "bike", "pedestrian", "top_type", "years")


def rank_hotspots(spark: SparkSession, data_dir: str, eps_m: float = 25.0, min_pts: int = 3) -> DataFrame:
    """Hotspots ranked by size with their map marker size."""
    _, s = _summary(spark, data_dir, eps_m, min_pts)
    return H.rank_hotspots(s).select("cluster", "accidents", "rank", "size")


def hotspot_year_counts(spark: SparkSession, data_dir: str, eps_m: float = 25.0, min_pts: int = 3) -> DataFrame:
    """Members of each hotspot per year."""
    m, _ = _summary(spark, data_dir, eps_m, min_pts)
    return H.year_counts(m)


def hotspots_by_group(spark: SparkSession, data_dir: str, eps_m: float = 25.0, min_pts: int = 3) -> DataFrame:
    """Hotspot summaries computed separately for bicycle and pedestrian accidents."""
    return H.group_hotspots(_accidents(spark, data_dir), eps_m, min_pts).select(
        "grp", "cluster", "rank", "accidents", "lat", "lon", "years")


def hotspot_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters and point roles for every radius and minimum-size setting offered."""
    return H.parameter_sweep(_accidents(spark, data_dir))


def hotspot_streets(spark: SparkSession, data_dir: str, eps_m: float = 25.0, min_pts: int = 3) -> DataFrame:
    """Streets hosting hotspots, from the delivered street assignment."""
    m, s = _summary(spark, data_dir, eps_m, min_pts)
    return H.hotspot_streets(m, load(spark, data_dir, "street_assignment"), s)


def accident_hotspot_report(spark: SparkSession, data_dir: str, eps_m: float = 25.0, min_pts: int = 3,
                            export_dir: str | None = None, as_of: dt.date | None = None, **facets) -> DataFrame:
    """Ranked hotspot summary of the selected accidents with map links; also written as a dated CSV."""
    if not 10 <= eps_m <= 100 or not 2 <= min_pts <= 20:
        raise ValueError("eps_m must lie in 10..100 and min_pts in 2..20")
    _, s = _summary(spark, data_dir, eps_m, min_pts, **facets)
    out = H.hotspot_link(H.rank_hotspots(s)).select(
        "cluster", "rank", "accidents", "lat", "lon", "bike", "pedestrian", "top_type", "years", "link")
    export_csv(out, export_dir or scratch_path(spark, "reports"), "hotspots", as_of)
    return out


def hotspot_markers(spark: SparkSession, data_dir: str, eps_m: float = 25.0, min_pts: int = 3, **facets) -> DataFrame:
    """Map markers of the hotspots: centre, marker size and a plain-text label."""
    from pedalytics.functions.formatting import hotspot_label
    _, s = _summary(spark, data_dir, eps_m, min_pts, **facets)
    ranked = H.rank_hotspots(s)
    return ranked.select("cluster", "rank", "lat", "lon", "size",
                         hotspot_label("rank", "accidents", "bike", "pedestrian", "top_type", "years").alias("label"))


# ---------------------------------------------------------------- reference SQL

def dbscan_ctes(prefix: str, source: str, eps_m: float = 25.0, min_pts: int = 3) -> str:
    """CTEs ending in ``{prefix}lab(accident_id, cluster, is_core)`` for the accidents of ``source``.

    ``source`` must yield accident_id, lat and lon. Clusters are numbered by their smallest core id.
    """
    p = prefix
    return f"""
{p}pts AS (SELECT accident_id, lat, lon FROM ({source}) WHERE lat IS NOT NULL AND lon IS NOT NULL),
{p}ref AS (SELECT avg(lat) AS lat0 FROM {p}pts),
{p}xy AS (SELECT accident_id, lon * cos(lat0 * pi() / 180) * 111320 AS x, lat * 111320 AS y FROM {p}pts, {p}ref),
{p}nb AS (SELECT a.accident_id AS a, b.accident_id AS b
          FROM {p}xy a JOIN {p}xy b ON sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) <= {float(eps_m)}),
{p}core AS (SELECT a AS id FROM {p}nb GROUP BY a HAVING count(*) >= {int(min_pts)}),
{p}ce AS (SELECT nb.a AS u, nb.b AS v FROM {p}nb nb JOIN {p}core c1 ON c1.id = nb.a JOIN {p}core c2 ON c2.id = nb.b),
{p}reach(src, dst) AS (SELECT id, id FROM {p}core UNION SELECT r.src, ce.v FROM {p}reach r JOIN {p}ce ce ON ce.u = r.dst),
{p}comp AS (SELECT src AS id, min(dst) AS label FROM {p}reach GROUP BY src),
{p}num AS (SELECT label, dense_rank() OVER (ORDER BY label) AS cluster FROM (SELECT DISTINCT label FROM {p}comp)),
{p}cc AS (SELECT comp.id, num.cluster FROM {p}comp comp JOIN {p}num num USING (label)),
{p}border AS (SELECT nb.a AS id, min(cc.cluster) AS cluster FROM {p}nb nb JOIN {p}cc cc ON cc.id = nb.b
              WHERE nb.a NOT IN (SELECT id FROM {p}core) GROUP BY nb.a),
{p}lab AS (SELECT s.accident_id, CAST(coalesce(cc.cluster, b.cluster, 0) AS INTEGER) AS cluster, cc.id IS NOT NULL AS is_core
           FROM ({source}) s LEFT JOIN {p}cc cc ON cc.id = s.accident_id LEFT JOIN {p}border b ON b.id = s.accident_id)"""


DBSCAN_SQL = "WITH RECURSIVE" + dbscan_ctes("", "SELECT * FROM accidents") + "\nSELECT * FROM lab"

NEIGHBOR_PAIRS_SQL = """
WITH pts AS (SELECT accident_id, lat, lon FROM accidents WHERE lat IS NOT NULL AND lon IS NOT NULL),
ref AS (SELECT avg(lat) AS lat0 FROM pts),
xy AS (SELECT accident_id, lon * cos(lat0 * pi() / 180) * 111320 AS x, lat * 111320 AS y FROM pts, ref)
SELECT a.accident_id AS a_id, b.accident_id AS b_id, sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) AS dist_m
FROM xy a JOIN xy b ON sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) <= 25.0
"""


def _summary_sql(lab: str, source: str, group_by: str = "") -> str:
    g = f"{group_by}, " if group_by else ""
    return f"""
SELECT {g}m.cluster, count(*) AS accidents, avg(m.lat) AS lat, avg(m.lon) AS lon,
       count(*) FILTER (WHERE m.is_bike = 1) AS bike, count(*) FILTER (WHERE m.is_pedestrian = 1) AS pedestrian,
       (SELECT t.type_name FROM ({source}) t JOIN {lab} l2 ON l2.accident_id = t.accident_id
        WHERE l2.cluster = m.cluster AND t.type_name IS NOT NULL
        GROUP BY t.type_name ORDER BY count(*) DESC, t.type_name LIMIT 1) AS top_type,
       array_to_string(list_sort(list_distinct(list(m.year))), ', ') AS years
FROM (SELECT s.*, l.cluster FROM ({source}) s JOIN {lab} l ON l.accident_id = s.accident_id WHERE l.cluster > 0) m
GROUP BY {g}m.cluster"""


HOTSPOT_SUMMARY_SQL = ("WITH RECURSIVE" + dbscan_ctes("", "SELECT * FROM accidents")
                       + ",\nsumm AS (" + _summary_sql("lab", "SELECT * FROM accidents") + ")\nSELECT * FROM summ")

RANK_HOTSPOTS_SQL = ("WITH RECURSIVE" + dbscan_ctes("", "SELECT * FROM accidents") + """,
s AS (SELECT cluster, count(*) AS accidents FROM lab WHERE cluster > 0 GROUP BY cluster)
SELECT cluster, accidents, CAST(row_number() OVER (ORDER BY accidents DESC, cluster) AS INTEGER) AS rank,
       least(3 + 0.6 * accidents, 12.0) AS size
FROM s""")

HOTSPOT_YEAR_COUNTS_SQL = ("WITH RECURSIVE" + dbscan_ctes("", "SELECT * FROM accidents") + """
SELECT l.cluster, a.year, count(*) AS accidents FROM lab l JOIN accidents a USING (accident_id)
WHERE l.cluster > 0 GROUP BY l.cluster, a.year""")

HOTSPOT_STREETS_SQL = ("WITH RECURSIVE" + dbscan_ctes("", "SELECT * FROM accidents") + """,
sizes AS (SELECT cluster, count(*) AS size FROM lab WHERE cluster > 0 GROUP BY cluster),
m AS (SELECT l.cluster, sa.street FROM lab l JOIN street_assignment sa USING (accident_id) WHERE l.cluster > 0)
SELECT m.street, count(DISTINCT m.cluster) AS hotspots, count(*) AS hotspot_accidents, max(sizes.size) AS largest
FROM m JOIN sizes USING (cluster) GROUP BY m.street""")


def _group_sql() -> str:
    parts = []
    ctes = []
    for grp, flag in (("bike", "is_bike"), ("pedestrian", "is_pedestrian")):
        src = f"SELECT * FROM accidents WHERE {flag} = 1"
        ctes.append(dbscan_ctes(f"{grp}_", src))
        ctes.append(f"{grp}_summ AS ({_summary_sql(f'{grp}_lab', src)})")
        parts.append(f"""SELECT '{grp}' AS grp, cluster,
  CAST(row_number() OVER (ORDER BY accidents DESC, cluster) AS INTEGER) AS rank, accidents, lat, lon, years
FROM {grp}_summ""")
    return "WITH RECURSIVE" + ",".join(ctes) + "\n" + "\nUNION ALL\n".join(parts)


HOTSPOTS_BY_GROUP_SQL = _group_sql()


def _sweep_sql() -> str:
    ctes, parts = [], []
    for e in H.SWEEP_EPS_M:
        for m in H.SWEEP_MIN_PTS:
            p = f"s{e}_{m}_"
            ctes.append(dbscan_ctes(p, "SELECT * FROM accidents", e, m))
            parts.append(f"""SELECT {e} AS eps_m, {m} AS min_pts,
  (SELECT count(DISTINCT cluster) FROM {p}lab WHERE cluster > 0) AS clusters,
  (SELECT count(*) FROM {p}lab l JOIN {p}pts USING (accident_id) WHERE is_core) AS core,
  (SELECT count(*) FROM {p}lab l JOIN {p}pts USING (accident_id) WHERE NOT is_core AND cluster > 0) AS border,
  (SELECT count(*) FROM {p}lab l JOIN {p}pts USING (accident_id) WHERE cluster = 0) AS noise,
  coalesce((SELECT max(c) FROM (SELECT count(*) AS c FROM {p}lab WHERE cluster > 0 GROUP BY cluster)), 0) AS largest""")
    return "WITH RECURSIVE" + ",".join(ctes) + "\n" + "\nUNION ALL\n".join(parts)


HOTSPOT_PARAMETER_SWEEP_SQL = _sweep_sql()

ACCIDENT_HOTSPOT_REPORT_SQL = ("WITH RECURSIVE" + dbscan_ctes("", "SELECT * FROM accidents")
                               + ",\nsumm AS (" + _summary_sql("lab", "SELECT * FROM accidents") + """),
exact AS (SELECT *, CAST(CAST(CAST(lat AS VARCHAR) AS DECIMAL(19,15)) * 1000000000000000 AS HUGEINT) AS ilat,
                 CAST(CAST(CAST(lon AS VARCHAR) AS DECIMAL(19,15)) * 1000000000000000 AS HUGEINT) AS ilon FROM accidents),
micro AS (SELECT l.cluster, sum(ilat) AS slat, sum(ilon) AS slon, 1000000000::HUGEINT * count(*) AS n
          FROM lab l JOIN exact USING (accident_id) WHERE l.cluster > 0 GROUP BY l.cluster),
r AS (SELECT cluster, sign(slat) * ((abs(slat) * 2 + n) // (2 * n)) AS qlat, sign(slon) * ((abs(slon) * 2 + n) // (2 * n)) AS qlon FROM micro),
t AS (SELECT cluster,
        CASE WHEN qlat < 0 THEN '-' ELSE '' END || CAST(abs(qlat) // 1000000 AS VARCHAR) || '.' || lpad(CAST(abs(qlat) % 1000000 AS VARCHAR), 6, '0') AS lat_t,
        CASE WHEN qlon < 0 THEN '-' ELSE '' END || CAST(abs(qlon) // 1000000 AS VARCHAR) || '.' || lpad(CAST(abs(qlon) % 1000000 AS VARCHAR), 6, '0') AS lon_t
      FROM r)
SELECT s.cluster, CAST(row_number() OVER (ORDER BY s.accidents DESC, s.cluster) AS INTEGER) AS rank, s.accidents, s.lat, s.lon,
       s.bike, s.pedestrian, s.top_type, s.years,
       'https://www.openstreetmap.org/?mlat=' || t.lat_t || '&mlon=' || t.lon_t || '#map=18/' || t.lat_t || '/' || t.lon_t AS link
FROM summ s JOIN t USING (cluster)""")

HOTSPOT_MARKERS_SQL = ("WITH RECURSIVE" + dbscan_ctes("", "SELECT * FROM accidents")
                       + ",\nsumm AS (" + _summary_sql("lab", "SELECT * FROM accidents") + """),
r AS (SELECT *, row_number() OVER (ORDER BY accidents DESC, cluster) AS rank FROM summ)
SELECT cluster, CAST(rank AS INTEGER) AS rank, lat, lon, least(3 + 0.6 * accidents, 12.0) AS size,
       'Schwerpunkt ' || rank || chr(10) || accidents || ' Unfälle' || chr(10) || 'davon Rad: ' || bike || ', Fuß: '
       || pedestrian || chr(10) || 'Häufigster Typ: ' || coalesce(top_type, 'NA') || chr(10) || 'Jahre: ' || years AS label
FROM r""")

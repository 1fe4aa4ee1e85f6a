"""Counter jobs over a data folder: each reads count_facts and stations and returns one result.

Every job takes ``(spark, data_dir)`` plus keyword parameters whose defaults are the documented
report settings. Beside each job stands SQL that states the same result over tables registered
under their own names; the test suite runs it in DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.operators import counters as C
from pedalytics.session import scratch_path
from pedalytics.sources.files import export_csv
from pedalytics.sources.tables import load


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts joined to their stations: station, ts, day, riders, lat, lon."""
    return C.join_stations(load(spark, data_dir, "count_facts"), load(spark, data_dir, "stations"))


def day_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same readings with each station's counts of a day added up."""
    return C.day_readings(load(spark, data_dir, "count_facts"), load(spark, data_dir, "stations"))


def _station_name(spark: SparkSession, data_dir: str, station_id: int) -> str | None:
    row = load(spark, data_dir, "stations").where(F.col("station_id") == station_id).select("station").first()
    return row["station"] if row else None


READINGS_SQL = """readings AS (
  SELECT s.station, f.ts, CAST(f.ts AS DATE) AS day, f.riders, s.lat, s.lon
  FROM count_facts f JOIN stations s ON f.station_id = s.station_id
)"""


def _with_readings(body: str) -> str:
    return "WITH " + READINGS_SQL + body


# ---------------------------------------------------------------- year over year

def year_to_date_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is each station's current year ahead of earlier years at the same day of year?"""
    return C.year_to_date_totals(day_readings(spark, data_dir))


YEAR_TO_DATE_TOTALS_SQL = _with_readings(""",
nn AS (SELECT * FROM readings WHERE riders IS NOT NULL),
cut AS (SELECT station, max(day) AS latest, greatest(dayofyear(max(day)) - 1, 1) AS cutoff_doy
        FROM nn GROUP BY station)
SELECT nn.station, CAST(year(nn.day) AS INTEGER) AS year, sum(nn.riders) AS total,
       year(nn.day) = year(c.latest) AS is_current, CAST(c.cutoff_doy AS INTEGER) AS cutoff_doy,
       CAST(c.latest - INTERVAL 1 DAY AS DATE) AS ref_date
FROM nn JOIN cut c USING (station)
WHERE dayofyear(nn.day) <= c.cutoff_doy
GROUP BY nn.station, year(nn.day), c.latest, c.cutoff_doy
""")


def ytd_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's current year-to-date total against its best earlier year."""
    return C.ytd_leaders(day_readings(spark, data_dir))


YTD_LEADERS_SQL = _with_readings(""",
nn AS (SELECT * FROM readings WHERE riders IS NOT NULL),
cut AS (SELECT station, max(day) AS latest, greatest(dayofyear(max(day)) - 1, 1) AS cutoff_doy
        FROM nn GROUP BY station),
ytd AS (SELECT nn.station, year(nn.day) AS year, sum(nn.riders) AS total
        FROM nn JOIN cut c USING (station) WHERE dayofyear(nn.day) <= c.cutoff_doy GROUP BY 1, 2),
cur AS (SELECT c.station, year(c.latest) AS current_year,
               coalesce((SELECT y.total FROM ytd y WHERE y.station = c.station AND y.year = year(c.latest)), 0.0) AS current_total
        FROM cut c),
best AS (SELECT cur.station, arg_max(y.year, (y.total, y.year)) AS best_other_year, max(y.total) AS best_other_total,
                count(*) FILTER (WHERE y.total > cur.current_total) AS years_behind
         FROM cur LEFT JOIN ytd y ON y.station = cur.station AND y.year < cur.current_year
         GROUP BY cur.station)
SELECT cur.station, CAST(cur.current_year AS INTEGER) AS current_year, cur.current_total,
       CAST(best.best_other_year AS INTEGER) AS best_other_year, best.best_other_total,
       best.years_behind, best.years_behind = 0 AS leads
FROM cur JOIN best USING (station)
""")


def cumulative_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running rider totals through every calendar year, per station."""
    return C.cumulative_by_year(day_readings(spark, data_dir))


CUMULATIVE_BY_YEAR_SQL = _with_readings(""",
d AS (SELECT station, year(day) AS year, dayofyear(day) AS doy, sum(riders) AS daily
      FROM readings WHERE riders IS NOT NULL GROUP BY station, day)
SELECT station, CAST(year AS INTEGER) AS year, CAST(doy AS INTEGER) AS doy, daily,
       sum(daily) OVER (PARTITION BY station, year ORDER BY doy ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
FROM d
""")


def cumulative_year_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals cut at the same day of year, with years ranked by their peak."""
    return C.rank_years(C.cumulative_to_date(day_readings(spark, data_dir))).drop("cutoff_doy").select(
        "station", "year", "doy", "daily", "cumulative", "year_rank")


def _cumulative_cut_sql(anchor_filter: str) -> str:
    return _with_readings(f""",
cut AS (SELECT station, greatest(dayofyear(max(day)) - 1, 1) AS cutoff_doy FROM readings {anchor_filter} GROUP BY station),
d AS (SELECT r.station, year(r.day) AS year, dayofyear(r.day) AS doy, sum(r.riders) AS daily, c.cutoff_doy
      FROM readings r JOIN cut c USING (station)
      WHERE r.riders IS NOT NULL AND dayofyear(r.day) <= c.cutoff_doy
      GROUP BY r.station, r.day, c.cutoff_doy),
run AS (SELECT *, sum(daily) OVER (PARTITION BY station, year ORDER BY doy
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative FROM d)
""")


CUMULATIVE_YEAR_COMPARISON_SQL = _cumulative_cut_sql("WHERE riders IS NOT NULL") + """,
peaks AS (SELECT station, year, row_number() OVER (PARTITION BY station ORDER BY max(cumulative) DESC, year) AS year_rank
          FROM run GROUP BY station, year)
SELECT run.station, CAST(run.year AS INTEGER) AS year, CAST(run.doy AS INTEGER) AS doy, run.daily, run.cumulative,
       CAST(peaks.year_rank AS INTEGER) AS year_rank
FROM run JOIN peaks USING (station, year)
"""


def cumulative_to_date_any_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals cut at the day before the latest reading of any kind, nulls included."""
    return C.cumulative_to_date(day_readings(spark, data_dir), anchor="any_row")


CUMULATIVE_TO_DATE_ANY_ANCHOR_SQL = _cumulative_cut_sql("") + """
SELECT station, CAST(year AS INTEGER) AS year, CAST(doy AS INTEGER) AS doy, daily, cumulative,
       CAST(cutoff_doy AS INTEGER) AS cutoff_doy
FROM run
"""


def station_year_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, calendar years ranked by full-year total, running year flagged."""
    return C.station_year_ranking(day_readings(spark, data_dir))


STATION_YEAR_RANKING_SQL = _with_readings(""",
nn AS (SELECT * FROM readings WHERE riders IS NOT NULL),
y AS (SELECT station, year(day) AS year, sum(riders) AS total FROM nn GROUP BY 1, 2),
a AS (SELECT station, year(max(day)) AS latest_year FROM nn GROUP BY station)
SELECT y.station, CAST(y.year AS INTEGER) AS year, y.total,
       CAST(row_number() OVER (PARTITION BY y.station ORDER BY y.total DESC, y.year) AS INTEGER) AS rank,
       y.year = a.latest_year AS is_latest
FROM y JOIN a USING (station)
""")


def recent_days_comparison(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    """The last 14 days beside the same calendar dates of every other year, years ranked."""
    window = C.last_days_by_year(day_readings(spark, data_dir), days)
    return C.rank_years_by_last_value(window).select(
        "station", "year", "day", "position", "total", "last_value", "year_rank", "peak")


RECENT_DAYS_COMPARISON_SQL = _with_readings(""",
daily AS (SELECT station, day, sum(riders) AS total FROM readings WHERE riders IS NOT NULL GROUP BY station, day),
latest AS (SELECT station, max(day) AS latest FROM daily GROUP BY station),
win AS (SELECT l.station, p.i AS position, strftime(CAST(l.latest - (INTERVAL 1 DAY) * (14 - p.i) AS DATE), '%m-%d') AS md
        FROM latest l CROSS JOIN range(1, 15) AS p(i)),
w AS (SELECT d.station, year(d.day) AS year, d.day, win.position, d.total
      FROM daily d JOIN win ON d.station = win.station AND strftime(d.day, '%m-%d') = win.md),
ly AS (SELECT station, year, arg_max(total, position) AS last_value FROM w GROUP BY station, year),
ranked AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY last_value DESC, year DESC) AS year_rank FROM ly),
pk AS (SELECT station, max(total) AS peak FROM w GROUP BY station)
SELECT w.station, CAST(w.year AS INTEGER) AS year, w.day, CAST(w.position AS INTEGER) AS position, w.total,
       ranked.last_value, CAST(ranked.year_rank AS INTEGER) AS year_rank, pk.peak
FROM w JOIN ranked USING (station, year) JOIN pk USING (station)
""")


def month_across_years(spark: SparkSession, data_dir: str, month: int = 11) -> DataFrame:
    """One calendar month summed per station and year, cut like the running month."""
    return C.month_across_years(day_readings(spark, data_dir), month)


def month_across_years_sql(month: int = 11) -> str:
    return _with_readings(f""",
la AS (SELECT station, max(day) AS latest FROM readings GROUP BY station),
j AS (SELECT r.*, CASE WHEN month(la.latest) = {month} THEN day(la.latest) - 1 END AS cut_day
      FROM readings r JOIN la USING (station) WHERE month(r.day) = {month})
SELECT station, CAST(year(day) AS INTEGER) AS year, coalesce(sum(riders), 0.0) AS total, CAST(cut_day AS INTEGER) AS cut_day
FROM j WHERE cut_day IS NULL OR day(day) <= cut_day
GROUP BY station, year(day), cut_day
""")


MONTH_ACROSS_YEARS_SQL = month_across_years_sql(11)


# ---------------------------------------------------------------- period totals

def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rider totals per station and day."""
    return C.daily_totals(day_readings(spark, data_dir))


DAILY_TOTALS_SQL = _with_readings("""
SELECT station, day, sum(riders) AS total FROM readings WHERE riders IS NOT NULL GROUP BY station, day
""")


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rider totals per station and calendar year."""
    return C.yearly_totals(day_readings(spark, data_dir))


YEARLY_TOTALS_SQL = _with_readings("""
SELECT station, CAST(year(day) AS INTEGER) AS year, sum(riders) AS total
FROM readings WHERE riders IS NOT NULL GROUP BY station, year(day)
""")


def quarterly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rider totals per station and quarter with start, midpoint and label."""
    return C.quarterly_totals(day_readings(spark, data_dir))


QUARTERLY_TOTALS_SQL = _with_readings("""
SELECT station, CAST(date_trunc('quarter', day) AS DATE) AS quarter_start,
       CAST(date_trunc('quarter', day) + INTERVAL 45 DAY AS DATE) AS midpoint,
       year(day) || ' Q' || quarter(day) AS label, sum(riders) AS total
FROM readings WHERE riders IS NOT NULL GROUP BY 1, 2, 3, 4
""")


def monthly_totals(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 11, 15)) -> DataFrame:
    """Rider totals per station and month, without the month containing ``as_of``."""
    return C.monthly_totals(day_readings(spark, data_dir), as_of)


MONTHLY_TOTALS_SQL = _with_readings("""
SELECT station, CAST(date_trunc('month', day) AS DATE) AS month_start,
       CAST(date_trunc('month', day) + INTERVAL 14 DAY AS DATE) AS midpoint,
       strftime(day, '%Y-%m') AS year_month,
       ['Januar','Februar','März','April','Mai','Juni','Juli','August','September','Oktober','November','Dezember'][month(day)] AS month_name,
       ['Jan','Feb','Mär','Apr','Mai','Jun','Jul','Aug','Sep','Okt','Nov','Dez'][month(day)] AS month_abbr,
       sum(riders) AS total
FROM readings
WHERE riders IS NOT NULL AND date_trunc('month', day) <> DATE '2026-11-01'
GROUP BY 1, 2, 3, 4, 5, 6
""")


# ---------------------------------------------------------------- overview, choices, coverage

def station_overview_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stations, latest day and number of readings, with German display text."""
    return C.overview(readings(spark, data_dir))


STATION_OVERVIEW_PANEL_SQL = _with_readings(""",
o AS (SELECT count(DISTINCT station) + max(CASE WHEN station IS NULL THEN 1 ELSE 0 END) AS stations,
             max(day) AS latest_day, count(*) AS readings FROM readings)
SELECT CAST(coalesce(stations, 0) AS BIGINT) AS stations, latest_day, CAST(readings AS BIGINT) AS readings,
       strftime(latest_day, '%d.%m.%Y') AS latest_text,
       replace(format('{:,}', readings), ',', '.') AS readings_text
FROM o
""")


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest counted hour of the fact table and its date."""
    return C.data_freshness(load(spark, data_dir, "count_facts"))


DATA_FRESHNESS_SQL = """
SELECT max(ts) AS latest_ts, CAST(max(ts) AS DATE) AS latest_day FROM count_facts
"""


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: first and last day with readings and the number of readings."""
    return C.station_coverage(readings(spark, data_dir))


STATION_COVERAGE_SQL = _with_readings("""
SELECT station, min(day) AS first_day, max(day) AS last_day, count(*) AS readings,
       CAST(row_number() OVER (ORDER BY station) AS INTEGER) AS rank
FROM readings GROUP BY station
""")


def distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct counter sites from the site file; a moved site appears once per position."""
    return C.distinct_sites(load(spark, data_dir, "sites"))


DISTINCT_SITES_SQL = """
WITH d AS (SELECT DISTINCT station, lat, lon FROM sites)
SELECT station, lat, lon, count(*) OVER (PARTITION BY station) AS positions FROM d
"""


def reading_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct station positions seen in the joined readings."""
    return C.reading_sites(readings(spark, data_dir))


READING_SITES_SQL = _with_readings("""
SELECT station, lat, lon, count(*) AS readings FROM readings GROUP BY station, lat, lon
""")


def station_choices(spark: SparkSession, data_dir: str, preferred: str | None = None,
                    preferred_station_id: int = 1) -> DataFrame:
    """Sorted station names with the default flagged; by default the name of station id 1."""
    if preferred is None:
        preferred = _station_name(spark, data_dir, preferred_station_id)
    return C.station_choices(readings(spark, data_dir), preferred)


STATION_CHOICES_SQL = _with_readings(""",
names AS (SELECT DISTINCT station FROM readings),
pref AS (SELECT station AS preferred FROM stations WHERE station_id = 1),
num AS (SELECT station, row_number() OVER (ORDER BY station) AS position FROM names)
SELECT CAST(position AS INTEGER) AS position, station,
       CASE WHEN EXISTS (SELECT 1 FROM names, pref WHERE names.station = pref.preferred)
            THEN station = (SELECT preferred FROM pref) ELSE position = 1 END AS is_default
FROM num
""")


def month_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months present in the readings, newest first."""
    return C.month_choices(day_readings(spark, data_dir))


MONTH_CHOICES_SQL = _with_readings(""",
m AS (SELECT DISTINCT strftime(day, '%Y-%m') AS year_month FROM readings)
SELECT CAST(row_number() OVER (ORDER BY year_month DESC) AS INTEGER) AS position, year_month FROM m
""")


def calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar columns and labels of every distinct reading day."""
    return C.calendar_keys(load(spark, data_dir, "count_facts"))


CALENDAR_KEYS_SQL = """
WITH d AS (SELECT DISTINCT CAST(ts AS DATE) AS day FROM count_facts WHERE ts IS NOT NULL)
SELECT day, CAST(year(day) AS INTEGER) AS year, CAST(quarter(day) AS INTEGER) AS quarter,
       CAST(month(day) AS INTEGER) AS month, CAST(day(day) AS INTEGER) AS day_of_month,
       CAST(dayofyear(day) AS INTEGER) AS doy, strftime(day, '%Y-%m') AS year_month,
       strftime(day, '%m-%d') AS month_day, year(day) || ' Q' || quarter(day) AS quarter_label,
       ['Januar','Februar','März','April','Mai','Juni','Juli','August','September','Oktober','November','Dezember'][month(day)] AS month_name,
       CAST(date_trunc('quarter', day) AS DATE) AS quarter_start, CAST(date_trunc('month', day) AS DATE) AS month_start,
       strftime(day, '%d.%m.%Y') AS day_text, strftime(day, '%d.%m.') AS short_text
FROM d
"""


# ---------------------------------------------------------------- comparisons and reports

def station_month_ranking(spark: SparkSession, data_dir: str, year_month: str = "2025-06") -> DataFrame:
    """Stations ranked by riders in one month, exact and rounded to thousands."""
    return C.station_month_ranking(readings(spark, data_dir), year_month)


STATION_MONTH_RANKING_SQL = _with_readings(""",
t AS (SELECT station, coalesce(sum(riders), 0.0) AS total FROM readings
      WHERE strftime(day, '%Y-%m') = '2025-06' GROUP BY station)
SELECT station, total, round_even(total, -3) AS rounded,
       CAST(row_number() OVER (ORDER BY total DESC, station) AS INTEGER) AS rank
FROM t
""")


def compare_stations_total(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 12, 1),
                           start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Stations by total riders over a date range; by default the 365 days before ``as_of``."""
    start = start or as_of - dt.timedelta(days=365)
    end = end or as_of - dt.timedelta(days=1)
    return C.compare_stations_total(readings(spark, data_dir), start, end)


COMPARE_STATIONS_TOTAL_SQL = _with_readings(""",
t AS (SELECT station, sum(riders) AS total FROM readings
      WHERE day BETWEEN DATE '2025-12-01' AND DATE '2026-11-30' AND riders IS NOT NULL GROUP BY station)
SELECT station, total, CAST(row_number() OVER (ORDER BY total DESC, station) AS INTEGER) AS rank FROM t
""")


def compare_stations_by_year(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2023, 3, 15),
                             end: dt.date = dt.date(2026, 11, 30)) -> DataFrame:
    """Rider totals per station and year inside a date range."""
    return C.compare_stations_by_year(readings(spark, data_dir), start, end)


COMPARE_STATIONS_BY_YEAR_SQL = _with_readings("""
SELECT station, CAST(year(day) AS INTEGER) AS year, sum(riders) AS total FROM readings
WHERE day BETWEEN DATE '2023-03-15' AND DATE '2026-11-30' AND riders IS NOT NULL GROUP BY station, year(day)
""")


def compare_stations_by_month(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2025, 1, 10),
                              end: dt.date = dt.date(2026, 11, 30)) -> DataFrame:
    """Rider totals per station and month inside a date range, months numbered oldest first."""
    return C.compare_stations_by_month(readings(spark, data_dir), start, end)


COMPARE_STATIONS_BY_MONTH_SQL = _with_readings(""",
t AS (SELECT station, strftime(day, '%Y-%m') AS year_month, sum(riders) AS total FROM readings
      WHERE day BETWEEN DATE '2025-01-10' AND DATE '2026-11-30' AND riders IS NOT NULL GROUP BY 1, 2)
SELECT station, year_month, CAST(dense_rank() OVER (ORDER BY year_month) AS INTEGER) AS period_index, total FROM t
""")


def monthly_matrix_report(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 12, 1),
                          months: int = 24, export_dir: str | None = None) -> DataFrame:
    """Station by month totals of the trailing months, in long form; also exported wide."""
    r = readings(spark, data_dir)
    cells = C.monthly_cells(r, as_of, months)
    export_csv(C.monthly_matrix_wide(cells), export_dir or scratch_path(spark, "reports"), "monthly_matrix", as_of)
    return C.monthly_matrix(r, as_of, months, cells)


MONTHLY_MATRIX_REPORT_SQL = _with_readings(""",
kept AS (SELECT * FROM readings WHERE day >= DATE '2024-12-01'),
cols AS (SELECT year_month, row_number() OVER (ORDER BY year_month DESC) AS col_index
         FROM (SELECT DISTINCT strftime(day, '%Y-%m') AS year_month FROM kept)),
st AS (SELECT DISTINCT station FROM kept),
cells AS (SELECT station, strftime(day, '%Y-%m') AS year_month, sum(riders) AS total FROM kept GROUP BY 1, 2)
SELECT st.station, cols.year_month, CAST(cols.col_index AS INTEGER) AS col_index,
       round_even(coalesce(cells.total, 0.0), -3) AS total
FROM st CROSS JOIN cols LEFT JOIN cells ON cells.station = st.station AND cells.year_month = cols.year_month
""")


def raw_series(spark: SparkSession, data_dir: str, station: str | None = None,
               start: dt.date | None = None, end: dt.date | None = None,
               station_id: int = 1) -> DataFrame:
    """One station's raw readings in time order.

    By default that is the station named like id 1 if it has a reading, else the first by name. Only
    facts of the ids that bear the name are read.
    """
    facts, stations = load(spark, data_dir, "count_facts"), load(spark, data_dir, "stations")
    if station is None:
        preferred = F.coalesce(F.col("station") == F.lit(_station_name(spark, data_dir, station_id)), F.lit(False))
        counting = facts.select("station_id").distinct().join(stations, "station_id")
        station = counting.agg(F.min(F.struct(~preferred, "station"))["station"]).first()[0]
    ids = [r["station_id"] for r in stations.where(F.col("station") == F.lit(station)).select("station_id").collect()]
    return C.raw_series(C.join_stations(facts.where(F.col("station_id").isin(ids)), stations), station, start, end)


RAW_SERIES_SQL = _with_readings("""
SELECT row_number() OVER (ORDER BY ts, riders NULLS LAST) AS seq, station, ts, day, riders
FROM readings WHERE station = (SELECT station FROM readings
  ORDER BY station IS NOT DISTINCT FROM (SELECT station FROM stations WHERE station_id = 1) DESC, station LIMIT 1)
""")

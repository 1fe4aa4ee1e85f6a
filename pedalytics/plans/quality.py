"""Jobs that judge the totals: repeated, late and faulty facts, missing days, and years compared fairly."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalytics.operators.cleaning import FAULT_CODES, fact_copies
from pedalytics.session import shared_dir
from pedalytics.sources.tables import load


def _named(spark: SparkSession, data_dir: str, per_id: DataFrame) -> DataFrame:
    """Rows per station_id with their station's name; ids without a station drop out."""
    return per_id.join(load(spark, data_dir, "stations").select("station_id", "station"), "station_id")


def readings_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with repeated and re-sent facts as one row, and the number of facts behind it."""
    facts = load(spark, data_dir, "count_facts").groupBy("station_id", "ts", "riders").agg(F.count(F.lit(1)).alias("copies"))
    return (facts.join(load(spark, data_dir, "stations"), "station_id")
            .select("station_id", "station", "ts", F.to_date("ts").alias("day"), "riders", "lat", "lon", "copies"))


READINGS_DEDUPLICATED_SQL = """
SELECT f.station_id, s.station, f.ts, CAST(f.ts AS DATE) AS day, f.riders, s.lat, s.lon, count(*) AS copies
FROM count_facts f JOIN stations s ON s.station_id = f.station_id GROUP BY ALL
"""


def sensor_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a fault code, and their share, per station and month."""
    counts = (load(spark, data_dir, "count_facts").groupBy("station_id", F.date_format("ts", "yyyy-MM").alias("year_month"))
              .agg(F.count(F.lit(1)).alias("readings"), F.count_if(F.col("riders").isin(*FAULT_CODES)).alias("faults")))
    return (_named(spark, data_dir, counts).groupBy("station", "year_month")
            .agg(F.sum("readings").alias("readings"), F.sum("faults").alias("faults"))
            .withColumn("share", F.col("faults") / F.col("readings")))


SENSOR_FAULT_REPORT_SQL = """
SELECT s.station, strftime(f.ts, '%Y-%m') AS year_month, count(*) AS readings,
       count(*) FILTER (WHERE f.riders IN (-1, 65535)) AS faults,
       CAST(count(*) FILTER (WHERE f.riders IN (-1, 65535)) AS DOUBLE) / count(*) AS share
FROM count_facts f JOIN stations s ON s.station_id = f.station_id GROUP BY 1, 2
"""


def station_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days without any reading between a station's first and last day."""
    days = load(spark, data_dir, "count_facts").select("station_id", F.to_date("ts").alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy("station").orderBy("day"))
    return (_named(spark, data_dir, days).select("station", "day").distinct()
            .withColumn("before", before).where(F.date_diff("day", "before") > 1)
            .select("station", F.date_add("before", 1).alias("gap_start"), F.date_sub("day", 1).alias("gap_end"),
                    (F.date_diff("day", "before") - 1).alias("days")))


STATION_GAPS_SQL = """
WITH d AS (SELECT DISTINCT s.station, CAST(f.ts AS DATE) AS day FROM count_facts f JOIN stations s ON s.station_id = f.station_id),
n AS (SELECT station, day, lead(day) OVER (PARTITION BY station ORDER BY day) AS next FROM d)
SELECT station, day + 1 AS gap_start, next - 1 AS gap_end, CAST(next - day - 1 AS INTEGER) AS days FROM n WHERE next - day > 1
"""


def accident_year_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per year and severity, also over only the months that the latest year covers.

    Years and months are few, so after one pass over the accidents everything works on small counts.
    """
    shared_dir(spark)
    severity = F.regexp_replace("severity", r"^[ \t\r\n]+|[ \t\r\n]+$", "").alias("severity")
    counts = (load(spark, data_dir, "accidents").groupBy("year", "month", severity)
              .agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True))
    years, latest = counts.agg(F.sort_array(F.collect_set("year")), F.max(F.struct("year", "month"))).first()
    covered = F.col("month") <= F.lit(latest["month"] if latest else None).cast("int")
    every = F.array(*map(F.lit, years)).cast("array<int>")
    none = counts.select("severity").distinct().select(F.explode(every).alias("year"), F.lit(0).alias("month"), "severity", F.lit(0).alias("n"))
    totals = counts.unionByName(none).groupBy("year", "severity").agg(
        F.sum("n").alias("accidents"), F.sum(F.when(covered, F.col("n")).otherwise(0)).alias("to_date"))
    order = Window.partitionBy("severity").orderBy("year")
    return totals.withColumn("change", F.when(F.lag("year").over(order) == F.col("year") - 1, F.col("to_date") - F.lag("to_date").over(order)))


ACCIDENT_YEAR_COMPARISON_SQL = """
WITH a AS (SELECT year, month, trim(severity, ' ' || chr(9) || chr(10) || chr(13)) AS severity FROM accidents),
m AS (SELECT max(month) AS last_month FROM a WHERE year = (SELECT max(year) FROM a)),
t AS (SELECT y.year, s.severity, count(a.year) AS accidents, count(a.year) FILTER (WHERE a.month <= m.last_month) AS to_date
      FROM (SELECT DISTINCT year FROM a) y CROSS JOIN (SELECT DISTINCT severity FROM a) s CROSS JOIN m
      LEFT JOIN a ON a.year = y.year AND a.severity = s.severity GROUP BY 1, 2)
SELECT t.*, t.to_date - p.to_date AS change FROM t LEFT JOIN t p ON p.severity = t.severity AND p.year = t.year - 1
"""


def corrected_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published rider totals per station and month, split into repeats, sensor faults and the rest.

    ``published`` counts every fact. ``repeated`` is what it loses when equal facts count once,
    ``faulty`` what it then loses without fault codes, and ``corrected`` what remains.
    """
    riders, copies, fault = F.col("riders"), F.col("copies"), F.col("riders").isin(*FAULT_CODES)
    none = F.lit(0.0)
    readings = _named(spark, data_dir, fact_copies(load(spark, data_dir, "count_facts")))
    return readings.groupBy("station", F.date_format("ts", "yyyy-MM").alias("year_month")).agg(
        F.sum(riders * copies).alias("published"), F.sum(riders * (copies - 1)).alias("repeated"),
        F.sum(F.when(fault, riders).otherwise(none)).alias("faulty"), F.sum(F.when(fault, none).otherwise(riders)).alias("corrected"))


CORRECTED_TOTALS_REPORT_SQL = """
WITH r AS (SELECT f.station_id, s.station, strftime(f.ts, '%Y-%m') AS year_month, f.ts, f.riders
           FROM count_facts f JOIN stations s ON s.station_id = f.station_id WHERE f.riders IS NOT NULL),
p AS (SELECT station, year_month, sum(riders) AS published FROM r GROUP BY 1, 2),
d AS (SELECT station, year_month, sum(riders) AS once, coalesce(sum(riders) FILTER (WHERE riders IN (-1, 65535)), 0) AS faulty
      FROM (SELECT DISTINCT * FROM r) GROUP BY 1, 2)
SELECT station, year_month, published, published - once AS repeated, faulty, once - faulty AS corrected
FROM p JOIN d USING (station, year_month)
"""


def revised_totals_report(spark: SparkSession, data_dir: str, since: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    """Monthly totals that facts loaded on or after ``since`` have changed: the total then and now.

    Only months that had ended by ``since`` can have been published then. Repeated facts count each
    time, as they do in the published totals. A month whose late facts leave its total as it was is
    listed too.
    """
    ended = F.lit(f"{since.replace(day=1)} 00:00:00").cast("timestamp_ntz")
    late = F.col("loaded_at") >= F.lit(f"{since} 00:00:00").cast("timestamp_ntz")
    facts = load(spark, data_dir, "count_facts").where(F.col("riders").isNotNull() & (F.col("ts") < ended))
    sums = facts.groupBy("station_id", F.date_format("ts", "yyyy-MM").alias("year_month")).agg(
        F.sum(F.when(late, 0.0).otherwise(F.col("riders"))).alias("then"), F.sum("riders").alias("now"), F.count_if(late).alias("late"))
    return (_named(spark, data_dir, sums).groupBy("station", "year_month")
            .agg(F.sum("then").alias("total_then"), F.sum("now").alias("total_now"), F.sum("late").alias("late_readings"))
            .where("late_readings > 0")
            .select("station", "year_month", "total_then", "total_now", (F.col("total_now") - F.col("total_then")).alias("change"), "late_readings"))


def revised_totals_sql(since: str) -> str:
    return f"""
SELECT s.station, strftime(f.ts, '%Y-%m') AS year_month,
       coalesce(sum(f.riders) FILTER (WHERE f.loaded_at < DATE '{since}'), 0) AS total_then, sum(f.riders) AS total_now,
       sum(f.riders) - total_then AS change, count(*) FILTER (WHERE f.loaded_at >= DATE '{since}') AS late_readings
FROM count_facts f JOIN stations s ON s.station_id = f.station_id
WHERE f.riders IS NOT NULL AND last_day(CAST(f.ts AS DATE)) < DATE '{since}' GROUP BY 1, 2 HAVING late_readings > 0
"""


REVISED_TOTALS_REPORT_SQL = revised_totals_sql("2026-07-01")

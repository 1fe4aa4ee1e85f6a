"""Jobs on when and how much people ride: weekly profiles and the trend over all stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalytics.functions.formatting import LOCAL_ZONE
from pedalytics.operators.cleaning import COUNTED_SQL, hourly_riders
from pedalytics.sources.tables import load


def _hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_riders(load(spark, data_dir, "count_facts"), load(spark, data_dir, "stations"))


def station_hour_profile(spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Average riders per station by weekday (1 is Monday) and hour of day on local clocks.

    Each UTC hour counts where local clocks show it. The two hours that share a local time when clocks
    go back stay two, and the hour that clocks skip in spring has none.
    """
    utc = F.timestamp_add("HOUR", F.col("hour"), F.col("day").cast("timestamp_ntz"))
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    return (_hourly(spark, data_dir).select("station", "riders", local.alias("local"))
            .groupBy("station", (F.weekday("local") + 1).alias("weekday"), F.hour("local").alias("hour"))
            .agg(F.count(F.lit(1)).alias("hours"), F.avg("riders").alias("mean_riders")))


STATION_HOUR_PROFILE_SQL = f"""
WITH {COUNTED_SQL},
l AS (SELECT station, riders, timezone('Europe/Berlin', timezone('UTC', hour)) AS local FROM hourly)
SELECT station, CAST(isodow(local) AS INTEGER) AS weekday, CAST(hour(local) AS INTEGER) AS hour, count(*) AS hours, avg(riders) AS mean_riders
FROM l GROUP BY 1, 2, 3
"""


def cycling_trend_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly index of riding over all stations; the first year is 100.

    A station's level in a month is its riders per counted hour. Only levels that the same station also
    has for that month a year earlier are compared, so stations that open, close or pause don't move
    the index. ``ratio`` is the sum of a year's compared levels over that of the levels before them.
    """
    levels = (_hourly(spark, data_dir).groupBy("station", F.year("day").alias("year"), F.month("day").alias("month"))
              .agg((F.sum("riders") / F.count(F.lit(1))).alias("level")))
    order = Window.partitionBy("station", "month").orderBy("year")
    before = F.when(F.lag("year").over(order) == F.col("year") - 1, F.lag("level").over(order))
    years = (levels.withColumn("before", before).groupBy("year").agg(
        F.count("before").alias("compared"),
        F.try_divide(F.sum(F.when(F.col("before").isNotNull(), F.col("level"))), F.sum("before")).alias("ratio")))

    def chained(done: Column, year: Column) -> Column:
        index = F.when(year["ratio"].isNull(), F.lit(100.0)).otherwise(F.element_at(done, -1)["index"] * year["ratio"])
        return F.concat(done, F.array(F.struct(year["year"].alias("year"), year["compared"].alias("compared"), year["ratio"].alias("ratio"), index.alias("index"))))

    # one short list: a row per calendar year
    listed = years.agg(F.sort_array(F.collect_list(F.struct("year", "compared", "ratio"))).alias("years"))
    empty = F.array().cast("array<struct<year:int,compared:bigint,ratio:double,index:double>>")
    return listed.select(F.inline(F.aggregate("years", empty, chained)))


CYCLING_TREND_INDEX_SQL = f"""
WITH {COUNTED_SQL},
m AS (SELECT station, year(hour) AS year, month(hour) AS month, sum(riders) / count(*) AS level FROM hourly GROUP BY 1, 2, 3),
y AS (SELECT a.year, count(b.level) AS compared, sum(a.level) FILTER (WHERE b.level IS NOT NULL) / nullif(sum(b.level), 0) AS ratio
      FROM m a LEFT JOIN m b ON b.station = a.station AND b.month = a.month AND b.year = a.year - 1 GROUP BY 1),
g AS (SELECT *, count(*) FILTER (WHERE ratio IS NULL) OVER (ORDER BY year) AS chain FROM y)
SELECT CAST(year AS INTEGER) AS year, compared, ratio, 100 * product(coalesce(ratio, 1)) OVER (PARTITION BY chain ORDER BY year) AS index FROM g
"""

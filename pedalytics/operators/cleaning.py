"""Facts as they count: repeated facts once, without null counts and sensor fault codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.operators.joining import dealt

# Counts that a faulty sensor reports in place of riders.
FAULT_CODES = (-1.0, 65535.0)


def fact_copies(facts: DataFrame) -> DataFrame:
    """Distinct station_id, ts and riders, with the number of facts behind each; null counts drop out.

    A fact that was sent again later is a copy of the first, whenever it was loaded.
    """
    return dealt(facts, "station_id", "ts").where(F.col("riders").isNotNull()).groupBy("station_id", "ts", "riders").agg(F.count(F.lit(1)).alias("copies"))


def counted_readings(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """station, ts and riders of every fact that counts; facts of unknown stations drop out.

    Ids that share a name form one station.
    """
    counted = fact_copies(facts).where(~F.col("riders").isin(*FAULT_CODES))
    return counted.join(stations.select("station_id", "station"), "station_id").select("station", "ts", "riders")


def hourly_riders(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Riders per station, day and clock hour (UTC); hours without a counted reading have no row."""
    return (counted_readings(facts, stations)
            .groupBy("station", F.to_date("ts").alias("day"), F.hour("ts").alias("hour")).agg(F.sum("riders").alias("riders")))


COUNTED_SQL = """counted AS (
  SELECT DISTINCT f.station_id, s.station, f.ts, f.riders FROM count_facts f JOIN stations s ON s.station_id = f.station_id
  WHERE f.riders IS NOT NULL AND f.riders NOT IN (-1, 65535)),
hourly AS (SELECT station, date_trunc('hour', ts) AS hour, sum(riders) AS riders FROM counted GROUP BY 1, 2)"""

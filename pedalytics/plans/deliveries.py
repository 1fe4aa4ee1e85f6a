"""Jobs that take in files as they are delivered: accidents with their streets, counter sites, corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.operators.accidents import TRIM_CHARS
from pedalytics.operators.counters import station_coverage
from pedalytics.schemas import ACCIDENTS, STREET_ASSIGNMENT, STREET_INFO
from pedalytics.session import scratch_path, shared_dir
from pedalytics.sources.files import export_csv, read_csv, read_geojson, read_sites, write_table
from pedalytics.sources.tables import read_readings_table, report_columns


class EmptyDelivery(ValueError):
    """A delivery holds no accidents; the stored ones stay as they are."""


def accident_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents of a delivery with the streets they are listed for and what is known about these.

    ``folder`` holds ``accidents.csv``, ``street_assignment.csv``, ``street_info.csv`` and
    ``street_geometry.geojson``. One row per accident and entry of the street list, repeats included;
    accidents without an entry keep one row without a street. ``features`` and ``vertices`` count the
    street's features and the points of their lines. Streets are matched by their exact names.
    """
    base = folder.rstrip("/")
    accidents = read_csv(spark, f"{base}/accidents.csv", ACCIDENTS)
    listed = read_csv(spark, f"{base}/street_assignment.csv", STREET_ASSIGNMENT)
    info = read_csv(spark, f"{base}/street_info.csv", STREET_INFO)
    points = F.aggregate(F.transform("lines", F.size), F.lit(0), lambda total, n: total + n)
    shapes = (read_geojson(spark, f"{base}/street_geometry.geojson", name="street").groupBy("street")
              .agg(F.count(F.lit(1)).alias("features"), F.sum(points).alias("vertices")))
    return (accidents.join(listed, "accident_id", "left").join(info, "street", "left").join(shapes, "street", "left")
            .select(*ACCIDENTS.names, "street", "road_class", "districts", "length_km",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("features", "vertices")]))


# Headers of the station overview.
STATION_OVERVIEW = {"station": "Standort", "first_day": "Erste Beobachtung", "last_day": "Letzte Beobachtung", "readings": "Anzahl Datensätze"}


def counter_sites(spark: SparkSession, readings_table: str, sites_file: str, export_dir: str | None = None) -> DataFrame:
    """Which sites of the site file really count, and which counting stations it lacks.

    Readings come from a catalog table, sites from a semicolon-separated file. Their names are matched in
    upper case, with ß as SS and without outer white space. ``positions`` counts a site's distinct
    coordinates in the file, ``readings`` its readings. The overview of all stations is written as CSV to
    ``export_dir``, by default a new folder below the shared one.
    """
    readings = read_readings_table(spark, readings_table)
    stations = station_coverage(readings)
    export_csv(report_columns(stations, STATION_OVERVIEW), export_dir or scratch_path(spark, "reports"), "stations")
    site = lambda c: F.upper(F.replace(F.btrim(c, F.lit(TRIM_CHARS)), F.lit("ß"), F.lit("SS"))).alias("site")
    places = read_sites(spark, sites_file).groupBy(site("station")).agg(F.count_distinct(F.struct("lat", "lon")).alias("positions"))
    counted = stations.groupBy(site("station")).agg(F.sum("readings").alias("readings"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    none = F.lit(0).cast("long")
    return (places.join(counted, "site", "full")
            .select("site", F.coalesce("positions", none).alias("positions"), F.coalesce("readings", none).alias("readings"), "first_day", "last_day"))


def merge_accident_delivery(stored: DataFrame, delivery: DataFrame, target: str) -> DataFrame:
    """Merges a delivery of accidents into the stored ones and tells what became of each accident.

    A delivery replaces every year that occurs in it. The merged accidents are written to the new folder
    ``target``, with all their columns and each accident once. ``change`` is 'new', 'changed' or 'unchanged'
    for delivered accidents, 'withdrawn' for stored ones of a delivered year that the delivery lacks, and
    'kept' for those of other years. Merging the same delivery again changes nothing. An empty delivery is
    an error and writes nothing.
    """
    if delivery.isEmpty():
        raise EmptyDelivery("the delivery holds no accidents")
    shared_dir(stored.sparkSession)
    record = F.struct(*ACCIDENTS.names)
    # repeated rows are one accident; should its rows differ, the same one is taken in every run
    after = delivery.groupBy("accident_id").agg(F.max(record).alias("after"))
    years = delivery.select("year").distinct().withColumn("delivered", F.lit(True))
    before = stored.select("accident_id", "year", record.alias("before")).join(years, "year", "left").drop("year")
    change = (F.when(F.col("before").isNull(), "new").when(F.col("after").isNull(), F.when(F.col("delivered"), "withdrawn").otherwise("kept"))
              .when(F.col("before").eqNullSafe(F.col("after")), "unchanged").otherwise("changed"))
    merged = F.when(F.col("change") != "withdrawn", F.coalesce("after", "before"))
    found = (before.join(after, "accident_id", "full").withColumn("change", change)
             .select("accident_id", "change", "before", merged.alias("merged")).checkpoint(eager=True))
    write_table(found.where("merged is not null").select("merged.*"), target)
    return found.select("accident_id", F.coalesce("merged.year", "before.year").alias("year"), "change",
                        F.col("before.severity").alias("severity_before"), F.col("merged.severity").alias("severity_after"))

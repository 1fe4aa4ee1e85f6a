"""Accidents per street, per road class and per district; top-street rankings; street geometry."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.functions.formatting import round_half_even, shortest_decimal
from pedalytics.functions.labels import road_class_label, split_list
from pedalytics.operators.accidents import METRES_PER_DEGREE


def per_km(accidents: Column, length_km: Column) -> Column:
    """accidents / length_km rounded half to even to tenths; null for a null or zero length."""
    return F.when(length_km.isNull() | (length_km == 0), F.lit(None).cast("double")).otherwise(
        round_half_even(accidents / length_km, 1))


def join_street_assignment(accidents: DataFrame, assignment: DataFrame) -> DataFrame:
    """Inner join on accident_id: unassigned accidents vanish, several assignments multiply rows."""
    a = accidents.select("accident_id", "year", "severity", "involved", "lat", "lon")
    return a.join(assignment.select("accident_id", "street"), "accident_id").select(
        "accident_id", "street", "year", "severity", "involved", "lat", "lon")


def street_counts(accidents: DataFrame, assignment: DataFrame) -> DataFrame:
    """Matching assignment rows per street; every match counts, repeats included.

    Only accident ids are needed from the accidents, so the scan reads one column. The count is
    combined map-side, so a street with a large share of accidents costs one row per partition.
    """
    ids = accidents.select("accident_id")
    return (assignment.select("accident_id", "street").join(ids, "accident_id")
            .groupBy("street").agg(F.count(F.lit(1)).alias("accidents")))


def street_rates(accidents: DataFrame, assignment: DataFrame, info: DataFrame) -> DataFrame:
    """Accidents per street and per km; streets absent from the street dimension drop out."""
    counts = street_counts(accidents, assignment)
    j = counts.join(info.select("street", "road_class", "districts", "length_km"), "street")
    return j.select("street", "road_class", "districts", "length_km", "accidents",
                    per_km(F.col("accidents"), F.col("length_km")).alias("per_km"))


def road_class_rates(rates: DataFrame) -> DataFrame:
    """Accidents per km by road class, codes and labels of one class merged."""
    return (rates.withColumn("road_class", road_class_label("road_class"))
            .groupBy("road_class")
            .agg(F.count(F.lit(1)).alias("streets"), F.sum("accidents").alias("accidents"),
                 F.sum("length_km").alias("length_km"))
            .withColumn("per_km", per_km(F.col("accidents"), F.col("length_km"))))


def district_rates(rates: DataFrame) -> DataFrame:
    """Accidents per district; a street counts fully in every district its list names."""
    exploded = rates.select("street", "accidents", "length_km",
                            F.explode(F.array_distinct(split_list("districts"))).alias("district"))
    return (exploded.groupBy("district")
            .agg(F.count(F.lit(1)).alias("streets"), F.sum("accidents").alias("accidents"),
                 F.sum("length_km").alias("length_km"))
            .withColumn("per_km", per_km(F.col("accidents"), F.col("length_km"))))


def _rank_order() -> list[Column]:
    return [F.col("per_km").desc_nulls_last(), F.col("street").asc()]


def top_streets(rates: DataFrame, n: int = 25, min_accidents: int = 10) -> DataFrame:
    """The first n streets with at least ``min_accidents``, by rounded rate descending, ties by name.

    The limit is the feature: Spark keeps the best n per partition and merges them, so only n rows
    per partition travel and the final numbering sorts at most n rows.
    """
    top = rates.where(F.col("accidents") >= min_accidents).orderBy(*_rank_order()).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*_rank_order())).cast("int"))


def top_n_per_group(df: DataFrame, group: str, order: list[Column], n: int, key: str, buckets: int = 16) -> DataFrame:
    """The first n rows of each group, with rank 1..n, without sorting a whole group in one task.

    Rows are first cut to the best n within (group, hash bucket of ``key``), which bounds every group
    of the final ranking at n * buckets rows, however large the group.
    """
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    first = (df.withColumn("_bucket", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)))
             .where(F.col("_r") <= n).drop("_bucket", "_r"))
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= n)


def top_streets_per_group(accidents: DataFrame, assignment: DataFrame, info: DataFrame, group_col: str,
                          n: int = 25, min_accidents: int = 10) -> DataFrame:
    """Top streets computed separately for every value of ``group_col`` on the accidents."""
    counts = (assignment.select("accident_id", "street")
              .join(accidents.select("accident_id", group_col), "accident_id")
              .groupBy(group_col, "street").agg(F.count(F.lit(1)).alias("accidents")))
    rates = (counts.join(info.select("street", "length_km"), "street")
             .withColumn("per_km", per_km(F.col("accidents"), F.col("length_km")))
             .where(F.col("accidents") >= min_accidents))
    return top_n_per_group(rates, group_col, _rank_order(), n, "street")


def street_info_labelled(info: DataFrame) -> DataFrame:
    """The street dimension with German road-class labels and district lists as arrays."""
    return info.select("street", road_class_label("road_class").alias("road_class"),
                       split_list("districts").alias("districts"), "length_km")


def feature_counts(geometry: DataFrame) -> DataFrame:
    return geometry.where(F.col("street").isNotNull()).groupBy("street").agg(F.count(F.lit(1)).alias("features"))


def top_street_geometry(top: DataFrame, geometry: DataFrame) -> DataFrame:
    """Geometry features of ranked streets, labelled 'street: n Unfälle (rate pro km)'."""
    label = F.concat(F.col("street"), F.lit(": "), F.col("accidents").cast("string"), F.lit(" Unfälle ("),
                     F.coalesce(shortest_decimal("per_km"), F.lit("NA")), F.lit(" pro km)"))
    t = top.select("street", "rank", "accidents", "per_km")
    return (geometry.where(F.col("street").isNotNull()).select("feature_id", "street", "lines")
            .join(t, "street")
            .select("feature_id", "street", "rank", "accidents", "per_km", label.alias("label"), "lines"))


def geometry_features(geometry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Named features with line count, vertex count and length in km; and the unnamed ones.

    Segment lengths use the local metre projection around lat0, the mean latitude of all points of
    all features. They are computed with higher-order functions on each feature's arrays, so no
    feature is exploded into rows.
    """
    lat0 = geometry.select(F.explode(F.flatten("lines")).alias("p")).agg(F.avg("p.lat")).first()[0]
    g = geometry.withColumn("lat0", F.lit(lat0).cast("double"))
    kx = F.cos(F.col("lat0") * F.lit(math.pi) / F.lit(180.0)) * F.lit(METRES_PER_DEGREE)

    def line_length(line: Column) -> Column:
        segs = F.zip_with(F.slice(line, 1, F.greatest(F.size(line) - 1, F.lit(0))),
                          F.slice(line, 2, F.greatest(F.size(line) - 1, F.lit(0))),
                          lambda a, b: F.sqrt(F.pow((b["lon"] - a["lon"]) * kx, 2)
                                              + F.pow((b["lat"] - a["lat"]) * F.lit(METRES_PER_DEGREE), 2)))
        return F.aggregate(segs, F.lit(0.0), lambda acc, s: acc + s)

    lengths = F.aggregate(F.transform("lines", line_length), F.lit(0.0), lambda acc, s: acc + s)
    out = g.select("feature_id", "street", F.size("lines").alias("lines"),
                   F.aggregate(F.transform("lines", lambda l: F.size(l)), F.lit(0), lambda acc, s: acc + s).alias("vertices"),
                   (lengths / F.lit(1000.0)).alias("length_km"))
    named = out.where(F.col("street").isNotNull())
    unnamed = geometry.where(F.col("street").isNull())
    return named, unnamed

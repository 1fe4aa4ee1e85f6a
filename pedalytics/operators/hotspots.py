"""Accident hotspots: summaries, ranks and follow-up views of DBSCAN clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.functions.formatting import hotspot_size, map_link
from pedalytics.operators.clustering import dbscan, grid_dbscan, locations, projected_points
from pedalytics.operators.joining import shuffled
from pedalytics.operators.numbering import row_number_within

# Radius and minimum-size choices offered for hotspot detection.
SWEEP_EPS_M = [10, 25, 50, 100]
SWEEP_MIN_PTS = [2, 3, 5, 10, 20]


def members(accidents: DataFrame, labels: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Accidents of clusters above 0, with their cluster number."""
    return shuffled(accidents).join(labels.where(F.col("cluster") > 0).select(*keys, "accident_id", "cluster"),
                          [*keys, "accident_id"])


def _exact_sum(c: str):
    """Sum of coordinates as the decimals they are stored as, so neither the order in which partial
    sums meet nor binary rounding changes it."""
    return F.sum(F.col(c).try_cast("decimal(22,17)"))


def hotspot_summary(members_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per cluster: size, mean position, bike and pedestrian counts, top type and years.

    The most frequent type ignores nulls and takes the first in binary order on ties; the years
    are the distinct member years in ascending order joined by ', '. Coordinates are also summed
    as decimals (lat_sum, lon_sum), so the centre used in map links is exact.
    """
    summary = members_df.groupBy(*keys, "cluster").agg(
        F.count(F.lit(1)).alias("accidents"),
        _exact_sum("lat").alias("lat_sum"), _exact_sum("lon").alias("lon_sum"),
        F.count_if(F.col("is_bike") == 1).alias("bike"),
        F.count_if(F.col("is_pedestrian") == 1).alias("pedestrian"),
        F.mode("type_name", deterministic=True).alias("top_type"),
        F.array_join(F.transform(F.array_sort(F.collect_set("year")), lambda y: y.cast("string")), ", ").alias("years"),
    )
    return summary.withColumns({c: (F.col(f"{c}_sum") / F.col("accidents")).cast("double") for c in ("lat", "lon")})


def rank_hotspots(summary: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Adds rank 1.. by size descending, ties to the lower cluster number, and the marker size.

    Ranks are numbered by range partitions, within each key when keys are given, so no group of
    clusters is sorted in a single task.
    """
    order = [F.col("accidents").desc(), F.col("cluster").asc()]
    ranked = row_number_within(summary, list(keys), order, "rank")
    return ranked.withColumns({"rank": F.col("rank").cast("int"), "size": hotspot_size("accidents")})


def hotspot_link(summary: DataFrame) -> DataFrame:
    """Adds the map link at the exact mean position, rounded half away from zero to six places."""
    lat, lon = (F.round(F.col(c) / F.col("accidents"), 6).cast("string") for c in ("lat_sum", "lon_sum"))
    return summary.withColumn("link", map_link(lat, lon))


def year_counts(members_df: DataFrame) -> DataFrame:
    return members_df.groupBy("cluster", "year").agg(F.count(F.lit(1)).alias("accidents"))


def hotspot_streets(members_df: DataFrame, assignment: DataFrame, summary: DataFrame) -> DataFrame:
    """Per street: hotspots touching it, matched hotspot accidents (repeats count), largest size."""
    matched = shuffled(members_df.select("accident_id", "cluster")).join(assignment.select("accident_id", "street"), "accident_id")
    sizes = summary.select("cluster", F.col("accidents").alias("size"))
    return (shuffled(matched).join(sizes, "cluster")
            .groupBy("street")
            .agg(F.count_distinct("cluster").alias("hotspots"), F.count(F.lit(1)).alias("hotspot_accidents"),
                 F.max("size").alias("largest")))


def parameter_sweep(accidents: DataFrame, eps_values: Sequence[float] = tuple(SWEEP_EPS_M),
                    min_pts_values: Sequence[int] = tuple(SWEEP_MIN_PTS)) -> DataFrame:
    """Clusters and point roles of DBSCAN for every combination of radius and minimum size.

    The settings run as keys of one clustering, each with its own grid, so all of them share every
    connected-components round.
    """
    settings = [(int(e), int(m)) for e in eps_values for m in min_pts_values]
    pts = projected_points(accidents)
    locs = locations(pts).checkpoint(eager=True)
    setting = F.explode(F.array(*[F.struct(F.lit(e).alias("eps_m"), F.lit(m).alias("min_pts")) for e, m in settings]))
    keyed_locs = locs.select("*", setting.alias("s")).select("s.eps_m", "s.min_pts", "loc", "weight", "x", "y")
    per_loc = grid_dbscan(keyed_locs, F.col("eps_m"), F.col("min_pts"), ["eps_m", "min_pts"])
    weighted = shuffled(per_loc).join(keyed_locs.select("eps_m", "min_pts", "loc", "weight"), ["eps_m", "min_pts", "loc"])
    sizes = (weighted.where(F.col("cluster") > 0).groupBy("eps_m", "min_pts", "cluster")
             .agg(F.sum("weight").alias("size")))
    roles = weighted.groupBy("eps_m", "min_pts").agg(
        F.sum(F.when(F.col("is_core"), F.col("weight")).otherwise(0)).alias("core"),
        F.sum(F.when(~F.col("is_core") & (F.col("cluster") > 0), F.col("weight")).otherwise(0)).alias("border"),
        F.sum(F.when(F.col("cluster") == 0, F.col("weight")).otherwise(0)).alias("noise"))
    clusters = sizes.groupBy("eps_m", "min_pts").agg(F.count(F.lit(1)).alias("clusters"), F.max("size").alias("largest"))
    grid = accidents.sparkSession.range(1).select(setting.alias("s")).select("s.eps_m", "s.min_pts")
    return (grid.join(roles, ["eps_m", "min_pts"], "left").join(clusters, ["eps_m", "min_pts"], "left")
            .select(F.col("eps_m").cast("int"), F.col("min_pts").cast("int"),
                    F.coalesce("clusters", F.lit(0)).cast("long").alias("clusters"),
                    F.coalesce("core", F.lit(0)).cast("long").alias("core"),
                    F.coalesce("border", F.lit(0)).cast("long").alias("border"),
                    F.coalesce("noise", F.lit(0)).cast("long").alias("noise"),
                    F.coalesce("largest", F.lit(0)).cast("long").alias("largest")))


def group_hotspots(accidents: DataFrame, eps_m: float = 25.0, min_pts: int = 3) -> DataFrame:
    """Hotspots computed separately for bicycle and pedestrian accidents, each group with its own
    projection and clustering; an accident may belong to both groups."""
    grp = F.explode(F.array_compact(F.array(F.when(F.col("is_bike") == 1, F.lit("bike")),
                                             F.when(F.col("is_pedestrian") == 1, F.lit("pedestrian")))))
    grouped = accidents.select("*", grp.alias("grp"))
    labels = dbscan(grouped, eps_m, min_pts, keys=["grp"])
    summary = hotspot_summary(members(grouped, labels, ["grp"]), ["grp"])
    return rank_hotspots(summary, ["grp"])

"""Which points of one table lie near points of another: a distance join of two point tables.

Both tables carry coordinates in one metre projection. The points of the smaller table are copied to
the 3 x 3 grid cells around them, so the join is an equi-join on cells, and the distance decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def points_within(points: DataFrame, centres: DataFrame, radius_m: float) -> DataFrame:
    """Rows of ``points`` beside every row of ``centres`` at most ``radius_m`` away, with ``distance_m``.

    Both need ``x`` and ``y`` in metres; these columns are dropped, and no other name may stand in both.
    Rows without coordinates match nothing.
    """
    cell = lambda c: F.floor(F.col(c) / F.lit(float(radius_m)))
    around = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    near = (centres.where("x is not null and y is not null").select("*", F.inline(around))
            .withColumns({"_cx": cell("x") + F.col("dx"), "_cy": cell("y") + F.col("dy")}).drop("dx", "dy")
            .withColumnsRenamed({"x": "_x", "y": "_y"}))
    found = points.where("x is not null and y is not null").withColumns({"_cx": cell("x"), "_cy": cell("y")}).join(near, ["_cx", "_cy"])
    distance = F.sqrt(F.pow(F.col("x") - F.col("_x"), 2) + F.pow(F.col("y") - F.col("_y"), 2))
    return found.withColumn("distance_m", distance).where(F.col("distance_m") <= radius_m).drop("x", "y", "_x", "_y", "_cx", "_cy")

"""Accident selection, facets, map markers, the fatal-accident list and grid densities."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.functions.formatting import map_link, na_text, shortest_decimal
from pedalytics.functions.labels import accident_type_label

FATAL = "Unfall mit Getöteten"
# White space removed from both ends of the severity text before the fatal test.
TRIM_CHARS = " \t\r\n"
METRES_PER_DEGREE = 111320.0


def with_type_label(accidents: DataFrame) -> DataFrame:
    """Adds type_label from type_code (codes 1..7; others and null give null)."""
    return accidents.withColumn("type_label", accident_type_label("type_code"))


def filter_accidents(accidents: DataFrame, group: str | None = None, years: int | Iterable[int] | None = None,
                     severity: str | None = None, type_code: int | None = None,
                     involved: Iterable[str] = (), kind: str | None = None) -> DataFrame:
    """AND of optional facets; an omitted facet does not filter.

    ``group`` is 'bike' (is_bike = 1) or 'pedestrian' (is_pedestrian = 1). ``years`` is one year or
    several; ``involved`` is a list where empty means all. Values are compared exactly as stored,
    so a null never matches. The predicates are plain column comparisons that reach the scan.
    """
    cond: Column = F.lit(True)
    if group is not None:
        flags = {"bike": "is_bike", "pedestrian": "is_pedestrian"}
        if group not in flags:
            raise ValueError(f"group must be one of {sorted(flags)}")
        cond = cond & (F.col(flags[group]) == 1)
    if years is not None:
        ys = [years] if isinstance(years, int) else list(years)
        cond = cond & F.col("year").isin(ys)
    if severity is not None:
        cond = cond & (F.col("severity") == F.lit(severity))
    if type_code is not None:
        cond = cond & (F.col("type_code") == F.lit(type_code))
    inv = list(involved or [])
    if inv:
        cond = cond & F.col("involved").isin(inv)
    if kind is not None:
        cond = cond & (F.col("kind") == F.lit(kind))
    return accidents.where(cond)


def accident_facets(accidents: DataFrame, hidden_years: Iterable[int] = (2026,)) -> DataFrame:
    """Choice lists of the accident filters, one row per facet and value in display order.

    Years descending (hidden years left out, though still selected by "all"); severity as stored in
    order of first appearance by accident_id, null included; type codes ascending with labels;
    involved parties and kinds in binary order. The accidents are read once and reduced to their
    distinct combinations of values, from which all lists are taken.
    """
    combined = accidents.groupBy("year", "severity", "type_code", "involved", "kind").agg(F.min("accident_id").alias("first_id"))

    def choice(facet: str, label: Column | None = None, number: Column | None = None, text: str | None = None) -> Column:
        return F.struct(
            F.lit(facet).alias("facet"), F.col(facet).cast("string").alias("value"),
            (F.lit(None) if label is None else label).cast("string").alias("label"),
            (F.lit(0) if number is None else number).cast("long").alias("k_num"),
            (F.lit("") if text is None else F.col(text)).alias("k_str"))

    choices = F.array(choice("year", number=-F.col("year")), choice("severity", number=F.col("first_id")),
                      choice("type_code", accident_type_label("type_code"), F.col("type_code")),
                      choice("involved", text="involved"), choice("kind", text="kind"))
    hidden = (F.col("facet") == "year") & F.col("value").isin([str(y) for y in hidden_years])
    values = (combined.select(F.explode(choices).alias("c")).select("c.*")
              .where((F.col("value").isNotNull() | (F.col("facet") == "severity")) & ~F.coalesce(hidden, F.lit(False)))
              .groupBy("facet", "value").agg(*[F.min(c).alias(c) for c in ("label", "k_num", "k_str")]))
    w = Window.partitionBy("facet").orderBy("k_num", "k_str")
    return values.select("facet", F.row_number().over(w).cast("int").alias("position"), "value", "label")


def map_points(accidents: DataFrame) -> DataFrame:
    """Map markers: position, severity as colour key and a plain-text label of six lines."""
    label = F.concat_ws(
        "\n",
        F.concat(F.lit("Datum (Monat/Jahr): "), na_text("month"), F.lit("."), na_text("year"),
                 F.lit(" um "), na_text("hour"), F.lit(":00 Uhr")),
        F.concat(F.lit("Category: "), na_text("severity")),
        F.concat(F.lit("Beteiligte: "), na_text("involved")),
        F.concat(F.lit("Typ: "), na_text("type_name")),
        F.concat(F.lit("Art: "), na_text("kind")),
        na_text("comment"),
    )
    return accidents.select("accident_id", "lat", "lon", F.col("severity").alias("category"), label.alias("label"))


def fatal_accidents(accidents: DataFrame) -> DataFrame:
    """Fatal accidents that harmed a cyclist, whatever the facet filters.

    Severity is compared after removing white space at both ends, case sensitive. The link prints
    each coordinate in its shortest decimal form; a null coordinate prints as NA.
    """
    fatal = accidents.where((F.btrim("severity", F.lit(TRIM_CHARS)) == F.lit(FATAL)) & (F.col("bike_affected") == 1))
    lat = F.coalesce(shortest_decimal("lat"), F.lit("NA"))
    lon = F.coalesce(shortest_decimal("lon"), F.lit("NA"))
    return fatal.select("accident_id", "year",
                        F.concat(F.lpad(F.col("month").cast("string"), 2, "0"), F.lit("."), F.col("year").cast("string")).alias("date"),
                        F.col("comment").alias("description"), map_link(lat, lon).alias("link"))


def with_coordinates(accidents: DataFrame) -> DataFrame:
    return accidents.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def grid_cells(df: DataFrame, cell_deg: float = 0.001) -> DataFrame:
    """Adds lat_cell and lon_cell = floor(coordinate / cell_deg), computed in doubles."""
    size = F.lit(float(cell_deg))
    return df.withColumns({"lat_cell": F.floor(F.col("lat") / size).cast("long"),
                           "lon_cell": F.floor(F.col("lon") / size).cast("long")})


def grid_density(accidents: DataFrame, cell_deg: float = 0.001) -> DataFrame:
    """Accidents per non-empty square cell, with the cell's bounds."""
    g = grid_cells(with_coordinates(accidents), cell_deg).groupBy("lat_cell", "lon_cell").agg(
        F.count(F.lit(1)).alias("accidents"))
    size = F.lit(float(cell_deg))
    lat_min = F.col("lat_cell") * size
    lon_min = F.col("lon_cell") * size
    return g.select("lat_cell", "lon_cell", "accidents", lat_min.alias("lat_min"), (lat_min + size).alias("lat_max"),
                    lon_min.alias("lon_min"), (lon_min + size).alias("lon_max"))


def grid_density_by_year(accidents: DataFrame, cell_deg: float = 0.001) -> DataFrame:
    return (grid_cells(with_coordinates(accidents), cell_deg)
            .groupBy("year", "lat_cell", "lon_cell").agg(F.count(F.lit(1)).alias("accidents")))


# Binomial smoothing weights for offsets -2..2 on each axis; the 5x5 kernel sums to 256.
BINOMIAL_WEIGHTS = [1, 4, 6, 4, 1]


def heat_density(accidents: DataFrame, cell_deg: float = 0.001) -> DataFrame:
    """Grid counts spread over the 5x5 neighbourhood with the binomial kernel (weights / 256).

    Each non-empty cell emits 25 weighted contributions, which are summed per target cell; the
    aggregation is combined map-side, so dense areas do not concentrate raw rows in one task.
    """
    counts = grid_density(accidents, cell_deg).select("lat_cell", "lon_cell", "accidents")
    offsets = [(di, dj, BINOMIAL_WEIGHTS[di + 2] * BINOMIAL_WEIGHTS[dj + 2] / 256.0)
               for di in range(-2, 3) for dj in range(-2, 3)]
    kernel = F.array(*[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj"), F.lit(w).alias("w"))
                       for di, dj, w in offsets])
    spread = counts.select("lat_cell", "lon_cell", "accidents", F.explode(kernel).alias("k"))
    return (spread.groupBy((F.col("lat_cell") + F.col("k.di")).alias("lat_cell"),
                           (F.col("lon_cell") + F.col("k.dj")).alias("lon_cell"))
            .agg(F.sum(F.col("accidents") * F.col("k.w")).alias("heat"))
            .where(F.col("heat") > 0))


def mean_latitude(df: DataFrame) -> float | None:
    """Mean of the non-null latitudes: one aggregate, one value back to the driver."""
    return df.agg(F.avg("lat")).first()[0]


def project_meters(accidents: DataFrame, lat0: float | None = None) -> DataFrame:
    """Adds x and y in metres and lat0, the mean latitude of the given rows with a latitude.

    x = lon * cos(lat0 * pi / 180) * 111320 and y = lat * 111320; each is null where its input is.
    The mean is one global aggregate whose single value is read back and used as a literal. A fixed
    ``lat0`` can be passed instead, which keeps distances stable when the selection changes.
    """
    if lat0 is None:
        lat0 = mean_latitude(accidents)
    df = accidents.withColumn("lat0", F.lit(lat0).cast("double"))
    x = F.col("lon") * F.cos(F.col("lat0") * F.lit(math.pi) / F.lit(180.0)) * F.lit(METRES_PER_DEGREE)
    return df.withColumns({"x": x, "y": F.col("lat") * F.lit(METRES_PER_DEGREE)})

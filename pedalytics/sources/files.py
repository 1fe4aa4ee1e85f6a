"""File readers and writers: comma and semicolon CSV, GeoJSON street features, CSV exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalytics.schemas import SITES
from pedalytics.sources.tables import MissingColumnError


# Quotes inside texts are doubled and outer white space counts, in files that are read and written.
CSV = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"', "lineSep": "\n",
       "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", line_breaks: bool = True) -> DataFrame:
    """CSV with a header row, quoted fields and UTF-8 text, as the columns of a declared schema.

    Columns are found by their names, in any order; one that the header lacks is an error. Texts come
    back as written, except that an empty one is null, as is a cell that doesn't fit its type. Texts with
    line breaks tie a file to one task; without them, pass ``line_breaks=False`` to split large files.
    """
    header = spark.read.options(**CSV).csv(path, sep=sep).columns
    missing = [c for c in schema.names if c not in header]
    if missing:
        raise MissingColumnError(f"{path} lacks declared columns {missing}")
    stored = T.StructType([schema[c] if c in schema.names else T.StructField(c, T.StringType()) for c in header])
    return spark.read.options(**CSV).csv(path, schema=stored, sep=sep, multiLine=line_breaks).select(*schema.names)


def read_sites(spark: SparkSession, path: str) -> DataFrame:
    """The semicolon-separated counter site file: station name and coordinates per row."""
    return read_csv(spark, path, SITES, sep=";")


_FEATURE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.StringType()),
    ])),
])


def read_geojson(spark: SparkSession, path: str, name: str = "name") -> DataFrame:
    """Street features of a GeoJSON feature collection: feature_id, street (property ``name``) and lines.

    A file with one feature on each line, as most tools write it, is read line by line in many tasks.
    Any other layout is one JSON document that a single task has to hold.

    LineString and MultiLineString geometries are accepted; a LineString becomes a single line.
    Positions are [lon, lat]; extra ordinates are ignored. Features without an id are numbered in file
    order. A first feature without the property is an error.
    """
    lines = spark.read.text(path).where(F.col("value").contains('"geometry"'))
    f = lines.select(F.from_json(F.btrim("value", F.lit(", \t\r")), _FEATURE).alias("f"))
    first = f.first()
    if first and (first["f"] is None or first["f"]["type"] != "Feature"):
        whole = spark.read.json(path, schema=T.StructType([T.StructField("features", T.ArrayType(_FEATURE))]), multiLine=True)
        f = whole.select(F.explode("features").alias("f"))
        first = f.first()
    if first and name not in (first["f"]["properties"] or {}):
        raise MissingColumnError(f"features of {path} lack the property {name}")
    one = F.from_json("f.geometry.coordinates", "array<array<double>>")
    many = F.from_json("f.geometry.coordinates", "array<array<array<double>>>")
    shape = F.when(F.col("f.geometry.type") == "LineString", F.array(one)).when(F.col("f.geometry.type") == "MultiLineString", many)
    points = F.transform(shape, lambda line: F.transform(line, lambda p: F.struct(p[0].alias("lon"), p[1].alias("lat"))))
    broken = F.raise_error(F.lit(f"{path} has one feature on some lines only"))
    # an array evaluates both numbers in every row, so features with an id are counted as well
    number = F.array_compact(F.array(F.col("f.id"), F.monotonically_increasing_id() + 1))[0]
    return (f.withColumn("f", F.when(F.col("f.type") == "Feature", F.col("f")).otherwise(broken))
            .select(number.alias("feature_id"), F.col("f.properties")[name].alias("street"), points.alias("lines")))


def write_geojson(features: DataFrame, path: str, name: str = "name") -> str:
    """Writes street features as one GeoJSON feature collection, with one feature on each line.

    A feature of a single line is a LineString, any other a MultiLineString. The collection is one JSON
    document, so one task writes it, row by row, to a single file below the new folder ``path``.
    """
    pairs = F.transform("lines", lambda line: F.transform(line, lambda p: F.array(p["lon"], p["lat"])))
    single = F.size("lines") == 1
    feature = F.concat(
        F.lit('{"type":"Feature","id":'), F.col("feature_id").cast("string"),
        F.lit(',"properties":'), F.to_json(F.struct(F.col("street").alias(name)), {"ignoreNullFields": "false"}),
        F.lit(',"geometry":{"type":'), F.when(single, '"LineString"').otherwise('"MultiLineString"'),
        F.lit(',"coordinates":'), F.when(single, F.to_json(pairs[0])).otherwise(F.to_json(pairs)), F.lit("}}"))
    frame = features.sparkSession.createDataFrame([(0, '{"type":"FeatureCollection","features":['), (2, "]}")], "place int, value string")
    rows = frame.unionByName(features.select(F.lit(1).alias("place"), feature.alias("value")))
    # in file order the opening is row 0, and every feature after the first follows a comma
    row = F.monotonically_increasing_id()
    text = F.concat(F.when((row > 1) & (F.col("place") == 1), ",").otherwise(""), "value")
    rows.coalesce(1).sortWithinPartitions("place").select(text.alias("value")).write.mode("errorifexists").text(path)
    return path


def export_csv(df: DataFrame, export_dir: str, name: str, as_of: dt.date | None = None,
               dated: bool = True, single_file: bool = False, sep: str = ",") -> str:
    """Writes ``df`` as CSV with a header and no index, in UTF-8, to ``export_dir/name_YYYY-MM-DD``.

    Spark writes a folder of part files from all tasks in parallel; ``single_file`` funnels the rows
    through one task and is meant for reports whose size is bounded, such as a top-n list. An
    existing target is never replaced: the write fails instead. :func:`read_csv` gives every text back.
    """
    stamp = (as_of or dt.date.today()).isoformat()
    target = f"{export_dir.rstrip('/')}/{name}_{stamp}" if dated else f"{export_dir.rstrip('/')}/{name}"
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**CSV).csv(target, sep=sep)
    return target


def write_table(df: DataFrame, path: str) -> str:
    """Writes ``df`` as Parquet to a new path; an existing path is never replaced."""
    df.write.mode("errorifexists").parquet(path)
    return path

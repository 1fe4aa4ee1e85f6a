"""Declared schemas of every input table. Nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

_ntz = T.TimestampNTZType()

POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
LINES = T.ArrayType(T.ArrayType(POINT))

COUNT_FACTS = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("ts", _ntz),
    T.StructField("riders", T.DoubleType()),
    T.StructField("loaded_at", _ntz),
])

STATIONS = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("station", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

SITES = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("channels", T.IntegerType()),
])

READING_CELLS = T.StructType([
    T.StructField("chunk_index", T.LongType()),
    T.StructField("row_offset", T.LongType()),
    T.StructField("day_text", T.StringType()),
    T.StructField("riders_text", T.StringType()),
    T.StructField("station", T.StringType()),
    T.StructField("lat_text", T.StringType()),
    T.StructField("lon_text", T.StringType()),
])

ACCIDENTS = T.StructType([
    T.StructField("accident_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("severity", T.StringType()),
    T.StructField("type_code", T.IntegerType()),
    T.StructField("type_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("involved", T.StringType()),
    T.StructField("is_bike", T.IntegerType()),
    T.StructField("is_pedestrian", T.IntegerType()),
    T.StructField("bike_affected", T.IntegerType()),
    T.StructField("comment", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

STREET_INFO = T.StructType([
    T.StructField("street", T.StringType()),
    T.StructField("road_class", T.StringType()),
    T.StructField("districts", T.StringType()),
    T.StructField("length_km", T.DoubleType()),
])

STREET_GEOMETRY = T.StructType([
    T.StructField("feature_id", T.LongType()),
    T.StructField("street", T.StringType()),
    T.StructField("lines", LINES),
])

STREET_ASSIGNMENT = T.StructType([
    T.StructField("accident_id", T.LongType()),
    T.StructField("street", T.StringType()),
])

JOB_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("job_id", T.LongType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("life_state", T.StringType()),
    T.StructField("result_state", T.StringType()),
    T.StructField("start_time", _ntz),
    T.StructField("end_time", _ntz),
    T.StructField("duration_s", T.LongType()),
    T.StructField("max_data_ts", _ntz),
    T.StructField("rows_added", T.LongType()),
    T.StructField("rows_total", T.LongType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("written_at", _ntz),
])

RUN_EVENTS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()),
    T.StructField("life_state", T.StringType()),
    T.StructField("result_state", T.StringType()),
])

# The published readings snapshot: facts joined to their station.
READINGS = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("ts", _ntz),
    T.StructField("day", T.DateType()),
    T.StructField("riders", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

TABLES = {
    "count_facts": COUNT_FACTS,
    "stations": STATIONS,
    "sites": SITES,
    "reading_cells": READING_CELLS,
    "accidents": ACCIDENTS,
    "street_info": STREET_INFO,
    "street_geometry": STREET_GEOMETRY,
    "street_assignment": STREET_ASSIGNMENT,
    "job_runs": JOB_RUNS,
    "run_events": RUN_EVENTS,
}

"""Parquet tables of a data folder, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalytics.schemas import TABLES


class MissingColumnError(ValueError):
    """The stored table lacks a column that its declared schema requires."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema and fail when a declared column is absent.

    The stored schema comes from the Parquet footers, so the check reads no data. Reading with
    the declared schema keeps column pruning and filter pushdown intact.
    """
    stored = {f.name for f in spark.read.parquet(path).schema.fields}
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise MissingColumnError(f"{path} lacks declared columns {missing}")
    return spark.read.schema(schema).parquet(path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the library's input tables from ``data_dir``."""
    return read_table(spark, table_path(data_dir, name), TABLES[name])


def read_readings_table(spark: SparkSession, table: str) -> DataFrame:
    """Time, count and station of a catalog table of readings, as the readings columns."""
    t = spark.table(table)
    return t.select("station", "ts", F.to_date("ts").alias("day"), "riders",
                    *[c for c in ("lat", "lon") if c in t.columns])


def report_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Selects, orders and renames columns for a report: ``{source column: report header}``."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])

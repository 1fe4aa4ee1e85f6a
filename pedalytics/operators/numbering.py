"""Dense 1-based numbering over a whole DataFrame without funnelling it into one task.

A window without ``partitionBy`` sorts every row in a single task. Instead the rows are range
partitioned on the order, numbered inside each partition, and shifted by the number of rows in
the partitions before. Only one count per partition reaches the driver, and the shifts are joined
to the rows as a small table.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalytics.session import shared_dir

_PART = "_part"
_ROW = "_row"
# monotonically_increasing_id keeps the row's place in its partition in the lower 33 bits
_ROW_BITS = 33


def _starts(df: DataFrame, part: str) -> DataFrame:
    """``part`` and ``_start``, the number of rows in the parts before it; one count per part is collected."""
    counts = sorted((r[part], r["n"]) for r in df.groupBy(part).agg(F.count(F.lit(1)).alias("n")).collect())
    starts = accumulate((n for _, n in counts), initial=0)
    return df.sparkSession.createDataFrame([(p, s) for (p, _), s in zip(counts, starts)], f"{part} {df.schema[part].dataType.simpleString()}, _start long")


def row_number_global(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Adds ``name`` = 1..n in the given order. Give a total order, or ties number arbitrarily.

    One shuffle deals the rows into ranges, each is sorted where it lies, and a row's number is its
    place there after all earlier ranges. The sorted rows are checkpointed before the ranges are
    counted, so that a recomputed range cannot shift numbers after an executor is lost.
    """
    spark = df.sparkSession
    shared_dir(spark)
    place = F.monotonically_increasing_id()
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(ranges, *order).sortWithinPartitions(*order).withColumn("_place", place).checkpoint(eager=True)
    placed = ranged.withColumns({_PART: F.shiftright("_place", _ROW_BITS), _ROW: F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1)})
    return placed.join(_starts(placed, _PART), _PART).select(*df.columns, (F.col("_start") + F.col(_ROW) + 1).alias(name))


def row_number_within(df: DataFrame, keys: list[str], order: list[Column], name: str) -> DataFrame:
    """Adds ``name`` = 1..n within each key in the given order, without sorting a key in one task.

    The rows are numbered globally in (keys, order) and shifted by each key's first number; the
    per-key minimum is one small aggregate. Without keys this is :func:`row_number_global`.
    """
    if not keys:
        return row_number_global(df, order, name)
    numbered = row_number_global(df, [*[F.col(k).asc_nulls_first() for k in keys], *order], "_n")
    base = numbered.groupBy(*keys).agg(F.min("_n").alias("_n0"))
    return numbered.join(base, keys).withColumn(name, F.col("_n") - F.col("_n0") + 1).drop("_n", "_n0")


def dense_number(df: DataFrame, key: str, name: str, ascending: bool = True) -> DataFrame:
    """Numbers the distinct values of ``key`` 1..k and attaches the number to every row.

    Only the distinct keys are numbered; the join back is planned by Spark, which broadcasts the
    key table when its measured size allows and shuffles both sides otherwise.
    """
    order = F.col(key).asc() if ascending else F.col(key).desc()
    keys = row_number_global(df.select(key).where(F.col(key).isNotNull()).distinct(), [order], name)
    return df.join(keys, key, "left")


def assign_row_ids(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Adds ``name`` = the 1-based position of each row in the stored table order.

    The stored order is the files in path order and, within a file, the row index. Each file's
    offset is the number of rows in the files before it; only one count per file reaches the
    driver, and the numbered rows never leave their scan tasks. Reading the same stored table
    again gives the same ids, identical rows included. ``df`` must be a Parquet scan.
    """
    meta = df.select("*", F.col("_metadata.file_path").alias(_PART), F.col("_metadata.row_index").alias(_ROW))
    return meta.join(_starts(meta, _PART), _PART).select((F.col("_start") + F.col(_ROW) + 1).alias(name), *df.columns)

"""Joins and groupings of tables that grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame


def shuffled(df: DataFrame) -> DataFrame:
    """``df``, to be joined by a shuffle of both sides.

    Spark estimates a derived table from the size of the compressed files below it and leaves out how
    often rows are copied. It would take many a large table for a small one and send it whole through
    the driver to every executor.
    """
    return df.hint("merge")


# So many rows to a task when a grouping keeps nearly all of them.
ROWS_PER_TASK = 1_000_000


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to as many tasks as its rows need, for a grouping that keeps nearly all rows.

    Such a grouping holds its rows in memory. Left alone, Spark would first group whole splits of the
    files and then merge shuffle partitions by their compressed size, and either can be many millions
    of rows. Tables that fit one task stay as they are.
    """
    tasks = -(-df.count() // ROWS_PER_TASK)
    return df.repartition(tasks, *keys) if tasks > 1 else df

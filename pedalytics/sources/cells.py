"""Warehouse result sets delivered as text cells: concatenating chunks and typing the cells."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# White space removed from both ends of a cell before it is read.
CELL_SPACE = " \t\r\n"
# A calendar date, alone or followed by a time after a space or 'T', with optional fraction and 'Z'.
DAY_PATTERN = r"^(\d{4}-\d{2}-\d{2})([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?Z?)?$"
# A decimal number with a point as separator, optional sign and optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


class RowCountMismatch(RuntimeError):
    """The concatenated result holds a different number of rows than its chunks."""


def _trimmed(c: str) -> Column:
    return F.btrim(F.col(c), F.lit(CELL_SPACE))


def parse_day(c: str) -> Column:
    """The date at the start of a text cell, or null when the text is not a valid date layout.

    The date part is read as written, with no zone shift; impossible dates such as 2023-02-30
    give null.
    """
    t = _trimmed(c)
    return F.when(t.rlike(DAY_PATTERN), F.try_to_date(F.regexp_extract(t, DAY_PATTERN, 1), "yyyy-MM-dd"))


def parse_number(c: str) -> Column:
    """A decimal number of a text cell; blanks, NA, n/a, '-', NaN and comma decimals give null."""
    t = _trimmed(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_reading_cells(cells: DataFrame, counts: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed readings (row_offset, station, day, riders, lat, lon) and the quarantined rows.

    A row is quarantined, with all its original cells, when its day cannot be read. Unreadable
    counts and coordinates become null and the row is kept. With ``counts``, the parsed frame
    records parsed, null-count and quarantined rows in that observation during the same pass that
    computes it.
    """
    typed = cells.select("*", parse_day("day_text").alias("day"))
    if counts is not None:
        ok = F.col("day").isNotNull()
        typed = typed.observe(counts, F.count_if(ok).alias("parsed"),
                              F.count_if(ok & parse_number("riders_text").isNull()).alias("null_counts"),
                              F.count_if(~ok).alias("quarantined"))
    parsed = typed.where(F.col("day").isNotNull()).select(
        "row_offset", "station", "day", parse_number("riders_text").alias("riders"),
        parse_number("lat_text").alias("lat"), parse_number("lon_text").alias("lon"))
    quarantine = typed.where(F.col("day").isNull()).drop("day")
    return parsed, quarantine


def parse_counts(cells: DataFrame) -> DataFrame:
    """One row: parsed rows, parsed rows with a null count, and quarantined rows, in one pass."""
    day = parse_day("day_text")
    return cells.agg(
        F.count_if(day.isNotNull()).alias("parsed"),
        F.count_if(day.isNotNull() & parse_number("riders_text").isNull()).alias("null_counts"),
        F.count_if(day.isNull()).alias("quarantined"),
    )


def union_batches(frames: list[DataFrame]) -> tuple[DataFrame, dict]:
    """Concatenates result chunks, keeping every row and repeat, and checks that none was lost.

    The chunks are counted one by one before they are put together, and the rows of the result after
    that; a difference raises :class:`RowCountMismatch`.
    """
    if not frames:
        raise ValueError("no chunks to concatenate")
    sizes = {i: f.count() for i, f in enumerate(frames)}
    result = reduce(lambda a, b: a.unionByName(b), frames)
    return result, check_rows(result, sum(sizes.values()), sizes)


def check_rows(result: DataFrame, expected: int, chunks: dict) -> dict:
    got = result.count()
    report = {"chunk_rows": expected, "output_rows": got, "chunks": len(chunks)}
    if got != expected:
        raise RowCountMismatch(f"{got} output rows, but the chunks hold {expected}")
    return report


def chunk_sizes(cells: DataFrame) -> dict:
    """Rows per chunk_index of a stored result; one small aggregate."""
    return {r["chunk_index"]: r["n"] for r in cells.groupBy("chunk_index").agg(F.count(F.lit(1)).alias("n")).collect()}

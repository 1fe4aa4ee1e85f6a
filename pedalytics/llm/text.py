"""Column expressions shared by the text operators: lower-casing, words and keys for decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Words are runs of anything but ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
# Everything below 0x80 that is neither a digit nor a lower-case letter separates plain words.
PLAIN_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is.

    Texts of ASCII alone take the fast built-in function, which would also change letters such as
    ``É`` elsewhere.
    """
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def plain_words(text: Column) -> Column:
    """Lower-case words of letters, digits and non-ASCII characters; empty for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), PLAIN_SEPARATORS), "")


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not in ``ids``; rows without an id stay."""
    return docs.join(ids.select(id_col), id_col, "left_anti").select(*docs.columns)

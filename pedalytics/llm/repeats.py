"""Removing passages that repeat across documents, by hashing their units.

Lines are cut into units at the ends of sentences, so a passage is found wherever it stands in a
line. Units are compared by a digest of their normalised words. Of all equal units, the one in the
document with the smallest doc_id, and there the first, stays. The others are removed if, together
with the removed units next to them, they make up enough words; short phrases that happen to
recur stay. Offsets refer to the text as delivered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.session import scratch_path

UNITS = "doc_id long, unit int, start int, end int, words int, digest binary"
# Units that make up more than one in this many of all are looked up without a shuffle; there are fewer of them than this.
COMMON = 1000
# A unit ends with its line, or with a sentence as soon as it has LEAST_SENTENCE words.
SENTENCE_END = re.compile(r"[.!?][\"')\]»”]*(?=\s)|\n")
WORD = re.compile(r"\w+")
LEAST_SENTENCE = 4


def units(text: str) -> Iterator[tuple[int, int, int, bytes]]:
    """Start, end, number of words and digest of every unit that has words."""
    start, seen, words = 0, 0, []
    for end in [*(m.end() for m in SENTENCE_END.finditer(text)), len(text)]:
        words += WORD.findall(text[seen:end].lower())
        seen = end
        if len(words) < LEAST_SENTENCE and end < len(text) and text[end - 1] != "\n":
            continue
        if words:
            yield start, end, len(words), blake2b(" ".join(words).encode("utf-8", "surrogatepass"), digest_size=16).digest()
        start, words = end, []


def _unit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in UNITS.split(", ")]
    for batch in batches:
        columns: list[list] = [[] for _ in names]
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            for unit, found in enumerate(units(text)):
                for column, value in zip(columns, (doc_id, unit, *found)):
                    column.append(value)
        kinds = [pa.int64(), *[pa.int32()] * 4, pa.binary()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def repeated_passages(docs: DataFrame, least_words: int = 8) -> DataFrame:
    """Spans to remove so that every passage stays once: doc_id, start, end, n_words and kept_ids.

    Neighbouring repeated units form one span, of at least ``least_words`` words. Offsets count code
    points, the end exclusive. kept_ids lists the documents that keep the units. Rows with the same
    doc_id are one document, and what they repeat at the same place is no repetition. Rows without
    doc_id or text are left out; other columns are ignored.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "passages")
    docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(_unit_rows, UNITS).write.parquet(path)
    found = spark.read.parquet(path)
    place = F.struct("doc_id", "start")
    (found.groupBy("digest").agg(F.min(place).alias("kept"), F.max(place).alias("last"), F.count(F.lit(1)).alias("n"))
     .where("kept != last").select("digest", "kept", "n").write.parquet(f"{path}-repeated"))
    repeated = spark.read.parquet(f"{path}-repeated")
    is_common = F.col("n") > found.count() / COMMON
    common = F.broadcast(repeated.where(is_common).select("digest", "kept"))
    rare = repeated.where(~is_common).select("digest", "kept")
    again = found.join(common, "digest").unionByName(found.join(common, "digest", "left_anti").join(rare, "digest")).where(place != F.col("kept"))
    order = Window.partitionBy("doc_id").orderBy("unit")
    return (again.withColumn("run", F.col("unit") - F.dense_rank().over(order))
            .groupBy("doc_id", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("n_words"),
                 F.array_sort(F.collect_set("kept.doc_id")).alias("kept_ids"))
            .where(F.col("n_words") >= least_words).drop("run"))


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the spans of ``passages`` cut out of their texts; other columns stay as they are."""
    spans = passages.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_spans"))
    bounds = F.concat(F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"))), F.col("_spans"))
    rest = F.transform(bounds, lambda span, i: F.substring(
        F.col("text"), span["end"] + 1, F.coalesce(F.get("_spans", i)["start"], F.length("text")) - span["end"]))
    return (docs.join(spans, "doc_id", "left")
            .withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.array_join(rest, "")))
            .select(*docs.columns))

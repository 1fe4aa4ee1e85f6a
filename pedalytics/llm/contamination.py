"""Finding benchmark passages in training documents.

The normalised word n-grams of the benchmark form a hash table that every task receives. Each task
walks over the words of its documents and looks up a key of a few words spread over the n-gram that
would start there; a hit counts only when all of its words agree. Documents are therefore read
once and never shuffled: per document, one row with its number of words and one per hit go on.

A table of n-grams beyond ``table_words`` words is cut into parts of that size by key, and the
documents are walked once per part, so a broadcast never outgrows its bound. The table names each
n-gram by a number; the items that share it, however many, are joined to the hits afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.text import plain_words

KEY_STEP = 3


def windows(benchmark: DataFrame, n: int = 13) -> DataFrame:
    """Distinct n-grams of the benchmark: len, words (space-joined), item_ids.

    An item of fewer than ``n`` words, but not none, is one shorter n-gram.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), plain_words(F.col("text")).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - n + 1, F.lit(1)))
    return (items.where(F.size("w") > 0)
            .select("item_id", F.least(F.size("w"), F.lit(n)).alias("len"), "w", F.explode(starts).alias("at"))
            .groupBy("len", F.array_join(F.slice("w", F.col("at"), F.lit(n)), " ").alias("words"))
            .agg(F.collect_set("item_id").alias("item_ids")))


def _key(word, length: int) -> Column:
    """Hash of every third word of an n-gram, given the word at an offset."""
    return F.xxhash64(*[word(i) for i in range(0, length, KEY_STEP)])


def contamination(docs: DataFrame, benchmark: DataFrame, n: int = 13, least_share: float = 0.05,
                  table_words: int = 5_000_000) -> DataFrame:
    """Overlap of every document with the benchmark.

    Returns doc_id, n_words, n_hit (words inside any occurrence of a benchmark n-gram), item_ids
    (items with such an occurrence, sorted as strings) and contaminated (any hit, and hits make up
    at least ``least_share`` of the words). Null and blank texts have no words. Rows that repeat a
    doc_id count as one document whose hits and words are those of its longest row and all its
    hits; benchmark rows without a text are ignored, and those without an id hit words but are not
    listed. Other columns of either table are ignored; empty tables are allowed.
    """
    grams = windows(benchmark, n).withColumn("gram_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    lengths = sorted((r["len"], r["count"]) for r in grams.groupBy("len").count().collect())
    parts = max(1, -(-sum(length * count for length, count in lengths) // table_words))
    walked = None
    for part in range(parts):
        found = _walk(docs, grams, [length for length, _ in lengths], part, parts)
        walked = found if walked is None else walked.unionByName(found)
    # rows without a hit get negative numbers, which match nothing and spread evenly if this join shuffles
    number = F.coalesce("gram_id", -1 - F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)))
    walked = walked.withColumn("gram_id", number).join(grams.select("gram_id", "item_ids"), "gram_id", "left")
    covered = F.aggregate(
        F.array_sort("hits"), F.struct(F.lit(0).alias("sum"), F.lit(0).alias("end")),
        lambda acc, hit: F.struct(
            (acc["sum"] + F.greatest(hit["end"] - F.greatest(hit["at"], acc["end"]), F.lit(0))).alias("sum"),
            F.greatest(hit["end"], acc["end"]).alias("end")),
        lambda acc: acc["sum"].cast("long"))
    found = (walked.groupBy("doc_id")
             .agg(F.max("n_words").alias("n_words"), F.collect_set("hit").alias("hits"),
                  F.collect_set("item_ids").alias("items"))
             .select("doc_id", F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"), covered.alias("n_hit"),
                     F.array_sort(F.array_distinct(F.flatten("items"))).alias("item_ids")))
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(least_share)))


def _walk(docs: DataFrame, grams: DataFrame, lengths: list[int], part: int, parts: int) -> DataFrame:
    """Rows of doc_id, n_words, hit (at, end) and gram_id: the first of each document, and every hit."""
    # the outer variant keeps documents without words and computes the word list only once
    at = (docs.select("doc_id", plain_words(F.col("text")).alias("w"))
          .select("doc_id", "w", F.posexplode_outer("w").alias("at", "word")))
    hits = []
    for length in lengths:
        table = grams.where(F.col("len") == length).withColumn("_w", F.split("words", " "))
        key = _key(lambda i: F.get("_w", F.lit(i)), length)
        table = (table.select(key.alias(f"key{length}"), F.struct("words", "gram_id").alias("gram"))
                 .where(F.pmod(f"key{length}", F.lit(parts)) == part)
                 .groupBy(f"key{length}").agg(F.collect_list("gram").alias(f"grams{length}")))
        fits = F.col("at") + length <= F.size("w")
        at = at.withColumn(f"key{length}", F.when(fits, _key(lambda i: F.get("w", F.col("at") + i), length)))
        at = at.join(F.broadcast(table), f"key{length}", "left").drop(f"key{length}")
        same = F.filter(f"grams{length}", lambda g: g["words"] == F.array_join(F.slice("w", F.col("at") + 1, F.lit(length)), " "))
        hits.append(F.when(F.col(f"grams{length}").isNotNull(), F.transform(same, lambda g: F.struct(
            F.struct(F.col("at").alias("at"), (F.col("at") + length).alias("end")).alias("hit"), g["gram_id"].alias("gram_id")))))
    first = F.coalesce("at", F.lit(0)) == 0
    if not lengths:
        return at.where(first).select("doc_id", F.size("w").alias("n_words"), F.lit(None).cast("struct<at:int,end:int>").alias("hit"),
                                      F.lit(None).cast("long").alias("gram_id"))
    any_hit = F.coalesce(*[F.col(f"grams{length}") for length in lengths]).isNotNull()
    rows = at.where(first | any_hit).select("doc_id", F.when(first, F.size("w")).alias("n_words"), F.explode_outer(
        F.flatten(F.array_compact(F.array(*hits)))).alias("found"))
    return rows.select("doc_id", "n_words", "found.hit", "found.gram_id")

"""How far the sources of a language differ in the terms they use.

Texts that occur several times are tokenised once per language and weighted by their copies in every
source. Each source, and the language as a whole, gives every frequent term a smoothed share, in whole
billionths. Two sources differ by the sum of the differences of these shares.

A source lacks most terms, and all terms it lacks have one share. So the sum is evaluated from the terms
that a source has, and from pairs of sources only where both have a term.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.session import scratch_path

# Bytes of terms, capitals in lower case; every other ASCII character separates terms.
LETTERS = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))
ENTRIES = 200_000  # distinct terms that one task counts before it passes them on


def _filled(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of occurrences and documents by language, source and term, over texts with their copies."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    size = 0

    def summed() -> pa.RecordBatch:
        rows = [(*group, term, n, documents[term]) for group, (occurrences, documents) in groups.items() for term, n in occurrences.items()]
        types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        columns = zip(*rows) if rows else [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "source", "term", "occurrences", "documents"])

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("lang", "text", "sources"))):
            lang, terms = row[0], row[1].translate(LETTERS).split()
            found = Counter(terms)
            for source in row[2]:
                occurrences, documents = groups.setdefault((lang, source["source"]), (Counter(), Counter()))
                size -= len(occurrences)
                if source["copies"] == 1:
                    occurrences.update(terms)
                    documents.update(found.keys())
                else:
                    for term, n in found.items():
                        occurrences[term] += n * source["copies"]
                        documents[term] += source["copies"]
                size += len(occurrences)
                if size > ENTRIES:
                    yield summed()
                    groups.clear()
                    size = 0
    yield summed()


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, and the occurrences and documents that the term has there.

    Copies of a text are brought together by a digest before any text moves between tasks. The list of
    a text's sources is no longer than the number of sources, whose square the report has anyway.
    """
    keyed = docs.select(_filled("lang"), _filled("source"), _filled("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    sources = (keyed.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("copies"))
               .groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "copies")).alias("sources")))
    texts = keyed.groupBy("lang", "digest").agg(F.first("text").cast("binary").alias("text"))
    counted = texts.join(sources, ["lang", "digest"]).select("lang", "text", "sources").mapInArrow(
        _count_terms, "lang string, source string, term binary, occurrences bigint, documents bigint")
    return (counted.groupBy("lang", "source", F.col("term").cast("string").alias("term"))
            .agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents")))


def _share(count: str, total: str) -> Column:
    """Billionths of all occurrences, each term counted five times more than it occurs; exact."""
    return F.expr(f"1 + 1000000000BD * ({count} + 5) div greatest({total} + 5 * terms, 1)")


def source_divergence(docs: DataFrame, min_documents: int = 30, top: int = 50) -> DataFrame:
    """lang, source, part, item, value and rank: what sets each source of a language apart.

    Part ``pair`` has the distance to every other source of the language, part ``term`` the ``top`` terms
    that the source uses more than the language as a whole. Terms count when at least ``min_documents``
    documents of the language have them. Ranks go by value, the largest first, then by item.

    A null text, lang or source is read as an empty one. Sources without any term still have their pairs,
    at distance 0 where the language has no frequent term. Repeated rows count each time.
    """
    spark = docs.sparkSession
    of_term = Window.partitionBy("lang", "term")
    counted = (term_counts(docs)
               .withColumns({"in_lang": F.sum("documents").over(of_term), "lang_count": F.sum("occurrences").over(of_term),
                             "leads": F.col("source") == F.min("source").over(of_term)})
               .where(F.col("in_lang") >= min_documents))
    counts = _written(spark, counted.select("lang", "source", "term", "occurrences", "lang_count", "leads"), "term-counts")

    of_lang = counts.groupBy("lang").agg(F.count_if("leads").alias("terms"), F.sum("occurrences").alias("lang_total"))
    of_source = counts.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    every = docs.select(_filled("lang"), _filled("source")).distinct()
    groups = every.join(of_lang, "lang", "left").join(of_source, ["lang", "source"], "left").na.fill(0, ["terms", "lang_total", "total"])
    groups = _written(spark, groups.withColumn("absent", _share("0", "total")), "sources")

    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share("occurrences", "total"))
    above = (F.col("share") - _share("lang_count", "lang_total")).alias("value")
    terms = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above).where("value > 0")
    pairs = _distances(groups, shares.select("lang", "source", "term", "share", "absent"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [df.withColumn("rank", F.row_number().over(order)) for df in (pairs, terms)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top))


def _distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Sums of share differences over all terms, for every two sources of a language."""
    apart = lambda a, b: F.abs(F.col(a) - F.col(b))
    one, other = F.least("source", "item"), F.greatest("source", "item")
    second = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("item_absent"))
    # as if both sources lacked every term
    base = groups.join(second, "lang").where("source < item").withColumn("value", F.col("terms") * apart("absent", "item_absent"))
    # what changes for terms that one source has; sources have few distinct shares
    alone = (shares.groupBy("lang", "source", "absent", "share").agg(F.count(F.lit(1)).alias("n"))
             .join(second, "lang").where("source != item")
             .withColumn("value", F.col("n") * (apart("share", "item_absent") - apart("absent", "item_absent"))))
    # what changes again for terms that both have
    same = shares.select("lang", "term", F.col("source").alias("item"), F.col("absent").alias("item_absent"), F.col("share").alias("item_share"))
    both = (shares.join(same, ["lang", "term"]).where("source < item")
            .withColumn("value", apart("share", "item_share") - apart("share", "item_absent") - apart("absent", "item_share") + apart("absent", "item_absent")))
    parts = [df.select("lang", one.alias("one"), other.alias("other"), "value") for df in (base, alone, both)]
    sums = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    ways = F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("one").alias("item")))
    return sums.select("lang", "value", F.inline(ways)).select("lang", "source", F.lit("pair").alias("part"), "item", "value")


def _written(spark, df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS id, coalesce(text, '') AS text, coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents),
w AS (SELECT id, lang, source, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                         '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
kept AS (SELECT lang, term, count(*) AS n FROM w GROUP BY 1, 2 HAVING count(DISTINCT id) >= 30),
langs AS (SELECT lang, count(*) AS v, sum(n) AS n FROM kept GROUP BY 1),
grp AS (SELECT DISTINCT lang, source FROM d),
c AS (SELECT g.lang, g.source, k.term, k.n AS lang_n, count(w.id) AS n FROM grp g JOIN kept k ON k.lang = g.lang
      LEFT JOIN w ON w.lang = g.lang AND w.source = g.source AND w.term = k.term GROUP BY ALL),
t AS (SELECT *, sum(n) OVER (PARTITION BY lang, source) AS total FROM c),
p AS (SELECT t.lang, t.source, t.term, t.n, 1 + (1000000000::HUGEINT * (t.n + 5)) // (t.total + 5 * l.v) AS p,
             1 + (1000000000::HUGEINT * (t.lang_n + 5)) // (l.n + 5 * l.v) AS q FROM t JOIN langs l ON l.lang = t.lang),
pair AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0) AS value
         FROM grp a JOIN grp b ON b.lang = a.lang AND b.source <> a.source
         LEFT JOIN p x ON x.lang = a.lang AND x.source = a.source LEFT JOIN p y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term GROUP BY ALL),
term AS (SELECT lang, source, 'term' AS part, term AS item, p - q AS value FROM p WHERE n > 0 AND p > q),
r AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM (FROM pair UNION ALL FROM term))
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank FROM r WHERE part = 'pair' OR rank <= 50
"""

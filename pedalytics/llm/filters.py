"""How text filters work together: what each one removes in every order they can be applied in.

A document matters only by the set of filters that it fails. Documents are counted per such set, a few
cells per language. Each cell then goes through all orders at once, as a fold over the order's letters,
and the steps of all cells are summed.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.llm.text import SPACED_WORD, UPPER

REPEATED = "E"
WEIGHTS = ("documents", "good", "toxic")
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
STEPS = "array<struct<filter_order:string,step:int,letter:string," + ",".join(f"{c}:bigint" for c in COUNTS) + ">>"


def text_filters(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: short, repetitive, in capitals, or with unusual symbols."""
    text = F.coalesce(text, F.lit(""))
    found = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    words, distinct = F.size(found), F.size(F.array_distinct(found))
    capitals = F.length(text) - F.length(F.translate(text, UPPER, ""))
    return {
        "A": words < 200,
        "B": 100 * distinct < 50 * words,
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_cells(docs: DataFrame, labels: DataFrame, filters: dict[str, Column]) -> DataFrame:
    """part, fails (bits in the order of the letters) and how many documents fail exactly these filters.

    The last bit says that an earlier document has the same text. Copies are counted per text before
    they meet, so a text with very many copies is a few rows.
    """
    marked = labels.groupBy("doc_id").agg(*[F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    judged = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), digest.alias("digest"), bits.alias("fails")).join(marked, "doc_id", "left")
    texts = judged.groupBy("digest", "part", "fails").agg(
        F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("first"),
        *[F.count_if(c).alias(c) for c in WEIGHTS[1:]], *[F.min(F.when(F.col(c), F.col("doc_id"))).alias(f"first_{c}") for c in WEIGHTS[1:]])
    leads = F.row_number().over(Window.partitionBy("digest").orderBy(F.asc_nulls_last("first"), "part", "fails")) == 1
    first = {"documents": F.col("leads"), **{c: F.col("leads") & F.coalesce(F.col(f"first_{c}") == F.col("first"), F.lit(False)) for c in WEIGHTS[1:]}}
    original = F.struct("fails", *[first[c].cast("long").alias(c) for c in WEIGHTS])
    copies = F.struct(F.col("fails").bitwiseOR(1 << len(filters)).alias("fails"), *[(F.col(c) - first[c].cast("long")).alias(c) for c in WEIGHTS])
    return (texts.withColumn("leads", leads).select("part", F.inline(F.array(original, copies)))
            .groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in WEIGHTS]))


def filter_interactions(docs: DataFrame, labels: DataFrame, filters: dict[str, Column] | None = None) -> DataFrame:
    """What every filter removes at every step of every order, per language.

    ``filters`` maps letters to failing conditions on ``docs``, by default :func:`text_filters`; ``E``, a
    text that an earlier document has, is always added. Columns: part (the language), filter_order, step,
    and counts of documents: kept after the step, removed by it, redundant (failing, but already removed),
    unique_fails (failing this filter alone), good_lost and toxic_lost (removed, and labelled so), and
    shapley (removed by the step's filter, summed over all orders).

    A null text is read as an empty one and a null lang as an empty one. Of the documents with one text
    that with the smallest doc_id passes ``E``; where a row is repeated only one of the copies does, and
    rows without doc_id come last. An empty table gives no rows.
    """
    filters = text_filters(F.col("text")) if filters is None else filters
    letters = [*filters, REPEATED]
    bit = F.create_map(*[F.lit(x) for i, name in enumerate(letters) for x in (name, 1 << i)])

    def folded(order: Column) -> Column:
        def step(state: Column, letter: Column) -> Column:
            mask = F.element_at(bit, letter)
            fails, alive = F.col("fails").bitwiseAND(mask) != 0, state["alive"]
            count = lambda when, weight="documents": F.when(when, F.col(weight)).otherwise(F.lit(0))
            counts = [count(alive & ~fails), count(alive & fails), count(~alive & fails), count(F.col("fails") == mask),
                      count(alive & fails, "good"), count(alive & fails, "toxic")]
            done = F.struct(order.alias("filter_order"), (F.size(state["steps"]) + 1).alias("step"), letter.alias("letter"),
                            *[c.alias(name) for c, name in zip(counts, COUNTS)])
            return F.struct((alive & ~fails).alias("alive"), F.concat(state["steps"], F.array(done)).alias("steps"))

        start = F.struct(F.lit(True).alias("alive"), F.array().cast(STEPS).alias("steps"))
        return F.aggregate(F.split(order, ""), start, step, lambda state: state["steps"])

    orders = F.array(*[F.lit("".join(p)) for p in permutations(letters)])
    cells = failure_cells(docs, labels, filters)
    steps = cells.select("part", F.inline(F.flatten(F.transform(orders, folded))))
    summed = steps.groupBy("part", "filter_order", "step", "letter").agg(*[F.sum(c).alias(c) for c in COUNTS])
    shapley = F.sum("removed").over(Window.partitionBy("part", "letter"))
    return summed.withColumn("shapley", shapley).drop("letter")


FILTER_INTERACTIONS_SQL = rf"""
WITH d AS (SELECT doc_id, coalesce(text, '') AS text, coalesce(lang, '') AS part, regexp_extract_all(coalesce(text, ''), '{SPACED_WORD}') AS words FROM documents),
f AS (SELECT d.part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic, map {{
        'A': len(words) < 200, 'B': 100 * len(list_distinct(words)) < 50 * len(words),
        'C': 100 * len(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * len(text), 'D': regexp_matches(text, '[#$%&*|]'),
        'E': d.doc_id > min(d.doc_id) OVER (PARTITION BY text)}} AS fails FROM d LEFT JOIN labels l ON l.doc_id = d.doc_id),
k AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
o AS (SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order FROM k a, k b, k c, k d, k e
      WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5),
s AS (SELECT f.*, o.filter_order, i.step, filter_order[i.step] AS letter, fails[filter_order[i.step]] AS failing,
             len(list_filter(range(1, i.step), lambda j: fails[filter_order[j]])) > 0 AS gone,
             len(list_filter(map_values(fails), lambda x: x)) AS failed FROM f, o, (SELECT unnest([1, 2, 3, 4, 5]) AS step) i),
t AS (SELECT part, filter_order, step, letter, count(*) FILTER (WHERE NOT gone AND NOT failing) AS kept, count(*) FILTER (WHERE NOT gone AND failing) AS removed,
             count(*) FILTER (WHERE gone AND failing) AS redundant, count(*) FILTER (WHERE failing AND failed = 1) AS unique_fails,
             count(*) FILTER (WHERE NOT gone AND failing AND good) AS good_lost, count(*) FILTER (WHERE NOT gone AND failing AND toxic) AS toxic_lost
      FROM s GROUP BY 1, 2, 3, 4)
SELECT part, filter_order, CAST(step AS INTEGER) AS step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley FROM t
"""

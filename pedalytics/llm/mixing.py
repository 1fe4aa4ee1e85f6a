"""Mixing document sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a fixed random order. A document's virtual finish time
is the number of its source's words up to and including it, divided by the source's target. Serving
documents by finish time keeps all sources in step, so cutting the merged order where the total
budget is used up leaves each source near its target. A source whose target exceeds its size is
queued again from the start.

No source and no total is ever summed in one task. Running sums are taken within buckets (of the
random order, or of virtual time) whose number and size both grow with the square root of the rows;
only bucket totals are summed across buckets. Since the merged order is needed at the cut alone,
just the bucket of virtual time that holds the cut is sorted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.llm.text import word_count
from pedalytics.session import shared_dir

# Virtual time at which every source has delivered its target is 1; documents that finish after
# this time share one bucket.
LATE = 4


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   max_repeats: int = 2) -> DataFrame:
    """Target words per source: source, source_size, target.

    ``sizes`` holds ``source`` and ``size`` per document. Sources in code point order, null last,
    take the ``weights`` in turn and share ``share`` times all words in proportion. No target
    exceeds ``max_repeats`` times its source's size; what is over is shared again among the others.
    A source is at its limit exactly when the budget suffices for all sources with a lower ratio of
    limit to weight and for this ratio times the weights of the rest.
    """
    total = sizes.groupBy("source").agg(F.sum("size").cast("double").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    s = total.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    s = s.withColumn("limit", F.col("source_size") * max_repeats).withColumn("ratio", F.col("limit") / F.col("weight"))
    everything = Window.partitionBy(F.lit(0))
    upto = (Window.partitionBy(F.lit(0)).orderBy("ratio", F.col("source").asc_nulls_last())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    s = s.withColumns({"budget": F.sum("source_size").over(everything) * share,
                       "used": F.sum("limit").over(upto),
                       "rest": F.sum("weight").over(everything) - F.sum("weight").over(upto)})
    s = s.withColumn("full", F.col("used") + F.col("ratio") * F.col("rest") <= F.col("budget"))
    level = ((F.col("budget") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything))
             / F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything))
    return s.select("source", F.col("source_size").cast("long").alias("source_size"),
                    F.when(F.col("full"), F.col("limit")).otherwise(level * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                max_repeats: int = 2, seed: int = 17) -> DataFrame:
    """How often each document enters the mix: doc_id, size, source_size, target, copies, taken.

    ``docs`` needs doc_id, source and text; other columns are ignored. ``taken`` is ``copies``
    times ``size``. Null and blank texts have size 0 and are never taken. Null is a source of its
    own. Repeated rows are documents of their own and equal rows may differ in ``copies`` by one. An
    empty table gives an empty result. The same rows and seed give the same mix, however the rows
    are partitioned.
    """
    shared_dir(docs.sparkSession)
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                        F.xxhash64("doc_id", F.lit(seed)).alias("place")).checkpoint(eager=True)
    rows = sizes.count()
    bits = max(2, math.ceil(math.log2(rows + 1) / 2))
    targets = source_targets(sizes, weights, share, max_repeats)

    sizes = sizes.withColumn("bucket", F.shiftright("place", 64 - bits))
    by_bucket = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    before = by_bucket.select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"), (F.sum("bucket_size").over(
        Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow))
        - F.col("bucket_size")).alias("before"))
    queue = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    queued = (sizes.withColumn("within", F.sum("size").over(queue))
              .join(before, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
              .join(targets.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")))
              .select("doc_id", "place", "size", "source_size", "target", (F.col("before") + F.col("within")).alias("served"))
              .checkpoint(eager=True))
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    # rounding errors in the targets are far below one word
    cut = _cut(queued, math.floor(budget + 1e-3), max_repeats, 2 ** bits)
    copies = sum((F.when(_turn(r) <= cut, 1).otherwise(0) for r in range(max_repeats)), F.lit(0))
    return (queued.withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))
            .select("doc_id", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).cast("long").alias("taken")))


def _finish(repeat: int) -> Column:
    """Virtual finish time of a document in the given pass over its source; null for no target."""
    return F.try_divide((F.col("served") + F.lit(repeat) * F.col("source_size")).cast("double"), F.col("target"))


def _turn(repeat: int) -> Column:
    """Place in the merged order, as a value that compares by time first."""
    return F.struct(_finish(repeat).alias("finish"), F.col("place").alias("place"),
                    F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"))


def _cut(queued: DataFrame, whole: int, max_repeats: int, buckets: int) -> Column:
    """The last place in the merged order that ``whole`` words still cover."""
    turns = (queued.where((F.col("size") > 0) & (F.col("target") > 0))
             .select("size", F.explode(F.array(*[_turn(r) for r in range(max_repeats)])).alias("turn"))
             .withColumn("span", F.least(F.floor(F.col("turn.finish") * buckets), F.lit(LATE * buckets))))
    spans = turns.groupBy("span").agg(F.sum("size").alias("words"))
    upto = spans.withColumn("upto", F.sum("words").over(Window.orderBy("span")))
    crossed = upto.where(F.col("upto") > whole).orderBy("span").select("span", F.col("upto") - F.col("words")).first()
    if crossed is None:
        last = turns.agg(F.max("turn")).first()[0]
    else:
        span, start = crossed
        inside = turns.where(F.col("span") == span).withColumn("upto", F.sum("size").over(Window.partitionBy("span").orderBy(
            "turn", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)) + start)
        last = inside.where(F.col("upto") <= whole).agg(F.max("turn")).first()[0]
        if last is None:
            last = turns.where(F.col("span") < span).agg(F.max("turn")).first()[0]
    if last is None:
        return F.struct(F.lit(-1.0).alias("finish"), F.lit(0).cast("long").alias("place"), F.lit("").alias("doc_id"))
    return F.struct(F.lit(last["finish"]).alias("finish"), F.lit(last["place"]).cast("long").alias("place"),
                    F.lit(last["doc_id"]).alias("doc_id"))

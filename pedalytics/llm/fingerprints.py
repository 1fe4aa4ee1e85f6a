"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits, each the majority of that bit over the hashes of its word
shingles, so similar texts differ in few bits. To find fingerprints within ``max_bits`` of each
other, the bits are cut into so few segments that in one of them such a pair differs in at most one
bit. Every fingerprint is filed under each segment with each of its bits left out in turn; pairs
under an equal key are compared in full.

Equal fingerprints are filed once. Rows of a key meet in sorted order in one task, which gives out
a spanning set of links instead of all pairs. Keys of more than ``BLOCK`` fingerprints are put aside
and compared in pairs of blocks, each pair of blocks by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pedalytics.llm.groups import smallest_reachable, unite
from pedalytics.session import shared_dir

BITS = 64
BLOCK = 4096
CHUNK = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """Fingerprint of a whole text as an unsigned number; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # of bytes, both know ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate([[0], ends[:n - 1] + 1]).tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, CHUNK):
        hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[at:at + CHUNK], ends[at:at + CHUNK])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """SimHash of ``text`` over its lower-case words as a long; 0 for null and blank texts."""
    @F.pandas_udf("long")
    def hashed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            yield pd.Series(np.array([simhash(t, shingle_words) for t in series], np.uint64).view(np.int64))

    return hashed(text)


def _keys(fp: Column, max_bits: int) -> Column:
    """Array of all keys of a fingerprint: the left-out bit in the top byte, the other bits of its segment below."""
    bounds = np.linspace(0, BITS, max_bits // 2 + 2).round().astype(int).tolist()
    keys = []
    for low, high in zip(bounds, bounds[1:]):
        part = F.shiftrightunsigned(fp, low).bitwiseAND(F.lit((1 << (high - low)) - 1).cast("long"))
        keys += [part.bitwiseAND(F.lit(~(1 << bit)).cast("long")).bitwiseOR(F.lit((low + bit) << 56).cast("long")) for bit in range(high - low)]
    return F.array(*keys)


def _sorted_links(max_bits: int):
    """Function over rows of (key, fp, id) in order of key: links (u, v), or the rows of a large key (key, fp, u)."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, large = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [np.asarray(batch.column(i)) for i in range(3)]
            if held is not None:
                rows = [np.concatenate(x) for x in zip(held, rows)]
            last = int(np.searchsorted(rows[0], rows[0][-1]))  # the last key may go on in the next batch
            yield from _found([x[:last] for x in rows], large)
            held = [x[last:] for x in rows]
            if held[0][0] == large or len(held[0]) > BLOCK:
                large = held[0][0]
                yield _aside(held)
                held = [x[:0] for x in held]
        if held is not None:
            yield from _found(held, large)

    def _aside(rows: list[np.ndarray]) -> pa.RecordBatch:
        none = pa.nulls(len(rows[0]), pa.int64())
        return pa.record_batch([pa.array(rows[2]), none, pa.array(rows[0]), pa.array(rows[1])], names=["u", "v", "key", "fp"])

    def _found(rows: list[np.ndarray], large: int | None) -> Iterator[pa.RecordBatch]:
        if not len(rows[0]):
            return
        starts = np.flatnonzero(np.r_[True, rows[0][1:] != rows[0][:-1]])
        sizes = np.diff(np.r_[starts, len(rows[0])])
        aside = np.repeat((sizes > BLOCK) | (rows[0][starts] == large), sizes)
        if aside.any():
            yield _aside([x[aside] for x in rows])
        key, fp, node = (x[~aside & np.repeat(sizes > 1, sizes)] for x in rows)
        u, v = near_pairs(fp.view(np.uint64), node, max_bits, key)
        if len(u):
            yield pa.record_batch([pa.array(u), pa.array(v), *[pa.nulls(len(u), pa.int64())] * 2], names=["u", "v", "key", "fp"])

    return links


def near_pairs(fp: np.ndarray, node: np.ndarray, max_bits: int, key: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all rows within ``max_bits`` of each other, and of equal ``key``, given in order of ``key``."""
    roots, at, step = np.arange(len(fp)), np.arange(len(fp)), 1
    while len(at):
        at = at[at + step < len(fp)]
        if key is not None:
            at = at[key[at] == key[at + step]]
        near = at[np.bitwise_count(fp[at] ^ fp[at + step]) <= max_bits]
        unite(roots, near, near + step)
        step += 1
    linked = np.flatnonzero(roots != np.arange(len(fp)))
    return node[linked], node[roots[linked]]


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, fingerprint (long) and component_id.

    Fingerprints that differ in at most ``max_bits`` bits are linked; component_id is the smallest
    doc_id reachable over links, the document's own included. One row per row of ``docs``: repeated
    rows appear again, and null, empty and blank texts share the fingerprint 0. A row without doc_id
    links nothing; it takes the component of documents with its fingerprint, or null. Other columns
    are ignored; an empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    hashed = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")).checkpoint(eager=True)
    known = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint(eager=True)
    groups = smallest_reachable(_links(known.where("first_id is not null"), max_bits))
    named = (known.join(groups, known["first_id"] == groups["node"], "left")
             .select(F.col("fingerprint").alias("_fp"), F.coalesce("component", "first_id").alias("component_id")))
    return hashed.join(named, F.col("fingerprint") == F.col("_fp")).select("doc_id", "fingerprint", "component_id")


def _links(known: DataFrame, max_bits: int) -> DataFrame:
    filed = (known.select(F.explode(_keys(F.col("fingerprint"), max_bits)).alias("key"), F.col("fingerprint").alias("fp"), F.col("first_id").cast("long").alias("id"))
             .repartition("key").sortWithinPartitions("key"))
    found = filed.mapInArrow(_sorted_links(max_bits), "u long, v long, key long, fp long").checkpoint(eager=True)
    links, aside = found.where("v is not null").select("u", "v"), found.where("v is null")
    sizes = aside.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    if sizes.isEmpty():
        return links
    block = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    paired = (aside.join(sizes, "key").withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("key", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "fp", F.col("u").alias("id")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        u, v = near_pairs(rows["fp"].to_numpy().view(np.uint64), rows["id"].to_numpy(), max_bits)
        return pd.DataFrame({"u": u, "v": v})

    return links.unionByName(paired.groupBy("key", "a", "b").applyInPandas(compare, "u long, v long"))

"""Scoring documents with a language model learned from the corpus.

The model predicts every byte of a text from the ``depth`` bytes before it, across words and lines
(prediction by partial matching). A trie counts which bytes follow each context of up to that length.
If a context has never been followed by the byte at hand, the model escapes to the next shorter
one, with a probability that grows with the number of different bytes seen there, and leaves out the
bytes that the longer context has already ruled out. Lines are the longest contexts: one that was
seen before is predicted as a whole, blended with the escape to its bytes. A text's score is its code
length: the sum of the log10 probabilities of its lines, each with its line break or the text's end.

A window, a byte with the full context before it, scores alike everywhere, so each distinct window is
scored once. Windows whose contexts end alike are scored together, where all of the trie that they need
can be built from them; only contexts shorter than that ending are sent to every task. No part of the
trie is left out. Texts look up frequent windows and tokens in tables of bounded size that every task
receives; only the others are joined with all windows and the whole vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.session import scratch_path

SYMBOLS = 256
HELD_WORDS = 250_000
HELD_WINDOWS = 2_000_000
SHARED = 2  # bytes at the end of their contexts by which windows are brought together
PIECE = 1 << 18
SUMS = ["known", "base", "score"]
END, BREAK = b"", b"\n"
EDGE = b"\xff"  # stands before and after texts; UTF-8 never contains it


def lines(text: str | None) -> list[list[bytes]]:
    """Lower-case words of every line, then a token for the line break or, in the last line, the end of the text."""
    found = [[*line.split(), BREAK] for line in (text or "").encode().lower().split(BREAK)]  # of bytes, both know ASCII only
    found[-1][-1] = END
    return found


def symbols(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every byte to predict: its text's index, the byte, the number of bytes in its context and these.

    Edges stand in for the bytes before a text, so all contexts have ``depth`` bytes, and one more edge
    is predicted as its end. Contexts hold the latest byte in their lowest eight bits.
    """
    data = np.frombuffer(b"".join(EDGE * depth + t + EDGE for t in texts), np.uint8).astype(np.int64)
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    context = np.zeros(len(data), np.int64)
    for back in range(1, depth + 1):
        context[back:] |= data[:-back] << (8 * (back - 1))
    real = np.ones(len(data), bool)
    real[((np.cumsum(sizes + depth) - sizes - depth)[:, None] + np.arange(depth)).ravel()] = False
    return np.repeat(np.arange(len(texts)), sizes), data[real], np.full(sizes.sum(), depth), context[real]


def _key(order, context, symbol):
    return (context << 16) | (order << 8) | symbol


def _windows(texts: list[bytes], depth: int) -> np.ndarray:
    _, symbol, order, context = symbols(texts, depth)
    return _key(order, context, symbol)


def _pieces(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Texts in groups of about ``PIECE`` bytes."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text) + 1
        if size >= PIECE:
            yield part
            part, size = [], 0
    if part:
        yield part


def trie_entries(windows: np.ndarray, counts: np.ndarray, lengths: range) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of the trie's entries for contexts of the given lengths."""
    keys = np.concatenate([np.zeros(0, np.int64), *(_key(n, windows >> 16 & ((1 << 8 * n) - 1), windows & 0xFF) for n in lengths)])
    found, which = np.unique(keys, return_inverse=True)
    return found, np.bincount(which, np.tile(counts, len(lengths)), len(found)).astype(np.int64)


class Trie:
    """Bytes that follow contexts, given as keys (context, its length, byte) in ascending order with their counts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, depth: int):
        self.keys, self.depth, self.counts = keys, depth, counts.astype(np.float64)
        node = keys >> 8
        starts = np.flatnonzero(np.r_[True, node[1:] != node[:-1]]) if len(keys) else np.zeros(0, np.int64)
        self.nodes = node[starts]
        self.total = np.add.reduceat(self.counts, starts) if len(keys) else np.zeros(0)
        self.kinds = np.diff(np.r_[starts, len(keys)]).astype(np.float64)
        # what is left of the next shorter context once the bytes that follow this one are ruled out
        order, context = keys >> 8 & 0xFF, keys >> 16
        shorter = np.maximum(order - 1, 0)
        below = _key(shorter, context & ((1 << 8 * shorter) - 1), keys & 0xFF)
        ruled_out = np.add.reduceat(self.counts[np.searchsorted(keys, below)], starts) if len(keys) else np.zeros(0)
        parent = np.searchsorted(self.nodes, below[starts] >> 8)
        self.left_total = self.total[parent] - ruled_out
        self.left_kinds = self.kinds[parent] - self.kinds

    @staticmethod
    def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
        return at, table[at] == keys if len(table) else np.zeros(len(keys), bool)

    def log_probability(self, symbol: np.ndarray, order: np.ndarray, context: np.ndarray) -> np.ndarray:
        """log10 of the probability of each symbol after its context."""
        result, open_ = np.zeros(len(symbol)), np.arange(len(symbol))
        came = np.full(len(symbol), -1)
        for length in range(self.depth, -1, -1):
            at = open_[order[open_] >= length]
            short = context[at] & ((1 << 8 * length) - 1)
            node, known = self._find(self.nodes, short << 8 | length)
            at, node, short = at[known], node[known], short[known]
            start = came[at] < 0
            total = np.where(start, self.total[node], self.left_total[came[at]])
            kinds = np.where(start, self.kinds[node], self.left_kinds[came[at]])
            entry, seen = self._find(self.keys, _key(length, short, symbol[at]))
            chance = np.where(seen, self.counts[entry], kinds)
            sure = total + kinds == 0  # nothing is left here, so the escape is certain
            result[at] += np.log10(np.where(sure, 1, chance) / np.where(sure, 1, total + kinds))
            came[at] = node
            done = np.zeros(len(symbol), bool)
            done[at[seen]] = True
            open_ = open_[~done[open_]]
        never = SYMBOLS - (self.kinds[0] if len(self.nodes) else 0)
        result[open_] -= np.log10(max(never, 1))
        return result


class Held:
    """Scores of the most frequent windows. Most are found in their slot, the others by binary search."""

    def __init__(self, table: pa.Table):
        keys, every, scores = (np.asarray(table[c]) for c in ("key", "every", "score"))
        order = np.argsort(keys)
        self.keys, self.scores = np.r_[-1, keys[order]], np.r_[0.0, scores[order]]  # the first is for windows not held
        self.slots = np.zeros(1 << 22, np.int32)
        by_count = np.argsort(every[order]) + 1
        self.slots[self._slot(self.keys[by_count])] = by_count  # of two in one slot, the more frequent stays

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Places of windows, 0 for those not held."""
        at = self.slots[self._slot(keys)]
        missed = np.flatnonzero(self.keys[at] != keys)
        again = np.minimum(np.searchsorted(self.keys, keys[missed]), len(self.keys) - 1)
        at[missed] = np.where(self.keys[again] == keys[missed], again, 0)
        return at


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens with their number in texts to learn from and in all texts."""
    def counted() -> Iterator[pa.RecordBatch]:
        words = list(every)
        for at in range(0, len(words), 50_000):
            part = words[at:at + 50_000]
            yield pa.record_batch([pa.array(part, pa.binary()), pa.array([learned[w] for w in part], pa.int64()),
                                   pa.array([every[w] for w in part], pa.int64())], names=["word", "learned", "every"])

    learned, every = Counter(), Counter()
    for batch in batches:
        for text, held_out in zip(batch["text"].to_pylist(), batch["held_out"].to_pylist()):
            for found in lines(text):
                every.update(found)
                if not held_out:
                    learned.update(found)
            if len(every) > 500_000:
                yield from counted()
                learned, every = Counter(), Counter()
    yield from counted()


def _window_scores(docs: DataFrame, depth: int) -> DataFrame:
    """Distinct windows of all texts: key, every (their number) and score (log10 probability of the byte)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counts() -> pa.RecordBatch:
            keys, every = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.record_batch([pa.array(keys >> 1), pa.array(np.where(keys & 1, 0, every)), pa.array(every)], names=["key", "learned", "every"])

        waiting, size = [], 0
        for batch in batches:
            texts, held_out = [(t or "").encode() for t in batch["text"].to_pylist()], batch["held_out"].to_pylist()
            for apart in (False, True):
                for part in _pieces([t for t, h in zip(texts, held_out) if h == apart]):
                    waiting.append(_windows(part, depth) << 1 | apart)
                    size += len(waiting[-1])
                    if size > 12 * PIECE:
                        yield counts()
                        waiting, size = [], 0
        if waiting:
            yield counts()

    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "windows")
    (docs.select("text", "held_out").mapInArrow(counted, "key long, learned long, every long")
     .groupBy("key").agg(F.sum("learned").alias("learned"), F.sum("every").alias("every")).write.parquet(path))
    windows, shared = spark.read.parquet(path), min(depth, SHARED)
    ending = F.shiftright("key", 16).bitwiseAND(F.lit((1 << 8 * shared) - 1))
    # at most 256 ** SHARED rows: what follows contexts shorter than the shared ending
    short = (windows.where("learned > 0").groupBy(F.col("key").bitwiseAND(F.lit(((1 << 8 * max(shared - 1, 0)) - 1) << 16 | 0xFF)).alias("key"))
             .agg(F.sum("learned").alias("n")).toArrow())
    shorter = spark.sparkContext.broadcast(trie_entries(np.asarray(short["key"]), np.asarray(short["n"]), range(shared)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b for b in batches if b.num_rows]
        if found:
            table = pa.Table.from_batches(found)
            keys, learned = np.asarray(table["key"]), np.asarray(table["learned"])
            longer = trie_entries(keys[learned > 0], learned[learned > 0], range(shared, depth + 1))
            entries, counts = (np.concatenate(x) for x in zip(shorter.value, longer))
            order = np.argsort(entries)
            trie = Trie(entries[order], counts[order], depth)
            for at in range(0, len(keys), PIECE):
                part = keys[at:at + PIECE]
                score = trie.log_probability(part & 0xFF, part >> 8 & 0xFF, part >> 16)
                yield pa.record_batch([pa.array(part), pa.array(np.asarray(table["every"])[at:at + PIECE]), pa.array(score)], names=["key", "every", "score"])

    parts, path = max(windows.count() // 250_000, spark.sparkContext.defaultParallelism), scratch_path(spark, "scores")
    windows.repartition(parts, ending).mapInArrow(scored, "key long, every long, score double").write.parquet(path)
    return spark.read.parquet(path)


def _least(table: DataFrame, column: str, rows: int) -> int:
    """The smallest value, in steps of a quarter power of two, that at most ``rows`` rows reach."""
    steps = table.groupBy(F.floor(F.log2(column) * 4).alias("step")).count().orderBy(F.desc("step")).collect()
    least, held = float("inf"), 0
    for step, count in steps:
        held += count
        if held > rows:
            break
        least = step
    return 1 << 62 if least == float("inf") else int(np.ceil(2 ** (least / 4) - 1e-9))


def score_texts(docs: DataFrame, held_out, depth: int = 5) -> DataFrame:
    """log10 probability of every whole text.

    ``held_out`` is a condition on documents not to learn from. Returns doc_id, held_out, n_tokens,
    n_known (tokens seen in the texts learned from), train_tokens, base_score (by smoothed token
    frequencies) and score (by the model). Null and blank texts consist of their end alone. Each row
    is scored by itself, repeated rows too, and without texts to learn from all bytes are equally
    likely. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counted = scratch_path(spark, "words")
    (rows.select("text", "held_out").mapInArrow(_count_words, "word binary, learned long, every long")
     .groupBy("word").agg(F.sum("learned").alias("learned"), F.sum("every").alias("every")).write.parquet(counted))
    vocabulary = spark.read.parquet(counted)
    known = vocabulary.where((F.col("learned") > 0) & (F.col("word") != BREAK)).agg(F.sum("learned"), F.count(F.lit(1))).first()
    total, kinds = known[0] or 0, known[1]
    vocabulary = vocabulary.select("word", "every", ((F.col("learned") > 0) & (F.col("word") != BREAK)).cast("double").alias("known"),
                                   F.when(F.col("word") == BREAK, 0.0)  # line breaks are no tokens of the plain counts
                                   .otherwise(F.log10((F.col("learned") + 1) / F.lit(float(total + kinds + 1)))).alias("base"))
    least = _least(vocabulary, "every", HELD_WORDS)
    held = spark.sparkContext.broadcast(vocabulary.where(F.col("every") >= least).select("word", "known", "base").toArrow())
    windows = _window_scores(rows, depth)
    least_window = _least(windows, "every", HELD_WINDOWS)
    held_windows = spark.sparkContext.broadcast(Held(windows.where(F.col("every") >= least_window).toArrow()))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = dict(zip(held.value["word"].to_pylist(), range(len(held.value))))
        values = np.zeros((len(places) + 1, 2))  # the last row is for words not held
        for i, name in enumerate(("known", "base")):
            values[:-1, i] = held.value[name]
        frequent = held_windows.value
        for batch in batches:
            texts, first = batch["text"].to_pylist(), 0
            for part in _pieces([(t or "").encode() for t in texts]):
                rows, digests, sizes, sums, rest = [], [], [], [], []
                for row, text in enumerate(part, first):
                    for found, line in zip(lines(texts[row]), (text + EDGE).split(BREAK)):
                        at = np.fromiter(map(places.get, found, repeat(-1)), np.int64, len(found))
                        rows.append(row)
                        digests.append(blake2b(line, digest_size=16).digest())
                        sizes.append(len(found) - (found[-1] == BREAK))
                        sums.append(values[at].sum(axis=0))
                        rest.append(list(compress(found, (at < 0).tolist())))
                first += len(part)
                keys = _windows(part, depth)
                place, symbol = frequent.find(keys), keys & 0xFF
                ends = np.flatnonzero((symbol == BREAK[0]) | (symbol == EDGE[0])) + 1
                score = np.add.reduceat(frequent.scores[place], np.r_[0, ends[:-1]])
                others = np.flatnonzero(place == 0)
                rest_keys = pa.ListArray.from_arrays(pa.array(np.r_[0, np.searchsorted(others, ends)], pa.int32()), pa.array(keys[others]))
                columns = [*(batch[c].take(pa.array(rows, pa.int64())) for c in ("row", "doc_id", "held_out")), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()),
                           *map(pa.array, np.array(sums).T.copy()), pa.array(score), pa.array(rest, pa.list_(pa.binary())), rest_keys]
                yield pa.record_batch(columns, names=["row", "doc_id", "held_out", "digest", "n_tokens", *SUMS, "rest", "rest_keys"])

    path, kind = scratch_path(spark, "lines"), docs.schema["doc_id"].dataType.simpleString()
    (rows.withColumn("row", F.monotonically_increasing_id())
     .mapInArrow(looked_up, f"row long, doc_id {kind}, held_out boolean, digest binary, n_tokens long, known double, base double, score double, "
                            "rest array<binary>, rest_keys array<long>")
     .withColumn("line", F.monotonically_increasing_id()).write.parquet(path))
    found = spark.read.parquet(path)
    rare_words = (found.select("line", F.explode("rest").alias("word")).join(vocabulary.where(F.col("every") < least), "word")
                  .select("line", "known", "base", F.lit(0.0).alias("score")))
    rare_windows = (found.select("line", F.explode("rest_keys").alias("key")).join(windows.where(F.col("every") < least_window), "key")
                    .select("line", F.lit(0.0).alias("known"), F.lit(0.0).alias("base"), "score"))
    rare = rare_words.unionByName(rare_windows).groupBy("line").agg(*[F.sum(c).alias(f"rare_{c}") for c in SUMS])
    whole = found.drop("rest", "rest_keys").join(rare, "line", "left").withColumns({c: F.col(c) + F.coalesce(f"rare_{c}", F.lit(0.0)) for c in SUMS})
    return (_with_known_lines(whole).groupBy("row")
            .agg(*[F.first(c).alias(c) for c in ("doc_id", "held_out")], F.sum("n_tokens").alias("n_tokens"), *[F.sum(c).alias(c) for c in SUMS])
            .select("doc_id", "held_out", "n_tokens", F.round("known").cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                    F.col("base").alias("base_score"), "score"))


def _with_known_lines(found: DataFrame) -> DataFrame:
    """Scores of lines, each blended with the frequency of the whole line in the texts learned from."""
    seen = found.where("not held_out").groupBy("digest").agg(F.count(F.lit(1)).alias("seen"))
    number, kinds = seen.agg(F.sum("seen"), F.count(F.lit(1))).first()
    if not kinds:
        return found
    escape = F.col("score") + F.log10(F.lit(kinds / (number + kinds)))
    line = F.log10(F.col("seen") / F.lit(float(number + kinds)))
    sum_ = F.greatest(line, escape) + F.log10(1 + F.pow(F.lit(10.0), -F.abs(line - escape)))
    return found.join(seen, "digest", "left").withColumn("score", F.when(F.col("seen").isNull(), escape).otherwise(sum_))

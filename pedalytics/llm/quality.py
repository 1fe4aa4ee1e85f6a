"""Scoring the quality of texts with a factorisation machine.

A text is described by the hashed words it contains, by statistics of its structure (share of capitals,
digits, marks and symbols, variety and length of words, length of lines) and by the length its record
states. Every feature has a weight and a short vector; two features that occur together add the product
of their vectors. The sum over all pairs is half the square of the summed vectors less the sum of their
squares, so a text is scored in time linear in its features.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 14
LEVELS = 16
MARKS = b".,;:!?'\"()-"
# Kinds of bytes: white space, lower case, capital, digit, mark, symbol, part of a non-ASCII character.
KINDS = np.array([0 if chr(c).isspace() else 1 if chr(c).islower() else 2 if chr(c).isupper() else 3 if chr(c).isdigit()
                  else 4 if c in MARKS else 5 for c in range(128)] + [6] * 128, np.uint8)
STATISTICS = 11
FEATURES = WORDS + STATISTICS * LEVELS


def _share_level(part: float, whole: float) -> int:
    """Level of a share; small shares are told apart more finely than large ones."""
    return int((LEVELS - 1) * (part / whole) ** 0.5) if whole else 0


def _size_level(size: float) -> int:
    return min(LEVELS - 1, int(np.log2(1 + max(size, 0))))


def features(text: str | None, stated_length: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the features that a whole text has, and their values.

    A null text is described as an empty one, and a missing length by a level of its own.
    """
    raw = (text or "").encode("utf-8", "replace")
    kinds = np.bincount(KINDS[np.frombuffer(raw, np.uint8)], minlength=7)
    words = Counter(raw.split())
    total = sum(words.values())
    letters = kinds[1] + kinds[2]
    levels = [
        _share_level(kinds[2], letters), _share_level(kinds[3], len(raw)), _share_level(kinds[4], len(raw)),
        _share_level(kinds[5], len(raw)), _share_level(kinds[6], len(raw)), _share_level(len(words), total),
        _share_level(max(words.values(), default=0), total), _size_level(len(raw) / total if total else 0),
        _size_level(len(raw) / (1 + raw.count(b"\n"))), _size_level(total),
        0 if stated_length is None or np.isnan(stated_length) else max(1, _size_level(stated_length)),
    ]
    hashed = np.unique(np.fromiter((zlib.crc32(w) % WORDS for w in words), np.int64, len(words)))
    numbers = np.concatenate([hashed, WORDS + LEVELS * np.arange(STATISTICS) + levels])
    values = np.full(len(numbers), STATISTICS ** -0.5, np.float32)
    values[:len(hashed)] = len(hashed) ** -0.5 if len(hashed) else 0
    return numbers, values


@dataclass(frozen=True)
class QualityModel:
    """A constant, and for every feature a weight and a vector."""

    constant: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, text: str | None, stated_length: float | None = None) -> float:
        """Estimated probability that a text is good."""
        numbers, values = features(text, stated_length)
        parts = self.vectors[numbers] * values[:, None]
        pairs = 0.5 * float((parts.sum(axis=0) ** 2).sum() - (parts ** 2).sum())
        return _probability(self.constant + float(self.weights[numbers] @ values) + pairs)


def _probability(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(described: list[tuple[np.ndarray, np.ndarray]], good: list[bool], rank: int = 8, passes: int = 15,
        batch: int = 128, rate: float = 0.02, decay: float = 1e-4) -> QualityModel:
    """Fit a model by gradient steps on the log loss (Adam), in an order fixed by a seed.

    Without labels every text scores one half; with labels of one class alone, near that class.
    """
    dice = np.random.default_rng(7)
    model = np.hstack([np.zeros((FEATURES + 1, 1)), dice.normal(0, 0.05, (FEATURES + 1, rank))]).astype(np.float32)
    model[-1] = 0  # the constant stands in the last row
    label = np.array(good, np.float32)
    mean, spread, step = np.zeros_like(model), np.zeros_like(model), 0
    for _ in range(passes):
        order = dice.permutation(len(label))
        for at in range(0, len(order), batch):
            part = order[at:at + batch]
            x = np.zeros((len(part), FEATURES + 1), np.float32)
            for row, i in enumerate(part):
                x[row, described[i][0]] = described[i][1]
            vectors, squares = model[:, 1:], x ** 2
            summed = x @ vectors
            pairs = 0.5 * ((summed ** 2).sum(axis=1) - (squares @ vectors ** 2).sum(axis=1))
            x[:, -1] = 1
            error = ((_probability(x @ model[:, 0] + pairs) - label[part]) / len(part))[:, None].astype(np.float32)
            slope = np.hstack([x.T @ error, x.T @ (error * summed) - vectors * (squares.T @ error)]) + decay * model
            slope[-1, 1:] = 0
            step += 1
            mean = 0.9 * mean + 0.1 * slope
            spread = 0.999 * spread + 0.001 * slope ** 2
            model -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(float(model[-1, 0]), model[:-1, 0], model[:-1, 1:])


def train(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> QualityModel:
    """Fit a model to a sample of about ``per_class`` labelled documents of each quality, 0 and 1.

    The sample is chosen from ``labels`` by a hash of the doc_id, so its ids are few enough to be sent to
    every task; texts are described where they are, and only descriptions of the sample leave the tasks.
    Labels that are null or belong to no document are left out. A document with several labels counts as
    good if one says so.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"))
    counts = {r["good"]: r["count"] for r in known.groupBy("good").count().collect()}
    share = F.when(F.col("good"), per_class / counts.get(True, 1)).otherwise(per_class / counts.get(False, 1))
    place = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 30)) / (1 << 30)
    chosen = known.where(place < share)

    @F.pandas_udf("struct<numbers:array<bigint>,values:array<float>>")
    def described(texts: pd.Series, lengths: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([features(t, n) for t, n in zip(texts, lengths)], columns=["numbers", "values"])

    sample = (docs.select("doc_id", "text", _length(docs)).join(F.broadcast(chosen), "doc_id")
              .select("doc_id", "good", described("text", "length").alias("x")).collect())
    sample.sort(key=lambda r: (r["doc_id"], r["x"]["numbers"]))
    return fit([(np.array(r["x"]["numbers"], np.int64), np.array(r["x"]["values"], np.float32)) for r in sample],
               [r["good"] for r in sample])


def _length(docs: DataFrame) -> Column:
    """The length stated by the records, where they state one."""
    stated = F.col("n_chars") if "n_chars" in docs.columns else F.lit(None)
    return stated.cast("double").alias("length")


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score of every document, from 0 to 1; the higher, the likelier the text is good.

    Whole texts count, and a null text scores like an empty one. Repeated rows give a row each.
    """
    @F.pandas_udf("double")
    def score(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, lengths in parts:
            yield pd.Series([model.score(t, n) for t, n in zip(texts, lengths)], dtype=float)

    return docs.select("doc_id", "text", _length(docs)).select("doc_id", score("text", "length").alias("score"))

"""Recognising the language of texts with a string kernel.

Two texts are as similar as the n-grams of one to ``LONGEST`` characters that both contain, however
often, in relation to how many each contains (a blended-spectrum presence kernel). A few texts
serve as landmarks of a Nyström approximation. On similarities to them, one ridge regression per
language learns to tell it from the rest.

The similarity to a landmark is a product of two presence vectors, so landmarks and regression
together are one matrix of n-grams by languages. Scoring a batch of texts is one matrix product.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST = 3
BUCKETS = 1 << 14
UNKNOWN = "und"
# Every ASCII character that is no letter separates words.
LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def has_letter(text: str | None) -> bool:
    """Whether a text has a letter of any script; digits, fractions and signs are none."""
    return any(map(str.isalpha, text or ""))


def presence(text: str) -> np.ndarray:
    """Which hashed n-grams a whole text contains, as a vector of length 1."""
    words = b" ".join(text.lower().encode("utf-8", "replace").translate(LETTERS).split()).decode()
    codes = np.frombuffer(f" {words} ".encode("utf-32-le"), np.uint32)
    found, gram = np.zeros(BUCKETS, np.float32), codes
    for n in range(1, LONGEST + 1):
        if n > 1:
            gram = gram[:-1] * np.uint32(1000003) + codes[n - 1:]
        found[(gram * np.uint32(2654435761) + np.uint32(n)) >> np.uint32(18)] = 1
    return found / np.sqrt(found.sum())


@dataclass(frozen=True)
class LanguageModel:
    """Weights of n-grams by language, with one more row of constants."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: Sequence[str | None], batch: int = 256) -> tuple[list[str], np.ndarray]:
        """Language and score of every text."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if self.languages:
            known = [i for i, t in enumerate(texts) if has_letter(t)]
            for at in range(0, len(known), batch):
                part = known[at:at + batch]
                x = np.stack([presence(texts[i]) for i in part]) @ self.weights[:-1] + self.weights[-1]
                for i, best, score in zip(part, x.argmax(axis=1), x.max(axis=1)):
                    names[i], scores[i] = self.languages[best], min(max(float(score), 0.0), 1.0)
        return names, scores


def fit(texts: Sequence[str], labels: Sequence[str], landmarks: int = 256, ridge: float = 0.1) -> LanguageModel:
    """Fit a model to labelled texts, the first ``landmarks`` of which serve as landmarks."""
    languages = tuple(sorted(set(labels)))
    x = np.array([presence(t) for t in texts]).reshape(-1, BUCKETS)
    return _fit(x, labels, languages, landmarks, ridge)


def _fit(x: np.ndarray, labels: Sequence[str], languages: tuple[str, ...], landmarks: int, ridge: float) -> LanguageModel:
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS + 1, 0), np.float32))
    chosen = x[:landmarks].astype(np.float64)
    values, vectors = np.linalg.eigh(chosen @ chosen.T)
    some = values > 1e-6 * values[-1]
    to_features = chosen.T @ (vectors[:, some] / np.sqrt(values[some]))
    features = np.hstack([x @ to_features, np.ones((len(x), 1))])
    share = np.array([[label == name for name in languages] for label in labels], float)
    balance = (share / share.sum(axis=0)).sum(axis=1)[:, None] * len(x) / len(languages)
    penalty = np.eye(features.shape[1]) * ridge
    penalty[-1, -1] = 1e-9
    fitted = np.linalg.solve(features.T @ (balance * features) + penalty, features.T @ (balance * share))
    return LanguageModel(languages, np.vstack([to_features @ fitted[:-1], fitted[-1]]).astype(np.float32))


def train(docs: DataFrame, per_language: int = 400, landmarks: int = 256, ridge: float = 0.1) -> LanguageModel:
    """Fit a model to a sample of about ``per_language`` documents of every ``lang``.

    The sample is chosen by a hash of the doc_id. Presence vectors of whole texts are made where the
    texts are, so what reaches the calling process is bounded by the sample alone. Landmarks are taken
    from each language in turn, at least one from every language, however rare. Rows without lang or
    without a letter in their text are left out.
    """
    counts = {r[0]: r[1] for r in docs.where("lang is not null").groupBy("lang").count().collect()}
    if not counts:
        return fit([], [])
    share = F.create_map(*[F.lit(x) for name, n in sorted(counts.items()) for x in (name, min(1.0, per_language / n))])
    place = F.pmod(F.xxhash64("doc_id", F.lit(8)), F.lit(1 << 30)) / (1 << 30)

    @F.pandas_udf("binary")
    def vector(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            yield pd.Series([np.packbits(presence(t) > 0).tobytes() if has_letter(t) else None for t in series], dtype=object)

    sample = (docs.where("lang is not null and text is not null").where(place < F.element_at(share, F.col("lang")))
              .select(place.alias("place"), "lang", vector("text").alias("vector")).where("vector is not null").collect())
    sample.sort(key=lambda r: (r["place"], r["lang"], r["vector"]))
    taken, turns = Counter(), []
    for r in sample:
        turns.append(taken[r["lang"]])
        taken[r["lang"]] += 1
    sample = [sample[i] for i in sorted(range(len(sample)), key=turns.__getitem__)]
    x = np.array([np.unpackbits(np.frombuffer(r["vector"], np.uint8)) for r in sample], np.float32).reshape(-1, BUCKETS)
    x /= np.sqrt(x.sum(axis=1, keepdims=True))
    labels = [r["lang"] for r in sample]
    return _fit(x, labels, tuple(sorted(taken)), max(landmarks, len(taken)), ridge)


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of lang, one of the model's languages, and score from 0 to 1.

    The whole text counts. A text that is null or has no letter is ``und`` with score 0, as is every
    text under a model that has learned no language.
    """
    @F.pandas_udf("struct<lang:string,score:double>")
    def predicted(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in texts:
            names, scores = model.predict(series.tolist())
            yield pd.DataFrame({"lang": names, "score": scores})

    return predicted(text)

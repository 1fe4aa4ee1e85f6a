"""Counting the tokens of texts as a byte-level BPE tokenizer gives them.

A byte-level BPE never merges across pre-tokens, so a text has as many tokens as its pre-tokens
together. Lengths are looked up in two tiers, where the text is: a table of the tokenizer's own
vocabulary, which holds the frequent pre-tokens of ordinary text and whose size the vocabulary
bounds, is broadcast; pre-tokens outside it go through the tokenizer once per worker and stay in a
bounded cache. Nothing but one number per text leaves a task.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The pre-tokenizer's split rule with classes of the standard library.
PRE_TOKENS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
# Characters on which those classes and the tokenizer's agree; texts with others are split by the tokenizer's own rule.
AGREED = re.compile(r"[\t-\r\x20-~\xA0-\xA9\xAB-\xB1\xB4\xB6-\xB8\xBB\xBF-ɏ‐-‧€]*")
CACHE_SIZE = 1_000_000

_workers: dict[int, "TokenCounter"] = {}


class TokenCounter:
    """Token counts of texts for one tokenizer file, given as its JSON text."""

    def __init__(self, definition: str, lengths: dict[str, int] | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        pre = parts["pre_tokenizer"] or {}
        self.by_pre_token = (parts["normalizer"] is None and parts["model"]["type"] == "BPE" and pre.get("type") == "ByteLevel"
                             and pre.get("use_regex", True) and not pre["add_prefix_space"]
                             and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"]))
        added = [re.escape(t["content"]) for t in parts["added_tokens"]]
        self.added = re.compile("|".join(sorted(added, key=len, reverse=True))) if added else None
        self.lengths = lengths if lengths is not None else self._vocabulary_lengths()
        self.cache: dict[str, int] = {}

    def _vocabulary_lengths(self) -> dict[str, int]:
        """Lengths of the vocabulary entries that are pre-tokens by themselves."""
        if not self.by_pre_token:
            return {}
        decoded = self.tokenizer.decode_batch([[i] for i in range(self.tokenizer.get_vocab_size())])
        whole = [x for x in decoded if self._pre_tokens(x) == [x]]
        return dict(zip(whole, self._encoded(whole)))

    def _encoded(self, texts: list[str]) -> list[int]:
        return [len(x) for start in range(0, len(texts), 1000)
                for x in self.tokenizer.encode_batch(texts[start:start + 1000], add_special_tokens=False)]

    def count(self, text: str) -> int:
        if not self.by_pre_token:
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        if self.added is None or not self.added.search(text):
            return self._count_plain(text)
        return sum(map(self._count_plain, self.added.split(text))) + len(self.added.findall(text))

    def _pre_tokens(self, text: str) -> list[str]:
        if AGREED.fullmatch(text):
            return PRE_TOKENS.findall(text)
        return [text[start:end] for _, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _count_plain(self, text: str) -> int:
        pieces = self._pre_tokens(text)
        found = list(map(self.lengths.get, pieces))
        if None in found:
            rest = [x for x, n in zip(pieces, found) if n is None]
            new = list({x for x in rest if x not in self.cache})
            if len(self.cache) + len(new) > CACHE_SIZE:
                self.cache.clear()
                new = list(set(rest))
            self.cache.update(zip(new, self._encoded(new)))
            return sum(filter(None, found)) + sum(map(self.cache.__getitem__, rest))
        return sum(found)


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every whole text: doc_id, n_bytes, n_tokens, over_limit.

    ``tokenizer_path`` names a tokenizer's JSON file; only the calling process reads it. Special
    tokens are not added, and those written out in a text count as the tokenizer treats them. Null
    and empty texts have 0 tokens. Other columns are ignored; repeated rows are counted each.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((definition, TokenCounter(definition).lengths))
    key = hash(definition)

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if key not in _workers:
            _workers.clear()
            _workers[key] = TokenCounter(*shared.value)
        for series in texts:
            yield pd.Series([_workers[key].count(x) for x in series], dtype="int64")

    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))

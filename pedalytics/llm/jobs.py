"""Complete jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.llm.contamination import contamination
from pedalytics.llm.divergence import source_divergence as divergence_of_sources
from pedalytics.llm.filters import filter_interactions as interactions_of_filters
from pedalytics.llm.fingerprints import near_duplicates
from pedalytics.llm.language import language, train
from pedalytics.llm.likelihood import score_texts
from pedalytics.llm.mixing import mix_sources
from pedalytics.llm.personal import KINDS, find_personal_data
from pedalytics.llm.quality import quality_scores
from pedalytics.llm.quality import train as train_quality
from pedalytics.llm.repeats import repeated_passages
from pedalytics.llm.tokens import token_counts
from pedalytics.llm.vectors import near_vectors
from pedalytics.llm.warc import read_warc, write_warc
from pedalytics.session import scratch_path

PAGE = "urn:page:"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _joined_sha256(values: Column) -> Column:
    return F.sha2(F.array_join(values, ",").cast("binary"), 256)


def _share(parts: int) -> Column:
    """A fixed number below ``parts`` for every doc_id, to set documents apart for testing."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of all pages as read back from WARC archives that store equal pages once."""
    path = scratch_path(spark, "archive")
    write_warc(_table(spark, data_dir, "pages"), path, id_prefix=PAGE)
    page = lambda c: F.expr(f"try_cast(substring({c}, {len(PAGE) + 1}) AS bigint)")
    return read_warc(spark, path, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "target_uri")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings with their number of near duplicates and the group these form; one of each group is kept."""
    return near_vectors(_table(spark, data_dir, "embeddings"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, and where it stands."""
    found = find_personal_data(_table(spark, data_dir, "documents"))
    named = lambda spans: F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    number = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, KINDS), _joined_sha256(named("plain")).alias("base_sha256"), F.array_join(named("spans"), ",").alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document gives to a mix in which sources weigh 5, 2 and 1 in turn."""
    return mix_sources(_table(spark, data_dir, "documents")).drop("copies")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of 13 words found in each document, with a digest of the items they come from."""
    found = contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        _joined_sha256(F.col("item_ids")).alias("items_sha256"), "contaminated")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each document under a byte-level BPE; ``tokenizer_dir`` defaults to the folder in TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of each document under a model learned from six sevenths of them."""
    return score_texts(_table(spark, data_dir, "documents"), _share(7) == 2)


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from two thirds of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", (_share(3) == 1).alias("held_out"))
    model = train(docs.where("not held_out"))
    return (docs.select("doc_id", "held_out", language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the group of near duplicates it belongs to."""
    found = near_duplicates(_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that an earlier document has too, as spans to remove."""
    return repeated_passages(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, learned from the labels of four fifths of them; 0.3 is enough to be good."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    scored = quality_scores(docs, train_quality(docs, labels.where(_share(5) != 0)))
    return scored.select("doc_id", (_share(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and which terms set a source apart."""
    return divergence_of_sources(_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove at each step of every order, per language."""
    return interactions_of_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))

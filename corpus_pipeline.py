"""From raw documents to a training mix, in stages that are each written out and read again.

Every stage takes the documents that the one before it kept, as (spark, docs, data_dir). All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.llm.contamination import contamination
from pedalytics.llm.fingerprints import near_duplicates
from pedalytics.llm.language import UNKNOWN, language, train
from pedalytics.llm.mixing import mix_sources
from pedalytics.llm.personal import mask_personal_data
from pedalytics.llm.text import without_ids
from pedalytics.session import scratch_path

# A text that the best of the learned languages claims with less is in none of them.
LEAST_SCORE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no recognisable language, and name the language of those that don't state it.

    Null texts, texts without a letter and texts that no learned language claims with a score of
    ``LEAST_SCORE`` go. Where no document names its language, there is none to learn, and all texts
    with a letter stay as they are. Repeated rows are judged alike.
    """
    model = train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language(F.col("text"), model))
    known = found.where((F.col("_found.lang") != UNKNOWN) & (F.col("_found.score") >= LEAST_SCORE))
    return known.withColumn("lang", F.coalesce("lang", "_found.lang")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    Texts without words form one group. Repeated rows of a document that stays all stay, as do rows
    without doc_id.
    """
    return without_ids(docs, near_duplicates(docs).where("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a substantial part.

    Null and empty texts hold no passage and stay, as do rows without doc_id.
    """
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return without_ids(docs, contamination(docs, benchmark).where("contaminated"))


def mask_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put placeholders in place of personal data, and count the characters anew. Null texts stay null."""
    masked = docs.withColumn("text", mask_personal_data(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the final mix, with ``copies``, the number of times each is to be read.

    Rows that repeat a doc_id stay single rows with the same number of copies, as do rows without one.
    A column of that name in ``docs`` is replaced.
    """
    taken = mix_sources(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("copies")).where("copies > 0")
    return docs.drop("copies").join(taken, F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_private_data),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Quality scores, source divergence and filter interactions on small rows, odd ones among them."""

import random
from itertools import combinations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalytics.llm import jobs
from pedalytics.llm.divergence import SOURCE_DIVERGENCE_SQL, source_divergence
from pedalytics.llm.filters import FILTER_INTERACTIONS_SQL, filter_interactions
from pedalytics.llm.quality import QualityModel, features, fit, quality_scores, train

# the last columns have names that the operators use inside
DOCS = "doc_id long, text string, lang string, source string, term string, digest string, fails int, good boolean, length string"
LABELS = "doc_id long, quality int, toxic int, part string"
WORDS = "river bridge Lamp over Élan élan green stone walks quiet morning letter paper 3rd window straße".split()


def documents(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", 1, True, "z") for r in rows], DOCS).repartition(4)


def labels(spark, rows):
    return spark.createDataFrame([(*r, "w") for r in rows], LABELS)


def corpus(seed=3):
    """Made-up texts of two languages in uneven sources, with copies, nulls, capitals and symbols."""
    dice = random.Random(seed)
    rows = []
    for i in range(400):
        lang, source = dice.choice(["aa", "aa", "bb", None]), dice.choice(["s1", "s1", "s1", "s2", "Ärzte", "zz", None])
        words = dice.choices(WORDS[:dice.randint(3, len(WORDS))], k=dice.choice([0, 3, 40, 250]))
        text = dice.choice([" ", "\n", ", "]).join(words)
        rows.append((i, dice.choice([text, text, text, text.upper(), text + " $5", "the same river text", None]), lang, source))
    return rows + [(900, "river " * 50_000, "aa", "long"), (901, "word", "alone", "one"), (902, "", "alone", "two"), (903, "¡ ?", "empty", "x")]


def expected(sql, docs, marks=()):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR, lang VARCHAR, source VARCHAR)")
    con.execute("CREATE TABLE labels (doc_id BIGINT, quality INTEGER, toxic INTEGER)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?, ?)", docs)
    if marks:
        con.executemany("INSERT INTO labels VALUES (?, ?, ?)", marks)
    return sorted(con.execute(sql).fetchall())


def test_source_divergence_equals_sql(spark):
    rows = corpus()
    got = sorted(map(tuple, source_divergence(documents(spark, rows)).collect()))
    assert got == expected(SOURCE_DIVERGENCE_SQL, rows)
    assert ("alone", "one", "pair", "two", 0, 1) in got and {r[2] for r in got} == {"pair", "term"}


def test_source_divergence_counts_repeated_rows_and_flushes_often(spark, monkeypatch):
    from pedalytics.llm import divergence
    monkeypatch.setattr(divergence, "ENTRIES", 3)
    rows = corpus(4) * 2
    assert sorted(map(tuple, source_divergence(documents(spark, rows)).collect())) == expected(SOURCE_DIVERGENCE_SQL, rows)


def test_filter_interactions_equal_sql(spark):
    rows, marks = corpus(), [(i, i % 3 and 1, None if i % 7 == 0 else i % 2) for i in range(0, 1200, 2)]
    got = sorted(map(tuple, filter_interactions(documents(spark, rows), labels(spark, marks)).collect()))
    assert got == expected(FILTER_INTERACTIONS_SQL, rows, marks)
    assert len(got) == 600 * len({r[2] or "" for r in rows})


def test_filter_interactions_keep_one_of_repeated_rows(spark):
    rows = [(1, "a", "aa", None), (1, "a", "aa", None), (None, "a", "bb", None), (None, "b", "bb", None)]
    got = filter_interactions(documents(spark, rows), labels(spark, [(1, 1, 0), (1, 0, 1)]), {"A": F.lit(False)}).where("filter_order = 'EA' AND step = 1")
    assert {r["part"]: (r["kept"], r["removed"], r["good_lost"], r["toxic_lost"]) for r in got.collect()} == {"aa": (1, 1, 1, 1), "bb": (1, 1, 0, 0)}


def test_audits_on_empty_tables(spark):
    docs, marks = documents(spark, []), labels(spark, [])
    assert source_divergence(docs).collect() == filter_interactions(docs, marks).collect() == []
    assert quality_scores(docs, train(docs, marks)).collect() == []


def test_pairs_of_features_add_the_product_of_their_vectors():
    dice = np.random.default_rng(1)
    model = fit([features("good words"), features("BAD WORDS")], [True, False], passes=3)
    model = QualityModel(0.25, model.weights, dice.normal(size=model.vectors.shape))
    numbers, values = features("a few words, in\none TEXT", 24)
    total = 0.25 + sum(model.weights[i] * x for i, x in zip(numbers, values))
    total += sum(model.vectors[i] @ model.vectors[j] * x * y for (i, x), (j, y) in combinations(zip(numbers, values), 2))
    assert model.score("a few words, in\none TEXT", 24) == pytest.approx(1 / (1 + np.exp(-total)))


def quality_rows(n, seed):
    """Made-up prose, and the same words as lists, in capitals or repeated, which count as bad."""
    dice = random.Random(seed)
    for i in range(n):
        words = dice.choices(WORDS, k=dice.randint(20, 300))
        bad = dice.random() < 0.3
        spoil = dice.choice([lambda w: " | ".join(w), lambda w: "!! ".join(w).upper(), lambda w: " ".join(w[:1] * len(w))])
        yield i, spoil(words) if bad else " ".join(words) + ".", not bad


def test_quality_of_held_out_texts(spark):
    rows = list(quality_rows(600, 5))
    docs = documents(spark, [(i, text, None, None) for i, text, _ in rows])
    model = train(docs, labels(spark, [(i, int(good), 0) for i, _, good in rows if i < 300]))
    got = {r["doc_id"]: r["score"] for r in quality_scores(docs, model).collect()}
    assert np.mean([(got[i] >= 0.5) == good for i, _, good in rows if i >= 300]) > 0.97


def test_quality_takes_odd_rows(spark):
    rows = [(1, None, None, None), (2, "", None, None), (3, " \n", None, None), (4, "word", None, None), (4, "word", None, None), (None, "é" * 9, None, None), (6, "long " * 30_000, None, None)]
    marks = [(1, 1, 0), (4, 1, 0), (4, None, 0), (None, 0, 0), (77, 0, 0)]
    docs = documents(spark, rows).withColumn("n_chars", F.when(F.col("doc_id") == 4, 4))
    got = quality_scores(docs, train(docs, labels(spark, marks))).collect()
    scores = {r["doc_id"]: r["score"] for r in got}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in scores.values()) and scores[1] == scores[2]


def test_registered_jobs_read_the_tables(spark, tmp_path):
    rows = corpus(6)
    marks = [(i, i % 3 and 1, i % 2) for i in range(400)]
    documents(spark, rows).select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars")).write.parquet(f"{tmp_path}/documents.parquet")
    labels(spark, marks).drop("part").write.parquet(f"{tmp_path}/labels.parquet")
    assert sorted(map(tuple, jobs.source_divergence(spark, str(tmp_path)).collect())) == expected(SOURCE_DIVERGENCE_SQL, rows)
    assert sorted(map(tuple, jobs.filter_interactions(spark, str(tmp_path)).collect())) == expected(FILTER_INTERACTIONS_SQL, rows, marks)
    got = jobs.document_quality(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) and all(r["predicted"] == (r["score"] >= 0.3) for r in got)
    from zlib import crc32
    assert all(r["held_out"] == (crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in got)

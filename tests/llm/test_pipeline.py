"""The stages from raw documents to a training mix, one by one and together, with odd rows among them."""

import random

import pytest

import corpus_pipeline as pipeline
from pedalytics.llm.personal import personal_spans
from pedalytics.llm.repeats import units

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, _found string, component_id string"
WORDS = {"en": "the river bridge lamp over under green stone walks quiet morning letter paper window".split(),
         "de": "der Fluss über unter grüner Stein geht stiller Morgen Brief Papier Fenster schön Straße".split()}
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def prose(seed, n=60, lang="en"):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=n))


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, source, 0, "x", "y", "z") for i, text, lang, source in rows], SCHEMA).repartition(3)


BENCHMARK = prose(900, 30)
ROWS = [*[(i, prose(i, lang="de" if i % 3 == 0 else "en"), "de" if i % 3 == 0 else "en", f"s{i % 2}") for i in range(1, 40)],
        (50, prose(50, lang="de"), None, None), (51, "½ ² 12 345", "en", "s0"), (52, None, "en", "s0"), (53, "", None, "s0"),
        (54, prose(1), "en", "s0"), (55, BENCHMARK + " " + prose(55, 20), "en", "s1"), (56, prose(56) + " write to ann@example.com", "en", "s1"),
        (57, prose(57), "en", "s1"), (57, prose(57), "en", "s1"), (None, prose(58), "en", "s1"), (59, "long " * 30_000, "en", "s1")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, ROWS).select(*COLUMNS).write.parquet(f"{d}/documents.parquet")
    spark.createDataFrame([(1, BENCHMARK), (2, None)], "item_id long, text string").write.parquet(f"{d}/benchmark.parquet")
    return d


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name,stage", pipeline.STAGES, ids=[n for n, _ in pipeline.STAGES])
def test_every_stage_takes_odd_rows_and_keeps_the_columns(spark, folder, name, stage, rows):
    docs = documents(spark, rows)
    got = stage(spark, docs, folder)
    assert sorted(got.columns) == sorted(docs.columns) and got.count() <= len(rows)


def ids(df):
    return sorted((r["doc_id"] for r in df.collect()), key=lambda i: (i is None, i))


def test_language_decides_and_is_written_where_it_is_missing(spark, folder):
    got = pipeline.keep_known_languages(spark, documents(spark, ROWS), folder)
    assert set(ids(documents(spark, ROWS))) - set(ids(got)) == {51, 52, 53}
    assert {r["lang"] for r in got.where("doc_id = 50").collect()} == {"de"}


def test_uncertain_texts_go(spark, folder, monkeypatch):
    monkeypatch.setattr(pipeline, "LEAST_SCORE", 1.01)
    assert pipeline.keep_known_languages(spark, documents(spark, ROWS), folder).collect() == []


def test_one_of_each_group_and_no_benchmark_passages_stay(spark, folder):
    one = ids(pipeline.keep_one_of_near_duplicates(spark, documents(spark, ROWS), folder))
    assert 1 in one and 54 not in one and one.count(57) == 2 and one[-1] is None
    clean = ids(pipeline.drop_contaminated(spark, documents(spark, ROWS), folder))
    assert clean == [i for i in ids(documents(spark, ROWS)) if i != 55]


def test_masked_texts_are_counted_anew(spark, folder):
    got = {r["doc_id"]: r for r in pipeline.mask_private_data(spark, documents(spark, ROWS), folder).collect()}
    assert got[56]["text"].endswith("write to <EMAIL>") and got[56]["n_chars"] == len(got[56]["text"])
    assert got[52]["text"] is None and got[1]["text"] == prose(1)


def test_mix_keeps_repeated_rows_and_rows_without_id(spark, folder):
    rows = [(1, "a b", "en", "s"), (1, "a b", "en", "s"), (None, "c d", "en", "s"), (2, None, "en", "s")]
    got = pipeline.mix_to_weights(spark, documents(spark, rows), folder).collect()
    assert ids(spark.createDataFrame(got)) == [1, 1, None] and all(r["copies"] in (1, 2) for r in got)


def test_all_stages_together(spark, folder):
    got = pipeline.run(spark, folder)
    kept = ids(got)
    assert got.columns == [*COLUMNS, "copies"]
    assert not {51, 52, 53, 54, 55} & set(kept) and {50, 56, 57, None} & set(kept)


@pytest.mark.parametrize("run", [" ", "7", ".", ". ", "[ ", "one two three four. ", "a dot b at x dot y "])
def test_long_runs_take_time_in_proportion(run):
    import time

    def seconds(n):
        text, start = run * (n // len(run)), time.process_time()
        personal_spans(text)
        list(units(text))
        return time.process_time() - start

    seconds(1000)
    # a quadratic search would take 64 times as long for eight times the text
    assert seconds(800_000) < 25 * max(seconds(100_000), 0.05)


def test_long_spoken_names_are_found_whole():
    name = " dot ".join(["ann"] * 40)
    text = f"write to {name} at example dot com today"
    assert personal_spans(text) == [("email", text.index("ann"), text.index(" today"))]

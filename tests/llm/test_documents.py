"""Operators on documents against brute force, on small rows with odd ones among them."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from corpus_pipeline import keep_known_languages
from pedalytics.llm.contamination import contamination
from pedalytics.llm.fingerprints import near_duplicates, near_pairs
from pedalytics.llm.language import UNKNOWN, language, presence, train
from pedalytics.llm.likelihood import Trie, _key, score_texts, symbols
from pedalytics.llm.mixing import mix_sources
from pedalytics.llm.personal import find_personal_data, mask_personal_data, personal_spans
from pedalytics.llm.repeats import repeated_passages, without_passages
from pedalytics.llm.tokens import token_counts

SCHEMA = "doc_id long, text string, lang string, source string, size string, word string, copies string"
WORDS = "the a river bridge lamp over under green stone walks quiet morning letter paper window and of".split()


def words(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def docs(spark, rows):
    """Documents (doc_id, text[, lang, source]); the last columns have names that operators use inside."""
    full = [(*r, *[None] * (4 - len(r)), "x", "y", "z") for r in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (4, "word"), (5, "é" * 3), (6, "long " * 30_000), (None, "no id here at all")]


def test_fractions_are_no_letters():
    from pedalytics.llm.language import fit
    model = fit(["the river", "der Fluss"], ["en", "de"])
    assert model.predict(["½ ²", "١٢", "½ a"])[0][:2] == [UNKNOWN, UNKNOWN] != model.predict(["½ a"])[0]


def test_languages_that_share_a_script_are_told_apart():
    from pedalytics.llm.language import fit
    common = {"ru": "и в не что он на с как это она так его но они мы только было время человек дело жизнь день рука работа слово место",
              "uk": "та в не що він на з як це вона так його але вони ми тільки було час людина справа життя день рука робота слово місце"}
    text = lambda lang, seed: " ".join(random.Random(seed).choices(common[lang].split(), k=12)).capitalize() + "."
    labels = ["ru", "uk"] * 60
    model = fit([text(lang, i) for i, lang in enumerate(labels)], labels, landmarks=40)
    assert model.predict([text(lang, 1000 + i) for i, lang in enumerate(labels)])[0] == labels


@pytest.mark.parametrize("rows", [ODD, []], ids=["odd", "empty"])
def test_every_operator_takes_odd_rows_and_empty_tables(spark, rows):
    table = docs(spark, rows)
    tests = spark.createDataFrame([(1, None), (2, ""), (None, "word"), (3, "x y")], "item_id long, text string")
    model = train(table)
    assert len(near_duplicates(table).collect()) == len(rows)
    assert len(mix_sources(table).collect()) == len(rows)
    assert len(find_personal_data(table).collect()) == len(rows)
    assert len(score_texts(table, F.col("doc_id") == 4).collect()) == len(rows)
    assert len(table.select(language(F.col("text"), model)).collect()) == len(rows)
    assert contamination(table, tests).count() == len({r[0] for r in rows})
    assert without_passages(table, repeated_passages(table)).count() == len(rows)


def test_near_duplicates_equal_brute_force(spark):
    base = words(1, 200).split()
    rows = [(i, words(i, 3 + i)) for i in range(40)]
    rows += [(100 + i, " ".join([*base[:5 * i], "changed", *base[5 * i + 1:]])) for i in range(30)] + [(500, rows[3][1].upper()), (501, None), (502, " ")]
    prints = {}
    for i, text in rows:
        w = (text or "").lower().split()
        hashes = [xxh64_intdigest(" ".join(w[a:a + 4]), 42) for a in range(max(1, len(w) - 3))] if w else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    got = {r["doc_id"]: r for r in near_duplicates(docs(spark, rows)).collect()}
    assert {i: r["fingerprint"] % 2 ** 64 for i, r in got.items()} == prints
    assert {i: r["component_id"] for i, r in got.items()} == group


def test_large_keys_are_compared_in_blocks(spark, monkeypatch):
    from pedalytics.llm import fingerprints
    monkeypatch.setattr(fingerprints, "BLOCK", 4)
    base = words(2, 400).split()
    rows = [(i, " ".join([*base[:7 * i], "changed", *base[7 * i + 1:]])) for i in range(50)]
    fps = np.array([fingerprints.simhash(t, 4) for _, t in rows], np.uint64)
    u, v = near_pairs(fps, np.arange(50), 4)
    want = 50 - len(u)  # every link of a spanning set joins two groups
    assert near_duplicates(docs(spark, rows)).select("component_id").distinct().count() == want < 50


def test_probabilities_after_every_context_sum_to_one():
    found = Counter(words(3, 500).encode().split())
    for depth in (0, 2, 5):
        word, symbol, order, context = symbols(list(found), depth)
        counts = Counter()
        for w, s, o, c in zip(word.tolist(), symbol.tolist(), order.tolist(), context.tolist()):
            for k in range(o + 1):
                counts[_key(k, c & ((1 << 8 * k) - 1), s)] += list(found.values())[w]
        for least in (1, 20):  # also when rare entries are left out
            keys = np.array(sorted(k for k in counts if counts[k] >= least), np.int64)
            trie = Trie(keys, np.array([counts[k] for k in keys.tolist()]), depth)
            for o, c in zip(*symbols([b"bridge", b"xyz", b""], depth)[2:]):
                p = 10 ** trie.log_probability(np.arange(256), np.full(256, o), np.full(256, c))
                assert p.sum() == pytest.approx(1)


def test_scores_prefer_texts_like_those_learned_from(spark):
    rows = [(i, words(i, 50)) for i in range(60)] + [(100, words(100, 50)), (101, "zqx vvk jjw qqp " * 12)]
    got = {r["doc_id"]: r for r in score_texts(docs(spark, rows), F.col("doc_id") >= 100).collect()}
    assert got[100]["score"] > got[101]["score"] and got[100]["n_known"] == 51 and got[101]["n_known"] == 1
    assert got[0]["train_tokens"] == 60 * 51


def test_word_order_counts_in_lines_never_seen(spark):
    rows = [(i, " ".join(["the quiet river walks under the stone bridge"] * (2 + i))) for i in range(20)]
    rows += [(100, "quiet river walks under the stone bridge"), (101, "bridge walks the river stone under quiet")]
    got = {r["doc_id"]: r["score"] for r in score_texts(docs(spark, rows), F.col("doc_id") >= 100).collect()}
    assert got[100] > got[101] + 1


def test_scores_equal_those_of_one_full_trie(spark, monkeypatch):
    from pedalytics.llm import likelihood
    monkeypatch.setattr(likelihood, "HELD_WINDOWS", 50)  # most windows are joined
    monkeypatch.setattr(likelihood, "HELD_WORDS", 3)
    rows = [(i, f"{words(i, 20)}\n{words(i, 3)} Straße {i}") for i in range(30)] + [(100, words(100, 30)), (101, "東京 zq\n\nthe"), (102, None)]
    texts = {i: (t or "").encode() for i, t in rows}
    window = lambda chosen: (lambda _, s, o, c: _key(o, c, s))(*symbols(chosen, 5))
    learned = window([t for i, t in texts.items() if i < 100])
    trie = Trie(*likelihood.trie_entries(learned, np.ones(len(learned)), range(6)), 5)
    known = Counter(line for i, t in texts.items() if i < 100 for line in (t + b"\xff").split(b"\n"))
    escape = len(known) / (known.total() + len(known))
    got = {r["doc_id"]: r["score"] for r in score_texts(docs(spark, rows), F.col("doc_id") >= 100).collect()}
    for i, text in texts.items():
        _, symbol, order, context = symbols([text], 5)
        scores, at, want = trie.log_probability(symbol, order, context), 0, 0.0
        for line in (text + b"\xff").split(b"\n"):
            end = min(at + len(line) + 1, len(scores))
            want += np.log10(known[line] / (known.total() + len(known)) + escape * 10 ** scores[at:end].sum())
            at = end
        assert got[i] == pytest.approx(want)


def test_languages_are_told_apart(spark):
    german = "der die das und nicht Straße über Brücke läuft grün Stein Morgen Fenster von ein".split()
    rows = [(i, words(i, 30), "en") for i in range(60)] + [(100 + i, " ".join(random.Random(i).choices(german, k=30)), "de") for i in range(60)]
    model = train(docs(spark, [r for r in rows if r[0] % 3]))
    tried = docs(spark, [*rows, (500, "12 34"), (501, None)]).select("doc_id", "lang", language(F.col("text"), model).alias("found")).collect()
    assert all(r["found"]["lang"] == (r["lang"] or UNKNOWN) and 0 <= r["found"]["score"] <= 1 for r in tried)


def test_rare_languages_get_landmarks(spark):
    rare = {"ru": "река мост камень утро окно письмо лампа".split(), "el": "ποτάμι γέφυρα πέτρα πρωί παράθυρο γράμμα".split()}
    text = lambda name, i: " ".join(random.Random(i).choices(rare[name], k=20))
    rows = [(i, words(i, 20), "en") for i in range(2000)] + [(3000 + 100 * a + i, text(name, i), name) for a, name in enumerate(rare) for i in range(5)]
    model = train(docs(spark, rows), per_language=40, landmarks=16)
    assert model.predict([text("ru", 50), text("el", 50), words(5000, 20)])[0] == ["ru", "el", "en"]
    for found in rare.values():
        own = (presence(" ".join(found)) > 0) & (presence(words(1, 20_000)) == 0)
        assert model.weights[:-1][own].any()


def test_documents_stay_where_none_names_its_language(spark):
    table = docs(spark, [(1, "a quiet morning"), (2, "東京"), (3, "12 34"), (4, ""), (5, None)])
    assert {r["doc_id"] for r in keep_known_languages(spark, table, "").collect()} == {1, 2}


def test_repeated_passages_stay_once_and_cut_cleanly(spark):
    passage = "This passage stands in two of the documents here. It goes on for another full sentence, no less."
    rows = [(1, f"Something of its own comes first in here. {passage}\nThe end of one."), (2, f"no sentence end before {passage} Nothing more is said after that."), (3, "All of this text stands here alone."), (4, "So be it."), (5, "So be it.")]
    table = docs(spark, rows)
    found = repeated_passages(table)
    (span,) = found.collect()
    assert span["doc_id"] == 2 and span["kept_ids"] == [1]
    assert rows[1][1][span["start"]:span["end"]].strip() == "It goes on for another full sentence, no less."
    left = {r["doc_id"]: r["text"] for r in without_passages(table, found).collect()}
    assert left == {**dict(rows), 2: rows[1][1][:span["start"]] + rows[1][1][span["end"]:]}


def test_contamination_equals_brute_force(spark):
    items = [(i, words(50 + i, n)) for i, n in enumerate([13, 20, 5, 1, 0])]
    rows = [(i, " ".join([words(i, 30), items[i % 3][1].upper() if i % 2 else "", words(i + 1, 10)])) for i in range(12)]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.lower())
    want = {}
    for i, text in rows:
        w, hit, ids = split(text), set(), set()
        for item, passage in items:
            p = split(passage)
            for a in range(max(1, len(p) - 12) if p else 0):
                gram = p[a:a + 13]
                for b in range(len(w) - len(gram) + 1):
                    if w[b:b + len(gram)] == gram:
                        hit |= set(range(b, b + len(gram)))
                        ids.add(str(item))
        want[i] = (len(w), len(hit), sorted(ids))
    found = contamination(docs(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in found} == want


def test_mix_comes_near_its_targets_and_repeats(spark):
    rows = [(i, words(i, 20 + i % 7), None, "abc"[min(i % 5, 2)]) for i in range(600)]
    found = mix_sources(docs(spark, rows)).toPandas()
    found["source"] = found["doc_id"].map(lambda i: rows[i][3])
    assert (found["taken"] <= 2 * found["size"]).all()
    for _, part in found.groupby("source"):
        assert part["taken"].sum() == pytest.approx(part["target"].iloc[0], abs=60)
    again = mix_sources(docs(spark, rows).repartition(7)).toPandas().sort_values("doc_id")
    assert again["taken"].tolist() == found.sort_values("doc_id")["taken"].tolist()


# The addresses and numbers below are made up for the test.
@pytest.mark.parametrize("text, kind, part", [
    ("write to ann.lee@example.com now", "email", "ann.lee@example.com"),
    ("ann [at] mail [dot] example [dot] org", "email", "ann [at] mail [dot] example [dot] org"),
    ("аnn@exаmple.com", "email", "аnn@exаmple.com"),
    ("write to ann at example.com now", "email", "ann at example.com"),
    ("write to ann @ example.com now", "email", "ann @ example.com"),
    ("write to ann.lee at mail dot ru now", "email", "ann.lee at mail dot ru"),
    ("ann at mail dot in", "email", "ann at mail dot in"),
    ("reach me under ann_lee at example.com", "email", "ann_lee at example.com"),
    ("my e-mail is ann at example.com.", "email", "ann at example.com"),
    ("Regards\nann at example.com\nBerlin", "email", "ann at example.com"),
    ("Press office: ann at example.com, room 4", "email", "ann at example.com"),
    ("that was ann dot lee at example.com again", "email", "ann dot lee at example.com"),
    ("host 192[.]168[.]1[.]20 is up", "ip", "192[.]168[.]1[.]20"),
    ("card 4111 1111 1111 1111 ok", "card", "4111 1111 1111 1111"),
    ("call +44 20 7946 0958 today", "phone", "+44 20 7946 0958"),
])
def test_personal_data_is_found_where_it_stands(text, kind, part):
    assert (kind, part) in [(k, text[a:b]) for k, a, b in personal_spans(text)]


@pytest.mark.parametrize("text", [
    "look at the dot in the middle", "it is available at example.com today", "look at example.org for more", "we met at noon.Be there at 5.30",
    "three @ 2.50 each", "arrive at 10.15 at the latest", "stay at home. It rains", "she laughed at me.",
    "She works daily at ibm.com", "He studies law at example.edu and sings", "Tickets are cheaper at example.com", "Version 2.0 at example.com is out",
    "They met friends at example.org. Write soon", "Prices start from 20 at example.com",
])
def test_sentences_with_at_are_no_addresses(text):
    assert personal_spans(text) == []


def test_personal_data_is_masked_and_clean_text_kept(spark):
    table = docs(spark, [(1, "to ann@example.com, please"), (2, "look at the dot on the map at noon"), (3, None)])
    got = {r[0]: r[1] for r in table.select("doc_id", mask_personal_data(F.col("text"))).collect()}
    assert got == {1: "to <EMAIL>, please", 2: "look at the dot on the map at noon", 3: None}


def test_token_counts_equal_the_library(spark):
    import os
    from tokenizers import Tokenizer
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["", None, words(1, 300), "it's  two   spaces\n\n\tand <|endoftext|> inside", "naïve Straße ½ ² 東京 🙂 á", "x" * 5000, "1234 5,6.7 __init__"]
    own = Tokenizer.from_file(path)
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts(docs(spark, list(enumerate(texts))), path).collect()}
    assert got == {i: len(own.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}

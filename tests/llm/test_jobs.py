"""The complete jobs over a folder of tables, each against a plain computation of what it promises."""

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from math import log10
from zlib import crc32

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from pedalytics.llm import jobs, repeats

WORDS = "the a River bridge lamp over under green Stone walks quiet morning letter paper window and of Élan 42".split()
# Personal data below is made up for the test, some of it broken on purpose.
PERSONAL = ["ann.lee@example.com", "a@b", "x@y.z@w.example", "10.0.0.255", "1.2.3.256", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112",
            "+44 (20) 7946-0958", "+1 2", "+123456789012345678", "4111111111111111 7", "card 5500 0000 0000 0004."]
SPACED = re.compile("[^\x20\x09-\x0d]+")
lower = lambda text: re.sub("[A-Z]+", lambda m: m[0].lower(), text)
hex_of = lambda parts: sha256(",".join(map(str, parts)).encode()).hexdigest()


def passage(dice, n):
    return " ".join(dice.choices(WORDS, k=n))


def made_up_documents():
    dice = random.Random(11)
    items = [(i, passage(dice, n)) for i, n in enumerate([13, 30, 5, 1, 0, 14])] + [(20, None)]
    items.append((100, items[1][1]))  # two items of one text
    rows = []
    for i in range(150):
        parts = [passage(dice, dice.choice([1, 5, 40])), dice.choice(["", dice.choice(items)[1] or "", dice.choice(PERSONAL)]), passage(dice, dice.choice([0, 30]))]
        rows.append((i, dice.choice([". ", "\n", "  "]).join(parts), dice.choice(["en", "en", None]), dice.choice(["a", "a", "a", "b", "Ä", "é", None])))
    rows += [(200 + i, rows[i][1] + (" end" if i % 2 else ""), "en", "a") for i in range(30)]
    rows += [(300, None, None, "a"), (301, "", "en", None), (302, " \n\t", "en", "b"), (303, "東京 🙂 ½ ответ <|endoftext|> é", None, "b"), (304, "12 ½", "en", "b"),
             (305, "word " * 20_000, "en", "z")]
    return rows, items


ROWS, ITEMS = made_up_documents()
TEXTS = {i: text or "" for i, text, *_ in ROWS}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string").repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def by_id(found, key="doc_id"):
    rows = found.collect()
    got = {r[key]: r.asDict() for r in rows}
    assert len(got) == len(rows)
    return got


def smallest_reachable(links):
    """The smallest node that each node reaches, given the set of neighbours of each."""
    group = {i: i for i in links}
    while True:
        after = {i: min([group[i], *(group[j] for j in links[i])]) for i in links}
        if after == group:
            return group
        group = after


def test_page_archive(spark, tmp_path):
    dice = random.Random(2)
    shared = [passage(dice, 40) for _ in range(3)] + ["é" * 50, "é" * 49, "short", "", None]
    pages = [(i, f"http://a.example/{i}", dice.choice([*shared, passage(dice, 30)])) for i in range(80)]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    first = {}
    for i, _, html in pages:
        first.setdefault((html or "").encode(), i)
    got = by_id(jobs.page_archive(spark, str(tmp_path)), "page_id")
    assert len(got) == len(pages)
    for i, _, html in pages:
        payload = (html or "").encode()
        origin = first[payload] if len(payload) >= 100 and first[payload] != i else None
        assert got[i].items() >= {"payload_bytes": len(payload), "payload_digest": sha256(payload).hexdigest(),
                                  "record_type": "response" if origin is None else "revisit", "refers_to": origin}.items()


def test_similar_vectors(spark, tmp_path):
    dice = np.random.default_rng(3)
    centres = dice.normal(size=(12, 16))
    vectors = [(centres[i % 12] * dice.uniform(0.5, 3) + dice.normal(size=16) * 0.35).tolist() for i in range(200)]
    odd = [None, [0.0] * 16, [float("nan"), *[1.0] * 15], [float("inf"), *[1.0] * 15], vectors[0], [x * 7 for x in vectors[0]]]
    rows = list(enumerate([*vectors, *odd]))
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    stored = np.array([v if v and np.isfinite(v).all() else [0] * 16 for _, v in rows], np.float32).astype(float)
    unit = stored / np.maximum(np.linalg.norm(stored, axis=1, keepdims=True), 1e-300)
    near = unit @ unit.T >= 0.9
    links = {i: set(np.flatnonzero(near[i]).tolist()) - {i} for i in range(len(rows))}
    group = smallest_reachable(links)
    got = by_id(jobs.similar_vectors(spark, str(tmp_path)), "vec_id")
    assert {i: (r["n_links"], r["component_id"], r["kept"]) for i, r in got.items()} == {i: (len(links[i]), group[i], group[i] == i) for i in links}
    assert 1 < len(set(group.values())) < len(rows)


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    rules = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    holds = {"email": lambda m: True, "ip": lambda m: all(int(x) <= 255 for x in m.split(".")),
             "card": lambda m: 16 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m)), "phone": lambda m: 8 <= len(re.sub(r"\D", "", m)) <= 15}
    return [(kind, m.start(), m.end()) for kind, rule in rules.items() for m in re.finditer(rule, text) if holds[kind](m[0])]


def test_personal_data(spark, tables):
    got = by_id(jobs.personal_data(spark, tables))
    assert got.keys() == TEXTS.keys()
    seen = Counter()
    for i, text in TEXTS.items():
        want = plain_spans(text)
        kinds = Counter(kind for kind, *_ in want)
        seen += kinds
        named = [":".join(map(str, span)) for span in want]
        assert [got[i][f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [kinds[kind] for kind in ("email", "ip", "card", "phone")]
        assert got[i]["base_sha256"] == hex_of(named) and set(named) <= set(got[i]["spans"].split(","))
    assert len(seen) == 4


def test_source_mix(spark, tables):
    size = {i: len(SPACED.findall(text)) for i, text in TEXTS.items()}
    total = Counter()
    for i, _, _, source in ROWS:
        total[source] += size[i]
    weight = {s: (5, 2, 1)[n % 3] for n, s in enumerate(sorted(total, key=lambda s: (s is None, s or "")))}
    full = set()
    while True:
        level = (1.5 * total.total() - sum(2 * total[s] for s in full)) / sum(weight[s] for s in total if s not in full)
        target = {s: 2 * total[s] if s in full else level * weight[s] for s in total}
        over = {s for s in total if target[s] > 2 * total[s]}
        if not over:
            break
        full |= over
    got, again = by_id(jobs.source_mix(spark, tables)), by_id(jobs.source_mix(spark, tables))
    assert got == again and got.keys() == TEXTS.keys()
    taken, largest = Counter(), Counter()
    for i, _, _, source in ROWS:
        assert (got[i]["size"], got[i]["source_size"]) == (size[i], total[source]) and got[i]["target"] == pytest.approx(target[source])
        assert got[i]["taken"] <= 2 * size[i] and (not size[i] or got[i]["taken"] % size[i] == 0)
        taken[source] += got[i]["taken"]
        largest[source] = max(largest[source], size[i])
    assert all(abs(taken[s] - target[s]) <= max(largest.values()) for s in total)


def test_benchmark_overlap(spark, tables):
    split = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text or ""))
    grams = defaultdict(set)
    for item, text in ITEMS:
        w = split(text)
        for a in range(max(1, len(w) - 12) if w else 0):
            grams[tuple(w[a:a + 13])].add(str(item))
    got = by_id(jobs.benchmark_overlap(spark, tables))
    assert got.keys() == TEXTS.keys()
    for i, text in TEXTS.items():
        w, hit, ids = split(text), set(), set()
        for length in {len(g) for g in grams}:
            for b in range(len(w) - length + 1):
                if found := grams.get(tuple(w[b:b + length])):
                    hit |= set(range(b, b + length))
                    ids |= found
        assert got[i] == {"doc_id": i, "n_words": len(w), "n_hit": len(hit), "n_items": len(ids), "items_sha256": hex_of(sorted(ids)),
                          "contaminated": bool(hit) and 20 * len(hit) >= len(w)}


def test_document_tokens(spark, tables):
    from tokenizers import Tokenizer
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    count = {i: len(own.encode(text, add_special_tokens=False)) for i, text in TEXTS.items()}
    got = by_id(jobs.document_tokens(spark, tables))
    assert got == {i: {"doc_id": i, "n_bytes": len(text.encode()), "n_tokens": count[i], "over_limit": count[i] > 1024} for i, text in TEXTS.items()}


def test_document_likelihood(spark, tables):
    held = {i: crc32(str(i).encode()) % 7 == 2 for i in TEXTS}
    tokens = {i: [*SPACED.findall(lower(text)), None] for i, text in TEXTS.items()}
    known = Counter(t for i in TEXTS if not held[i] for t in tokens[i])
    got = by_id(jobs.document_likelihood(spark, tables))
    assert got.keys() == TEXTS.keys() and any(held.values())
    for i, found in tokens.items():
        base = sum(log10((known[t] + 1) / (known.total() + len(known) + 1)) for t in found)
        assert got[i].items() >= {"held_out": held[i], "n_tokens": len(found), "n_known": sum(t in known for t in found), "train_tokens": known.total()}.items()
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["score"] < 0


def test_document_language(spark, tables):
    got = by_id(jobs.document_language(spark, tables))
    assert got.keys() == TEXTS.keys()
    for i, text in TEXTS.items():
        assert got[i]["held_out"] == (crc32(str(i).encode()) % 3 == 1) and 0 <= got[i]["score"] <= 1
        assert got[i]["lang_pred"] == ("en" if any(map(str.isalpha, text)) else "und")


def test_near_duplicate_documents(spark, tables):
    prints = {}
    for i, text in TEXTS.items():
        w = SPACED.findall(lower(text))
        hashes = [xxh64_intdigest(" ".join(w[a:a + 4]), 42) for a in range(max(1, len(w) - 3))] if w else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = smallest_reachable({i: {j for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4} for i in prints})
    got = by_id(jobs.near_duplicate_documents(spark, tables))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


@pytest.mark.parametrize("common", [1, 50, 100_000])
def test_repeated_text(spark, tables, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON", common)  # from no unit looked up without a shuffle to all of them
    found = {i: list(repeats.units(text)) for i, text in TEXTS.items()}
    kept = {}
    for i in sorted(found):
        for start, _, _, digest in found[i]:
            kept.setdefault(digest, (i, start))
    want = set()
    for i, parts in found.items():
        run = []
        for start, end, words, digest in [*parts, (None, None, 0, None)]:
            if digest is not None and kept[digest] != (i, start):
                run.append((start, end, words, kept[digest][0]))
                continue
            if sum(r[2] for r in run) >= 8:
                want.add((i, run[0][0], run[-1][1], sum(r[2] for r in run), tuple(sorted({r[3] for r in run}))))
            run = []
    got = jobs.repeated_text(spark, tables).collect()
    assert {(r["doc_id"], r["start"], r["end"], r["n_words"], tuple(r["kept_ids"])) for r in got} == want and len(got) == len(want) > 10

"""WARC round trips and links between embeddings, against brute force."""

import math

import numpy as np
import pytest

from pedalytics.llm import warc
from pedalytics.llm.vectors import near_vectors
from pedalytics.llm.warc import read_warc, write_warc


def test_archives_give_back_every_page_from_any_range_size(spark, scratch):
    rows = [(1, "http://a.example/", "x" * 200), (2, None, "x" * 200), (3, "http://b.example/ä b", "short"), (4, "u", "short"),
            (5, "u", None), (6, "u", "é\x1f\x8b\x08" * 5000), (None, "u", "no id")]
    write_warc(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), f"{scratch}/w")
    for size in (97, 1 << 20):
        got = {r["record_id"]: r for r in read_warc(spark, f"{scratch}/w", range_bytes=size).collect()}
        assert len(got) == len(rows)
        for page, _, html in rows:
            record = got[f"urn:page:{'null' if page is None else page}"]
            assert record["payload_bytes"] == len((html or "").encode())
            if page == 2:
                assert (record["record_type"], record["refers_to"]) == ("revisit", "urn:page:1")
            else:
                assert record["record_type"] == "response" and bytes(record["payload"]).decode() == (html or "")


def test_pages_that_share_an_id_are_all_stored(spark, scratch):
    rows = [(1, "u", "x" * 200), (2, "u", "x" * 200), (2, "v", "y" * 200), (2, "v", "y" * 200), (1, "w", "z" * 200)]
    table = spark.createDataFrame([(*r, "a", "b") for r in rows], "page_id long, url string, html string, digest string, refers_to string")
    write_warc(table, f"{scratch}/w")
    got = [(r["record_id"], r["record_type"], r["refers_to"], r["payload"] and bytes(r["payload"])[:1]) for r in read_warc(spark, f"{scratch}/w").collect()]
    assert sorted(got, key=str) == sorted([("urn:page:1", "response", None, b"x"), ("urn:page:2", "revisit", "urn:page:1", None), ("urn:page:2", "response", None, b"y"),
                                           ("urn:page:2", "response", None, b"y"), ("urn:page:1", "response", None, b"z")], key=str)


def test_damaged_archives_are_errors_and_large_members_are_read_whole(tmp_path):
    import gzip
    # made-up records, then damaged on purpose
    records = [f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <r{i}>\r\nContent-Length: 300\r\n\r\n{chr(97 + i) * 300}\r\n\r\n".encode() for i in range(5)]
    members = [gzip.compress(r) for r in records]

    def read(data, size):
        (tmp_path / "a.warc.gz").write_bytes(data)
        return [r[3] for at in range(0, len(data), size) for r in warc.records_in_range((tmp_path / "a.warc.gz").as_uri(), at, at + size, True)]

    whole = b"".join(members)
    third = len(b"".join(members[:2])) + 40
    for size in (50, 170, 10_000):
        assert read(whole, size) == [f"r{i}" for i in range(5)]
        assert read(gzip.compress(b"".join(records)), size) == [f"r{i}" for i in range(5)]
        for broken in (whole[:-20], whole[:third] + b"####" + whole[third + 4:], b"".join(records)):
            with pytest.raises(warc.DamagedArchive):
                read(broken, size)


def test_no_pages_make_an_empty_archive(spark, scratch):
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/w")
    assert read_warc(spark, f"{scratch}/w").count() == 0


def test_vector_links_equal_brute_force(spark, monkeypatch):
    from pedalytics.llm import vectors
    monkeypatch.setattr(vectors, "BLOCK", 16)  # many cells and blocks
    random = np.random.default_rng(3)
    centres = random.normal(size=(12, 8))
    values = [(centres[i % 12] + random.normal(size=8) * 0.25 * (i % 5)).tolist() for i in range(150)]
    values += [values[0]] * 4 + [[2 * x for x in values[1]]]
    odd = [None, [], [0.0] * 8, [None, *values[0][1:]], [math.nan, *values[0][1:]], [math.inf, *values[0][1:]], values[0][:5]]
    rows = list(enumerate(values + odd))
    unit = np.array(values) / np.linalg.norm(values, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.arange(len(values))
    for _ in group:
        group = np.array([group[n].min() for n in near])
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    want = {i: (int(near[i].sum()) - 1, int(group[i])) for i in range(len(values))} | {len(values) + i: (0, len(values) + i) for i in range(len(odd))}
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == want
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found) and len(found) == len(rows)


def test_no_vectors_give_no_rows(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0

"""Reports and delivered files on small hand-worked tables."""

import datetime as dt
import json
import math
import os
import random
from pathlib import Path

import pytest

from pedalytics.plans import deliveries, patterns, quality, safety
from pedalytics.schemas import ACCIDENTS, STREET_ASSIGNMENT, STREET_GEOMETRY, STREET_INFO, TABLES
from pedalytics.sources.files import export_csv, read_csv, read_geojson, write_geojson
from pedalytics.sources.tables import MissingColumnError

STATIONS = [(1, "Nord", 49.50, 8.40), (2, "Süd", None, None), (3, "Nord", 49.52, 8.40)]


def folder(spark, path, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def hour(text):
    return dt.datetime.fromisoformat(text)


def accident(number, lat=None, lon=None, **values):
    row = {"accident_id": number, "year": 2024, "month": 5, "severity": "Unfall mit Leichtverletzten", "lat": lat, "lon": lon, **values}
    return tuple(row.get(c) for c in ACCIDENTS.names)


def test_published_total_is_repeats_faults_and_rest(spark, tmp_path):
    now, late = hour("2024-05-02T00:00"), hour("2024-06-02T00:00")
    facts = [(1, hour("2024-05-01T10:00"), 7.0, now), (1, hour("2024-05-01T10:00"), 7.0, late), (3, hour("2024-05-01T10:00"), 7.0, now),
             (1, hour("2024-05-01T11:00"), -1.0, now), (1, hour("2024-05-01T11:00"), -1.0, now), (1, hour("2024-05-01T12:00"), 65535.0, now),
             (2, hour("2024-05-31T23:00"), -1.0, now), (2, hour("2024-06-01T00:00"), None, now), (9, hour("2024-05-01T10:00"), 5.0, now)]
    got = quality.corrected_totals_report(spark, folder(spark, tmp_path, count_facts=facts, stations=STATIONS)).collect()
    assert {tuple(r) for r in got} == {("Nord", "2024-05", 65554.0, 6.0, 65534.0, 14.0), ("Süd", "2024-05", -1.0, 0.0, -1.0, 0.0)}
    assert all(r["published"] == r["repeated"] + r["faulty"] + r["corrected"] for r in got)


def test_totals_that_late_facts_revise(spark, tmp_path):
    early, late = hour("2024-06-30T23:59"), hour("2024-07-01T00:00")
    facts = [(1, hour("2024-05-01T10:00"), 7.0, early), (3, hour("2024-05-01T11:00"), 2.0, late), (3, hour("2024-05-01T11:00"), 2.0, late),
             (1, hour("2024-06-30T23:00"), 0.0, late), (2, hour("2024-06-01T00:00"), 5.0, late), (2, hour("2024-06-01T00:00"), None, late),
             (2, hour("2024-07-01T00:00"), 5.0, late), (1, hour("2024-04-01T00:00"), 5.0, early), (9, hour("2024-05-01T10:00"), 5.0, late)]
    d = folder(spark, tmp_path, count_facts=facts, stations=STATIONS)
    want = {("Nord", "2024-05", 7.0, 11.0, 4.0, 2), ("Nord", "2024-06", 0.0, 0.0, 0.0, 1), ("Süd", "2024-06", 0.0, 5.0, 5.0, 1)}
    assert {tuple(r) for r in quality.revised_totals_report(spark, d, since=dt.date(2024, 7, 1)).collect()} == want
    # a publication in the middle of July covers the same months
    assert quality.revised_totals_report(spark, d, since=dt.date(2024, 7, 15)).collect() == []


def test_hours_where_clocks_change(spark, tmp_path):
    at = hour("2025-01-01T00:00")
    # 2024-10-27: 00:00 and 01:00 UTC are both 2 o'clock; 2024-03-31: 00:00 UTC is 1 o'clock, 01:00 UTC is 3 o'clock
    facts = [(1, hour(t), n, at) for t, n in [("2024-10-27T00:00", 10.0), ("2024-10-27T01:00", 20.0), ("2024-10-27T01:30", 2.0), ("2024-10-27T01:30", 2.0),
                                              ("2024-03-31T00:00", 3.0), ("2024-03-31T01:00", 5.0), ("2024-12-31T23:00", 8.0)]]
    got = patterns.station_hour_profile(spark, folder(spark, tmp_path, count_facts=facts, stations=STATIONS)).collect()
    assert {tuple(r)[1:] for r in got} == {(7, 2, 2, 16.0), (7, 1, 1, 3.0), (7, 3, 1, 5.0), (3, 0, 1, 8.0)}


def test_trend_ignores_stations_without_a_year_before(spark, tmp_path):
    at = hour("2025-01-01T00:00")
    facts = [(1, hour("2020-05-01T10:00"), 10.0, at), (1, hour("2021-05-01T10:00"), 10.0, at), (3, hour("2021-05-01T11:30"), 20.0, at),
             (2, hour("2021-05-01T10:00"), 900.0, at), (2, hour("2022-05-02T10:00"), 450.0, at), (1, hour("2022-06-01T10:00"), 1.0, at),
             (1, hour("2024-06-01T10:00"), 4.0, at), (1, hour("2025-06-01T10:00"), 5.0, at), (1, hour("2025-06-01T11:00"), -1.0, at)]
    got = patterns.cycling_trend_index(spark, folder(spark, tmp_path, count_facts=facts, stations=STATIONS)).collect()
    assert sorted(map(tuple, got)) == [(2020, 0, None, 100.0), (2021, 1, 1.5, 150.0), (2022, 1, 0.5, 75.0), (2024, 0, None, 100.0), (2025, 1, 1.25, 125.0)]


def test_exposure_equals_brute_force(spark, tmp_path):
    dice = random.Random(2)
    stations = [(i, f"S{i % 6}", 49.5 + dice.random() / 50, 8.4 + dice.random() / 50) for i in range(12)] + [(20, "S0", None, 8.4), (21, "bare", None, None)]
    accidents = [accident(i, 49.5 + dice.random() / 50, 8.4 + dice.random() / 50, month=dice.randint(1, 3), is_bike=dice.choice([1, 1, 0, None])) for i in range(300)]
    accidents += [accident(900 + i, 49.51, 8.41, month=1, is_bike=1) for i in range(5)] + [accident(950, None, 8.4, is_bike=1)]
    facts = [(s, dt.datetime(2024, dice.randint(1, 3), 1 + i % 28, 8), float(dice.choice([0, 3, 40, -1])), hour("2025-01-01T00:00")) for i in range(80) for s in (dice.choice(range(13)),)]
    d = folder(spark, tmp_path, accidents=accidents, stations=stations, count_facts=facts)
    got = {r["station"]: tuple(r)[1:] for r in safety.counter_exposure_report(spark, d).collect()}
    column = {c: i for i, c in enumerate(ACCIDENTS.names)}
    at = [(a[column["lat"]], a[column["lon"]], a[column["month"]], a[column["is_bike"]]) for a in accidents if a[column["lat"]]]
    kx = math.cos(math.radians(sum(a[0] for a in at) / len(at)))
    want = {}
    for name in {s[1] for s in stations}:
        ids = {s[0] for s in stations if s[1] == name}
        places = [(s[2], s[3]) for s in stations if s[1] == name and s[2] and s[3]]
        counted = {(s, t, n) for s, t, n, _ in facts if s in ids and n >= 0}
        months = {t.month for _, t, _ in counted}
        near = sum(any(math.hypot((a[1] - lon) * kx, a[0] - lat) * 111320 <= 500 for lat, lon in places) for a in at if a[3] == 1 and a[2] in months)
        riders = sum(n for _, _, n in counted)
        if places and months:
            want[name] = (len(months), riders, near, pytest.approx(near / riders * 1e6) if riders else None)
    assert got == want and any(w[2] for w in want.values())


def test_verdicts_on_a_delivered_street_list(spark, tmp_path):
    metre = 1 / 111320
    line = lambda lat: [[(8.40, lat), (8.41, lat)]]
    streets = [(1, "Ring", line(49.5)), (2, "Weg", line(49.5 + 15 * metre)), (3, None, line(49.6)), (4, "Leer", [])]
    accidents = [accident(1, 49.5 + 8 * metre, 8.405), accident(2, 49.5 - 40 * metre, 8.405), accident(3), accident(4, 49.5 - 2 * metre, 8.405), accident(5, 49.6, 8.405)]
    listed = [(1, "Ring"), (1, "Weg"), (1, "Ring"), (2, "Ring"), (3, "Ring"), (7, "Ring"), (5, "Leer"), (5, "ring")]
    got = safety.street_assignment_audit(spark, folder(spark, tmp_path, accidents=accidents, street_geometry=streets, street_assignment=listed)).collect()
    assert {tuple(r) for r in got} == {
        (1, "Ring", 2, "ok", 8.0), (1, "Weg", 1, "ok", 7.0), (2, "Ring", 1, "too far", 40.0), (3, "Ring", 1, "no position", None), (7, "Ring", 1, "unknown accident", None),
        (5, "Leer", 1, "unknown street", None), (5, "ring", 1, "unknown street", None), (4, "Ring", 0, "missing", 2.0)}
    assert sum(r["listed"] for r in got) == len(listed)


def test_risk_of_streets_with_several_classes(spark, tmp_path):
    accidents = [accident(1, severity=" Unfall mit Getöteten\t", involved="Rad + PKW"), accident(2, involved="rad+pkw"), accident(3, involved="Rad"), accident(4, severity="Unfall mit Schwerverletzten")]
    info = [("A", "primary", None, 1.0), ("B", "Sammelstraße", None, 1.0), ("C", "tertiary", None, 1.0)]
    listed = [(1, "A"), (1, "B"), (1, "C"), (1, "A"), (2, "C"), (3, "nowhere"), (9, "A")]
    got = safety.severity_risk_report(spark, folder(spark, tmp_path, accidents=accidents, street_info=info, street_assignment=listed)).collect()
    assert {tuple(r) for r in got} == {
        ("involved", "rad+pkw", 2, 1, 0.5, None), ("involved", "rad", 1, 0, 0.0, 0.0),
        ("road_class", "Hauptverkehrsstraße (B-Straße)", 1, 1, 1.0, None), ("road_class", "Sammelstraße", 2, 1, 0.5, None)}


def delivery(spark, path):
    """A made-up delivery whose texts hold quotes, separators, line breaks and outer white space."""
    texts = ['said "no", then left', "two\nlines\r\nand more\r", "  padded\t", "back\\slash;", "NA", "ä,ß", '"', "", None]
    accidents = [accident(i, 49.1 + i / 7, 1e-7 * i, comment=t, kind=t) for i, t in enumerate(texts)]
    tables = {"accidents": accidents, "street_assignment": [(0, "Große, Straße"), (0, "Große, Straße"), (1, "Weg\n2"), (99, "Weg\n2")], "street_info": [("Große, Straße", "primary", "Nord, Süd", 1.1)]}
    for name, rows in tables.items():
        export_csv(spark.createDataFrame(rows, TABLES[name]).repartition(2), str(path), f"{name}.csv", dated=False)
    streets = [(5, "Weg\n2", [[(8.123456789012345, 49.0), (8.2, 49.1)]]), (6, "Weg\n2", [[(8.0, 49.0)], [(8.0, 49.0), (8.1, 49.0)]]), (7, None, []), (8, 'Am "Tor"', [[(8.0, 1e-9)]])]
    write_geojson(spark.createDataFrame(streets, STREET_GEOMETRY).repartition(3), f"{path}/street_geometry.geojson", name="street")
    return accidents, streets


def test_delivered_files_keep_every_text(spark, tmp_path):
    accidents, streets = delivery(spark, tmp_path)
    got = deliveries.accident_delivery(spark, str(tmp_path)).collect()
    empty = lambda row: tuple(None if v == "" else v for v in row)
    assert sorted({tuple(r)[:15] for r in got}) == sorted(map(empty, accidents))
    ends = sorted((r["accident_id"], r["street"], r["road_class"], r["districts"], r["length_km"], r["features"], r["vertices"]) for r in got if r["street"])
    assert ends == [(0, "Große, Straße", "primary", "Nord, Süd", 1.1, 0, 0)] * 2 + [(1, "Weg\n2", None, None, None, 2, 5)]
    assert len(got) == len(accidents) + 1
    parts = list(Path(tmp_path, "street_geometry.geojson").glob("part-*"))
    types = [f["geometry"]["type"] for f in json.loads(parts[0].read_text("utf-8"))["features"]]
    assert len(parts) == 1 and sorted(types) == ["LineString", "LineString", "MultiLineString", "MultiLineString"]
    read = read_geojson(spark, f"{tmp_path}/street_geometry.geojson", name="street").collect()
    assert sorted((r["feature_id"], r["street"], [[tuple(p) for p in line] for line in r["lines"]]) for r in read) == streets


def test_delivered_files_fail_on_a_missing_column(spark, tmp_path):
    export_csv(spark.createDataFrame([("A", 1)], "street string, length_km int"), str(tmp_path), "info", dated=False)
    with pytest.raises(MissingColumnError, match="road_class"):
        read_csv(spark, f"{tmp_path}/info", STREET_INFO)
    write_geojson(spark.createDataFrame([(1, "A", [])], STREET_GEOMETRY), f"{tmp_path}/geo")
    with pytest.raises(MissingColumnError, match="street"):
        read_geojson(spark, f"{tmp_path}/geo", name="street")


def test_columns_of_delivered_files_are_found_by_name(spark, tmp_path):
    export_csv(spark.createDataFrame([("A", "x", 7)], "street string, extra string, accident_id long"), str(tmp_path), "list", dated=False)
    assert read_csv(spark, f"{tmp_path}/list", STREET_ASSIGNMENT, line_breaks=False).collect() == [(7, "A")]


def test_geojson_with_few_line_breaks_is_read_whole(spark, tmp_path):
    feature = {"type": "Feature", "properties": {"name": "Ring"}, "geometry": {"type": "LineString", "coordinates": [[8.1, 49.1], [8.2, 49.2]]}}
    for name, indent in (("one_line", None), ("indented", 2)):
        os.makedirs(f"{tmp_path}/{name}")
        Path(tmp_path, name, "a.geojson").write_text(json.dumps({"type": "FeatureCollection", "features": [feature] * 3}, indent=indent))
        assert [(r["feature_id"], r["street"], len(r["lines"][0])) for r in read_geojson(spark, f"{tmp_path}/{name}").collect()] == [(1, "Ring", 2), (2, "Ring", 2), (3, "Ring", 2)]


def test_a_delivery_replaces_its_years_once(spark, tmp_path):
    frame = lambda rows: spark.createDataFrame(rows, ACCIDENTS)
    stored = frame([accident(1, year=2022), accident(2, year=2023, hour=4), accident(3, year=2023), accident(4, year=2023, comment=" x")])
    delivery = frame([accident(2, year=2023, hour=4), accident(4, year=2023, comment="x"), accident(4, year=2023, comment="x"), accident(9, year=2024, severity=None)])
    slight = "Unfall mit Leichtverletzten"
    got = {tuple(r) for r in deliveries.merge_accident_delivery(stored, delivery, f"{tmp_path}/first").collect()}
    assert got == {(1, 2022, "kept", slight, slight), (2, 2023, "unchanged", slight, slight), (3, 2023, "withdrawn", slight, None),
                   (4, 2023, "changed", slight, slight), (9, 2024, "new", None, None)}
    merged = spark.read.parquet(f"{tmp_path}/first")
    assert merged.columns == ACCIDENTS.names and sorted(r["accident_id"] for r in merged.collect()) == [1, 2, 4, 9]
    again = deliveries.merge_accident_delivery(merged, delivery, f"{tmp_path}/second").collect()
    assert {r["change"] for r in again} == {"kept", "unchanged"}
    assert sorted(map(str, spark.read.parquet(f"{tmp_path}/second").collect())) == sorted(map(str, merged.collect()))
    with pytest.raises(deliveries.EmptyDelivery):
        deliveries.merge_accident_delivery(merged, frame([]), f"{tmp_path}/third")
    assert not os.path.exists(f"{tmp_path}/third")


def test_sites_are_matched_by_name(spark, tmp_path):
    readings = [("Hauptstraße", hour("2024-05-01T23:30"), 1.0), ("HAUPTSTRASSE ", hour("2024-05-03T00:00"), None), ("Ufer", hour("2024-05-02T10:00"), 3.0)]
    spark.createDataFrame(readings, "station string, ts timestamp_ntz, riders double").createOrReplaceTempView("site_readings")
    Path(tmp_path, "sites.csv").write_text("station;lat;lon;channels\n hauptstraße\t;49.5;8.4;2\nHauptstraße;49.5;;2\nHauptstraße;49.5;8.4;4\nBrücke;1;1;1\n", "utf-8")
    got = deliveries.counter_sites(spark, "site_readings", f"{tmp_path}/sites.csv", export_dir=f"{tmp_path}/out").collect()
    assert {tuple(r) for r in got} == {("HAUPTSTRASSE", 2, 2, dt.date(2024, 5, 1), dt.date(2024, 5, 3)), ("UFER", 0, 1, dt.date(2024, 5, 2), dt.date(2024, 5, 2)), ("BRÜCKE", 1, 0, None, None)}
    written = spark.read.csv(f"{tmp_path}/out", header=True, recursiveFileLookup=True)
    assert written.columns == ["Standort", "Erste Beobachtung", "Letzte Beobachtung", "Anzahl Datensätze"] and written.count() == 3
    Path(tmp_path, "short.csv").write_text("station;lat;channels\nUfer;1;1\n", "utf-8")
    with pytest.raises(MissingColumnError, match="lon"):
        deliveries.counter_sites(spark, "site_readings", f"{tmp_path}/short.csv")


def test_junctions_of_two_streets(spark, tmp_path):
    metre = 1 / 111320
    # made-up streets around the equator, where both axes are nearly as long; points are (x, y) in metres
    lines = {"Ost": [(0, 0), (400, 0)], "Nord": [(100, -50), (100, 0)], "Bogen": [(200, -20), (220, 20), (240, -20), (390, -20), (390, 20)],
             "West": [(-100, 0), (0, 0)], "Auf": [(50, 0), (80, 0)], "Punkt": [(10, 0), (10, 0)], "Fern": [(0, 900), (9, 900)]}
    streets = [(i, name, [[(x * metre, y * metre) for x, y in line]]) for i, (name, line) in enumerate(lines.items())]
    at = [(100, 24), (100, -30), (200, 0), (215, 1), (235, 0), (395, 3), (0, 5), (0, 5), (60, 0), (10, -24)]
    accidents = [accident(i, y * metre, x * metre, severity="Unfall mit Schwerverletzten " if i == 5 else "x") for i, (x, y) in enumerate(at)]
    got = safety.junction_accident_report(spark, folder(spark, tmp_path, accidents=accidents, street_geometry=streets)).collect()
    # "Bogen" crosses "Ost" at 210 and 230 metres, which is one junction, and again at 390
    assert sorted(tuple(r)[:6] for r in got) == [("Bogen", "Ost", 1, 1, 3, 0), ("Bogen", "Ost", 2, 3, 1, 1), ("Nord", "Ost", 1, 4, 1, 0), ("Ost", "West", 1, 2, 2, 0)]

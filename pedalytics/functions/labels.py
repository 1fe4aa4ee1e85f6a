"""Lookup labels as literal maps, evaluated inside the JVM."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accident type codes of the police records and their German labels, codes 1 to 7.
ACCIDENT_TYPE_LABELS = {
    1: "Fahrunfall (F)",
    2: "Abbiege-Unfall (AB)",
    3: "Einbiegen/Kreuzen-Unfall (EK)",
    4: "Überschreiten-Unfall (ÜS)",
    5: "Unfall durch ruhenden Verkehr (RV)",
    6: "Unfall im Längsverkehr (LV)",
    7: "Sonstiger Unfall (SO)",
}

# Road class codes of the street dimension and the German label shown for each.
ROAD_CLASS_LABELS = {
    "primary": "Hauptverkehrsstraße (B-Straße)",
    "secondary": "Hauptverkehrsstraße",
    "tertiary": "Sammelstraße",
}


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(v) for v in chain.from_iterable(mapping.items())])


def accident_type_label(code: Column | str) -> Column:
    """Label of an accident type code; other codes and null give null."""
    return F.try_element_at(_literal_map(ACCIDENT_TYPE_LABELS), F.col(code) if isinstance(code, str) else code)


def road_class_label(road_class: Column | str) -> Column:
    """German label of a road class code; any other value, labels included, passes unchanged."""
    c = F.col(road_class) if isinstance(road_class, str) else road_class
    return F.coalesce(F.try_element_at(_literal_map(ROAD_CLASS_LABELS), c), c)


def split_list(text: Column | str) -> Column:
    """A comma-separated list as an array: parts trimmed of spaces, empty parts dropped, order kept.

    A null text stays null.
    """
    c = F.col(text) if isinstance(text, str) else text
    parts = F.transform(F.split(c, ","), lambda p: F.btrim(p, F.lit(" ")))
    return F.filter(parts, lambda p: p != F.lit(""))

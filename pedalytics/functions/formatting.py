"""Display formats: German dates and numbers, local times, map links and marker labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Europe/Berlin"
EM_DASH = "—"
MAP_URL = "https://www.openstreetmap.org/?mlat={lat}&mlon={lon}#map=18/{lat}/{lon}"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def german_date(day: Column | str) -> Column:
    """dd.MM.yyyy"""
    return F.date_format(_c(day), "dd.MM.yyyy")


def german_short_date(day: Column | str) -> Column:
    """dd.MM."""
    return F.date_format(_c(day), "dd.MM.")


def german_integer(value: Column | str) -> Column:
    """A whole number with '.' as thousands separator, e.g. 1.234.567."""
    return F.translate(F.format_number(_c(value), 0), ",", ".")


def local_time_text(utc_ntz: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """A UTC wall-clock timestamp as local time text dd.MM.yyyy HH:mm:ss; null gives an em dash.

    The conversion works on zone-free timestamps, so the session time zone plays no part and
    daylight saving time is applied by the zone rules.
    """
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), _c(utc_ntz))
    return F.coalesce(F.date_format(local, "dd.MM.yyyy HH:mm:ss"), F.lit(EM_DASH))


def epoch_millis_to_utc(ms: Column | str) -> Column:
    """Epoch milliseconds as a UTC wall-clock timestamp without zone."""
    return F.timestamp_add("MILLISECOND", _c(ms), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def round_half_even(value: Column | str, digits: int) -> Column:
    """Round halves to even. Tenths use rint(x * 10) / 10 so that a binary tie rounds as shown."""
    v = _c(value)
    if digits > 0:
        scale = float(10 ** digits)
        return F.rint(v * scale) / scale
    return F.bround(v, digits)


def shortest_decimal(value: Column | str) -> Column:
    """The shortest decimal text of a double, without a trailing '.0' (49.5, 6, 49.400001)."""
    v = _c(value)
    plain = F.regexp_replace(F.regexp_replace(v.cast("decimal(38,17)").cast("string"), r"0+$", ""), r"\.$", "")
    return F.when(v.isNull(), F.lit(None)).otherwise(
        F.coalesce(plain, F.regexp_replace(v.cast("string"), r"\.0$", "")))


def na_text(value: Column | str) -> Column:
    """Text of a value, or NA when it is null."""
    return F.coalesce(_c(value).cast("string"), F.lit("NA"))


def map_link(lat_text: Column, lon_text: Column) -> Column:
    """Map URL with a marker at zoom 18, from coordinate texts."""
    return F.concat(F.lit("https://www.openstreetmap.org/?mlat="), lat_text, F.lit("&mlon="), lon_text,
                    F.lit("#map=18/"), lat_text, F.lit("/"), lon_text)


def hotspot_size(accidents: Column | str) -> Column:
    """Marker size of a hotspot on the map: min(3 + 0.6 * accidents, 12)."""
    return F.least(F.lit(3.0) + F.lit(0.6) * _c(accidents), F.lit(12.0))


def hotspot_label(rank: Column | str, accidents: Column | str, bike: Column | str, pedestrian: Column | str,
                  top_type: Column | str, years: Column | str) -> Column:
    """Plain-text map label of a hotspot, one fact per line; a null prints as NA."""
    return F.concat_ws(
        "\n",
        F.concat(F.lit("Schwerpunkt "), na_text(rank)),
        F.concat(na_text(accidents), F.lit(" Unfälle")),
        F.concat(F.lit("davon Rad: "), na_text(bike), F.lit(", Fuß: "), na_text(pedestrian)),
        F.concat(F.lit("Häufigster Typ: "), na_text(top_type)),
        F.concat(F.lit("Jahre: "), na_text(years)),
    )


def grid_cell_label(accidents: Column | str) -> Column:
    """Plain-text map label of a grid cell: its accident count."""
    return F.concat(na_text(accidents), F.lit(" Unfälle"))

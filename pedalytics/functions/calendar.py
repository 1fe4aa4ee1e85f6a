"""Calendar columns, period keys and period anchors of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# German month names, January to December.
MONTH_NAMES = ["Januar", "Februar", "März", "April", "Mai", "Juni", "Juli", "August",
               "September", "Oktober", "November", "Dezember"]
# German month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mär", "Apr", "Mai", "Jun", "Jul", "Aug", "Sep", "Okt", "Nov", "Dez"]


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month(day: Column | str) -> Column:
    """'YYYY-MM'."""
    return F.date_format(_c(day), "yyyy-MM")


def month_day(day: Column | str) -> Column:
    """'MM-DD', the key that matches a calendar date across years."""
    return F.date_format(_c(day), "MM-dd")


def quarter_label(day: Column | str) -> Column:
    """'YYYY Qn'."""
    d = _c(day)
    return F.format_string("%d Q%d", F.year(d), F.quarter(d))


def month_name(day: Column | str) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(_c(day)))


def month_abbreviation(day: Column | str) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.month(_c(day)))


def quarter_start(day: Column | str) -> Column:
    return F.trunc(_c(day), "quarter")


def month_start(day: Column | str) -> Column:
    return F.trunc(_c(day), "month")


def quarter_midpoint(day: Column | str) -> Column:
    """Plotting anchor of a quarter: its first day plus 45 days."""
    return F.date_add(quarter_start(day), 45)


def month_midpoint(day: Column | str) -> Column:
    """Plotting anchor of a month: its first day plus 14 days."""
    return F.date_add(month_start(day), 14)


def with_calendar(df, day: str = "day"):
    """Adds year, quarter, month, day of month and day of year of ``day``."""
    d = F.col(day)
    return df.withColumns({
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "day_of_month": F.dayofmonth(d),
        "doy": F.dayofyear(d),
    })

"""Counting-station analytics: period totals, year-over-year comparisons, rankings, matrices.

Every operator works on *readings* (station, ts, day, riders, lat, lon) and computes all stations
in one pass. Raw readings are aggregated once, per station and day, map-side combined before the
shuffle; everything after that works on per-station daily rows. A station has at most one such row
per calendar day, so windows partitioned by station stay small however many raw rows a station
holds.

Two kinds of sum occur. Totals over days with readings drop null counts first, so a day or period
whose counts are all null disappears. Report cells (a chosen month, the monthly matrix, one month
across years) keep such a group with total 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.functions import calendar as cal
from pedalytics.functions.formatting import german_date, german_integer, round_half_even
from pedalytics.operators.numbering import dense_number, row_number_global
from pedalytics.session import shared_dir

DateLike = dt.date | str


def _date(value: DateLike) -> Column:
    return F.lit(str(value)).cast("date")


def _ts_start(value: DateLike) -> Column:
    return F.lit(f"{value} 00:00:00").cast("timestamp_ntz")


# ---------------------------------------------------------------- readings and filters

def join_stations(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Facts joined to the station dimension; facts of unknown stations drop out.

    The station name is taken as stored, so two station ids with one name form one station in
    every later grouping. No broadcast hint is given: Spark broadcasts the dimension when its
    measured size is under the broadcast threshold and falls back to a sort-merge join otherwise.
    """
    dim = stations.select("station_id", "station", "lat", "lon")
    return (facts.select("station_id", "ts", "riders")
            .join(dim, "station_id")
            .select("station", "ts", F.to_date("ts").alias("day"), "riders", "lat", "lon"))


def day_readings(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings condensed to one row per station id and day, for everything that adds up whole days.

    ``riders`` is the sum of the day's counts, null when all are null, and ``ts`` the start of the day.
    Facts are added up by their numeric id in the scanning tasks, so only day rows are joined to the
    station dimension and grouped by name.
    """
    days = facts.groupBy("station_id", F.to_date("ts").alias("day")).agg(F.sum("riders").alias("riders"))
    return join_stations(days.withColumn("ts", F.col("day").cast("timestamp_ntz")), stations)


def drop_missing_counts(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("riders").isNotNull())


def filter_station(readings: DataFrame, station: str) -> DataFrame:
    """One station by exact name; an unknown name gives an empty frame with the same schema."""
    return readings.where(F.col("station") == F.lit(station))


def filter_date_range(readings: DataFrame, start: DateLike | None = None, end: DateLike | None = None) -> DataFrame:
    """Both ends inclusive and compared as dates, so the whole end day counts.

    The bounds are applied to ``ts`` as a half-open timestamp range, which reaches the Parquet scan
    as a pushed filter; the same bound on ``to_date(ts)`` could not be pushed.
    """
    out = readings
    if start is not None:
        out = out.where(F.col("ts") >= _ts_start(start))
    if end is not None:
        out = out.where(F.col("ts") < F.timestamp_add("DAY", F.lit(1), _ts_start(end)))
    return out


def filter_trailing_months(readings: DataFrame, as_of: DateLike, months: int = 24) -> DataFrame:
    """Keeps days on or after ``as_of`` minus ``months`` months (month end clamped); no upper bound."""
    cut = F.add_months(_date(as_of), -months)
    return readings.where(F.col("ts") >= F.to_timestamp_ntz(F.date_format(cut, "yyyy-MM-dd")))


def exclude_current_month(readings: DataFrame, as_of: DateLike) -> DataFrame:
    """Drops the calendar month that contains ``as_of``; the same month of other years stays."""
    return readings.where(F.trunc("day", "month") != F.trunc(_date(as_of), "month"))


# ---------------------------------------------------------------- the per-day base

def day_summary(readings: DataFrame) -> DataFrame:
    """Per station and day: total of non-null counts (null when none), non-null and all rows.

    This is the only aggregation over raw readings; Spark combines it map-side, so the shuffle
    carries at most one row per station, day and input partition.
    """
    return readings.groupBy("station", "day").agg(
        F.sum("riders").alias("total"),
        F.count("riders").alias("non_null"),
        F.count(F.lit(1)).alias("rows"),
    )


def daily_totals(readings: DataFrame) -> DataFrame:
    """Sum per station and day of non-null counts; a day with only null counts has no row."""
    return drop_missing_counts(readings).groupBy("station", "day").agg(F.sum("riders").alias("total"))


def with_anchors(days: DataFrame) -> DataFrame:
    """Adds per station the latest day with a non-null count (latest) and with any reading.

    A window over the station's day rows, not a self-join: the daily aggregate is computed once,
    and a station has at most one row per calendar day, so each window partition stays small.
    """
    w = Window.partitionBy("station")
    return days.withColumns({
        "latest": F.max(F.when(F.col("non_null") > 0, F.col("day"))).over(w),
        "latest_any": F.max("day").over(w),
    })


def _cutoff(latest: Column) -> Column:
    """Day-of-year limit: the latest day is treated as incomplete, but never below 1 January."""
    return F.greatest(F.dayofyear(latest) - 1, F.lit(1))


# ---------------------------------------------------------------- period totals

def yearly_totals(readings: DataFrame) -> DataFrame:
    """Sum per station and calendar year, the running year included as it stands."""
    return (drop_missing_counts(readings)
            .groupBy("station", F.year("day").alias("year"))
            .agg(F.sum("riders").alias("total")))


def quarterly_totals(readings: DataFrame) -> DataFrame:
    """Sum per station and quarter with quarter start, plotting midpoint and 'YYYY Qn' label."""
    q = (drop_missing_counts(readings)
         .groupBy("station", cal.quarter_start("day").alias("quarter_start"))
         .agg(F.sum("riders").alias("total")))
    return q.select("station", "quarter_start", F.date_add("quarter_start", 45).alias("midpoint"),
                    cal.quarter_label("quarter_start").alias("label"), "total")


def monthly_totals(readings: DataFrame, as_of: DateLike) -> DataFrame:
    """Sum per station and month, leaving out the month that contains ``as_of``."""
    m = (exclude_current_month(drop_missing_counts(readings), as_of)
         .groupBy("station", cal.month_start("day").alias("month_start"))
         .agg(F.sum("riders").alias("total")))
    return m.select("station", "month_start", F.date_add("month_start", 14).alias("midpoint"),
                    cal.year_month("month_start").alias("year_month"),
                    cal.month_name("month_start").alias("month_name"),
                    cal.month_abbreviation("month_start").alias("month_abbr"), "total")


# ---------------------------------------------------------------- overview and choices

def station_coverage(readings: DataFrame) -> DataFrame:
    """Per station: first and last day and the number of readings, null counts included."""
    cov = readings.groupBy("station").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("readings"))
    ranked = row_number_global(cov, [F.col("station").asc()], "rank")
    return ranked.select("station", "first_day", "last_day", "readings", F.col("rank").cast("int"))


def overview(readings: DataFrame) -> DataFrame:
    """One row: distinct station names (a null name counts as one more), latest day, readings."""
    o = readings.agg(
        (F.count_distinct("station") + F.max(F.col("station").isNull().cast("int")).cast("long")).alias("stations"),
        F.max("day").alias("latest_day"),
        F.count(F.lit(1)).alias("readings"),
    )
    return o.select(F.coalesce("stations", F.lit(0).cast("long")).alias("stations"), "latest_day", "readings",
                    german_date("latest_day").alias("latest_text"),
                    german_integer("readings").alias("readings_text"))


def data_freshness(facts: DataFrame) -> DataFrame:
    """Latest counted hour over all facts, whatever the count or station; nulls on empty input."""
    return facts.agg(F.max("ts").alias("latest_ts")).select("latest_ts", F.to_date("latest_ts").alias("latest_day"))


def distinct_sites(sites: DataFrame) -> DataFrame:
    """Distinct (station, lat, lon) compared exactly; positions = distinct rows per station text."""
    d = sites.select("station", "lat", "lon").distinct().alias("d")
    per_station = d.groupBy("station").agg(F.count(F.lit(1)).alias("positions")).alias("p")
    return d.join(per_station, F.col("d.station").eqNullSafe(F.col("p.station"))).select(
        F.col("d.station").alias("station"), "lat", "lon", "positions")


def reading_sites(readings: DataFrame) -> DataFrame:
    """Distinct station positions of the joined readings with their reading counts."""
    return readings.groupBy("station", "lat", "lon").agg(F.count(F.lit(1)).alias("readings"))


def station_choices(readings: DataFrame, preferred: str | None) -> DataFrame:
    """Sorted station names; the default is ``preferred`` when present, else the first name."""
    names = row_number_global(readings.select("station").distinct(), [F.col("station").asc()], "position")
    has_pref = preferred is not None and names.where(F.col("station") == F.lit(preferred)).limit(1).count() > 0
    flagged = names
    is_default = (F.col("station") == F.lit(preferred)) if has_pref else (F.col("position") == 1)
    return flagged.select(F.col("position").cast("int"), "station", F.coalesce(is_default, F.lit(False)).alias("is_default"))


def month_choices(readings: DataFrame) -> DataFrame:
    """Distinct 'YYYY-MM' of the readings, position 1 the newest."""
    months = readings.select(cal.year_month("day").alias("year_month")).distinct()
    return row_number_global(months, [F.col("year_month").desc()], "position").select(
        F.col("position").cast("int"), "year_month")


def calendar_keys(facts: DataFrame) -> DataFrame:
    """Calendar columns and period labels of every distinct reading day."""
    days = facts.select(F.to_date("ts").alias("day")).distinct().where(F.col("day").isNotNull())
    d = F.col("day")
    return days.select(
        d, F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"), F.dayofyear(d).alias("doy"),
        cal.year_month(d).alias("year_month"), cal.month_day(d).alias("month_day"),
        cal.quarter_label(d).alias("quarter_label"), cal.month_name(d).alias("month_name"),
        cal.quarter_start(d).alias("quarter_start"), cal.month_start(d).alias("month_start"),
        german_date(d).alias("day_text"), F.date_format(d, "dd.MM.").alias("short_text"),
    )


# ---------------------------------------------------------------- year over year

def _ytd_rows(readings: DataFrame, anchor: str = "non_null") -> DataFrame:
    """Per station and year: total up to the cutoff day of year, and whether any reading counts."""
    latest = F.col("latest") if anchor == "non_null" else F.col("latest_any")
    days = (with_anchors(day_summary(readings)).where(F.col("non_null") > 0)
            .withColumns({"anchor": latest}).withColumn("cutoff_doy", _cutoff(F.col("anchor"))))
    in_cut = F.dayofyear("day") <= F.col("cutoff_doy")
    return days.groupBy("station", F.year("day").alias("year"), "anchor", "cutoff_doy").agg(
        F.sum(F.when(in_cut, F.col("total"))).alias("total"), F.count_if(in_cut).alias("days_in_cut"))


def same_period_rows(readings: DataFrame, anchor: str = "non_null") -> DataFrame:
    """Readings whose day of year lies on or before each station's cutoff, in every year.

    The cutoff is max(day-of-year(latest) - 1, 1) of the station's latest day (with a non-null count,
    or with any reading for ``anchor='any_row'``). The latest days are one small per-station
    aggregate joined back to the readings, so raw rows are never grouped by station.
    """
    latest = (F.max(F.when(F.col("riders").isNotNull(), F.col("day"))) if anchor == "non_null"
              else F.max("day")).alias("latest")
    cut = readings.groupBy("station").agg(latest).select("station", _cutoff(F.col("latest")).alias("cutoff_doy"))
    return (readings.join(cut, "station")
            .where(F.dayofyear("day") <= F.col("cutoff_doy")).drop("cutoff_doy"))


def year_to_date_totals(readings: DataFrame, anchor: str = "non_null") -> DataFrame:
    """Per station and year, the total up to the same day of year as the station's latest day.

    ``anchor='non_null'`` takes the latest day with a non-null count; ``'any_row'`` the latest day
    with any reading. The cutoff is max(day-of-year(latest) - 1, 1), so in a leap year day 60 is
    29 February and other years end on 1 March. The facts are aggregated once per station and day.
    """
    rows = _ytd_rows(readings, anchor).where(F.col("days_in_cut") > 0)
    return rows.select("station", "year", "total", (F.col("year") == F.year("anchor")).alias("is_current"),
                       F.col("cutoff_doy").cast("int"), F.date_sub("anchor", 1).alias("ref_date"))


def ytd_leaders(readings: DataFrame) -> DataFrame:
    """Per station: this year's year-to-date total against every earlier year's, and who leads.

    One row per station and year comes out of the daily aggregate; the comparison is a window
    over a station's years, so the facts are read once.
    """
    rows = _ytd_rows(readings).withColumn("current_year", F.year("anchor"))
    w = Window.partitionBy("station")
    is_cur = F.col("year") == F.col("current_year")
    earlier = (F.col("year") < F.col("current_year")) & (F.col("days_in_cut") > 0)
    rows = rows.withColumns({
        "current_total": F.coalesce(F.max(F.when(is_cur & (F.col("days_in_cut") > 0), F.col("total"))).over(w), F.lit(0.0)),
        "best": F.max(F.when(earlier, F.struct("total", "year"))).over(w),
    })
    rows = rows.withColumn("years_behind", F.count_if(earlier & (F.col("total") > F.col("current_total"))).over(w))
    return rows.where(is_cur).select(
        "station", "current_year", "current_total",
        F.col("best.year").alias("best_other_year"), F.col("best.total").alias("best_other_total"),
        "years_behind", (F.col("years_behind") == 0).alias("leads"))


def _running(daily: DataFrame) -> DataFrame:
    w = Window.partitionBy("station", "year").orderBy("doy").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative", F.sum("daily").over(w))


def cumulative_by_year(readings: DataFrame) -> DataFrame:
    """Running sum of daily totals through each year, restarting on 1 January; gaps give no row."""
    d = daily_totals(readings).select("station", F.year("day").alias("year"), F.dayofyear("day").alias("doy"),
                                      F.col("total").alias("daily"))
    return _running(d).select("station", "year", "doy", "daily", "cumulative")


def cumulative_to_date(readings: DataFrame, anchor: str = "non_null") -> DataFrame:
    """The running sums of :func:`cumulative_by_year` cut at the same day of year in every year."""
    latest = F.col("latest") if anchor == "non_null" else F.col("latest_any")
    d = (with_anchors(day_summary(readings)).where(F.col("non_null") > 0)
         .select("station", F.year("day").alias("year"), F.dayofyear("day").alias("doy"),
                 F.col("total").alias("daily"), _cutoff(latest).alias("cutoff_doy"))
         .where(F.col("doy") <= F.col("cutoff_doy")))
    return _running(d).select("station", "year", "doy", "daily", "cumulative", F.col("cutoff_doy").cast("int"))


def rank_years(cumulative: DataFrame) -> DataFrame:
    """Adds year_rank: years of a station by the maximum of their running sum, ties to the earlier year.

    Two windows over the station's rows (at most one per day): the peak per year, then a dense
    rank of (peak, year) per station, so no join back is needed.
    """
    peak = cumulative.withColumn("_peak", F.max("cumulative").over(Window.partitionBy("station", "year")))
    w = Window.partitionBy("station").orderBy(F.col("_peak").desc(), F.col("year").asc())
    return peak.withColumn("year_rank", F.dense_rank().over(w).cast("int")).drop("_peak")


def station_year_ranking(readings: DataFrame) -> DataFrame:
    """Full-year totals ranked per station, ties to the earlier year; the running year flagged."""
    days = with_anchors(day_summary(readings)).where(F.col("non_null") > 0)
    y = days.groupBy("station", F.year("day").alias("year"), F.year("latest").alias("latest_year")).agg(
        F.sum("total").alias("total"))
    w = Window.partitionBy("station").orderBy(F.col("total").desc(), F.col("year").asc())
    return y.select("station", "year", "total", F.row_number().over(w).cast("int").alias("rank"),
                    (F.col("year") == F.col("latest_year")).alias("is_latest"))


def _date_of(year: Column, like: Column) -> Column:
    """The date with the month and day of ``like`` in ``year``; null when it does not exist."""
    return F.try_to_date(F.format_string("%04d-%02d-%02d", year, F.month(like), F.dayofmonth(like)), "yyyy-MM-dd")


def last_days_by_year(readings: DataFrame, days: int = 14) -> DataFrame:
    """Daily totals of the last ``days`` calendar days and of the same dates in every other year.

    The window ends on the station's latest day with a total, inclusive, and is matched on MM-DD
    within each calendar year, so across New Year one year holds its December at the low positions
    and its January at the high ones. The position follows from date arithmetic on each day row
    (the day's MM-DD placed in the latest day's year or the year before), so no join is needed.
    """
    if not 1 <= days <= 365:
        raise ValueError("days must lie in 1..365 so that MM-DD keys stay unique")
    daily = with_anchors(day_summary(readings)).where(F.col("non_null") > 0)
    latest = F.col("latest")
    start = F.date_sub(latest, days - 1)

    def position(candidate: Column) -> Column:
        return F.when(candidate.between(start, latest), F.datediff(candidate, start) + 1)

    pos = F.coalesce(position(_date_of(F.year(latest), F.col("day"))),
                     position(_date_of(F.year(latest) - 1, F.col("day"))))
    return (daily.select("station", F.year("day").alias("year"), "day", pos.cast("int").alias("position"),
                         "total").where(F.col("position").isNotNull()))


def rank_years_by_last_value(window: DataFrame) -> DataFrame:
    """Adds last_value (total at a year's highest present position), year_rank and the peak.

    Windows over a station's window rows (at most ``days`` per year), no join back.
    """
    by_year = Window.partitionBy("station", "year")
    by_station = Window.partitionBy("station")
    out = window.withColumns({"last_value": F.max_by("total", "position").over(by_year),
                              "peak": F.max("total").over(by_station)})
    rank = Window.partitionBy("station").orderBy(F.col("last_value").desc(), F.col("year").desc())
    return out.withColumn("year_rank", F.dense_rank().over(rank).cast("int"))


def month_across_years(readings: DataFrame, month: int) -> DataFrame:
    """One calendar month summed per station and year.

    If ``month`` is the month of the station's latest reading (null counts included), every year is
    cut at the day before that reading's day of month; a latest reading on the 1st leaves nothing.
    A year whose counted readings are all null has total 0.
    """
    if not 1 <= month <= 12:
        raise ValueError("month must lie in 1..12")
    days = with_anchors(day_summary(readings)).where(F.month("day") == F.lit(month))
    cut = F.when(F.month("latest_any") == F.lit(month), F.dayofmonth("latest_any") - 1)
    j = days.withColumn("cut_day", cut)
    kept = j.where(F.col("cut_day").isNull() | (F.dayofmonth("day") <= F.col("cut_day")))
    return kept.groupBy("station", F.year("day").alias("year"), "cut_day").agg(
        F.coalesce(F.sum("total"), F.lit(0.0)).alias("total")).select(
        "station", "year", "total", F.col("cut_day").cast("int"))


# ---------------------------------------------------------------- station comparisons

def _month_bounds(year_month: str) -> tuple[dt.date, dt.date]:
    y, m = (int(p) for p in year_month.split("-"))
    first = dt.date(y, m, 1)
    nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
    return first, nxt - dt.timedelta(days=1)


def station_month_ranking(readings: DataFrame, year_month: str) -> DataFrame:
    """Stations by their total in one month, descending, ties by name; exact and to thousands."""
    first, last = _month_bounds(year_month)
    t = (filter_date_range(readings, first, last).groupBy("station")
         .agg(F.coalesce(F.sum("riders"), F.lit(0.0)).alias("total")))
    r = row_number_global(t, [F.col("total").desc(), F.col("station").asc()], "rank")
    return r.select("station", "total", round_half_even("total", -3).alias("rounded"), F.col("rank").cast("int"))


def compare_stations_total(readings: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Sum per station over an inclusive date range, largest first, ties by name."""
    t = (drop_missing_counts(filter_date_range(readings, start, end))
         .groupBy("station").agg(F.sum("riders").alias("total")))
    r = row_number_global(t, [F.col("total").desc(), F.col("station").asc()], "rank")
    return r.select("station", "total", F.col("rank").cast("int"))


def compare_stations_by_year(readings: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    return (drop_missing_counts(filter_date_range(readings, start, end))
            .groupBy("station", F.year("day").alias("year")).agg(F.sum("riders").alias("total")))


def compare_stations_by_month(readings: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Sum per station and 'YYYY-MM'; period_index numbers the output's months oldest first."""
    t = (drop_missing_counts(filter_date_range(readings, start, end))
         .groupBy("station", cal.year_month("day").alias("year_month")).agg(F.sum("riders").alias("total")))
    # numbering reads its input twice, which would mean all readings
    shared_dir(readings.sparkSession)
    t = dense_number(t.checkpoint(eager=True), "year_month", "period_index")
    return t.select("station", "year_month", F.col("period_index").cast("int"), "total")


def monthly_cells(readings: DataFrame, as_of: DateLike, months: int = 24) -> DataFrame:
    """Totals per station and month of the trailing months, from one pass over the readings."""
    shared_dir(readings.sparkSession)
    kept = filter_trailing_months(readings, as_of, months)
    return (kept.groupBy("station", cal.year_month("day").alias("year_month")).agg(F.sum("riders").alias("total"))
            .checkpoint(eager=True))


def monthly_matrix_months(cells: DataFrame) -> list[str]:
    """The matrix's month columns, newest first: every month with a kept reading.

    The list is bounded by the calendar span of the data after the trailing-months filter, so it
    is collected; it fixes the pivot's columns and saves Spark a pass to find them.
    """
    return sorted((r["year_month"] for r in cells.select("year_month").distinct().collect()), reverse=True)


def monthly_matrix(readings: DataFrame, as_of: DateLike, months: int = 24,
                   cells: DataFrame | None = None) -> DataFrame:
    """Station by month totals over the trailing months, in long form with col_index 1 = newest.

    Every station with a kept reading gets every month column; a cell without non-null counts is 0.
    Totals are rounded half to even to thousands.
    """
    cells = cells or monthly_cells(readings, as_of, months)
    columns = monthly_matrix_months(cells)
    # one map of month totals per station, bounded by the number of month columns
    per_station = cells.groupBy("station").agg(
        F.map_from_entries(F.collect_list(F.struct("year_month", "total"))).alias("m"))
    cols = F.array(*[F.lit(c) for c in columns] or [F.lit(None).cast("string")])
    grid = per_station.select("station", "m", F.posexplode(cols).alias("i0", "year_month")).where(
        F.col("year_month").isNotNull())
    return grid.select("station", "year_month", (F.col("i0") + 1).cast("int").alias("col_index"),
                       round_half_even(F.coalesce(F.try_element_at("m", F.col("year_month")), F.lit(0.0)), -3).alias("total"))


def monthly_matrix_wide(cells: DataFrame) -> DataFrame:
    """The same matrix as one row per station and one column per month, newest first."""
    columns = monthly_matrix_months(cells)
    wide = cells.groupBy("station").pivot("year_month", columns).agg(F.first("total"))
    return wide.select("station", *[round_half_even(F.coalesce(F.col(f"`{c}`"), F.lit(0.0)), -3).alias(c) for c in columns])


def raw_series(readings: DataFrame, station: str, start: DateLike | None = None,
               end: DateLike | None = None) -> DataFrame:
    """One station's unaggregated readings in time order, null counts and repeats kept.

    seq numbers rows by ts, ties by count with nulls last. A station may hold a large share of all
    rows, so the numbering is range partitioned rather than run in one task.
    """
    rows = filter_date_range(filter_station(readings, station), start, end).select("station", "ts", "day", "riders")
    seq = row_number_global(rows, [F.col("ts").asc(), F.col("riders").asc_nulls_last()], "seq")
    return seq.select("seq", "station", "ts", "day", "riders")

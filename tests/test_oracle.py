"""Every job against its reference SQL, run in DuckDB over the same Parquet tables."""

import os

import pytest

from compare import assert_same, duck, sf_dir
from pedalytics.plans import accidents, counters, hotspots, patterns, quality, refresh, safety

JOBS = [
    (counters, "year_to_date_comparison", "YEAR_TO_DATE_TOTALS_SQL"),
    (counters, "ytd_leaders", "YTD_LEADERS_SQL"),
    (counters, "cumulative_by_year", "CUMULATIVE_BY_YEAR_SQL"),
    (counters, "cumulative_year_comparison", "CUMULATIVE_YEAR_COMPARISON_SQL"),
    (counters, "cumulative_to_date_any_anchor", "CUMULATIVE_TO_DATE_ANY_ANCHOR_SQL"),
    (counters, "station_year_ranking", "STATION_YEAR_RANKING_SQL"),
    (counters, "recent_days_comparison", "RECENT_DAYS_COMPARISON_SQL"),
    (counters, "month_across_years", "MONTH_ACROSS_YEARS_SQL"),
    (counters, "daily_totals", "DAILY_TOTALS_SQL"),
    (counters, "yearly_totals", "YEARLY_TOTALS_SQL"),
    (counters, "quarterly_totals", "QUARTERLY_TOTALS_SQL"),
    (counters, "monthly_totals", "MONTHLY_TOTALS_SQL"),
    (counters, "station_overview_panel", "STATION_OVERVIEW_PANEL_SQL"),
    (counters, "data_freshness", "DATA_FRESHNESS_SQL"),
    (counters, "station_coverage", "STATION_COVERAGE_SQL"),
    (counters, "distinct_sites", "DISTINCT_SITES_SQL"),
    (counters, "reading_sites", "READING_SITES_SQL"),
    (counters, "station_choices", "STATION_CHOICES_SQL"),
    (counters, "month_choices", "MONTH_CHOICES_SQL"),
    (counters, "calendar_keys", "CALENDAR_KEYS_SQL"),
    (counters, "station_month_ranking", "STATION_MONTH_RANKING_SQL"),
    (counters, "compare_stations_total", "COMPARE_STATIONS_TOTAL_SQL"),
    (counters, "compare_stations_by_year", "COMPARE_STATIONS_BY_YEAR_SQL"),
    (counters, "compare_stations_by_month", "COMPARE_STATIONS_BY_MONTH_SQL"),
    (counters, "monthly_matrix_report", "MONTHLY_MATRIX_REPORT_SQL"),
    (counters, "raw_series", "RAW_SERIES_SQL"),
    (accidents, "accident_ingest", "ACCIDENT_INGEST_SQL"),
    (accidents, "filter_accidents", "FILTER_ACCIDENTS_SQL"),
    (accidents, "accident_facets", "ACCIDENT_FACETS_SQL"),
    (accidents, "accident_map_points", "ACCIDENT_MAP_POINTS_SQL"),
    (accidents, "fatal_accident_report", "FATAL_ACCIDENT_REPORT_SQL"),
    (accidents, "grid_density", "GRID_DENSITY_SQL"),
    (accidents, "grid_density_by_year", "GRID_DENSITY_BY_YEAR_SQL"),
    (accidents, "heat_density", "HEAT_DENSITY_SQL"),
    (accidents, "project_meters", "PROJECT_METERS_SQL"),
    (accidents, "street_rates", "STREET_RATES_SQL"),
    (accidents, "road_class_rates", "ROAD_CLASS_RATES_SQL"),
    (accidents, "district_accidents", "DISTRICT_ACCIDENTS_SQL"),
    (accidents, "top_streets", "TOP_STREETS_SQL"),
    (accidents, "join_street_assignment", "JOIN_STREET_ASSIGNMENT_SQL"),
    (accidents, "top_streets_by_group", "TOP_STREETS_BY_GROUP_SQL"),
    (accidents, "top_streets_by_year", "TOP_STREETS_BY_YEAR_SQL"),
    (accidents, "top_streets_report", "TOP_STREETS_REPORT_SQL"),
    (accidents, "top_street_geometry", "TOP_STREET_GEOMETRY_SQL"),
    (accidents, "street_info_ingest", "STREET_INFO_INGEST_SQL"),
    (accidents, "street_geometry_ingest", "STREET_GEOMETRY_INGEST_SQL"),
    (accidents, "assign_streets", "ASSIGN_STREETS_SQL"),
    (hotspots, "dbscan", "DBSCAN_SQL"),
    (hotspots, "neighbor_pairs", "NEIGHBOR_PAIRS_SQL"),
    (hotspots, "hotspot_summary", "HOTSPOT_SUMMARY_SQL"),
    (hotspots, "rank_hotspots", "RANK_HOTSPOTS_SQL"),
    (hotspots, "hotspot_year_counts", "HOTSPOT_YEAR_COUNTS_SQL"),
    (hotspots, "hotspot_streets", "HOTSPOT_STREETS_SQL"),
    (hotspots, "hotspots_by_group", "HOTSPOTS_BY_GROUP_SQL"),
    (hotspots, "hotspot_parameter_sweep", "HOTSPOT_PARAMETER_SWEEP_SQL"),
    (hotspots, "accident_hotspot_report", "ACCIDENT_HOTSPOT_REPORT_SQL"),
    (hotspots, "hotspot_markers", "HOTSPOT_MARKERS_SQL"),
    (accidents, "grid_cell_markers", "GRID_CELL_MARKERS_SQL"),
    (refresh, "assign_row_ids", "ASSIGN_ROW_IDS_SQL"),
    (refresh, "parse_reading_cells", "PARSE_READING_CELLS_SQL"),
    (refresh, "union_batches", "UNION_BATCHES_SQL"),
    (quality, "readings_deduplicated", "READINGS_DEDUPLICATED_SQL"),
    (quality, "sensor_fault_report", "SENSOR_FAULT_REPORT_SQL"),
    (quality, "station_gaps", "STATION_GAPS_SQL"),
    (quality, "accident_year_comparison", "ACCIDENT_YEAR_COMPARISON_SQL"),
    (quality, "corrected_totals_report", "CORRECTED_TOTALS_REPORT_SQL"),
    (quality, "revised_totals_report", "REVISED_TOTALS_REPORT_SQL"),
    (patterns, "station_hour_profile", "STATION_HOUR_PROFILE_SQL"),
    (patterns, "cycling_trend_index", "CYCLING_TREND_INDEX_SQL"),
    (safety, "counter_exposure_report", "COUNTER_EXPOSURE_REPORT_SQL"),
    (safety, "street_assignment_audit", "STREET_ASSIGNMENT_AUDIT_SQL"),
    (safety, "severity_risk_report", "SEVERITY_RISK_REPORT_SQL"),
    (safety, "junction_accident_report", "JUNCTION_ACCIDENT_REPORT_SQL"),
    (refresh, "latest_job_run", "LATEST_JOB_RUN_SQL"),
    (refresh, "run_status", "RUN_STATUS_SQL"),
]

# Jobs that keep state get a fresh folder of their own in every test.
STATEFUL = [
    (refresh, "snapshot_refresh", "SNAPSHOT_REFRESH_SQL"),
    (refresh, "incremental_refresh", "INCREMENTAL_REFRESH_SQL"),
    (refresh, "stream_daily_totals", "STREAM_DAILY_TOTALS_SQL"),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    d = sf_dir(request.param)
    if not os.path.isdir(d):
        pytest.skip(f"no data folder {d}")
    return d, duck(d)


@pytest.mark.parametrize("module,job,sql", JOBS, ids=[j for _, j, _ in JOBS])
def test_job_matches_sql(spark, folder, module, job, sql):
    d, con = folder
    assert_same(getattr(module, job)(spark, d), con, getattr(module, sql))


@pytest.mark.parametrize("module,job,sql", STATEFUL, ids=[j for _, j, _ in STATEFUL])
def test_stateful_job_matches_sql(spark, folder, scratch, module, job, sql):
    d, con = folder
    assert_same(getattr(module, job)(spark, d, target=f"{scratch}/state"), con, getattr(module, sql))


def test_fallback_rows_match_live_join(spark, folder, scratch):
    d, con = folder
    df = refresh.readings_load_with_fallback(spark, d, snapshot=f"{scratch}/none")
    assert df.select("data_source").distinct().collect()[0][0] == "live"
    assert_same(df.drop("data_source"), con, refresh.SNAPSHOT_REFRESH_SQL)


def test_fixed_month_variant(spark, folder):
    d, con = folder
    assert_same(counters.month_across_years(spark, d, month=6), con, counters.month_across_years_sql(6))

"""Every job on a data folder whose tables hold no rows: empty results, never an error."""

import pytest

from pedalytics.plans import accidents, counters, hotspots, patterns, quality, refresh, safety
from pedalytics.schemas import TABLES

NO_ROWS_ALLOWED_TO_FAIL = {
    # publishing an empty snapshot is refused on purpose
    "snapshot_refresh",
    # with no snapshot and an empty live join, no source can be used
    "readings_load_with_fallback",
}

JOBS = {
    name: getattr(module, name)
    for module in (counters, accidents, hotspots, patterns, quality, refresh, safety)
    for name in dir(module)
    if not name.startswith("_") and name.islower() and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and name not in {"readings", "selected", "state_dir", "month_across_years_sql", "revised_totals_sql", "dbscan_ctes"}
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("empty"))
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{d}/{name}.parquet")
    return d


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_on_empty_tables(spark, empty_dir, tmp_path, name):
    job = JOBS[name]
    kwargs = {"target": str(tmp_path / "state")} if name in {"snapshot_refresh", "incremental_refresh",
                                                            "stream_daily_totals"} else {}
    if name in NO_ROWS_ALLOWED_TO_FAIL:
        with pytest.raises(Exception):
            job(spark, empty_dir, **kwargs).collect()
        return
    rows = job(spark, empty_dir, **kwargs).collect()
    if name in {"station_overview_panel", "data_freshness"}:
        assert len(rows) == 1
    elif name == "hotspot_parameter_sweep":
        # one row per setting, every count zero
        assert len(rows) == 20
        assert all(r["clusters"] == r["core"] == r["border"] == r["noise"] == r["largest"] == 0 for r in rows)
    else:
        assert rows == []

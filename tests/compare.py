"""Order-free comparison of a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLE_NAMES = ["count_facts", "stations", "sites", "reading_cells", "accidents", "street_info",
               "street_geometry", "street_assignment", "job_runs", "run_events"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _num(f: float, digits: int) -> str:
    """Nine significant digits, and at most ``digits`` places after the point."""
    return f"{float(f'{f:.9g}'):.{digits}f}"


def _norm(v, digits: int):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return (2, "nan")
        return (2, _num(f, digits))
    if isinstance(v, int):
        return (2, _num(float(v), digits))
    if isinstance(v, dt.datetime):
        return (3, v.isoformat(sep=" "))
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return (4, tuple(sorted((k, _norm(x, digits)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x, digits) for x in v))
    return (5, str(v))


def normalise(rows, digits: int = 6) -> list:
    return sorted(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(spark_df, con, sql: str, digits: int = 6) -> int:
    """Fails when the two results differ as multisets of rows; returns the row count."""
    got = normalise(spark_df.collect(), digits)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = normalise(res.fetchall(), digits)
    assert list(spark_df.columns) == names, f"columns {spark_df.columns} != {names}"
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}")
    return len(got)

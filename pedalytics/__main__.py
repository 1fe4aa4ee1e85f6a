"""Run one job over a data folder and write its result.

    python -m pedalytics hotspot_summary /data/mobility /exports/hotspots --format csv
    spark-submit --py-files pedalytics.zip pedalytics/__main__.py year_to_date_comparison \
        /data/mobility /exports/ytd

The output path must not exist yet; the result is written by all tasks in parallel.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pedalytics.plans import accidents, counters, hotspots, refresh
from pedalytics.session import build_session


def jobs() -> dict:
    """Every job of the plan modules: public functions taking (spark, data_dir, ...)."""
    found = {}
    for module in (counters, accidents, hotspots, refresh):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "data_dir"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> str:
    available = jobs()
    parser = argparse.ArgumentParser(prog="pedalytics", description="Run one job and write its result.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder with one Parquet table per input")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)
    spark = build_session(f"pedalytics-{args.job}")
    df = available[args.job](spark, args.data_dir)
    writer = df.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    return args.output


if __name__ == "__main__":
    main(sys.argv[1:])

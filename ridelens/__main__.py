"""Run any query of the library from the command line.

    python -m ridelens list
    python -m ridelens run city_stats /data/trips-folder --show 20
    python -m ridelens run daily_counts /data/trips-folder --out /data/out/daily --format parquet

``run`` reads the named Parquet tables of the data folder, runs the query and either
shows its first rows or writes all of them to ``--out``. Under spark-submit the
session comes from the submit options; run locally it starts a local session.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ridelens.plans import dashboard, ingest, planning, requests, streams

QUERY_MODULES = (dashboard, ingest, planning, requests, streams)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public query function of the plans modules, by name."""
    found = {}
    for module in QUERY_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ridelens", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query over a folder of tables")
    run.add_argument("query")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    run.add_argument("--out", help="write every row here instead of showing some")
    run.add_argument("--format", default="parquet", help="output format for --out")
    args = parser.parse_args(argv)

    queries = available_queries()
    if args.command == "list":
        for name, fn in queries.items():
            print(f"{name:32s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see 'python -m ridelens list'")
    # Jobs report what they loaded, stored and refused.
    logging.basicConfig()
    logging.getLogger("ridelens").setLevel(logging.INFO)
    session = spark or SparkSession.builder.appName(f"ridelens-{args.query}").getOrCreate()
    result = queries[args.query](session, args.data_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

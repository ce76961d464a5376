"""Run one job by name over a folder of input tables.

    python -m lakeloom event_frequency /data/tables --out /data/reports/event_frequency
    python -m lakeloom --list

Jobs are the ``<name>_query`` functions of the plan and streaming modules.
Without ``--out`` the first rows are printed; with it the result is written as
Parquet (or CSV with ``--format csv``).
"""

from __future__ import annotations

import argparse
import importlib
import sys

MODULES = (
    "lakeloom.plans.warehouse", "lakeloom.plans.exports", "lakeloom.plans.markets",
    "lakeloom.plans.documents", "lakeloom.plans.social", "lakeloom.plans.counting",
    "lakeloom.plans.wide", "lakeloom.plans.lake", "lakeloom.plans.deliveries", "lakeloom.plans.quote_pricing",
    "lakeloom.streaming.log_ingest", "lakeloom.streaming.wall_posts",
)
SUFFIX = "_query"


def jobs() -> dict:
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            if attr.endswith(SUFFIX) and callable(getattr(module, attr)):
                found[attr[: -len(SUFFIX)]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lakeloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder (see --list)")

    from lakeloom.session import build_session

    spark = build_session(f"lakeloom-{args.job}", master=args.master)
    result = available[args.job](spark, args.tables)
    if args.out and args.format == "csv":
        from lakeloom.sources.csv import write_csv

        write_csv(result, args.out, sep=",")
    elif args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=80)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

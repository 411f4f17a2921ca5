"""Command line: ``python -m lakecheck list`` and ``python -m lakecheck run JOB DATA_DIR [--out PATH]``.

``run`` starts a session (recommended settings, Spark UI off), runs the job on
the landed tables in DATA_DIR and either shows the first rows or writes the
whole result as Parquet to PATH.  Set ``spark.checkpoint.dir`` through
``--conf`` on a cluster.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from lakecheck.plans import (
    both_stores,
    daily_loads,
    feed_review,
    incremental,
    layered,
    order_history,
    quality,
    reconciliation,
    recovery,
    reporting,
    run_history,
    sales_report,
    store_sync,
    warehouse,
)
from lakecheck.sources.store import TableStore
from lakecheck.streaming import orders as order_stream
from lakecheck.streaming import runs as run_stream

MODULES = [layered, warehouse, incremental, daily_loads, recovery, store_sync, both_stores,
           order_history, sales_report, feed_review, reporting, reconciliation, quality, run_history,
           order_stream, run_stream]


def jobs() -> dict[str, Callable]:
    """Every ``<name>_job(spark, data_dir)`` function of the plan and streaming modules, by name."""
    found = {}
    for module in MODULES:
        for attr, value in vars(module).items():
            if attr.endswith("_job") and callable(value) and getattr(value, "__module__", "") == module.__name__:
                found[attr[: -len("_job")]] = value
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakecheck")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the whole result as Parquet here instead of showing rows")
    run.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    run.add_argument("--store", help="folder of stored tables that the job continues (jobs with a store only)")
    run.add_argument("--master", default="local[*]")
    run.add_argument("--conf", action="append", default=[], help="extra Spark setting KEY=VALUE")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {summary[0] if summary else ''}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'python -m lakecheck list'", file=sys.stderr)
        return 2
    from lakecheck.session import build_session

    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, conf=conf)
    try:
        job = registry[args.job]
        result = job(spark, args.data_dir, TableStore(spark, args.store)) if args.store else job(spark, args.data_dir)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

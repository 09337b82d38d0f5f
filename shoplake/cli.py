"""Command-line runner: ``python -m shoplake list`` or
``python -m shoplake run JOB ROOT OUT`` (also usable through ``spark-submit``).

``run`` calls ``<job>_job(spark, ROOT)`` from the operator, plan or source modules and
writes its result as Parquet to OUT, which must not exist yet.  Jobs that need request
tables or streams are called from Python instead.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shoplake.operators import (
    accounts, allocation, approx, baskets, customers, ingest, integrity, inventory, models, recommend, reports, sales,
    warehouse,
)
from shoplake.plans import catalog_day, erasure, facts, layout, store
from shoplake.sources import tables

MODULES = (
    reports, sales, customers, accounts, recommend, integrity, ingest, inventory, allocation, approx, baskets, models,
    store, layout, facts, catalog_day, erasure, tables, warehouse,
)


def available_jobs() -> dict:
    """Every ``<name>_job(spark, root, ...)`` whose other parameters have defaults."""
    jobs = {}
    for module in MODULES:
        for attr, fn in vars(module).items():
            if not attr.endswith("_job") or not callable(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())[2:]
            if all(p.default is not inspect.Parameter.empty for p in params):
                jobs[attr[: -len("_job")]] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplake", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs that can run from the command line")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("root", help="folder holding <table>.parquet inputs")
    run.add_argument("out", help="new folder for the result")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        print("\n".join(jobs))
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"shoplake-{args.job}").getOrCreate()
    jobs[args.job](spark, args.root).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

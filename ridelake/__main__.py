"""Command line: list the jobs, or run one over a lake folder.

    python -m ridelake list
    python -m ridelake run gold_market_hourly_kpis /data/lake --show 20
    spark-submit --py-files ridelake.zip ridelake/__main__.py run fare_deciles /data/lake --output /data/out

A run writes the job's result to ``--output`` (Parquet by default) or shows
its first rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ridelake.plans import jobs
from ridelake.session import STORE_SETTING


def job_names() -> list[str]:
    """Public functions of ``ridelake.plans.jobs`` taking (spark, lake_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "lake_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ridelake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("lake_dir")
    run.add_argument("--output", help="write the result here instead of showing it")
    run.add_argument("--store", help="lasting folder for the job's tables and progress")
    run.add_argument("--format", default="parquet")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            doc = (inspect.getdoc(getattr(jobs, name)) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0

    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see 'python -m ridelake list'")
    spark = SparkSession.builder.appName(f"ridelake-{args.job}").getOrCreate()
    if args.store:
        spark.conf.set(STORE_SETTING, args.store)
    result = getattr(jobs, args.job)(spark, args.lake_dir)
    if args.output:
        result.write.mode("errorifexists").format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

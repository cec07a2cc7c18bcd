"""Run one job over a data folder and write its result as Parquet.

    spark-submit beatline/cli.py top_months /data/incidents /out/top_months
    python -m beatline --list

Jobs are the ``*_job(spark, data_folder)`` functions of ``beatline.plans``;
the output path must not exist yet (nothing is overwritten).
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

import beatline.plans


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the plan modules, by name without the ``_job`` suffix."""
    jobs = {}
    for info in pkgutil.iter_modules(beatline.plans.__path__):
        if info.name.startswith("_"):
            continue
        module = importlib.import_module(f"beatline.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                jobs[attr.removesuffix("_job")] = getattr(module, attr)
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="beatline", description="Run a beatline job and write its result.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="new folder for the Parquet result")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(jobs))
        return 0
    if not (args.job and args.data_folder and args.output):
        parser.error("job, data_folder and output are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; use --list")
    spark = SparkSession.builder.appName(f"beatline-{args.job}").getOrCreate()
    jobs[args.job](spark, args.data_folder).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())

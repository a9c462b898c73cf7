"""Command-line runner: ``python -m tillflow JOB BASE_DIR OUTPUT [--format parquet]``.

Runs one job over the tables in BASE_DIR and writes its result to OUTPUT.
Use with ``spark-submit`` on a cluster; ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tillflow.plans import (
    approximate, archives, audits, corrections, dashboards, events, incremental, loading, market_basket, monitoring,
    normalizing, overlaps, retries, staging, streams, summaries,
)
from tillflow.plans import jobs as job_plans

MODULES = [normalizing, staging, loading, incremental, events, dashboards, audits, approximate,
           market_basket, streams, monitoring, corrections, job_plans, retries, archives, summaries, overlaps]


def jobs() -> dict[str, object]:
    """Every public job of the plan modules: functions of (spark, base_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "base_dir"] and all(p.default is not p.empty for p in params[2:]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillflow", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            print(name)
        return
    if args.job not in available or not args.base_dir or not args.output:
        parser.error("give a job from --list, a table folder and an output path")
    spark = SparkSession.builder.appName(f"tillflow-{args.job}").getOrCreate()
    df = available[args.job](spark, args.base_dir)
    df.write.mode(args.mode).format(args.format).save(args.output)


if __name__ == "__main__":
    main()

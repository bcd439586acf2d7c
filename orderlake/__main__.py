"""Run one job over a data folder: ``python -m orderlake <job> <root> [--output PATH] [--show N]``.

The job's result is written as Parquet to ``--output`` when given, otherwise
its first ``--show`` rows are printed. ``python -m orderlake --list`` names
every job. ``python -m orderlake --refine RAW TRUSTED BUSINESS`` refines a
folder of raw JSON orders into the two zones.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from orderlake import jobs
from orderlake.plans import zones


def available_jobs() -> dict:
    """Every public ``(spark, root) -> DataFrame`` function of :mod:`orderlake.jobs`."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "root"]:
                found[name] = fn
    return found


def _session(name: str):
    from pyspark.sql import SparkSession

    return SparkSession.builder.appName(f"orderlake-{name}").getOrCreate()


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m orderlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--refine", nargs=3, metavar=("RAW", "TRUSTED", "BUSINESS"), help="refine raw JSON orders, path to path")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.refine:
        zones.refine_folder(spark or _session("refine"), *args.refine)
        return 0
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; see --list")
    spark = spark or _session(args.job)
    result = registry[args.job](spark, args.root)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

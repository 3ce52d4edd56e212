"""Run one job from the command line or through spark-submit.

    python -m haulage possible_tasks /data/landing --output /data/out/possible_tasks
    python -m haulage available_trucks_replay /data/landing --show 20
    python -m haulage --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from haulage import jobs


def available_jobs() -> dict[str, object]:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="haulage", description="Run a fleet-dispatch job over a landing folder.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("landing_dir", nargs="?", help="folder holding <topic>.parquet tables")
    parser.add_argument("--output", help="write the result to this new folder as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.list:
        for name, fn in sorted(registry.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not args.job or not args.landing_dir:
        parser.error("job and landing_dir are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")

    spark = SparkSession.builder.appName(f"haulage-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.landing_dir)
    if args.output:
        result.write.parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job from the command line, for example from spark-submit or a scheduler.

    python -m tallygrid --list
    python -m tallygrid enrolment_report /warehouse/event --target /sheets/seminars
    python -m tallygrid occupancy_rows /warehouse/event --output /exports/occupancy_rows

A job is any ``(spark, folder)`` function of ``tallygrid.plans``. Jobs that
write take ``--target``; with ``--output`` the job's result is also written
there as Parquet, otherwise its row count is printed. The session comes from
``SparkSession.builder.getOrCreate()``, so cluster settings come from
spark-submit or spark-defaults.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallygrid.plans import attendees, bookings, enrolments, occupancy, reminders, schedule


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every ``(spark, folder)`` job of the plan modules, by name."""
    found = {}
    for module in (enrolments, occupancy, bookings, attendees, reminders, schedule):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name.endswith("_cells"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    known = jobs()
    parser = argparse.ArgumentParser(prog="python -m tallygrid", description="Run one tallygrid job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="folder holding the tables as <table>.parquet")
    parser.add_argument("--target", help="where a writing job publishes (sheet, table or outbox)")
    parser.add_argument("--output", help="also write the job's result here as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(known.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in known or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    fn = known[args.job]
    kwargs = {}
    if args.target:
        if "target" not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} does not write, so it takes no --target")
        kwargs["target"] = args.target
    spark = SparkSession.builder.appName(f"tallygrid {args.job}").getOrCreate()
    result = fn(spark, args.folder, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())

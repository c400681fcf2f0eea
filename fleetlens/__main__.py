"""Command line: ``python -m fleetlens list`` or ``python -m fleetlens run JOB --tables DIR [--out PATH]``.

``run`` builds a session with the recommended settings, runs the job on the
tables under DIR and either shows the first rows or writes the result as
Parquet to PATH, which must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from fleetlens.jobs import catalogue
from fleetlens.session import configure


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetlens")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result as Parquet here (must not exist)")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    jobs = catalogue()
    if args.command == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = configure(SparkSession.builder.appName(f"fleetlens-{args.job}")).getOrCreate()
    result = jobs[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job from the command line.

    python -m velotags JOB DATA_DIR [--out FOLDER] [--show N]

JOB is a job name such as ``top_languages`` or ``busiest_bike_route``;
DATA_DIR holds the line tables. With ``--out`` the result is written there as
Parquet (the folder must not exist yet); otherwise up to N rows are printed.
The job ``line_tables`` instead reads a folder of raw exports as DATA_DIR and
writes the four line tables into ``--out``.
The Spark session comes from the environment (``spark-submit`` settings or a
local default).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from velotags.plans import bikeshare, demand, exports, loads, quality, reports, threads
from velotags.sources.lines import write_line_tables

MODULES = (bikeshare, demand, exports, loads, quality, reports, threads)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and not name.endswith("_of"):
            return job
    return None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="velotags", description="Run one velotags job.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=50, help="rows to print when not writing")
    args = parser.parse_args(argv)
    if args.job == "line_tables":
        if not args.out:
            print("line_tables needs --out", file=sys.stderr)
            return 2
        spark = SparkSession.builder.appName("velotags-line-tables").getOrCreate()
        for table, path in write_line_tables(spark, args.data_dir, args.out).items():
            print(f"{table}: {path}")
        return 0
    job = find_job(args.job)
    if job is None:
        print(f"unknown job: {args.job}", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"velotags-{args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

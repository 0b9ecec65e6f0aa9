"""Command line: ``python -m tablewright list`` or ``python -m tablewright run NAME FOLDER``."""

from __future__ import annotations

import argparse
import sys

from tablewright.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tablewright")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run a job over a folder of Parquet tables")
    run.add_argument("name", choices=sorted(JOBS))
    run.add_argument("folder", help="folder holding <table>.parquet datasets")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--out", help="also write the result to this Parquet path")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    from pyspark import SparkConf
    from pyspark.sql import SparkSession

    from tablewright.session import RECOMMENDED_CONF, local_session

    if SparkConf().contains("spark.master"):  # started by spark-submit, for the cluster it names
        spark = SparkSession.builder.config(map=RECOMMENDED_CONF).getOrCreate()
    else:
        spark = local_session()
    result = JOBS[args.name](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
        result = spark.read.parquet(args.out)
    result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one query from the command line, for example with spark-submit:

    spark-submit --conf spark.checkpoint.dir=<shared folder> --py-files wardlake.zip wardlake/__main__.py \\
        early_warning_ranked /data/landing --output /data/reports/early_warning --format parquet

or ``python -m wardlake ...`` where PySpark is installed.

Without ``--output`` the first rows are printed. ``--list`` prints the available queries.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from wardlake import jobs

# Helpers in the jobs module that are building blocks rather than queries.
_NOT_QUERIES = {"raw_admissions", "silver", "payloads", "stays"}


def available_queries() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in _NOT_QUERIES
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wardlake", description="Run a wardlake query over a folder of tables.")
    parser.add_argument("query", nargs="?", help="query name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the available queries")
    args = parser.parse_args(argv)
    queries = available_queries()
    if args.list:
        print("\n".join(sorted(queries)))
        return 0
    if args.query not in queries or not args.tables_dir:
        parser.error("give a query name (see --list) and a tables folder")
    spark = SparkSession.builder.appName(f"wardlake-{args.query}").getOrCreate()
    result = queries[args.query](spark, args.tables_dir)
    if args.output:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

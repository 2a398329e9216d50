"""Command line: run one job over a folder of stored tables.

    python -m dabba list
    python -m dabba top_restaurants /data/orders
    python -m dabba full_run /data/orders --out /data/out/full_run

Without ``--out`` the first rows are shown; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from dabba import jobs


def job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if not n.startswith("_") and f.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m dabba", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error(f"unknown job or missing data_dir; jobs: {', '.join(job_names())}")
    from pyspark.sql import SparkSession

    from dabba.session import apply_recommended_conf

    spark = SparkSession.builder.appName(f"dabba-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

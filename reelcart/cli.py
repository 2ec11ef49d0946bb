"""Run one job from the command line, e.g. with ``spark-submit``.

    spark-submit --py-files reelcart.zip reelcart/cli.py monthly_revenue /data/tables \
        --output /data/reports/monthly_revenue --format parquet

Jobs are the ``*_job(spark, base_dir)`` functions of the plan and streaming
modules; ``--list`` prints their names. Without ``--output`` the first rows
are printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F

from reelcart.plans import audits, catalog, films, recommendations, records, retail, sales, viewers
from reelcart.session import build_session
from reelcart.streaming import ratings as rating_stream
from reelcart.streaming import retail as retail_stream
from reelcart.streaming import views as view_stream

JOB_MODULES = [catalog, retail, films, records, audits, viewers, recommendations, sales, view_stream, retail_stream, rating_stream]


def available_jobs() -> dict:
    """Every ``*_job`` function of the plan and streaming modules, by job name."""
    jobs = {}
    for module in JOB_MODULES:
        for name in dir(module):
            if name.endswith("_job"):
                jobs[name[: -len("_job")]] = getattr(module, name)
    return jobs


def main(argv=None) -> int:
    """Parse the command line, run one job and print or write its result."""
    parser = argparse.ArgumentParser(description="Run a reelcart job over a folder of Parquet tables.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result to this new folder instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        width = max(len(name) for name in jobs)
        for name in sorted(jobs):
            summary = (jobs[name].__doc__ or "").strip().splitlines()[0] if jobs[name].__doc__ else ""
            print(f"{name:<{width}}  {summary}")
        return 0
    if args.job not in jobs or not args.base_dir:
        parser.error(f"give a job name ({len(jobs)} available, see --list) and a table folder")
    spark = build_session(f"reelcart-{args.job}")
    result = jobs[args.job](spark, args.base_dir)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            # Arrays are joined so that every column fits a CSV field.
            result = result.select(*[
                F.array_join(F.col(f.name), "|").alias(f.name) if f.dataType.typeName() == "array"
                else F.col(f.name)
                for f in result.schema.fields
            ])
            writer = result.write.mode("errorifexists").option("header", True)
        getattr(writer, args.format)(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

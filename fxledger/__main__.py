"""Command line: run the batch job, or one job of a delivery folder, on Spark.

    python -m fxledger job <folder> <output> [--rates-from <date>]
    python -m fxledger job-csv <customers> <transactions> <rates> <output>
    python -m fxledger show <query> <folder> [rows]
    python -m fxledger write <query> <folder> <output>

Under ``spark-submit`` the session picks up the cluster's settings; the
checkpoint folder (``spark.checkpoint.dir``) must name a shared folder there.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from fxledger.plans import (
    accounting,
    batch_job,
    checks,
    cleansing,
    reporting,
    streams,
    views,
    warehouse,
)
from fxledger.plans.inputs import DelimitedInputs, LedgerInputs


def _jobs() -> dict:
    out = {}
    for module in (cleansing, reporting, accounting, checks, batch_job, warehouse, streams,
                   views):
        for name, fn in vars(module).items():
            if (inspect.isfunction(fn) and fn.__module__ == module.__name__
                    and not name.startswith("_")
                    and list(inspect.signature(fn).parameters) == ["spark", "folder"]
                    and inspect.signature(fn).return_annotation in ("DataFrame",
                                                                    DataFrame)):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fxledger")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="run the whole batch job")
    job.add_argument("folder")
    job.add_argument("output")
    files = sub.add_parser("job-csv", help="run it on three comma-separated files")
    for name in ("customers", "transactions", "rates", "output"):
        files.add_argument(name)
    files.add_argument("--no-line-breaks", action="store_true",
                       help="no value holds a line break: large files are read in parallel")
    for command in (job, files):
        command.add_argument("--rates-from", type=dt.date.fromisoformat,
                             default=reporting.RATE_REPORT_START,
                             help="start date of the rate report (yyyy-MM-dd)")
    show = sub.add_parser("show", help="print the first rows of one job")
    show.add_argument("query")
    show.add_argument("folder")
    show.add_argument("rows", nargs="?", type=int, default=20)
    write = sub.add_parser("write", help="write one job's result as Parquet")
    write.add_argument("query")
    write.add_argument("folder")
    write.add_argument("output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("fxledger").getOrCreate()
    if args.command in ("job", "job-csv"):
        inputs = (LedgerInputs(spark, args.folder) if args.command == "job" else
                  DelimitedInputs(spark, args.customers, args.transactions, args.rates,
                                  line_breaks=not args.no_line_breaks))
        result = batch_job.run_job(inputs, args.output, args.rates_from)
        for stage, count in result.stage_counts:
            print(f"{stage}\t{count}")
        return 0
    jobs = _jobs()
    if args.query not in jobs:
        print(f"unknown query {args.query}; known: {', '.join(sorted(jobs))}",
              file=sys.stderr)
        return 2
    df = jobs[args.query](spark, args.folder)
    if args.command == "show":
        df.show(args.rows, truncate=False)
    else:
        df.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

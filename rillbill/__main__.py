"""Command line: run one job and write or show its rows.

    python -m rillbill sewer_only_report --tables /data/billing --output /warehouse/report \\
        --cycles 4,5,6 --billing-date 2024-09-01

Without --output the first rows are printed. Jobs that write their own output (the reports) replace an
earlier run with the same parameters; other jobs' rows are written as a Parquet table replaced whole.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from rillbill import jobs, sinks
from rillbill.params import parse_date


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rillbill", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet for the five tables")
    parser.add_argument("--output", help="folder to write the rows to")
    parser.add_argument("--cycles", help="comma-separated billing cycles, e.g. 4,5,6")
    parser.add_argument("--billing-date", type=parse_date, help="2024-09-01 or 09/01/2024")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    fn = getattr(jobs, args.job)
    accepted = inspect.signature(fn).parameters
    kwargs = {}
    if args.cycles and "cycles" in accepted:
        kwargs["cycles"] = tuple(int(c) for c in args.cycles.split(","))
    if args.billing_date and "billing_date" in accepted:
        kwargs["billing_date"] = args.billing_date
    if args.output and "output" in accepted:
        kwargs["output"] = args.output

    spark = SparkSession.builder.appName(f"rillbill-{args.job}").getOrCreate()
    df = fn(spark, args.tables, **kwargs)
    if args.output and "output" not in accepted:
        sinks.write_replacing(df, args.output)
    elif not args.output:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

"""Command line: run a file-to-file job with ``spark-submit`` or ``python -m shoplens``.

    python -m shoplens top-words INPUT AGGREGATE REPORT
    python -m shoplens hours-by-revenue INPUT AGGREGATE REPORT
    python -m shoplens top-items-in-month INPUT AGGREGATE REPORT [--month 4] [--k 9]
    python -m shoplens items-by-success-rate INPUT AGGREGATE REPORT
    python -m shoplens rerank-word-counts AGGREGATE REPORT
    python -m shoplens rerank-hour-revenue AGGREGATE REPORT
    python -m shoplens rerank-item-clicks AGGREGATE REPORT [--k 9]
    python -m shoplens rerank-success-rates AGGREGATE REPORT
    python -m shoplens load-logs CLICKS BUYS CLICK_TABLE BUY_TABLE BAD_TABLE

A failed step ends the program with a non-zero exit status.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from shoplens.plans import jobs
from shoplens.streaming import load_logs, read_loaded


LOAD_FOLDERS = ("clicks", "buys", "click_table", "buy_table", "bad_table")


def parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="shoplens")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("top-words", "hours-by-revenue", "top-items-in-month", "items-by-success-rate"):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("aggregate")
        p.add_argument("report")
        if name == "top-items-in-month":
            p.add_argument("--month", type=int, default=4)
            p.add_argument("--k", type=int, default=9)
        if name == "top-words":
            p.add_argument("--k", type=int, default=2000)
    for name in ("rerank-word-counts", "rerank-hour-revenue", "rerank-item-clicks", "rerank-success-rates"):
        p = sub.add_parser(name)
        p.add_argument("aggregate")
        p.add_argument("report")
        if name == "rerank-item-clicks":
            p.add_argument("--k", type=int, default=9)
        if name == "rerank-word-counts":
            p.add_argument("--k", type=int, default=2000)
    p = sub.add_parser("load-logs")
    for name in LOAD_FOLDERS:
        p.add_argument(name)
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the chosen job; returns the number of report lines written, or of records loaded so far."""
    if args.job == "load-logs":
        load_logs(spark, *[getattr(args, name) for name in LOAD_FOLDERS])
        return read_loaded(spark, args.click_table, args.buy_table).count()
    if args.job == "top-words":
        report = jobs.top_words_job(spark, args.input, args.aggregate, args.report, args.k)
    elif args.job == "hours-by-revenue":
        report = jobs.hours_by_revenue_job(spark, args.input, args.aggregate, args.report)
    elif args.job == "top-items-in-month":
        report = jobs.top_items_in_month_job(spark, args.input, args.aggregate, args.report, args.month, args.k)
    elif args.job == "items-by-success-rate":
        report = jobs.items_by_success_rate_job(spark, args.input, args.aggregate, args.report)
    elif args.job == "rerank-word-counts":
        report = jobs.rerank_saved_word_counts(spark, args.aggregate, args.report, args.k)
    elif args.job == "rerank-hour-revenue":
        report = jobs.rerank_saved_hour_revenue(spark, args.aggregate, args.report)
    elif args.job == "rerank-item-clicks":
        report = jobs.rerank_saved_item_clicks(spark, args.aggregate, args.report, args.k)
    else:
        report = jobs.rerank_saved_success_rates(spark, args.aggregate, args.report)
    return report.count()


def main(argv: list[str] | None = None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"shoplens {args.job}").getOrCreate()
    try:
        lines = run(spark, args)
    except Exception as error:
        print(f"shoplens {args.job} failed: {error}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    if args.job == "load-logs":
        print(f"shoplens load-logs: {lines} records in {args.click_table} and {args.buy_table}")
    else:
        print(f"shoplens {args.job}: {lines} report lines written to {args.report}")
    return 0


if __name__ == "__main__":
    sys.exit(main())

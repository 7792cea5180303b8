"""Run the rollout audit from the command line or with spark-submit.

    python -m scanwise TABLES_FOLDER --output REPORT_FOLDER
    python -m scanwise --catalog-csv PATH --history-csv PATH --output REPORT_FOLDER
        [--size-threshold-gb 10] [--price-per-tb 6.25]
        [--window-days 30 --as-of 2026-07-01]

On a cluster: `spark-submit --py-files scanwise.zip scanwise/__main__.py ...`.
Reads the catalog and the query log, as Parquet tables from TABLES_FOLDER or from CSV exports,
writes the prioritised report as one ordered CSV file, a new version in REPORT_FOLDER that
replaces an earlier report there, and prints the one-line summary and the first ten tables.
With --window-days, only queries run from that many days before --as-of through --as-of count.
With --contacts-output, the monthly run is done instead: sizes from table_storage, 30 days
unless --window-days says otherwise, and whom to contact written to that folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from scanwise.model import AUDIT_DATE, DEFAULT_POLICY, AuditPolicy
from scanwise.operators import audit, reports
from scanwise.plans import jobs
from scanwise.sources import files


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="scanwise", description="Partition-filter rollout audit.")
    parser.add_argument("tables", nargs="?", help="folder holding table_catalog and query_history as Parquet")
    parser.add_argument("--catalog-csv", help="catalog exported as CSV: a file or a folder of files")
    parser.add_argument("--history-csv", help="query log exported as CSV: a file or a folder of files")
    parser.add_argument("--output", required=True, help="folder for the report CSV")
    parser.add_argument("--contacts-output", help="do the monthly run, with the contacts' CSV in this folder")
    parser.add_argument("--size-threshold-gb", type=float, default=DEFAULT_POLICY.size_threshold_gb)
    parser.add_argument("--price-per-tb", type=float, default=DEFAULT_POLICY.price_per_tb)
    parser.add_argument("--window-days", type=int, default=None, help="count only this many days before --as-of")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=AUDIT_DATE, help="last run date of the window")
    args = parser.parse_args(argv)
    exports = [args.catalog_csv, args.history_csv]
    if (args.tables is None) != all(exports) or any(exports) != all(exports):
        parser.error("give either the tables' folder or both --catalog-csv and --history-csv")
    if args.contacts_output and not args.tables:
        parser.error("the monthly run needs the tables' folder, for table_storage")
    return args


def run(spark: SparkSession, args: argparse.Namespace) -> str:
    """Write the report and return its headline sentence and first ten tables."""
    policy = AuditPolicy(size_threshold_gb=args.size_threshold_gb, price_per_tb=args.price_per_tb)
    if args.contacts_output:
        days = 30 if args.window_days is None else args.window_days
        done = jobs.run_governance(spark, args.tables, args.output, args.contacts_output, args.as_of, days, policy)
        summary, top = done.summary, audit.top_tables(done.report, 10)
    else:
        if args.tables:
            catalog, history = files.read_catalog(spark, args.tables), files.read_history(spark, args.tables)
        else:
            catalog, history = files.read_catalog_csv(spark, args.catalog_csv), files.read_history_csv(spark, args.history_csv)
        if args.window_days is not None:
            history = audit.recent_history(history, args.as_of, args.window_days)
        done = jobs.run_audit(catalog, history, args.output, policy)
        summary, top = done.summary, done.top
    lines = [reports.summary_headline(summary).first().headline]
    for row in top.orderBy("position").collect():
        name = ".".join(part or "(none)" for part in (row.project_id, row.dataset_id, row.table_id))
        lines.append(f"{row.position}. {name}: {row.risk_class}, USD {row.monthly_savings_usd:,.2f} a month")
    return "\n".join(lines)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("scanwise-audit").getOrCreate()
    print(run(spark, args))


if __name__ == "__main__":
    main()

"""Runnable jobs: each reads the tables it needs from a folder and returns a DataFrame.

A folder holds the tables as Parquet: table_catalog, query_history, table_storage and
audit_scenarios. Each job is a thin composition of the operators, so Catalyst plans
the whole job at once, with filters and column pruning pushed into the scans.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanwise.functions.ordering import number_in_place
from scanwise.model import AUDIT_DATE, DEFAULT_POLICY, KEY, NEEDS_COORDINATION, REPORT_COLUMNS, WINDOW_DAYS, AuditPolicy
from scanwise.operators import audit, quality, reports, rollout, scenarios, storage, usage
from scanwise.plans.workspace import run_dir
from scanwise.sources import files
from scanwise.sources.files import read_catalog, read_history, read_log, read_scenarios, read_storage
from scanwise.streaming.incremental import (
    StreamState,
    accumulate_counters,
    audit_from_counters,
    ingest_deduplicated,
    read_counters,
    read_ingested,
)

CUSTOM_POLICY = AuditPolicy(size_threshold_gb=50.0, price_per_tb=5.0)


def rollout_audit(spark: SparkSession, folder: str, policy: AuditPolicy = DEFAULT_POLICY) -> DataFrame:
    """The prioritised rollout report under `policy` (default 10 GB, USD 6.25 per TB)."""
    return audit.rollout_report(read_catalog(spark, folder), read_history(spark, folder), policy)


def rollout_audit_custom_policy(spark: SparkSession, folder: str) -> DataFrame:
    """The rollout report at 50 GB and USD 5.00 per TB."""
    return rollout_audit(spark, folder, CUSTOM_POLICY)


def eligible_tables(spark: SparkSession, folder: str) -> DataFrame:
    return audit.eligible_tables(read_catalog(spark, folder))


def query_stats(spark: SparkSession, folder: str) -> DataFrame:
    return audit.query_stats(read_history(spark, folder))


def table_usage(spark: SparkSession, folder: str) -> DataFrame:
    return audit.table_usage(read_catalog(spark, folder), read_history(spark, folder))


def risk_classification(spark: SparkSession, folder: str) -> DataFrame:
    return audit.risk_classification(read_catalog(spark, folder), read_history(spark, folder))


def savings_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return audit.savings_estimate(read_catalog(spark, folder), read_history(spark, folder))


def audit_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.audit_summary(read_catalog(spark, folder), read_history(spark, folder))


def audit_headline(spark: SparkSession, folder: str) -> DataFrame:
    """The audit summary as one sentence, money with thousands separators."""
    return reports.summary_headline(audit_summary(spark, folder))


def top_tables(spark: SparkSession, folder: str) -> DataFrame:
    report = audit.audited_tables(read_catalog(spark, folder), read_history(spark, folder))
    return audit.top_tables(report, 10)


def class_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.class_totals(read_catalog(spark, folder), read_history(spark, folder))


def recent_history(spark: SparkSession, folder: str) -> DataFrame:
    """The log of the 30 days before the audit date, that date included."""
    return audit.recent_history(read_log(spark, folder), AUDIT_DATE, 30)


def recent_history_audit(spark: SparkSession, folder: str) -> DataFrame:
    recent = audit.recent_history(read_history(spark, folder), AUDIT_DATE, WINDOW_DAYS)
    return audit.rollout_report(read_catalog(spark, folder), recent)


def coordination_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.coordination_contacts(read_catalog(spark, folder), read_history(spark, folder))


def coordination_contacts_recent(spark: SparkSession, folder: str) -> DataFrame:
    return reports.coordination_contacts_recent(read_catalog(spark, folder), read_history(spark, folder))


def action_queues(spark: SparkSession, folder: str) -> DataFrame:
    return reports.action_queues(read_catalog(spark, folder), read_history(spark, folder))


def build_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return storage.build_catalog(read_catalog(spark, folder), read_storage(spark, folder))


def audit_from_built_catalog(spark: SparkSession, folder: str) -> DataFrame:
    built = storage.build_catalog(read_catalog(spark, folder), read_storage(spark, folder))
    return audit.rollout_report(built, read_history(spark, folder))


def catalog_size_drift(spark: SparkSession, folder: str) -> DataFrame:
    return storage.catalog_size_drift(read_catalog(spark, folder), read_storage(spark, folder))


def storage_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return quality.storage_orphans(read_storage(spark, folder), read_catalog(spark, folder))


def window_class_changes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.window_class_changes(read_catalog(spark, folder), read_history(spark, folder))


def contact_priorities(spark: SparkSession, folder: str) -> DataFrame:
    return reports.contact_priorities(read_catalog(spark, folder), read_history(spark, folder))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    return usage.late_arrival_profile(read_log(spark, folder))


def approx_table_users(spark: SparkSession, folder: str) -> DataFrame:
    return usage.approx_table_users(read_history(spark, folder))


def approx_unfiltered_bytes_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return usage.approx_unfiltered_bytes_quantiles(read_history(spark, folder))


def observed_pruning_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return usage.observed_pruning_ratio(read_history(spark, folder))


def safe_table_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.safe_table_exceptions(read_catalog(spark, folder), read_history(spark, folder))


def governed_table_violations(spark: SparkSession, folder: str) -> DataFrame:
    return reports.governed_table_violations(read_catalog(spark, folder), read_history(spark, folder))


def conform_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return files.conform_catalog(spark.read.parquet(files.table_path(folder, "table_catalog")))


def conform_history(spark: SparkSession, folder: str) -> DataFrame:
    return files.conform_history(spark.read.parquet(files.table_path(folder, "query_history")))


def history_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.history_quality_report(read_log(spark, folder), read_catalog(spark, folder))


def catalog_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.catalog_quality_report(read_catalog(spark, folder))


def orphan_history_tables(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_history_tables(read_history(spark, folder), read_catalog(spark, folder))


def duplicate_history_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_history_rows(read_log(spark, folder))


def scenario_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return scenarios.scenario_sweep(read_catalog(spark, folder), read_history(spark, folder), read_scenarios(spark, folder))


def scenario_rollout_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The rollout report under every threshold and price of the scenario table."""
    return scenarios.scenario_rollout_reports(read_catalog(spark, folder), read_history(spark, folder), read_scenarios(spark, folder))


def rollout_breakage_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs that fail and users that are hit as the safe tables are switched on."""
    return rollout.rollout_breakage_forecast(read_catalog(spark, folder), read_history(spark, folder))


def risk_limit_tradeoff(spark: SparkSession, folder: str) -> DataFrame:
    """What each limit on the share of unfiltered queries saves and breaks."""
    return rollout.risk_limit_tradeoff(read_catalog(spark, folder), read_history(spark, folder))


def idle_table_review(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible tables that nobody queried in the 30 days before the audit date."""
    return rollout.idle_table_review(read_catalog(spark, folder), read_history(spark, folder), read_storage(spark, folder))


def coordination_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Tables needing coordination, grouped by the jobs that scan them together."""
    return rollout.coordination_groups(read_catalog(spark, folder), read_history(spark, folder))


def dataset_rollout_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dataset_rollout_summary(read_catalog(spark, folder), read_history(spark, folder))


def user_unfiltered_spend(spark: SparkSession, folder: str) -> DataFrame:
    return usage.user_unfiltered_spend(read_history(spark, folder))


def daily_unfiltered_trend(spark: SparkSession, folder: str) -> DataFrame:
    return usage.daily_unfiltered_trend(read_history(spark, folder))


def table_daily_counters(spark: SparkSession, folder: str) -> DataFrame:
    return audit.table_daily_counters(read_history(spark, folder))


def rolling_readiness(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rolling_readiness(read_catalog(spark, folder), read_history(spark, folder))


def cumulative_rollout_savings(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cumulative_rollout_savings(read_catalog(spark, folder), read_history(spark, folder))


def exclusion_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return reports.exclusion_reasons(read_catalog(spark, folder))


def top_unfiltered_queries(spark: SparkSession, folder: str) -> DataFrame:
    return usage.top_unfiltered_queries(read_history(spark, folder), 100)


def table_user_counts(spark: SparkSession, folder: str) -> DataFrame:
    return usage.table_user_counts(read_history(spark, folder))


# ---------------------------------------------------------------- files


@dataclass(frozen=True)
class AuditRun:
    """What one run of the audit gives: the report as written, in its order and with the line of
    each row, the one-row summary and the first ten rows."""

    report: DataFrame
    summary: DataFrame
    top: DataFrame


def run_audit(catalog: DataFrame, history: DataFrame, report_path: str, policy: AuditPolicy = DEFAULT_POLICY) -> AuditRun:
    """Audit the tables and write the ordered report as one CSV file, replacing an earlier one.

    The log is read once: everything else is taken from the written file. It is read in file
    order (a single file's splits are read in offset order) and numbered by `number_in_place`.
    """
    audited = audit.audited_tables(catalog, history, policy)
    path = files.write_report_csv(audited.select(*REPORT_COLUMNS), report_path, audit.report_order())
    report = number_in_place(files.read_report_csv(catalog.sparkSession, path), "line").select("line", *REPORT_COLUMNS)
    return AuditRun(report, reports.summarize(report), audit.top_tables(report, 10))


def audit_from_csv_exports(
    spark: SparkSession, catalog_csv: str, history_csv: str, report_path: str, policy: AuditPolicy = DEFAULT_POLICY
) -> AuditRun:
    """The whole audit on CSV exports of the catalog and the log (files or folders of files).
    A malformed record or a value that can't be parsed, in whichever column, fails the run."""
    return run_audit(files.read_catalog_csv(spark, catalog_csv), files.read_history_csv(spark, history_csv), report_path, policy)


def report_csv_roundtrip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The ordered report written as one CSV file and read back, with each record's position."""
    path = path or f"{run_dir(spark, 'report')}/rollout_report"
    return run_audit(read_catalog(spark, folder), read_history(spark, folder), path).report


@dataclass(frozen=True)
class GovernanceRun:
    """The monthly report with actions and contacts, and its one-row summary."""

    report: DataFrame
    summary: DataFrame


def run_governance(
    spark: SparkSession,
    folder: str,
    report_path: str,
    contacts_path: str,
    as_of: dt.date = AUDIT_DATE,
    days: int = 30,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> GovernanceRun:
    """The monthly run: sizes from storage, queries of the `days` days up to as_of. Writes the
    ordered report as one CSV file, and another with a row for each contact of each table that
    needs coordination (one without contact if none is known), each replacing an earlier one."""
    tables = read_catalog(spark, folder), read_history(spark, folder), read_storage(spark, folder)
    report = rollout.governance_report(*tables, as_of, days, policy).checkpoint(eager=True)
    files.write_report_csv(report.drop("contacts"), report_path, audit.report_order())
    whom = report.where(F.col("risk_class") == NEEDS_COORDINATION).select(*KEY, F.posexplode_outer("contacts").alias("rank", "user_email"))
    files.write_report_csv(whom.withColumn("rank", F.col("rank") + 1), contacts_path, [*[F.col(k).asc_nulls_first() for k in KEY], F.col("rank")])
    return GovernanceRun(report, reports.summarize(report))


def governance_run(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly report, its files kept with the session's other written files."""
    out = run_dir(spark, "governance")
    return run_governance(spark, folder, f"{out}/report", f"{out}/contacts").report


def metadata_csv_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the catalog and the log as CSV folders; returns how many records each holds."""
    out = out or run_dir(spark, "export")
    tables = {"table_catalog": read_catalog(spark, folder), "query_history": read_log(spark, folder)}
    written = [(name, files.write_csv_folder(table, f"{out}/{name}")) for name, table in tables.items()]
    return spark.createDataFrame(written, "table_name string, rows long")


def catalog_csv_ingest(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read a catalog exported as CSV (a file or a folder of files)."""
    return files.read_catalog_csv(spark, csv_path)


def history_csv_ingest(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read a query log exported as CSV (a file or a folder of files)."""
    return files.read_history_csv(spark, csv_path)


# ---------------------------------------------------------------- streams


def incremental_audit(
    spark: SparkSession,
    folder: str,
    log_dir: str,
    state_root: str,
    window: tuple[dt.date, dt.date] | None = None,
    policy: AuditPolicy = DEFAULT_POLICY,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume the log files that have arrived in `log_dir`, then rebuild the report.

    Call it again whenever new files have arrived: the stream resumes from its
    checkpoint under `state_root`, and the counters already written are reused.
    `window` (first, last run date) gives the report of a date window instead of
    the whole log.
    """
    state = StreamState(state_root)
    accumulate_counters(spark, log_dir, state, max_files_per_trigger=max_files_per_trigger)
    return audit_from_counters(read_catalog(spark, folder), read_counters(spark, state), policy, window)


def incremental_recent_audit(
    spark: SparkSession, folder: str, log_dir: str, state_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The incremental report over the window ending at the audit date."""
    window = (AUDIT_DATE - dt.timedelta(days=WINDOW_DAYS), AUDIT_DATE)
    return incremental_audit(spark, folder, log_dir, state_root, window, max_files_per_trigger=max_files_per_trigger)


def stream_table_day_counters(
    spark: SparkSession, log_dir: str, state_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-table, per-day counters maintained from the arriving log files."""
    state = StreamState(state_root)
    accumulate_counters(spark, log_dir, state, max_files_per_trigger=max_files_per_trigger)
    return read_counters(spark, state)


def history_dedup_ingest(
    spark: SparkSession, log_dir: str, state_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest arriving log files into a table that holds each delivered row once."""
    state = StreamState(state_root)
    ingest_deduplicated(spark, log_dir, state, max_files_per_trigger=max_files_per_trigger)
    return read_ingested(spark, state)

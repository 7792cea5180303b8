"""Every batch job against its reference SQL on DuckDB, over the shared test tables.

Runs at sf0.01 and on the small table set with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from scanwise.operators import reference_sql as sql
from scanwise.plans import jobs

from oracle import compare

CASES = {
    "rollout_audit": (jobs.rollout_audit, sql.ROLLOUT_REPORT_SQL, True),
    "rollout_audit_custom_policy": (jobs.rollout_audit_custom_policy, sql.ROLLOUT_REPORT_CUSTOM_POLICY_SQL, True),
    "eligible_tables": (jobs.eligible_tables, sql.ELIGIBLE_TABLES_SQL, False),
    "query_stats": (jobs.query_stats, sql.QUERY_STATS_SQL, False),
    "table_usage": (jobs.table_usage, sql.TABLE_USAGE_SQL, False),
    "risk_classification": (jobs.risk_classification, sql.RISK_CLASSIFICATION_SQL, False),
    "savings_estimate": (jobs.savings_estimate, sql.SAVINGS_ESTIMATE_SQL, False),
    "audit_summary": (jobs.audit_summary, sql.AUDIT_SUMMARY_SQL, False),
    "audit_headline": (jobs.audit_headline, sql.AUDIT_HEADLINE_SQL, False),
    "top_tables": (jobs.top_tables, sql.TOP_TABLES_SQL, True),
    "class_totals": (jobs.class_totals, sql.CLASS_TOTALS_SQL, False),
    "recent_history": (jobs.recent_history, sql.RECENT_HISTORY_SQL, False),
    "recent_history_audit": (jobs.recent_history_audit, sql.RECENT_HISTORY_REPORT_SQL, True),
    "coordination_contacts": (jobs.coordination_contacts, sql.COORDINATION_CONTACTS_SQL, False),
    "coordination_contacts_recent": (jobs.coordination_contacts_recent, sql.COORDINATION_CONTACTS_RECENT_SQL, False),
    "contact_priorities": (jobs.contact_priorities, sql.CONTACT_PRIORITIES_SQL, False),
    "action_queues": (jobs.action_queues, sql.ACTION_QUEUES_SQL, False),
    "cumulative_rollout_savings": (jobs.cumulative_rollout_savings, sql.CUMULATIVE_ROLLOUT_SAVINGS_SQL, False),
    "dataset_rollout_summary": (jobs.dataset_rollout_summary, sql.DATASET_ROLLOUT_SUMMARY_SQL, False),
    "safe_table_exceptions": (jobs.safe_table_exceptions, sql.SAFE_TABLE_EXCEPTIONS_SQL, False),
    "governed_table_violations": (jobs.governed_table_violations, sql.GOVERNED_TABLE_VIOLATIONS_SQL, False),
    "build_catalog": (jobs.build_catalog, sql.BUILD_CATALOG_SQL, False),
    "audit_from_built_catalog": (jobs.audit_from_built_catalog, sql.AUDIT_FROM_BUILT_CATALOG_SQL, True),
    "catalog_size_drift": (jobs.catalog_size_drift, sql.CATALOG_SIZE_DRIFT_SQL, False),
    "storage_orphans": (jobs.storage_orphans, sql.STORAGE_ORPHANS_SQL, False),
    "window_class_changes": (jobs.window_class_changes, sql.WINDOW_CLASS_CHANGES_SQL, False),
    "rolling_readiness": (jobs.rolling_readiness, sql.ROLLING_READINESS_SQL, False),
    "late_arrival_profile": (jobs.late_arrival_profile, sql.LATE_ARRIVAL_PROFILE_SQL, False),
    "observed_pruning_ratio": (jobs.observed_pruning_ratio, sql.OBSERVED_PRUNING_RATIO_SQL, False),
    "conform_catalog": (jobs.conform_catalog, sql.CONFORMED_CATALOG_SQL, False),
    "conform_history": (jobs.conform_history, sql.CONFORMED_HISTORY_SQL, False),
    "history_quality_report": (jobs.history_quality_report, sql.HISTORY_QUALITY_REPORT_SQL, False),
    "catalog_quality_report": (jobs.catalog_quality_report, sql.CATALOG_QUALITY_REPORT_SQL, False),
    "orphan_history_tables": (jobs.orphan_history_tables, sql.ORPHAN_HISTORY_TABLES_SQL, False),
    "duplicate_history_rows": (jobs.duplicate_history_rows, sql.DUPLICATE_HISTORY_ROWS_SQL, False),
    "scenario_sweep": (jobs.scenario_sweep, sql.SCENARIO_SWEEP_SQL, False),
    "scenario_rollout_reports": (jobs.scenario_rollout_reports, sql.SCENARIO_ROLLOUT_REPORTS_SQL, False),
    "rollout_breakage_forecast": (jobs.rollout_breakage_forecast, sql.ROLLOUT_BREAKAGE_FORECAST_SQL, False),
    "risk_limit_tradeoff": (jobs.risk_limit_tradeoff, sql.RISK_LIMIT_TRADEOFF_SQL, False),
    "idle_table_review": (jobs.idle_table_review, sql.IDLE_TABLE_REVIEW_SQL, False),
    "governance_run": (jobs.governance_run, sql.GOVERNANCE_REPORT_SQL, False),
    "user_unfiltered_spend": (jobs.user_unfiltered_spend, sql.USER_UNFILTERED_SPEND_SQL, False),
    "daily_unfiltered_trend": (jobs.daily_unfiltered_trend, sql.DAILY_UNFILTERED_TREND_SQL, False),
    "table_daily_counters": (jobs.table_daily_counters, sql.TABLE_DAILY_COUNTERS_SQL, False),
    "exclusion_reasons": (jobs.exclusion_reasons, sql.EXCLUSION_REASONS_SQL, False),
    "top_unfiltered_queries": (jobs.top_unfiltered_queries, sql.TOP_UNFILTERED_QUERIES_SQL, True),
    "table_user_counts": (jobs.table_user_counts, sql.TABLE_USER_COUNTS_SQL, False),
    "report_csv_roundtrip": (jobs.report_csv_roundtrip, sql.REPORT_CSV_ROUNDTRIP_SQL, False),
    "metadata_csv_export": (jobs.metadata_csv_export, sql.METADATA_CSV_EXPORT_SQL, False),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, name, tables):
    job, query, ordered = CASES[name]
    folder = f"{data_dir.rstrip('/')}/{tables}"
    compare(job(spark, folder), folder, query, ordered)

"""Schemas, table identity, class labels and the audit policy."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A warehouse table is identified by these three columns, compared exactly as stored.
KEY = ["project_id", "dataset_id", "table_id"]

CATALOG_SCHEMA = StructType(
    [
        StructField("project_id", StringType()),
        StructField("dataset_id", StringType()),
        StructField("table_id", StringType()),
        StructField("is_partitioned", BooleanType()),
        StructField("partition_column", StringType()),
        StructField("size_gb", DoubleType()),
        StructField("row_count", LongType()),
        StructField("require_partition_filter", BooleanType()),
        StructField("created_date", DateType()),
        StructField("last_modified_date", DateType()),
    ]
)

# The eight columns the audit reads from the query log.
HISTORY_SCHEMA = StructType(
    [
        StructField("query_id", StringType()),
        StructField("project_id", StringType()),
        StructField("dataset_id", StringType()),
        StructField("table_id", StringType()),
        StructField("run_date", DateType()),
        StructField("bytes_processed", LongType()),
        StructField("used_partition_filter", BooleanType()),
        StructField("user_email", StringType()),
    ]
)

# The log as exported, with the time each row reached it.
LOG_SCHEMA = StructType(HISTORY_SCHEMA.fields + [StructField("exported_at", TimestampType())])

STORAGE_SCHEMA = StructType(
    [
        StructField("project_id", StringType()),
        StructField("dataset_id", StringType()),
        StructField("table_id", StringType()),
        StructField("partition_id", StringType()),
        StructField("size_bytes", LongType()),
        StructField("row_count", LongType()),
        StructField("last_modified_date", DateType()),
    ]
)

SCENARIO_SCHEMA = StructType(
    [
        StructField("scenario_id", LongType()),
        StructField("size_threshold_gb", DoubleType()),
        StructField("price_per_tb", DoubleType()),
        StructField("label", StringType()),
    ]
)

# Risk classes in report order, with the action each queue calls for.
SAFE = "safe"
NO_HISTORY = "no_recent_history"
NEEDS_COORDINATION = "needs_coordination"
CLASS_ORDER = [SAFE, NO_HISTORY, NEEDS_COORDINATION]
ACTIONS = {SAFE: "enable", NO_HISTORY: "investigate_usage", NEEDS_COORDINATION: "contact_owner"}

# Columns of the rollout report, in order.
REPORT_COLUMNS = [
    "project_id",
    "dataset_id",
    "table_id",
    "size_gb",
    "partition_column",
    "total_queries",
    "pct_unfiltered",
    "risk_class",
    "monthly_savings_usd",
]

REPORT_SCHEMA = StructType(
    [
        StructField("project_id", StringType()),
        StructField("dataset_id", StringType()),
        StructField("table_id", StringType()),
        StructField("size_gb", DoubleType()),
        StructField("partition_column", StringType()),
        StructField("total_queries", LongType()),
        StructField("pct_unfiltered", DoubleType()),
        StructField("risk_class", StringType()),
        StructField("monthly_savings_usd", DoubleType()),
    ]
)

BYTES_PER_GB = 1e9


@dataclass(frozen=True)
class AuditPolicy:
    """Business parameters of the audit.

    size_threshold_gb: smallest table size (inclusive) worth governing.
    price_per_tb: on-demand price in USD per TB scanned (1 TB = 1e12 bytes).
    safe_max_pct: largest rounded share of unfiltered queries still safe to enforce.
    pruning_factor: share of an unfiltered scan that a partition filter is assumed to avoid.
    """

    size_threshold_gb: float = 10.0
    price_per_tb: float = 6.25
    safe_max_pct: float = 5.0
    pruning_factor: float = 0.90


DEFAULT_POLICY = AuditPolicy()

# Audit date and the dated window of the recent-history reports: run dates from
# 2026-05-31 through 2026-07-01, both ends included (the window starts WINDOW_DAYS
# days before the audit date).
AUDIT_DATE = dt.date(2026, 7, 1)
WINDOW_DAYS = 31
# Trailing window of the day-by-day readiness report: as_of minus 30 days to as_of.
ROLLING_WINDOW_DAYS = 30

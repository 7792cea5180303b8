"""The rollout audit: eligibility, per-table query statistics, risk class, saving, order.

The plan is written in the shape that scales: the query log is aggregated to one row
per table first (partial aggregation on the map side absorbs hot tables), and only
then joined to the catalog. Nothing is deduplicated: repeated catalog rows repeat in
the report and repeated log rows all count, as the audit has always done.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanwise.functions.classes import class_rank, is_eligible, risk_class
from scanwise.functions.exact import (
    BYTES,
    cents_to_usd,
    exact_sum,
    is_unfiltered,
    pct_rounded,
    savings_cents,
    unfiltered_bytes,
    unfiltered_count,
)
from scanwise.model import AUDIT_DATE, DEFAULT_POLICY, KEY, REPORT_COLUMNS, WINDOW_DAYS, AuditPolicy

STATS_COLUMNS = ["total_queries", "unfiltered_queries", "unfiltered_bytes"]


def eligible_tables(catalog: DataFrame, policy: AuditPolicy = DEFAULT_POLICY) -> DataFrame:
    """Catalog rows that may receive the partition-filter requirement.

    Partitioned, not yet governed and at least policy.size_threshold_gb (inclusive).
    A NULL in any of the three columns excludes the row; repeated rows stay.
    The filter reaches the Parquet scan as pushed predicates.
    """
    return catalog.where(is_eligible(policy.size_threshold_gb))


def recent_history(
    history: DataFrame, as_of: dt.date = AUDIT_DATE, days: int = WINDOW_DAYS
) -> DataFrame:
    """Log rows with run_date from `days` days before `as_of` through `as_of`, both
    ends included (by default 2026-05-31 through 2026-07-01).

    `as_of` is always given, never read from the clock. Rows with a NULL or future
    run_date are dropped. The range predicate is pushed to the scan and prunes
    partitions when the log is partitioned by run_date.
    """
    start = as_of - dt.timedelta(days=days)
    return history.where(F.col("run_date").between(F.lit(start), F.lit(as_of)))


def counters(history: DataFrame, by: list[str], *more: Column) -> DataFrame:
    """Additive query counters grouped by `by`: rows, unfiltered rows, unfiltered bytes; and
    any further aggregates.

    A NULL flag counts only in total_queries; NULL bytes add nothing. Bytes are summed
    as decimal(38,0) so that a very hot table cannot overflow.
    """
    return history.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_queries"),
        unfiltered_count().alias("unfiltered_queries"),
        unfiltered_bytes().alias("unfiltered_bytes"),
        *more,
    )


def table_daily_counters(history: DataFrame) -> DataFrame:
    """Per-table, per-day counters. Summing them over any set of dates gives that
    window's statistics, which is how the incremental audit assembles its report."""
    return counters(history, KEY + ["run_date"])


def stats_from_counters(daily: DataFrame) -> DataFrame:
    """Fold per-day counters back to per-table statistics."""
    return daily.groupBy(*KEY).agg(
        F.sum("total_queries").cast("long").alias("total_queries"),
        F.sum("unfiltered_queries").cast("long").alias("unfiltered_queries"),
        exact_sum("unfiltered_bytes").alias("unfiltered_bytes"),
    )


def with_pct(stats: DataFrame) -> DataFrame:
    return stats.withColumn("pct_unfiltered", pct_rounded("unfiltered_queries", "total_queries"))


def query_stats(history: DataFrame) -> DataFrame:
    """One row per distinct KEY of the log (NULL parts group together), whatever the date.

    total_queries, unfiltered_queries, unfiltered_bytes (decimal(38,0)) and
    pct_unfiltered, rounded half up to one decimal from the exact ratio.
    """
    return with_pct(counters(history, KEY))


def attach_usage(tables: DataFrame, stats: DataFrame) -> DataFrame:
    """Left-join per-table statistics to catalog rows on KEY.

    Plain equality, so a NULL KEY part never matches and such a row is zero-filled.
    Statistics of tables absent from `tables` are dropped. The statistics side has one
    row per table, so the join cannot multiply catalog rows.
    """
    stats = stats.select(*KEY, *STATS_COLUMNS)
    joined = tables.join(stats, KEY, "left")
    return joined.select(
        *KEY,
        "size_gb",
        "partition_column",
        F.coalesce("total_queries", F.lit(0).cast("long")).alias("total_queries"),
        F.coalesce("unfiltered_queries", F.lit(0).cast("long")).alias("unfiltered_queries"),
        F.coalesce("unfiltered_bytes", F.lit(0).cast(BYTES)).alias("unfiltered_bytes"),
    ).transform(with_pct)


def table_usage(catalog: DataFrame, history: DataFrame, policy: AuditPolicy = DEFAULT_POLICY) -> DataFrame:
    """Each eligible catalog row with its query statistics, zero-filled without queries."""
    return attach_usage(eligible_tables(catalog, policy), counters(history, KEY))


def classify_risk(usage: DataFrame, policy: AuditPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add risk_class: no_recent_history without queries, safe when the rounded
    percentage of unfiltered queries is at most policy.safe_max_pct, otherwise
    needs_coordination. The percentage is rounded before the comparison."""
    return usage.withColumn(
        "risk_class", risk_class("total_queries", "unfiltered_queries", policy.safe_max_pct)
    )


def savings_usd(
    bytes_col: str | Column = "unfiltered_bytes",
    price_per_tb: float | Column = DEFAULT_POLICY.price_per_tb,
    pruning_factor: float | Column = DEFAULT_POLICY.pruning_factor,
) -> Column:
    """unfiltered TB x pruning factor x price, rounded half up to the cent, exactly."""
    return cents_to_usd(savings_cents(bytes_col, price_per_tb, pruning_factor))


def estimate_savings(usage: DataFrame, policy: AuditPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add monthly_savings_usd from unfiltered_bytes; every class gets one, never negative."""
    return usage.withColumn(
        "monthly_savings_usd",
        savings_usd("unfiltered_bytes", policy.price_per_tb, policy.pruning_factor),
    )


def report_from_stats(
    catalog: DataFrame, stats: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """The unordered report of eligible tables from precomputed per-table statistics.

    Keeps unfiltered_queries and unfiltered_bytes beside the nine report columns so
    that summaries can reuse them; `rollout_report` projects them away.
    """
    usage = attach_usage(eligible_tables(catalog, policy), stats)
    return usage.transform(lambda d: classify_risk(d, policy)).transform(
        lambda d: estimate_savings(d, policy)
    )


def audited_tables(
    catalog: DataFrame, history: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Report rows with the intermediate counters, in no particular order."""
    return report_from_stats(catalog, counters(history, KEY), policy)


def report_order() -> list[Column]:
    """Class rank (safe, no_recent_history, needs_coordination), saving descending,
    then KEY ascending in binary order with NULL first, which makes the order total
    up to identical rows."""
    return [
        class_rank("risk_class").asc(),
        F.col("monthly_savings_usd").desc(),
        *[F.col(k).asc_nulls_first() for k in KEY],
    ]


def prioritize(report: DataFrame) -> DataFrame:
    """Sort report rows into rollout order (a distributed range sort)."""
    return report.orderBy(*report_order())


def rollout_report(
    catalog: DataFrame, history: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """The prioritised rollout report: nine columns, one row per eligible catalog row."""
    return prioritize(audited_tables(catalog, history, policy)).select(*REPORT_COLUMNS)


def risk_classification(
    catalog: DataFrame, history: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    return audited_tables(catalog, history, policy).select(
        *KEY, "total_queries", "pct_unfiltered", "risk_class"
    )


def savings_estimate(
    catalog: DataFrame, history: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    return audited_tables(catalog, history, policy).select(
        *KEY, "unfiltered_bytes", "monthly_savings_usd"
    )


def top_tables(report: DataFrame, n: int = 10) -> DataFrame:
    """The first n rows of the rollout order with their position 1..n.

    orderBy + limit plans as a distributed top-k (TakeOrderedAndProject); only n rows
    per partition reach the final merge.
    """
    head = report.orderBy(*report_order()).limit(n)
    return head.select(
        F.row_number().over(Window.orderBy(*report_order())).alias("position"), *REPORT_COLUMNS
    )


__all__ = [
    "attach_usage",
    "audited_tables",
    "classify_risk",
    "counters",
    "eligible_tables",
    "estimate_savings",
    "is_unfiltered",
    "prioritize",
    "query_stats",
    "recent_history",
    "report_from_stats",
    "report_order",
    "risk_classification",
    "rollout_report",
    "savings_estimate",
    "savings_usd",
    "stats_from_counters",
    "table_daily_counters",
    "table_usage",
    "top_tables",
]

"""Reports built on the audit: summaries, queues, contacts and what-if scenarios.

Every report starts from the unordered audit (`audited_tables`), whose size is one
row per eligible catalog row. Where a report needs the query log again (contacts,
exceptions, windows), the log is first aggregated per table and user or per table
and day, so that a table holding a third of the log shrinks to a handful of rows
per map partition before anything is shuffled or joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanwise.functions.classes import action_for, class_rank, is_eligible, risk_class
from scanwise.functions.exact import (
    BYTES,
    cents_to_usd,
    exact_sum,
    is_unfiltered,
    pct_rounded,
    savings_cents,
    unfiltered_bytes,
    usd_text,
)
from scanwise.functions.ordering import number_in_order
from scanwise.model import (
    AUDIT_DATE,
    CLASS_ORDER,
    DEFAULT_POLICY,
    KEY,
    NEEDS_COORDINATION,
    NO_HISTORY,
    REPORT_COLUMNS,
    ROLLING_WINDOW_DAYS,
    SAFE,
    WINDOW_DAYS,
    AuditPolicy,
)
from scanwise.operators.audit import (
    audited_tables,
    counters,
    eligible_tables,
    recent_history,
    report_from_stats,
    stats_from_counters,
)


def _cents(report: DataFrame) -> Column:
    """Rounded saving of a report row in integer cents, for exact money sums."""
    return F.round(F.col("monthly_savings_usd") * F.lit(100.0)).cast("long")


def _count_class(label: str) -> Column:
    return F.count_if(F.col("risk_class") == F.lit(label)).cast("long")


def summarize(report: DataFrame) -> DataFrame:
    """One-row headline: eligible tables, tables per class (zeros included) and the
    total saving of safe tables, summed in integer cents from the rounded values.

    A global aggregate always yields one row, even over an empty report.
    """
    return report.agg(
        F.count(F.lit(1)).alias("eligible_tables"),
        _count_class(SAFE).alias("safe_tables"),
        _count_class(NEEDS_COORDINATION).alias("needs_coordination_tables"),
        _count_class(NO_HISTORY).alias("no_recent_history_tables"),
        cents_to_usd(
            F.coalesce(F.sum(F.when(F.col("risk_class") == SAFE, _cents(report))), F.lit(0))
        ).alias("safe_savings_usd"),
    )


def audit_summary(catalog: DataFrame, history: DataFrame, policy: AuditPolicy = DEFAULT_POLICY) -> DataFrame:
    return summarize(audited_tables(catalog, history, policy))


def summary_headline(summary: DataFrame) -> DataFrame:
    """The one-row summary as a sentence for a status page or a chat message."""
    return summary.select(
        F.format_string(
            "%d eligible tables: %d safe to enforce now, %d need coordination, %d without "
            "recent history. Enforcing the safe tables saves USD %s per month.",
            "eligible_tables",
            "safe_tables",
            "needs_coordination_tables",
            "no_recent_history_tables",
            usd_text("safe_savings_usd"),
        ).alias("headline")
    )


def class_totals(catalog: DataFrame, history: DataFrame, policy: AuditPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per risk class: tables, queries, unfiltered bytes and summed saving; always three rows.

    Classes are counted as conditional sums in one global aggregate, so an empty class
    still appears (with zeros) and no shuffle on a three-valued key is needed.
    """
    report = audited_tables(catalog, history, policy)
    measures = []
    for label in CLASS_ORDER:
        hit = F.col("risk_class") == F.lit(label)
        measures += [
            F.count_if(hit).cast("long").alias(f"{label}__tables"),
            F.coalesce(F.sum(F.when(hit, F.col("total_queries"))), F.lit(0)).cast("long").alias(f"{label}__queries"),
            exact_sum(F.when(hit, F.col("unfiltered_bytes"))).alias(f"{label}__bytes"),
            F.coalesce(F.sum(F.when(hit, _cents(report))), F.lit(0)).alias(f"{label}__cents"),
        ]
    wide = report.agg(*measures)
    rows = F.array(
        *[
            F.struct(
                F.lit(label).alias("risk_class"),
                F.col(f"{label}__tables").alias("tables"),
                F.col(f"{label}__queries").alias("total_queries"),
                F.col(f"{label}__bytes").alias("unfiltered_bytes"),
                cents_to_usd(F.col(f"{label}__cents")).alias("monthly_savings_usd"),
            )
            for label in CLASS_ORDER
        ]
    )
    return wide.select(F.inline(rows))


def action_queues(catalog: DataFrame, history: DataFrame, policy: AuditPolicy = DEFAULT_POLICY) -> DataFrame:
    """The report split into three work queues with an action and a queue position.

    Positions run 1, 2, ... inside each class by saving descending, then KEY. The
    numbering is done on a range-partitioned sort (see `number_in_order`), not in a
    window over the class, because one class can hold nearly every table.
    """
    report = audited_tables(catalog, history, policy).withColumn("_class", class_rank("risk_class"))
    order = [F.col("_class").asc(), F.col("monthly_savings_usd").desc(), *[F.col(k).asc_nulls_first() for k in KEY]]
    numbered = number_in_order(report, order, "queue_position", restart_on=["_class"])
    return numbered.select(
        "risk_class",
        "queue_position",
        action_for("risk_class").alias("action"),
        *KEY,
        "size_gb",
        "partition_column",
        "total_queries",
        "pct_unfiltered",
        "monthly_savings_usd",
    )


def cumulative_rollout_savings(
    catalog: DataFrame, history: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Safe tables in rollout order with the running total of their saving.

    The running total is summed in integer cents, so the last value equals the
    summary's safe saving exactly.
    """
    safe = audited_tables(catalog, history, policy).where(F.col("risk_class") == SAFE)
    safe = safe.withColumn("_cents", _cents(safe))
    order = [F.col("monthly_savings_usd").desc(), *[F.col(k).asc_nulls_first() for k in KEY]]
    numbered = number_in_order(safe, order, "queue_position", running_totals={"_cents": "_running"})
    return numbered.select(
        "queue_position",
        *KEY,
        "monthly_savings_usd",
        cents_to_usd("_running").alias("cumulative_savings_usd"),
    )


def dataset_rollout_summary(
    catalog: DataFrame, history: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Readiness per project and dataset (NULL dataset_id is its own group)."""
    report = audited_tables(catalog, history, policy)
    cents = _cents(report)
    return report.groupBy("project_id", "dataset_id").agg(
        F.count(F.lit(1)).alias("tables"),
        _count_class(SAFE).alias("safe_tables"),
        _count_class(NEEDS_COORDINATION).alias("needs_coordination_tables"),
        _count_class(NO_HISTORY).alias("no_recent_history_tables"),
        cents_to_usd(F.coalesce(F.sum(F.when(F.col("risk_class") == SAFE, cents)), F.lit(0))).alias("safe_savings_usd"),
        cents_to_usd(F.sum(cents)).alias("all_savings_usd"),
    )


def exclusion_reasons(catalog: DataFrame, policy: AuditPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every catalog row the audit leaves out, with the first rule that excludes it."""
    reason = (
        F.when(
            F.col("is_partitioned").isNull() | F.col("require_partition_filter").isNull() | F.col("size_gb").isNull(),
            F.lit("null_attribute"),
        )
        .when(~F.col("is_partitioned"), F.lit("not_partitioned"))
        .when(F.col("require_partition_filter"), F.lit("already_governed"))
        .when(F.col("size_gb") < F.lit(float(policy.size_threshold_gb)), F.lit("below_threshold"))
    )
    return catalog.select(*KEY, "size_gb", reason.alias("reason")).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- contacts


def table_users(history: DataFrame) -> DataFrame:
    """Query counters per table and user_email (exact; NULL one user), with the latest run date
    of an unfiltered query.

    Both the tables' classes and their users follow from it, so it is written once to the
    checkpoint folder and the log is read once."""
    last = F.max(F.when(is_unfiltered(), F.col("run_date"))).alias("last_run_date")
    return counters(history, [*KEY, "user_email"], last).checkpoint(eager=True)


def _users_of_class(catalog: DataFrame, users: DataFrame, label: str, policy: AuditPolicy) -> DataFrame:
    """Users with unfiltered queries on eligible tables of the class `label`."""
    report = report_from_stats(catalog, stats_from_counters(users), policy)
    keys = report.where(F.col("risk_class") == label).select(*KEY).distinct()
    return users.where("unfiltered_queries > 0").join(keys, KEY, "left_semi")


def unfiltered_by_user(history: DataFrame) -> DataFrame:
    """Unfiltered rows per table and user_email (exact; NULL one user): rows, bytes,
    and the latest and earliest run dates. Partial aggregation before the shuffle
    keeps a hot table to one row per user per map partition."""
    return (
        history.where(~F.col("used_partition_filter"))
        .groupBy(*KEY, "user_email")
        .agg(
            F.count(F.lit(1)).alias("unfiltered_queries"),
            exact_sum("bytes_processed").alias("unfiltered_bytes"),
            F.min("run_date").alias("first_run_date"),
            F.max("run_date").alias("last_run_date"),
        )
    )


def top_scanners(users: DataFrame, k: int = 3) -> DataFrame:
    """The k users of each table who scan it most without a partition filter.

    Ranked by unfiltered bytes, then unfiltered queries (both descending), then e-mail
    ascending with NULL last. The filter on row_number plans as a WindowGroupLimit,
    which keeps only k rows per table in each partition before and after the shuffle.
    """
    rank = Window.partitionBy(*KEY).orderBy(
        F.col("unfiltered_bytes").desc(),
        F.col("unfiltered_queries").desc(),
        F.col("user_email").asc_nulls_last(),
    )
    ranked = users.withColumn("contact_rank", F.row_number().over(rank)).where(F.col("contact_rank") <= k)
    return ranked.select(*KEY, "user_email", "unfiltered_queries", "unfiltered_bytes", "contact_rank")


def coordination_contacts(
    catalog: DataFrame, history: DataFrame, policy: AuditPolicy = DEFAULT_POLICY, k: int = 3
) -> DataFrame:
    """Top-k unfiltered scanners of every table that needs coordination."""
    return top_scanners(_users_of_class(catalog, table_users(history), NEEDS_COORDINATION, policy), k)


def coordination_contacts_recent(
    catalog: DataFrame,
    history: DataFrame,
    as_of: dt.date = AUDIT_DATE,
    days: int = WINDOW_DAYS,
    policy: AuditPolicy = DEFAULT_POLICY,
    k: int = 3,
) -> DataFrame:
    """As `coordination_contacts`, with classes and scans judged on the window only."""
    return coordination_contacts(catalog, recent_history(history, as_of, days), policy, k)


def contact_priorities(
    catalog: DataFrame, history: DataFrame, policy: AuditPolicy = DEFAULT_POLICY, k: int = 3
) -> DataFrame:
    """Per user: how many coordination tables list them among the top k, their best
    rank and their unfiltered bytes and queries over those tables."""
    contacts = coordination_contacts(catalog, history, policy, k)
    return contacts.groupBy("user_email").agg(
        F.count(F.lit(1)).alias("coordination_tables"),
        F.min("contact_rank").alias("best_rank"),
        exact_sum("unfiltered_bytes").alias("unfiltered_bytes"),
        F.sum("unfiltered_queries").cast("long").alias("unfiltered_queries"),
    )


def safe_table_exceptions(
    catalog: DataFrame, history: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Users whose unfiltered queries on a safe table will fail after enforcement."""
    users = _users_of_class(catalog, table_users(history), SAFE, policy)
    return users.select(*KEY, "user_email", "unfiltered_queries", "last_run_date")


def governed_table_violations(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """Unfiltered queries against tables that already require a partition filter,
    per table and user: these queries were rejected."""
    governed = catalog.where(F.col("require_partition_filter")).select(*KEY).distinct()
    per_user = unfiltered_by_user(history).join(governed, KEY, "left_semi")
    return per_user.select(
        *KEY,
        "user_email",
        F.col("unfiltered_queries").alias("rejected_queries"),
        "first_run_date",
        "last_run_date",
    )


# ---------------------------------------------------------------- windows


def window_class_changes(
    catalog: DataFrame,
    history: DataFrame,
    as_of: dt.date = AUDIT_DATE,
    days: int = WINDOW_DAYS,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Eligible tables whose class over the whole log differs from the class over the
    window. One pass over the log computes both sets of counters side by side."""
    start = as_of - dt.timedelta(days=days)
    in_window = F.col("run_date").between(F.lit(start), F.lit(as_of))
    both = history.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("total_all"),
        F.count_if(is_unfiltered()).alias("unfiltered_all"),
        F.count_if(in_window).alias("total_recent"),
        F.count_if(in_window & is_unfiltered()).alias("unfiltered_recent"),
    )
    tables = eligible_tables(catalog, policy).select(*KEY).distinct()
    joined = tables.join(both, KEY, "left").na.fill(0, ["total_all", "unfiltered_all", "total_recent", "unfiltered_recent"])
    out = joined.select(
        *KEY,
        F.col("total_all").cast("long").alias("total_queries_all"),
        risk_class("total_all", "unfiltered_all", policy.safe_max_pct).alias("risk_class_all"),
        F.col("total_recent").cast("long").alias("total_queries_recent"),
        risk_class("total_recent", "unfiltered_recent", policy.safe_max_pct).alias("risk_class_recent"),
    )
    return out.where(F.col("risk_class_all") != F.col("risk_class_recent"))


def rolling_readiness(
    catalog: DataFrame,
    history: DataFrame,
    last_day: dt.date = AUDIT_DATE,
    n_days: int = 30,
    window_days: int = ROLLING_WINDOW_DAYS,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """For each eligible table and each of the n_days days ending last_day, its class
    over the trailing window [day - window_days, day].

    The log is first reduced to per-table, per-day counters over the dates any window
    touches. Those counters and the (table, report day) grid are put side by side and
    summed by a range window per table over the preceding window_days days, so each
    table's window sees at most n_days + window_days counter rows plus n_days grid
    rows however hot the table is. Every table and day appears, empty windows as
    no_recent_history. Log rows with a NULL KEY part can match no table and are left
    out before the window, which would otherwise group NULLs together.
    """
    first_day = last_day - dt.timedelta(days=n_days - 1)
    lo = first_day - dt.timedelta(days=window_days)
    in_range = history.where(
        F.col("run_date").between(F.lit(lo), F.lit(last_day))
        & F.col("project_id").isNotNull()
        & F.col("dataset_id").isNotNull()
        & F.col("table_id").isNotNull()
    )
    daily = counters(in_range, KEY + ["run_date"]).select(
        *KEY,
        F.col("run_date").alias("day"),
        "total_queries",
        "unfiltered_queries",
        F.lit(False).alias("_report_day"),
    )
    days = F.sequence(F.lit(first_day), F.lit(last_day))
    grid = eligible_tables(catalog, policy).select(*KEY).distinct().select(
        *KEY,
        F.explode(days).alias("day"),
        F.lit(0).cast("long").alias("total_queries"),
        F.lit(0).cast("long").alias("unfiltered_queries"),
        F.lit(True).alias("_report_day"),
    )
    trailing = (
        Window.partitionBy(*KEY)
        .orderBy(F.unix_date(F.col("day")))
        .rangeBetween(-window_days, Window.currentRow)
    )
    summed = grid.unionByName(daily).select(
        *KEY,
        "day",
        "_report_day",
        F.sum("total_queries").over(trailing).alias("total_queries"),
        F.sum("unfiltered_queries").over(trailing).alias("unfiltered_queries"),
    )
    out = summed.where(F.col("_report_day"))
    return out.select(
        *KEY,
        F.col("day").alias("as_of"),
        F.col("total_queries").cast("long").alias("total_queries"),
        pct_rounded("unfiltered_queries", "total_queries").alias("pct_unfiltered"),
        risk_class("total_queries", "unfiltered_queries", policy.safe_max_pct).alias("risk_class"),
    )

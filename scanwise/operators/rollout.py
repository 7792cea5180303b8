"""Planning the rollout: what breaks as tables are switched on, who has to talk to whom, and
which tables nobody needs any more."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanwise.functions.classes import action_for
from scanwise.functions.components import connected_components
from scanwise.functions.exact import cents_to_usd, exact_sum, pct_tenths
from scanwise.functions.ordering import number_in_order
from scanwise.model import AUDIT_DATE, DEFAULT_POLICY, KEY, NEEDS_COORDINATION, NO_HISTORY, REPORT_COLUMNS, SAFE, AuditPolicy
from scanwise.operators.audit import audited_tables, eligible_tables, recent_history, report_from_stats, report_order, stats_from_counters
from scanwise.operators.reports import table_users, top_scanners
from scanwise.operators.storage import build_catalog, storage_totals

IDLE_DAYS = 30


def first_failures(history: DataFrame, tables: DataFrame, step: str) -> DataFrame:
    """(step, jobs, users): how many jobs and users have their first unfiltered query on a table
    of that step. tables gives each KEY its step; a job or user counts once, at its smallest."""
    hit = history.where(~F.col("used_partition_filter")).join(tables.select(*KEY, step), KEY)
    who = F.array(F.struct(F.lit(True).alias("is_job"), F.col("query_id").alias("id")), F.struct(F.lit(False).alias("is_job"), F.col("user_email").alias("id")))
    first = hit.select(step, F.inline(who)).where("id is not null").groupBy("is_job", "id").agg(F.min(step).alias(step))
    return first.groupBy(step).agg(F.count_if("is_job").alias("jobs"), F.count_if(~F.col("is_job")).alias("users"))


def _key_order() -> list[Column]:
    return [F.col(k).asc_nulls_first() for k in KEY]


def rollout_breakage_forecast(catalog: DataFrame, history: DataFrame, policy: AuditPolicy = DEFAULT_POLICY) -> DataFrame:
    """How many jobs fail and how many users are hit by the time each safe table is switched on.

    Safe tables are switched on by falling saving, then KEY. A job fails with the first table
    that it reads without a partition filter, and is not counted again with later ones."""
    safe = audited_tables(catalog, history, policy).where(F.col("risk_class") == SAFE)
    order = [F.col("monthly_savings_usd").desc(), *_key_order()]
    tables = number_in_order(safe.select(*KEY, "monthly_savings_usd").distinct(), order, "rollout_position")
    counted = tables.join(first_failures(history, tables, "rollout_position"), "rollout_position", "left").na.fill(0, ["jobs", "users"])
    totals = number_in_order(counted, [F.col("rollout_position")], "_n", running_totals={"jobs": "failing_jobs", "users": "affected_users"})
    return totals.select("rollout_position", *KEY, F.col("jobs").alias("newly_failing_jobs"), "failing_jobs", "affected_users")


def risk_limit_tradeoff(catalog: DataFrame, history: DataFrame, policy: AuditPolicy = DEFAULT_POLICY) -> DataFrame:
    """For every share of unfiltered queries that occurs: what enforcing all tables up to it
    saves, and how many jobs and users it breaks."""
    report = audited_tables(catalog, history, policy).where(F.col("risk_class") != NO_HISTORY)
    cents = F.round(F.col("monthly_savings_usd") * 100).cast("long")
    tables = report.select(*KEY, pct_tenths("unfiltered_queries", "total_queries").alias("tenths"), cents.alias("cents")).distinct()
    per_limit = tables.groupBy("tenths").agg(F.count("*").alias("tables"), F.sum("cents").alias("cents"))
    both = per_limit.join(first_failures(history, tables, "tenths"), "tenths", "left").na.fill(0, ["jobs", "users"])
    upto = Window.orderBy("tenths")  # at most 1001 rows: shares from 0.0 to 100.0
    total = lambda name: F.sum(name).over(upto)
    return both.select(
        (F.col("tenths") / 10).cast("decimal(4,1)").alias("max_pct"),
        total("tables").alias("safe_tables"),
        cents_to_usd(total("cents")).alias("monthly_savings_usd"),
        total("jobs").alias("failing_jobs"),
        total("users").alias("affected_users"),
    )


def idle_table_review(
    catalog: DataFrame,
    history: DataFrame,
    storage: DataFrame,
    as_of: dt.date = AUDIT_DATE,
    days: int = IDLE_DAYS,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Eligible tables without a query in the `days` days up to as_of: when and by whom they were
    last queried, when they were last written and how much they store.

    The log is read once: a table's days, each with its first user in binary order, give both
    the latest day with its user and whether any day lies in the window. A latest day after
    as_of doesn't make a table used."""
    in_window = F.col("run_date").between(F.lit(as_of - dt.timedelta(days=days)), F.lit(as_of))
    per_day = history.groupBy(*KEY, "run_date").agg(F.min("user_email").alias("user_email"))
    last = per_day.groupBy(*KEY).agg(F.max(F.struct("run_date", "user_email")).alias("last"), F.coalesce(F.bool_or(in_window), F.lit(False)).alias("used"))
    tables = eligible_tables(catalog, policy).groupBy(*KEY).agg(F.max("last_modified_date").alias("changed"))
    idle = tables.join(last, KEY, "left").where("used is null or not used").join(storage_totals(storage), KEY, "left")
    return idle.select(
        *KEY,
        F.col("last.run_date").alias("last_query_date"),
        F.col("last.user_email").alias("last_user_email"),
        F.greatest("changed", "_modified").alias("last_write_date"),
        F.col("_bytes").cast("decimal(38,0)").alias("stored_bytes"),
    )


def coordination_groups(catalog: DataFrame, history: DataFrame, policy: AuditPolicy = DEFAULT_POLICY) -> DataFrame:
    """Tables needing coordination, grouped so that no job scans tables of two groups without a
    filter: whoever mends such a job concerns the owners of the whole group.

    A job ties each of its tables to the first one only, so that it adds no more links than it
    reads tables."""
    report = audited_tables(catalog, history, policy).where(F.col("risk_class") == NEEDS_COORDINATION)
    tables = number_in_order(report.select(*KEY, "unfiltered_bytes").distinct(), _key_order(), "node").withColumn("node", F.col("node").cast("long"))
    reads = history.where(~F.col("used_partition_filter")).join(tables.select(*KEY, "node"), KEY).select("query_id", "node").distinct()
    jobs = reads.groupBy("query_id").agg(F.min("node").alias("first"))
    links = reads.join(jobs, "query_id").select(F.col("first").alias("a"), F.col("node").alias("b"))
    groups = connected_components(links)
    placed = tables.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")).checkpoint(eager=True)
    per_group = placed.groupBy("component").agg(F.count("*").alias("group_tables"), exact_sum("unfiltered_bytes").alias("group_unfiltered_bytes"))
    # Every job lies in the group of its first table.
    in_group = jobs.join(placed.select(F.col("node").alias("first"), "component"), "first").groupBy("component").agg(F.count("query_id").alias("group_jobs"))
    ranked = number_in_order(
        per_group.join(in_group, "component", "left").na.fill(0, ["group_jobs"]), [F.col("group_unfiltered_bytes").desc(), F.col("component")], "group_position"
    )
    return placed.join(ranked, "component").select("group_position", *KEY, "group_tables", "group_jobs", "group_unfiltered_bytes")


def governance_report(
    catalog: DataFrame,
    history: DataFrame,
    storage: DataFrame,
    as_of: dt.date = AUDIT_DATE,
    days: int = IDLE_DAYS,
    policy: AuditPolicy = DEFAULT_POLICY,
    contacts: int = 3,
) -> DataFrame:
    """The monthly report: sizes from storage, queries of the `days` days up to as_of, each
    eligible table with its action and, if it needs coordination, its heaviest unfiltered users
    (best first; rows without an e-mail name nobody). In rollout order."""
    built = build_catalog(catalog, storage)
    users = table_users(recent_history(history, as_of, days))
    report = report_from_stats(built, stats_from_counters(users), policy)
    top = top_scanners(users.where("unfiltered_queries > 0 and user_email is not null"), contacts)
    listed = F.transform(F.sort_array(F.collect_list(F.struct("contact_rank", "user_email"))), lambda x: x["user_email"])
    named = report.join(top.groupBy(*KEY).agg(listed.alias("contacts")), KEY, "left")
    none = F.array().cast("array<string>")
    whom = F.when(F.col("risk_class") == NEEDS_COORDINATION, F.coalesce("contacts", none)).otherwise(none)
    columns = [*REPORT_COLUMNS[:-1], action_for("risk_class").alias("action"), REPORT_COLUMNS[-1]]
    return named.withColumn("contacts", whom).orderBy(*report_order()).select(*columns, "contacts")

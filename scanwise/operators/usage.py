"""Profiles of the query log: who scans without a filter, when, how much, how late.

All of these are aggregations over the log. They run as partial aggregation on the
map side followed by one shuffle of the (much smaller) partial results, so a table
or a user holding a third of the log does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanwise.functions.exact import cost_cents, cents_to_usd, is_unfiltered, pct_rounded
from scanwise.model import DEFAULT_POLICY, KEY, AuditPolicy
from scanwise.operators.audit import counters

# Relative standard deviation asked of the distinct-user sketch (HyperLogLog++):
# about 4,096 registers per table, so an error of 10% is several deviations away.
USER_SKETCH_SIZE = 12  # two to this power registers: a standard error of 1.6%
# Accuracy of the quantile sketch: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 1000


def user_unfiltered_spend(history: DataFrame, policy: AuditPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per user_email (exact; NULL one row): queries, unfiltered queries, their bytes
    and what those scans cost at the policy's price, rounded half up to cents."""
    per_user = counters(history, ["user_email"]).withColumnRenamed("total_queries", "queries")
    return per_user.withColumn(
        "unfiltered_cost_usd", cents_to_usd(cost_cents("unfiltered_bytes", policy.price_per_tb))
    )


def daily_unfiltered_trend(history: DataFrame) -> DataFrame:
    """Per run_date: queries, unfiltered queries and bytes, and the rounded percentage."""
    per_day = counters(history, ["run_date"]).withColumnRenamed("total_queries", "queries")
    return per_day.withColumn("pct_unfiltered", pct_rounded("unfiltered_queries", "queries"))


def utc_date(ts: str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def late_arrival_profile(log: DataFrame) -> DataFrame:
    """Rows per lateness in days: the UTC calendar date of exported_at minus run_date."""
    lateness = F.datediff(utc_date("exported_at"), F.col("run_date")).cast("int")
    return log.groupBy(lateness.alias("lateness_days")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_unfiltered()).alias("unfiltered_rows"),
    )


def approx_table_users(history: DataFrame, sketch_size: int = USER_SKETCH_SIZE) -> DataFrame:
    """Per table: exact query count and a HyperLogLog estimate of distinct users.

    The sketch has a fixed size per table, so the aggregation buffer stays bounded
    however many users a hot table has; NULL e-mails are not counted.
    """
    return history.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("total_queries"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_email", F.lit(sketch_size))), F.lit(0).cast("long")).alias("approx_users"),
    )


def approx_unfiltered_bytes_quantiles(history: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per table with unfiltered scans of known size: their count, and approximate
    median and 95th percentile of bytes from a mergeable quantile sketch."""
    sample = history.where(~F.col("used_partition_filter") & F.col("bytes_processed").isNotNull())
    q = F.percentile_approx("bytes_processed", [0.5, 0.95], accuracy)
    out = sample.groupBy(*KEY).agg(F.count(F.lit(1)).alias("unfiltered_rows"), q.alias("_q"))
    return out.select(
        *KEY,
        "unfiltered_rows",
        F.col("_q")[0].cast("long").alias("median_bytes"),
        F.col("_q")[1].cast("long").alias("p95_bytes"),
    )


def observed_pruning_ratio(history: DataFrame) -> DataFrame:
    """Per table with both kinds of queries: mean bytes of filtered and unfiltered
    scans, and 1 - filtered / unfiltered, the share a partition filter avoided."""
    known = history.where(F.col("bytes_processed").isNotNull() & F.col("used_partition_filter").isNotNull())
    flag = F.col("used_partition_filter")
    means = known.groupBy(*KEY).agg(
        F.count_if(flag).alias("filtered_queries"),
        F.count_if(~flag).alias("unfiltered_queries"),
        F.avg(F.when(flag, F.col("bytes_processed"))).alias("mean_filtered_bytes"),
        F.avg(F.when(~flag, F.col("bytes_processed"))).alias("mean_unfiltered_bytes"),
    )
    both = means.where((F.col("filtered_queries") >= 1) & (F.col("unfiltered_queries") >= 1))
    ratio = F.when(
        F.col("mean_unfiltered_bytes") != 0,
        F.lit(1.0) - F.col("mean_filtered_bytes") / F.col("mean_unfiltered_bytes"),
    )
    return both.withColumn("pruning_ratio", ratio)


def top_unfiltered_queries(history: DataFrame, n: int = 100) -> DataFrame:
    """The n largest scans made without a partition filter, ranked 1..n.

    orderBy + limit plans as a distributed top-k: each task keeps its n best rows and
    only those are merged.
    """
    order = [
        F.col("bytes_processed").desc(),
        *[F.col(c).asc_nulls_first() for c in ["query_id", *KEY]],
    ]
    candidates = history.where(~F.col("used_partition_filter") & F.col("bytes_processed").isNotNull())
    head = candidates.orderBy(*order).limit(n)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "query_id",
        *KEY,
        "user_email",
        "run_date",
        "bytes_processed",
    )


def table_user_counts(history: DataFrame) -> DataFrame:
    """Per table: queries, exact distinct users and distinct users who skipped the filter.

    Users are first reduced to one row per table and user (with an "ever unfiltered"
    flag), so the distinct counts that follow need no per-group sets.
    """
    per_user = history.groupBy(*KEY, "user_email").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(is_unfiltered().cast("int")).alias("_unfiltered"),
    )
    named = F.col("user_email").isNotNull()
    return per_user.groupBy(*KEY).agg(
        F.sum("_rows").cast("long").alias("total_queries"),
        F.count_if(named).alias("distinct_users"),
        F.count_if(named & (F.col("_unfiltered") == 1)).alias("unfiltered_users"),
    )


def exact_table_users(history: DataFrame) -> DataFrame:
    """Exact distinct non-NULL users per table, the yardstick for `approx_table_users`."""
    return table_user_counts(history).select(*KEY, "total_queries", "distinct_users")


__all__ = [
    "approx_table_users",
    "approx_unfiltered_bytes_quantiles",
    "daily_unfiltered_trend",
    "late_arrival_profile",
    "observed_pruning_ratio",
    "table_user_counts",
    "top_unfiltered_queries",
    "user_unfiltered_spend",
]

"""What-if policies: the audit under every size threshold and price of a scenario table.

A threshold or price never changes a table's class, so the log is aggregated and each table
classed once. No table is compared with every scenario.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanwise.functions.classes import class_rank
from scanwise.functions.exact import cents_to_usd, savings_cents
from scanwise.functions.ordering import number_in_order
from scanwise.model import DEFAULT_POLICY, KEY, NEEDS_COORDINATION, NO_HISTORY, REPORT_COLUMNS, SAFE, AuditPolicy
from scanwise.operators.audit import counters, report_from_stats

CLASS_COUNTS = {"safe_tables": SAFE, "needs_coordination_tables": NEEDS_COORDINATION, "no_recent_history_tables": NO_HISTORY}

# Size bands are half powers of two from 2**-7 to 2**20 GB; what lies outside is in the first or last.
SMALLEST_BAND, LARGEST_BAND = -14, 40


def _candidates(catalog: DataFrame, history: DataFrame, policy: AuditPolicy) -> DataFrame:
    """Partitioned, ungoverned tables of any size, with their class and unfiltered bytes."""
    return report_from_stats(catalog, counters(history, KEY), replace(policy, size_threshold_gb=float("-inf")))


def scenario_sweep(
    catalog: DataFrame, history: DataFrame, scenarios: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """The audit summary for every what-if policy (threshold, price) in one pass.

    For each distinct price, table sizes and thresholds are sorted together, largest first;
    what a scenario covers is then the running total where its threshold stands. Savings are
    rounded per table, as a separate audit does, and summed in cents. A scenario without an
    eligible table or without a threshold has zeros; one without a price saves nothing.
    """
    grid = scenarios.select("scenario_id", F.col("size_threshold_gb").alias("size"), F.coalesce("price_per_tb", F.lit(0.0)).alias("price"))
    prices = grid.agg(F.collect_set("price")).first()[0]  # one number for each price of the grid
    tables = _candidates(catalog, history, policy).select("size_gb", "risk_class", "unfiltered_bytes", F.explode(F.lit(prices).cast("array<double>")).alias("price"))
    cents = savings_cents("unfiltered_bytes", F.col("price"), policy.pruning_factor)
    counts = {"eligible_tables": F.count(F.lit(1)), **{name: F.count_if(F.col("risk_class") == label) for name, label in CLASS_COUNTS.items()}}
    measures = [*counts, "cents"]
    sizes = tables.groupBy("price", F.col("size_gb").alias("size")).agg(
        *[count.alias(name) for name, count in counts.items()],
        F.coalesce(F.sum(F.when(F.col("risk_class") == SAFE, cents)), F.lit(0)).cast("long").alias("cents"),
    )
    zeros = [F.lit(0).cast("long").alias(name) for name in measures]
    both = sizes.withColumn("scenario_id", F.lit(None).cast("long")).withColumn("is_scenario", F.lit(False)).unionByName(
        grid.select("*", *zeros, F.lit(True).alias("is_scenario"))
    )
    order = [F.col("price"), F.col("size").desc(), F.col("is_scenario")]  # a table as large as the threshold counts
    totals = number_in_order(both, order, "_n", restart_on=["price"], running_totals={name: f"{name}_upto" for name in measures})
    reached = lambda name: F.when(F.col("size").isNull(), F.lit(0)).otherwise(F.col(f"{name}_upto")).cast("long")
    return totals.where("is_scenario").select(
        "scenario_id", *[reached(name).alias(name) for name in counts], cents_to_usd(reached("cents")).alias("safe_savings_usd")
    )


def size_band(size: Column) -> Column:
    """The number of the band that a size in GB lies in; it never falls as sizes grow."""
    within = F.greatest(F.least(size, F.lit(2.0 ** (LARGEST_BAND / 2))), F.lit(2.0 ** (SMALLEST_BAND / 2)))
    return F.floor(F.log2(within) * 2).cast("int")


def scenario_rollout_reports(
    catalog: DataFrame, history: DataFrame, scenarios: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """The full rollout report under every what-if policy, scenario after scenario.

    Tables and thresholds meet by size band: a scenario takes all tables of the bands above
    its own, and sizes only matter in its own band. That is a join on equal bands, which Spark
    can broadcast or split where a band is crowded. Each scenario's rows equal a separate audit
    with its threshold and price; one without a threshold or an eligible table has no rows.
    """
    bands = F.sequence(size_band(F.col("size_threshold_gb")), F.lit(LARGEST_BAND))
    wanted = scenarios.select("scenario_id", "size_threshold_gb", "price_per_tb", F.explode(bands).alias("band"))
    tables = _candidates(catalog, history, policy).drop("monthly_savings_usd").withColumn("band", size_band(F.col("size_gb")))
    pairs = tables.join(wanted, "band").where(F.col("size_gb") >= F.col("size_threshold_gb"))
    saving = cents_to_usd(savings_cents("unfiltered_bytes", F.col("price_per_tb"), policy.pruning_factor))
    report = pairs.withColumn("monthly_savings_usd", saving).select("scenario_id", *REPORT_COLUMNS)
    order = [class_rank("risk_class"), F.col("monthly_savings_usd").desc(), *[F.col(k).asc_nulls_first() for k in KEY]]
    return report.orderBy("scenario_id", *order)

"""The audit's rules on small hand-built inputs: exclusions, classes, rounding, NULLs,
repeats, order, summaries, and properties that must hold for any input.

All tables and queries here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from made_up import made_up_catalog, made_up_history
from pyspark.sql import functions as F

from scanwise.model import CATALOG_SCHEMA, HISTORY_SCHEMA, LOG_SCHEMA, AuditPolicy
from scanwise.operators import audit, quality, reports
from scanwise.functions.exact import pct_rounded

D = dt.date(2026, 6, 1)
CREATED, MODIFIED = dt.date(2026, 1, 1), dt.date(2026, 6, 1)


def table(t, size=100.0, partitioned=True, governed=False, project="p", dataset="ds", column="dt"):
    return (project, dataset, t, partitioned, column if partitioned else None, size, 1000, governed, CREATED, MODIFIED)


def queries(t, n, unfiltered=0, nbytes=10**6, day=D, project="p", dataset="ds", user="u@example.com"):
    """n queries of table t; the first `unfiltered` of them ran without a partition filter."""
    return [(f"{t}_{i}", project, dataset, t, day, nbytes, i >= unfiltered, user) for i in range(n)]


@pytest.fixture()
def make(spark):
    def build(catalog_rows, history_rows):
        return (
            spark.createDataFrame(catalog_rows, CATALOG_SCHEMA),
            spark.createDataFrame(history_rows, HISTORY_SCHEMA),
        )

    return build


def report_rows(catalog, history, policy=AuditPolicy()):
    return [r.asDict() for r in audit.rollout_report(catalog, history, policy).collect()]


# ---------------------------------------------------------------- a small warehouse


@pytest.fixture()
def warehouse(make):
    """Three candidates, one of each class, and one table for every reason to leave it out."""
    catalog = [
        table("clicks", size=840.0), table("invoices", size=10.0), table("sensor_archive", size=55.5),
        table("currency_codes", size=9.99), table("payments", governed=True), table("staff", size=70.0, partitioned=False),
    ]
    log = queries("clicks", 40, 2, 3 * 10**12) + queries("invoices", 8, 2, 4 * 10**11) + queries("payments", 5, 5) + queries("staff", 3, 3)
    return make(catalog, log)


def test_warehouse_report(warehouse):
    # clicks: 2 of 40 queries, 6 TB unfiltered; invoices: 2 of 8, 0.8 TB; TB x 0.9 x 6.25
    rows = report_rows(*warehouse)
    assert [(r["table_id"], r["total_queries"], r["pct_unfiltered"], r["risk_class"], r["monthly_savings_usd"]) for r in rows] == [
        ("clicks", 40, 5.0, "safe", 33.75),
        ("sensor_archive", 0, 0.0, "no_recent_history", 0.0),
        ("invoices", 8, 25.0, "needs_coordination", 4.5),
    ]


def test_warehouse_summary_and_headline(warehouse, spark):
    summary = reports.audit_summary(*warehouse)
    assert tuple(summary.first()) == (3, 1, 1, 1, 33.75)
    assert reports.summary_headline(summary).first().headline.endswith("USD 33.75 per month.")
    from scanwise.functions.exact import usd_text

    money = spark.createDataFrame([(1234567.5,), (0.0,)], "x double")
    assert [r[0] for r in money.select(usd_text("x")).collect()] == ["1,234,567.50", "0.00"]


def test_limit_finer_than_a_tenth(make):
    policy = AuditPolicy(safe_max_pct=5.08)
    assert one(make, [table("t")], queries("t", 1000, 51), policy)["risk_class"] == "needs_coordination"


# ---------------------------------------------------------------- rules


def one(make, catalog_rows, history_rows, policy=AuditPolicy()):
    rows = report_rows(*make(catalog_rows, history_rows), policy)
    assert len(rows) == 1
    return rows[0]


def test_no_history_is_zero_filled(make):
    r = one(make, [table("t")], [])
    assert (r["total_queries"], r["pct_unfiltered"], r["risk_class"], r["monthly_savings_usd"]) == (
        0, 0.0, "no_recent_history", 0.0)


def test_same_table_id_in_two_datasets_keeps_separate_statistics(make):
    catalog, history = make(
        [table("t", dataset="a"), table("t", dataset="b")],
        queries("t", 4, 4, dataset="a") + queries("t", 2, 0, dataset="b"),
    )
    got = {(r["dataset_id"], r["total_queries"], r["risk_class"]) for r in report_rows(catalog, history)}
    assert got == {("a", 4, "needs_coordination"), ("b", 2, "safe")}


def test_one_terabyte_unfiltered_saves_5_63(make):
    r = one(make, [table("t")], queries("t", 1, 1, nbytes=10**12))
    assert r["monthly_savings_usd"] == 5.63


@pytest.mark.parametrize(
    "n, unfiltered, pct, risk",
    [(20, 1, 5.0, "safe"), (119, 6, 5.0, "safe"), (2000, 101, 5.1, "needs_coordination"),
     (1, 0, 0.0, "safe"), (19, 1, 5.3, "needs_coordination")],
)
def test_percentage_is_rounded_before_the_five_percent_test(make, n, unfiltered, pct, risk):
    r = one(make, [table("t")], queries("t", n, unfiltered))
    assert (r["total_queries"], r["pct_unfiltered"], r["risk_class"]) == (n, pct, risk)


def test_rounding_is_half_up_on_the_exact_value(spark):
    # 1 of 8 is 12.5%; 1 of 16 is 6.25% -> 6.3; 1 of 80 is 1.25% -> 1.3
    df = spark.createDataFrame([(1, 8), (1, 16), (1, 80), (0, 0)], "a long, b long")
    got = [r[0] for r in df.select(pct_rounded("a", "b")).collect()]
    assert got == [12.5, 6.3, 1.3, 0.0]


def test_old_query_counts_unless_the_window_is_applied(make):
    catalog, history = make([table("t")], queries("t", 1, 1, day=dt.date(2025, 6, 1)))
    assert report_rows(catalog, history)[0]["risk_class"] == "needs_coordination"
    recent = audit.recent_history(history, dt.date(2026, 7, 1), 31)
    assert report_rows(catalog, recent)[0]["risk_class"] == "no_recent_history"


def test_window_keeps_both_ends_and_drops_future_and_null(make, spark):
    as_of = dt.date(2026, 7, 1)
    days = [as_of, as_of - dt.timedelta(days=30), as_of - dt.timedelta(days=31), as_of - dt.timedelta(days=32),
            as_of + dt.timedelta(days=1), None]
    rows = [(f"q{i}", "p", "ds", "t", d, 1, True, "u") for i, d in enumerate(days)]
    history = spark.createDataFrame(rows, HISTORY_SCHEMA)
    kept = sorted(r.query_id for r in audit.recent_history(history, as_of, 31).collect())
    assert kept == ["q0", "q1", "q2"]
    kept_30 = sorted(r.query_id for r in audit.recent_history(history, as_of, 30).collect())
    assert kept_30 == ["q0", "q1"]


def test_size_threshold_is_inclusive(make):
    catalog, history = make([table("ten", size=10.0), table("below", size=9.99)], [])
    assert [r["table_id"] for r in report_rows(catalog, history)] == ["ten"]


def test_null_flags_count_as_queries_but_not_as_unfiltered(make):
    rows = [(f"q{i}", "p", "ds", "t", D, 10, None, "u") for i in range(3)]
    r = one(make, [table("t")], rows)
    assert (r["total_queries"], r["pct_unfiltered"], r["risk_class"]) == (3, 0.0, "safe")


def test_null_bytes_add_nothing_but_the_query_counts(make):
    r = one(make, [table("t")], [("q", "p", "ds", "t", D, None, False, "u")])
    assert (r["total_queries"], r["pct_unfiltered"], r["risk_class"], r["monthly_savings_usd"]) == (
        1, 100.0, "needs_coordination", 0.0)


@pytest.mark.parametrize("column", ["size_gb", "is_partitioned", "require_partition_filter"])
def test_null_eligibility_attribute_excludes(make, column):
    row = dict(zip(CATALOG_SCHEMA.names, table("t")))
    row[column] = None
    catalog, history = make([tuple(row.values())], [])
    assert report_rows(catalog, history) == []


def test_null_dataset_never_matches(make):
    r = one(make, [table("t", dataset=None)], queries("t", 5, 5, dataset=None))
    assert r["risk_class"] == "no_recent_history"


def test_nothing_is_deduplicated(make):
    rows = report_rows(*make([table("t"), table("t")], queries("t", 1) * 2))
    assert [r["total_queries"] for r in rows] == [2, 2]


def test_history_of_unknown_tables_is_dropped(make):
    assert report_rows(*make([], queries("ghost", 3, 3))) == []


def test_safe_total_adds_rounded_values(make):
    catalog, history = make(
        [table("a"), table("b")],
        queries("a", 1, 1, nbytes=8 * 10**8) + queries("a", 99, 0)[1:] + queries("b", 1, 1, nbytes=8 * 10**8)
        + queries("b", 99, 0)[1:],
    )
    rows = report_rows(catalog, history)
    assert [r["monthly_savings_usd"] for r in rows] == [0.0, 0.0]
    assert all(r["risk_class"] == "safe" for r in rows)
    assert reports.audit_summary(catalog, history).first().safe_savings_usd == 0.0


def test_empty_catalog_gives_one_summary_row_of_zeros(make):
    catalog, history = make([], [])
    assert report_rows(catalog, history) == []
    assert reports.audit_summary(catalog, history).first().asDict() == {
        "eligible_tables": 0, "safe_tables": 0, "needs_coordination_tables": 0,
        "no_recent_history_tables": 0, "safe_savings_usd": 0.0}
    totals = reports.class_totals(catalog, history).collect()
    assert [(r.risk_class, r.tables) for r in totals] == [
        ("safe", 0), ("no_recent_history", 0), ("needs_coordination", 0)]


def test_class_order_then_saving_then_key(make):
    catalog, history = make(
        [table("risky"), table("quiet"), table("safe_b"), table("safe_a")],
        queries("risky", 2, 2, nbytes=10**12) + queries("safe_a", 1) + queries("safe_b", 1),
    )
    assert [r["table_id"] for r in report_rows(catalog, history)] == ["safe_a", "safe_b", "quiet", "risky"]


def test_top_ten_is_the_head_of_the_class_order(make):
    safe = [table(f"s{i:02d}") for i in range(10)]
    history = [q for i in range(10) for q in queries(f"s{i:02d}", 1)] + queries("risky", 1, 1, nbytes=10**12)
    catalog, history = make(safe + [table("risky")], history)
    top = audit.top_tables(audit.audited_tables(catalog, history), 10).collect()
    assert [r.position for r in top] == list(range(1, 11))
    assert "risky" not in {r.table_id for r in top}


# ---------------------------------------------------------------- properties


@pytest.fixture()
def mixed(make):
    catalog = [table(f"t{i}", size=float(s)) for i, s in enumerate([5, 10, 25, 60, 120, 400, 900, 15, 35, 70])]
    history = []
    for i in range(10):
        history += queries(f"t{i}", 5 + i * 3, i % 4, nbytes=(i + 1) * 10**10, user=f"u{i % 3}@example.com")
    return make(catalog, history)


def test_class_counts_add_up(mixed):
    s = reports.audit_summary(*mixed).first()
    assert s.safe_tables + s.no_recent_history_tables + s.needs_coordination_tables == s.eligible_tables


def test_higher_threshold_never_adds_a_table(mixed):
    sets = []
    for threshold in [0.0, 10.0, 50.0, 100.0, 1000.0]:
        rows = report_rows(*mixed, AuditPolicy(size_threshold_gb=threshold))
        sets.append({r["table_id"] for r in rows})
    assert all(later <= earlier for earlier, later in zip(sets, sets[1:]))


def test_price_never_changes_a_class(mixed):
    base = {r["table_id"]: r["risk_class"] for r in report_rows(*mixed)}
    other = {r["table_id"]: r["risk_class"] for r in report_rows(*mixed, AuditPolicy(price_per_tb=1.0))}
    assert base == other


def test_repartitioning_changes_nothing(mixed):
    catalog, history = mixed
    assert report_rows(catalog, history) == report_rows(catalog.repartition(3), history.repartition(5, "query_id"))


# ---------------------------------------------------------------- plans


def test_audit_scans_the_log_once_without_python(mixed, spark, scratch):
    catalog, history = mixed
    folder = scratch
    catalog.write.parquet(f"{folder}/table_catalog.parquet")
    history.write.parquet(f"{folder}/query_history.parquet")
    from scanwise.plans import jobs

    plan = jobs.rollout_audit(spark, folder)._jdf.queryExecution().executedPlan().toString()
    # One scan of the catalog and one of the log, which is the only input with bytes.
    assert plan.count("FileScan parquet") == 2
    assert plan.count("bytes_processed:bigint") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_log_partitioned_by_run_date_gives_the_same_report_and_prunes(spark, scratch):
    from scanwise.plans import jobs

    catalog = made_up_catalog(spark, 80)
    history = made_up_history(catalog, days=60)
    flat, by_day = f"{scratch}/flat", f"{scratch}/by_day"
    for folder in (flat, by_day):
        catalog.write.parquet(f"{folder}/table_catalog.parquet")
    history.write.parquet(f"{flat}/query_history.parquet")
    history.write.partitionBy("run_date").parquet(f"{by_day}/query_history.parquet")
    pruned = jobs.recent_history_audit(spark, by_day)
    assert [tuple(r) for r in pruned.collect()] == [tuple(r) for r in jobs.recent_history_audit(spark, flat).collect()]
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_date" in plan


def test_command_line_run_writes_the_report_and_returns_the_headline(spark, scratch):
    from scanwise.__main__ import parse_args, run
    from scanwise.sources import files

    catalog = made_up_catalog(spark, 60)
    folder = f"{scratch}/tables"
    catalog.write.parquet(f"{folder}/table_catalog.parquet")
    made_up_history(catalog).write.parquet(f"{folder}/query_history.parquet")
    args = parse_args([folder, "--output", f"{scratch}/report", "--size-threshold-gb", "50", "--price-per-tb", "5"])
    headline = run(spark, args)
    policy = AuditPolicy(size_threshold_gb=50.0, price_per_tb=5.0)
    want = audit.rollout_report(files.read_catalog(spark, folder), files.read_history(spark, folder), policy)
    back = files.read_report_csv(spark, f"{scratch}/report")
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in want.collect()]
    assert headline.startswith(f"{want.count()} eligible tables")


def test_command_line_window_equals_the_recent_audit(spark, scratch):
    from scanwise.__main__ import parse_args, run
    from scanwise.plans import jobs
    from scanwise.sources import files

    catalog = made_up_catalog(spark, 60)
    folder = f"{scratch}/tables"
    catalog.write.parquet(f"{folder}/table_catalog.parquet")
    made_up_history(catalog, days=60).write.parquet(f"{folder}/query_history.parquet")
    run(spark, parse_args([folder, "--output", f"{scratch}/report", "--window-days", "31", "--as-of", "2026-07-01"]))
    back = files.read_report_csv(spark, f"{scratch}/report")
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in jobs.recent_history_audit(spark, folder).collect()]


def test_only_rows_whose_hash_repeats_are_grouped_by_all_columns(spark):
    # Made-up rows: one twice with a NULL, one three times, two that differ in one column.
    at = dt.datetime(2026, 6, 1, 12, tzinfo=dt.timezone.utc)
    day = dt.date(2026, 6, 1)
    row = lambda query, dataset, size: (query, "p", dataset, "t", day, size, True, "u@example.com", at)
    log = spark.createDataFrame(
        [row("a", None, 1)] * 2 + [row("b", "d", 2)] * 3 + [row("c", "d", 3), row("c", "d", 4)], LOG_SCHEMA
    )
    found = quality.duplicate_history_rows(log)
    assert sorted((r.query_id, r.copies) for r in found.collect()) == [("a", 2), ("b", 3)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    grouped = next(i for i, line in enumerate(plan.splitlines()) if "Aggregate [_hash" in line and "user_email" in line)
    assert any("Join LeftSemi" in line for line in plan.splitlines()[grouped + 1 : grouped + 3])

"""Scenarios, forecasts, contacts and groups on small made-up tables whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from made_up import made_up_catalog, made_up_history
from pyspark.sql import functions as F

from scanwise.model import CATALOG_SCHEMA, HISTORY_SCHEMA, STORAGE_SCHEMA, AuditPolicy
from scanwise.operators import audit, reports, rollout, scenarios
from scanwise.plans import jobs

JUNE, MAY = dt.date(2026, 6, 10), dt.date(2026, 5, 31)
SCENARIOS = "scenario_id long, size_threshold_gb double, price_per_tb double, label string"


def catalog_of(spark, *names):
    rows = [("p", "d", n, True, "day", 50.0, 1, False, dt.date(2026, 1, 1), MAY) for n in names]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def log_of(spark, *rows):
    """Rows (job, table, used a filter, user, TB scanned, day)."""
    return spark.createDataFrame([(q, "p", "d", t, day, int(tb * 10**12), used, who) for q, t, used, who, tb, day in rows], HISTORY_SCHEMA)


def filtered(table, n):
    return [(f"{table}-{i}", table, True, "x", 0, JUNE) for i in range(n)]


@pytest.fixture()
def warehouse(spark):
    """Safe tables a (saves most), b and c; d and e need coordination, f too; g has no queries."""
    log = [
        *filtered("a", 60), *filtered("b", 60), *filtered("c", 60),
        ("j1", "a", False, "ann", 3, JUNE), ("j2", "a", False, None, 1, JUNE),
        ("j1", "b", False, "ann", 2, JUNE), ("j3", "b", False, "bob", 1, JUNE),
        ("j3", "c", False, "bob", 1, JUNE),
        ("j4", "d", False, "cat", 5, JUNE), ("j4", "e", False, "cat", 1, JUNE), ("j5", "e", False, "ann", 2, JUNE),
        ("j6", "f", False, None, 9, MAY), (None, "f", False, "eve", 1, MAY),
    ]
    return catalog_of(spark, *"abcdefgg"), log_of(spark, *log)


def test_jobs_and_users_count_once_at_their_first_table(warehouse):
    found = rollout.rollout_breakage_forecast(*warehouse).orderBy("rollout_position").collect()
    assert [(r.table_id, r.newly_failing_jobs, r.failing_jobs, r.affected_users) for r in found] == [("a", 2, 2, 1), ("b", 1, 3, 2), ("c", 0, 3, 2)]


def test_each_limit_covers_the_tables_below_it(warehouse):
    found = rollout.risk_limit_tradeoff(*warehouse).orderBy("max_pct").collect()
    # c: 1 of 61 is 1.6%; a and b: 2 of 62 are 3.2%; d, e and f: all.
    assert [(float(r.max_pct), r.safe_tables, r.failing_jobs, r.affected_users) for r in found] == [(1.6, 1, 1, 1), (3.2, 3, 3, 2), (100.0, 6, 6, 4)]
    assert [r.monthly_savings_usd for r in found] == [5.63, 5.63 + 22.5 + 16.88, pytest.approx(5.63 + 22.5 + 16.88 + 28.13 + 16.88 + 56.25)]


def test_tables_of_one_job_form_a_group(spark, warehouse):
    found = {r.table_id: r for r in rollout.coordination_groups(*warehouse).collect()}
    assert {t: (r.group_position, r.group_tables, r.group_jobs, int(r.group_unfiltered_bytes)) for t, r in found.items()} == {
        "f": (1, 1, 1, 10 * 10**12), "d": (2, 2, 2, 8 * 10**12), "e": (2, 2, 2, 8 * 10**12),
    }
    # A chain of jobs joins tables that no job reads together.
    names = [f"t{i}" for i in range(12)]
    chain = [(f"q{i}", names[i + k], False, "x", 1, JUNE) for i in range(11) for k in (0, 1)]
    assert {r.group_tables for r in rollout.coordination_groups(catalog_of(spark, *names), log_of(spark, *chain)).collect()} == {12}


def test_idle_tables_with_their_last_use(spark, warehouse):
    catalog, log = warehouse
    log = log.union(log_of(spark, ("late", "g", True, None, 0, dt.date(2026, 7, 2)), ("late", "g", True, "zoe", 0, dt.date(2026, 7, 2)), ("old", "g", True, "al", 0, MAY)))
    storage = spark.createDataFrame([("p", "d", "g", None, 5, 1, JUNE), ("p", "d", "g", None, None, 1, MAY)], STORAGE_SCHEMA)
    found = rollout.idle_table_review(catalog, log, storage).orderBy("table_id").collect()
    assert [tuple(r)[2:] for r in found] == [("f", MAY, "eve", MAY, None), ("g", dt.date(2026, 7, 2), "zoe", JUNE, 5)]


GRID = [(1, 0.0, 6.25), (2, 50.0, 5.0), (3, 100.0, 6.25), (4, 1e9, 6.25), (5, 50.0, 1.0), (6, 7.0, 6.25), (7, 50.0001, 5.0)]


def test_every_scenario_equals_a_separate_audit(spark):
    catalog = made_up_catalog(spark, 80)
    history = made_up_history(catalog)
    grid = spark.createDataFrame([(*row, "x") for row in GRID] + [(8, None, 5.0, "no threshold")], SCENARIOS)
    swept = {r.scenario_id: tuple(r)[1:] for r in scenarios.scenario_sweep(catalog, history, grid).collect()}
    found = [tuple(r) for r in scenarios.scenario_rollout_reports(catalog, history, grid).collect()]
    expected = []
    for number, threshold, price in GRID:
        policy = AuditPolicy(size_threshold_gb=threshold, price_per_tb=price)
        assert swept.pop(number) == tuple(reports.audit_summary(catalog, history, policy).first())
        expected += [(number, *row) for row in audit.rollout_report(catalog, history, policy).collect()]
    assert swept == {8: (0, 0, 0, 0, 0.0)}
    assert found == expected


def test_sizes_and_thresholds_meet_without_comparing_all(spark, warehouse):
    grid = spark.createDataFrame([(*row, "x") for row in GRID], SCENARIOS)
    for job in (scenarios.scenario_sweep, scenarios.scenario_rollout_reports):
        plan = job(*warehouse, grid)._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_bands_never_fall_as_sizes_grow(spark):
    sizes = spark.range(-20, 60).select(F.explode(F.array(*[F.pow(F.lit(2.0), F.col("id") / 2) * F.lit(1 + e) for e in (-1e-15, 0, 1e-15)])).alias("size"))
    sizes = sizes.union(spark.createDataFrame([(0.0,), (-1.0,), (float("inf"),), (float("nan"),)], "size double"))
    bands = [r.band for r in sizes.orderBy("size").select(scenarios.size_band(F.col("size")).alias("band")).collect()]
    assert bands == sorted(bands) and bands[0] == scenarios.SMALLEST_BAND and bands[-1] == scenarios.LARGEST_BAND


def test_contacts_read_the_log_once(spark, warehouse):
    catalog, log = warehouse
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    for job in (reports.coordination_contacts, reports.contact_priorities, reports.safe_table_exceptions):
        before = read.value
        job(catalog, log.mapInArrow(counted, log.schema)).collect()
        assert read.value - before == log.count()


def test_monthly_run_writes_the_report_and_the_contacts(spark, scratch, warehouse):
    catalog, log = warehouse
    tables = catalog.select("project_id", "dataset_id", "table_id").distinct()
    storage = tables.selectExpr("*", "cast(null as string) partition_id", "20000000000L size_bytes", "1L row_count", "date '2026-06-01' last_modified_date")
    for name, table in {"table_catalog": catalog, "query_history": log, "table_storage": storage}.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    for _ in range(2):
        done = jobs.run_governance(spark, scratch, f"{scratch}/out/report", f"{scratch}/out/contacts")
    rows = done.report.collect()
    assert [r.table_id for r in rows] == ["a", "b", "c", "f", "g", "g", "d", "e"]
    assert {r.table_id: (r.action, r.contacts) for r in rows if r.contacts} == {"d": ("contact_owner", ["cat"]), "e": ("contact_owner", ["ann", "cat"])}
    assert tuple(done.summary.first())[:4] == (8, 3, 2, 3)
    written = spark.read.csv(f"{scratch}/out/contacts/version=2", header=True).collect()
    assert [(r.table_id, r["rank"], r.user_email) for r in written] == [("d", "1", "cat"), ("e", "1", "ann"), ("e", "2", "cat")]
    assert spark.read.csv(f"{scratch}/out/report/version=2", header=True).count() == 8

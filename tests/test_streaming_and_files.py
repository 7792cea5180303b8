"""Streaming upkeep against the batch audit, CSV exchange, and the approximate profiles
against their exact counterparts, on small inputs the tests build themselves.

The catalogs and logs here are made up for the tests (drawn by the generators).
"""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

import pytest
from made_up import made_up_catalog, made_up_history
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from scanwise.__main__ import parse_args, run
from scanwise.model import AUDIT_DATE, CATALOG_SCHEMA, KEY, WINDOW_DAYS
from scanwise.operators import audit, usage
from scanwise.plans import jobs
from scanwise.sources import files
from scanwise.streaming import incremental
from scanwise.streaming.incremental import (
    StreamState,
    accumulate_counters,
    compact_counters,
    ingest_deduplicated,
    read_counters,
    read_ingested,
)


def lateness_hours():
    """0 to 287 hours, fixed per query."""
    return F.pmod(F.abs(F.hash("query_id")), F.lit(24 * 12))


@pytest.fixture(scope="module")
def tables(spark):
    """A generated catalog and log with export times up to twelve days after the run,
    and a few rows delivered twice."""
    catalog = made_up_catalog(spark, 120)
    history = made_up_history(catalog, days=40)
    log = history.withColumn(
        "exported_at",
        F.timestamp_seconds(F.unix_timestamp(F.col("run_date").cast("timestamp")) + lateness_hours() * 3600),
    )
    repeats = log.where(F.pmod(F.abs(F.hash("query_id")), F.lit(50)) == 0)
    return catalog, log.unionByName(repeats)


def deliver(log, arrivals, lo, hi, parts=2):
    wave = log.where((F.col("exported_at") >= F.lit(lo)) & (F.col("exported_at") < F.lit(hi)))
    wave.repartition(parts).write.mode("append").parquet(arrivals)


def waves(log):
    cuts = [dt.datetime(2000, 1, 1), dt.datetime(2026, 6, 10), dt.datetime(2026, 6, 25), dt.datetime(2100, 1, 1)]
    return list(zip(cuts[:-1], cuts[1:]))


def as_rows(df):
    return [tuple(r) for r in df.collect()]


def test_incremental_audit_equals_batch_after_every_wave_and_restart(spark, tables, scratch):
    catalog, log = tables
    folder = f"{scratch}/tables"
    catalog.write.parquet(files.table_path(folder, "table_catalog"))
    arrivals, state = f"{scratch}/arrivals", f"{scratch}/state"
    delivered = None
    for lo, hi in waves(log):
        deliver(log, arrivals, lo, hi)
        part = log.where((F.col("exported_at") >= F.lit(lo)) & (F.col("exported_at") < F.lit(hi)))
        delivered = part if delivered is None else delivered.unionByName(part)
        got = as_rows(jobs.incremental_audit(spark, folder, arrivals, state, max_files_per_trigger=1))
        want = as_rows(audit.rollout_report(files.read_catalog(spark, folder), files.conform_history(delivered)))
        assert got == want
    # A restart with no new files changes nothing.
    assert as_rows(jobs.incremental_audit(spark, folder, arrivals, state)) == got
    # A new state folder replays every file once, never twice.
    assert as_rows(jobs.incremental_audit(spark, folder, arrivals, f"{scratch}/state_again")) == got


def test_incremental_window_equals_batch_window(spark, tables, scratch):
    catalog, log = tables
    folder = f"{scratch}/tables"
    catalog.write.parquet(files.table_path(folder, "table_catalog"))
    arrivals, state = f"{scratch}/arrivals", f"{scratch}/state"
    for lo, hi in waves(log):
        deliver(log, arrivals, lo, hi, parts=3)
        got = as_rows(jobs.incremental_recent_audit(spark, folder, arrivals, state, max_files_per_trigger=2))
    recent = audit.recent_history(files.conform_history(log), AUDIT_DATE, WINDOW_DAYS)
    assert got == as_rows(audit.rollout_report(files.read_catalog(spark, folder), recent))


def test_folding_changes_no_counter_and_spares_old_batches(spark, tables, scratch):
    _, log = tables
    arrivals, state = f"{scratch}/arrivals", StreamState(f"{scratch}/state", fold_every=2)
    want = audit.table_daily_counters(files.conform_history(log))
    for lo, hi in waves(log):
        deliver(log, arrivals, lo, hi)
        accumulate_counters(spark, arrivals, state, max_files_per_trigger=1)
    assert compact_counters(spark, state) is None  # done after each run
    same = lambda got: got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    opened = read_counters(spark, state).inputFiles()
    assert same(read_counters(spark, state)) and len({f.rsplit("/", 2)[1] for f in opened}) <= 2
    assert same(read_counters(spark, StreamState(state.root)))  # without a fold, from all batches
    # A fold whose write never committed is ignored.
    newest = max(Path(f"{state.compacted}".removeprefix("file:")).iterdir(), key=lambda p: int(p.name.partition("=")[2]))
    (newest / "_SUCCESS").unlink()
    assert same(read_counters(spark, state))
    assert compact_counters(spark, state) is not None and same(read_counters(spark, state))


def test_dedup_ingest_holds_each_row_once_despite_redelivery(spark, tables, scratch):
    _, log = tables
    arrivals, state = f"{scratch}/arrivals", f"{scratch}/state"
    for lo, hi in waves(log):
        deliver(log, arrivals, lo, hi)
        jobs.history_dedup_ingest(spark, arrivals, state)
    # The first wave again, days later: nothing new may appear.
    lo, hi = waves(log)[0]
    deliver(log, arrivals, lo, hi)
    ingested = jobs.history_dedup_ingest(spark, arrivals, state)
    identity = ["query_id", *KEY]
    assert ingested.count() == log.dropDuplicates(identity).count()
    assert ingested.groupBy(*identity).count().where("count > 1").count() == 0
    assert ingested.select(*identity).exceptAll(log.select(*identity).distinct()).count() == 0


def test_dedup_ingest_keeps_old_rows_that_arrive_after_new_ones(spark, tables, scratch):
    _, log = tables
    arrivals, state = f"{scratch}/arrivals", f"{scratch}/state"
    for lo, hi in reversed(waves(log)):
        deliver(log, arrivals, lo, hi)
        jobs.history_dedup_ingest(spark, arrivals, state, max_files_per_trigger=1)
    for lo, hi in waves(log)[1:]:
        deliver(log, arrivals, lo, hi)
    ingested = jobs.history_dedup_ingest(spark, arrivals, state, max_files_per_trigger=1)
    assert ingested.exceptAll(log.distinct()).count() == 0
    assert log.distinct().exceptAll(ingested).count() == 0


def test_dedup_ingest_cuts_large_months_into_parts(spark, tables, scratch, monkeypatch):
    _, log = tables
    arrivals, state = f"{scratch}/arrivals", StreamState(f"{scratch}/state")
    monkeypatch.setattr(incremental, "ROWS_PER_PART", 50)
    monkeypatch.setattr(incremental, "HASHES_TO_BROADCAST", 0)  # as if very many rows came again
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for lo, hi in [*waves(log), waves(log)[0]]:
            deliver(log, arrivals, lo, hi)
            ingest_deduplicated(spark, arrivals, state)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got, want = read_ingested(spark, state), log.distinct()
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    folders = [file.rsplit("/", 1)[0] for file in got.inputFiles()]
    assert len(folders) > len(set(folders))


def test_stream_counters_equal_batch_counters(spark, tables, scratch):
    _, log = tables
    arrivals, state = f"{scratch}/arrivals", f"{scratch}/state"
    for lo, hi in waves(log):
        deliver(log, arrivals, lo, hi)
        got = jobs.stream_table_day_counters(spark, arrivals, state, max_files_per_trigger=1)
    want = audit.table_daily_counters(files.conform_history(log))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


# ---------------------------------------------------------------- CSV


def test_catalog_csv_round_trip_keeps_odd_values(spark, scratch):
    # Made-up ids with a comma, quotes, a line break, non-ASCII text and edge spaces.
    rows = [
        ("p", "ds,1", 'say "hi"', True, "dt", 10.0, 3_000_000_000, False, dt.date(2026, 1, 1), None),
        ("p", "ds", "line\nbreak", False, None, None, None, None, dt.date(2026, 1, 2), dt.date(2026, 6, 1)),
        ("p", " ds ", "täble_日本", True, "dt", 9.99, 1, True, dt.date(2026, 1, 3), dt.date(2026, 6, 2)),
    ]
    catalog = spark.createDataFrame(rows, CATALOG_SCHEMA)
    path = f"{scratch}/catalog_csv"
    files.write_csv_folder(catalog, path)
    back = files.read_catalog_csv(spark, path)
    assert sorted(as_rows(back), key=repr) == sorted(as_rows(files.conform_catalog(catalog)), key=repr)


def test_a_later_export_replaces_the_earlier_one(spark, scratch):
    first, second = made_up_catalog(spark, 8), made_up_catalog(spark, 3)
    for catalog in (first, second):
        files.write_csv_folder(catalog, f"{scratch}/catalog")
        back = files.read_catalog_csv(spark, f"{scratch}/catalog")
        assert sorted(as_rows(back)) == sorted(as_rows(catalog))
    # A write that stopped halfway changes nothing for readers.
    spark.createDataFrame([("half",)], "v string").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").text(f"{scratch}/catalog/version=3")
    assert files.read_catalog_csv(spark, f"{scratch}/catalog").count() == 3


def test_a_large_export_is_cut_into_files_that_tasks_share(spark, scratch):
    rows = files.RECORDS_PER_FILE + 1000
    catalog = made_up_catalog(spark, rows).coalesce(1)
    assert files.write_csv_folder(catalog, f"{scratch}/catalog") == rows
    back = files.read_catalog_csv(spark, f"{scratch}/catalog")
    in_file = [r["count"] for r in back.groupBy(F.input_file_name()).count().collect()]
    assert sorted(in_file) == [1000, files.RECORDS_PER_FILE]


def test_a_folder_with_other_files_is_refused(spark, scratch):
    path = f"{scratch}/taken"
    spark.createDataFrame([("keep",)], "v string").write.text(path)
    with pytest.raises(FileExistsError, match="no versions"):
        files.write_csv_folder(spark.createDataFrame([("new",)], "v string"), path)
    assert [r.value for r in spark.read.text(path).collect()] == ["keep"]


def test_malformed_csv_fails(spark, scratch):
    path = f"{scratch}/bad_catalog"
    text = (
        "project_id,dataset_id,table_id,is_partitioned,partition_column,size_gb,row_count,"
        "require_partition_filter,created_date,last_modified_date\n"
        "p,ds,t,True,dt,not-a-number,1,False,2026-01-01,2026-06-01\n"
    )
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)
    with pytest.raises(Exception):
        files.read_catalog_csv(spark, path).collect()


def test_csv_with_wrong_header_fails(spark, scratch):
    path = f"{scratch}/wrong_header"
    spark.createDataFrame([("a,b\n1,2",)], "value string").coalesce(1).write.text(path)
    with pytest.raises(Exception):
        files.read_catalog_csv(spark, path).collect()


def test_report_csv_is_one_ordered_file(spark, tables, scratch):
    catalog, log = tables
    folder = f"{scratch}/tables"
    catalog.write.parquet(files.table_path(folder, "table_catalog"))
    log.write.parquet(files.table_path(folder, "query_history"))
    out = f"{scratch}/report"
    back = jobs.report_csv_roundtrip(spark, folder, out)
    want = as_rows(jobs.rollout_audit(spark, folder))
    got = back.orderBy("line").collect()
    assert [r.line for r in got] == list(range(1, len(want) + 1))
    assert [tuple(r)[1:] for r in got] == want
    data_files = [f for f in spark.read.text(f"{out}/version=1").inputFiles() if f.endswith(".csv")]
    assert len(data_files) == 1


def test_missing_csv_folder_fails(spark, scratch):
    with pytest.raises(AnalysisException):
        files.read_history_csv(spark, f"{scratch}/absent").collect()


# ---------------------------------------------------------------- approximate profiles


def test_approx_users_close_to_exact(spark):
    # One hot table with thousands of users and many small ones; users are made up.
    hot = spark.range(0, 60_000).select(
        F.lit("p").alias("project_id"), F.lit("ds").alias("dataset_id"), F.lit("hot").alias("table_id"),
        F.concat(F.lit("user"), (F.col("id") % 7919).cast("string"), F.lit("@example.com")).alias("user_email"),
    )
    small = spark.range(0, 5_000).select(
        F.lit("p").alias("project_id"), F.lit("ds").alias("dataset_id"),
        F.concat(F.lit("t"), (F.col("id") % 50).cast("string")).alias("table_id"),
        F.concat(F.lit("u"), (F.col("id") % 37).cast("string")).alias("user_email"),
    )
    history = hot.unionByName(small).select(
        F.lit("q").alias("query_id"), *KEY, F.lit(AUDIT_DATE).alias("run_date"), F.lit(1).cast("long").alias("bytes_processed"),
        F.lit(True).alias("used_partition_filter"), "user_email",
    )
    approx = usage.approx_table_users(history)
    exact = usage.exact_table_users(history)
    joined = approx.join(exact, KEY).select(
        (F.abs(F.col("approx_users") - F.col("distinct_users")) / F.col("distinct_users")).alias("err"),
        approx.total_queries.alias("a"), exact.total_queries.alias("b"),
    )
    worst = joined.agg(F.max("err"), F.max(F.abs(F.col("a") - F.col("b")))).first()
    assert worst[0] <= 0.1
    assert worst[1] == 0


def test_approx_quantiles_within_rank_error(spark):
    n = 20_000
    history = spark.range(0, n).select(
        F.lit("q").alias("query_id"), F.lit("p").alias("project_id"), F.lit("ds").alias("dataset_id"),
        F.lit("t").alias("table_id"), F.lit(AUDIT_DATE).alias("run_date"),
        ((F.col("id") * 7919) % n).alias("bytes_processed"), F.lit(False).alias("used_partition_filter"),
        F.lit("u").alias("user_email"),
    )
    row = usage.approx_unfiltered_bytes_quantiles(history).first()
    tolerance = n / usage.QUANTILE_ACCURACY + 1
    assert row.unfiltered_rows == n
    assert abs(row.median_bytes - 0.5 * n) <= tolerance
    assert abs(row.p95_bytes - 0.95 * n) <= tolerance


def test_files_with_old_dates_are_counted(spark, tables, scratch):
    import os
    from pathlib import Path

    _, log = tables
    arrivals, state = f"{scratch}/arrivals", StreamState(f"{scratch}/state")
    rows = log.dropDuplicates(["query_id", *KEY])
    place = Path(arrivals.removeprefix("file:"))
    for half in (0, 1):
        before = set(place.glob("*.parquet"))
        rows.where(F.pmod(F.hash("query_id"), F.lit(2)) == half).repartition(1).write.mode("append").parquet(arrivals)
        for file in set(place.glob("*.parquet")) - before:
            days_back = half * 10 * 86400
            os.utime(file, (file.stat().st_atime, file.stat().st_mtime - days_back))
        accumulate_counters(spark, arrivals, state)
        ingest_deduplicated(spark, arrivals, StreamState(f"{scratch}/rows"))
    assert read_counters(spark, state).agg(F.sum("total_queries")).first()[0] == rows.count()
    assert read_ingested(spark, StreamState(f"{scratch}/rows")).count() == rows.count()


@pytest.mark.parametrize("consume", [jobs.stream_table_day_counters, jobs.history_dedup_ingest])
def test_batch_without_commit_is_replayed_and_lost_progress_fails(spark, scratch, consume):
    arrivals, state = f"{scratch}/arrivals", f"{scratch}/state"
    log = made_up_history(made_up_catalog(spark, 12)).withColumn("exported_at", F.col("run_date").cast("timestamp"))
    log.repartition(3).write.parquet(arrivals)
    before = sorted(map(str, consume(spark, arrivals, state, max_files_per_trigger=1).collect()))

    folder = Path(state.removeprefix("file:"))
    commits = folder / "progress" / "commits"
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    for part in (str(last), f".{last}.crc"):  # as if the run had ended before its last commit
        (commits / part).unlink(missing_ok=True)
    assert sorted(map(str, consume(spark, arrivals, state, max_files_per_trigger=1).collect())) == before

    shutil.copytree(folder, folder.with_name("restored"), ignore=shutil.ignore_patterns("progress"))
    with pytest.raises(RuntimeError, match="do not belong together"):
        consume(spark, arrivals, f"{scratch}/restored")


def test_bad_csv_value_fails_even_in_a_column_not_asked_for(spark, scratch):
    path = f"{scratch}/catalog"
    files.write_csv_folder(made_up_catalog(spark, 5).withColumn("size_gb", F.lit("much")), path)
    with pytest.raises(Exception, match="MALFORMED|malformed|FAILED_READ"):
        files.read_catalog_csv(spark, path).select("table_id").collect()
    with pytest.raises(Exception, match="MALFORMED|malformed|FAILED_READ"):
        files.read_catalog_csv(spark, path).count()


def test_command_audits_csv_exports(spark, scratch):
    catalog = made_up_catalog(spark, 40)
    log = made_up_history(catalog).withColumn("exported_at", F.col("run_date").cast("timestamp"))
    assert files.write_csv_folder(catalog, f"{scratch}/in/table_catalog") == catalog.count()
    files.write_csv_folder(log, f"{scratch}/in/query_history")
    said = run(spark, parse_args(["--catalog-csv", f"{scratch}/in/table_catalog", "--history-csv", f"{scratch}/in/query_history", "--output", f"{scratch}/report"])).splitlines()
    expected = audit.top_tables(audit.audited_tables(catalog, log), 10).orderBy("position").collect()
    assert said[0].startswith(f"{audit.eligible_tables(catalog).count()} eligible tables")
    assert [line.split(":")[0] for line in said[1:]] == [f"{r.position}. {r.project_id}.{r.dataset_id}.{r.table_id}" for r in expected]

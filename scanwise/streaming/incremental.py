"""Keeping the audit current while query-log files keep arriving.

The log arrives as files in a folder. A Structured Streaming query reads them with
the declared schema and, for every micro-batch, writes that batch's per-table,
per-day counters (rows, unfiltered rows, unfiltered bytes) to its own folder
`batch_id=<n>` in overwrite mode. The counters are additive, so the report for
any date window is the sum of the counters over the window followed by the same
join, classification and pricing as the batch audit.

Why this survives stops and replays:

* the stream's progress (offsets and the files of each batch) lives in the
  checkpoint folder, so a restart resumes after the last committed batch;
* a batch that is run again after a failure has the same id and the same files,
  and overwrites its own folder, so nothing is counted twice;
* late rows carry their own run_date and land on it; no watermark drops them.

The counter folder and the checkpoint folder belong together: both live under one
state folder and carry one id, and a run fails if one of them is lost. To start over, use a new state folder; nothing here deletes state.

Counters pile up one folder per micro-batch, so every so many batches they are folded into
compacted/upto=<n>. Where the folds lie follows from the batch numbers, and the newest batch
from the stream's own list of commits, which Spark keeps short. A run therefore opens one fold
and the batches after it by name and never lists the old ones. A fold that stopped halfway has
no _SUCCESS marker and is ignored.

The report is rebuilt from the counters after a trigger finishes. A static table
cannot be outer-joined to a stream, and every eligible table must appear even
without queries, so the join to the catalog is a batch join over the counters.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanwise.model import KEY, LOG_SCHEMA, DEFAULT_POLICY, AuditPolicy
from scanwise.operators.audit import prioritize, report_from_stats, stats_from_counters, table_daily_counters
from scanwise.model import REPORT_COLUMNS
from scanwise.sources.files import CSV_OPTIONS, every_value_parsed

IDENTITY = ["query_id", *KEY]


@dataclass(frozen=True)
class StreamState:
    """The folders of one incremental job: its counters (or ingested rows) and its progress.
    Counters are folded after every `fold_every` batches."""

    root: str
    fold_every: int = 50

    @property
    def counters(self) -> str:
        return f"{self.root}/counters"

    @property
    def rows(self) -> str:
        return f"{self.root}/rows"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/progress"

    @property
    def compacted(self) -> str:
        return f"{self.root}/compacted"


#: A log file may be delivered or copied with any modification date. Spark skips files dated
#: more than maxFileAge (a week, unless set) before the newest one it has seen.
MAX_FILE_AGE = "36500d"


def log_stream(
    spark: SparkSession,
    log_dir: str,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
    max_file_age: str = MAX_FILE_AGE,
) -> DataFrame:
    """The query log as a stream of arriving files, read with the declared schema. Files
    dated more than max_file_age before the newest one are left out; by default none is."""
    reader = spark.readStream.schema(LOG_SCHEMA).format(file_format).option("maxFileAge", max_file_age)
    if file_format == "csv":
        reader = reader.options(**CSV_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    log = reader.load(log_dir)
    return every_value_parsed(log) if file_format == "csv" else log


def _names(spark: SparkSession, folder: str) -> set[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {status.getPath().getName() for status in fs.listStatus(path)} if fs.exists(path) else set()


def _exists(spark: SparkSession, name: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def _tie_to_progress(spark: SparkSession, results: str, progress: str) -> None:
    """Mark a stream's results and its progress with one shared id, and fail if they don't
    belong together: with its progress lost, a stream would read and count every file again."""
    marks = [_names(spark, f"{folder}/_stream") for folder in (results, progress)]
    # Only a new stream has no marks, so the folders are listed only while they are empty.
    if marks[0] != marks[1] or not marks[0] and (_names(spark, results) or _names(spark, progress)):
        raise RuntimeError(f"{results} and {progress} do not belong together; start over with a new state folder")
    if not marks[0]:
        name = uuid.uuid4().hex
        for folder in (progress, results):
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_stream", name)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path).close()


def _last_batch(spark: SparkSession, state: StreamState) -> int:
    """The newest committed batch, -1 if there is none."""
    return max((int(name) for name in _names(spark, f"{state.checkpoint}/commits") if name.isdigit()), default=-1)


def _newest_fold(spark: SparkSession, state: StreamState, last: int) -> int:
    """The last batch of the newest complete fold up to batch `last`, -1 if there is none."""
    every = state.fold_every
    ends = range((last + 1) // every * every - 1, -1, -every)
    return next((end for end in ends if _exists(spark, f"{state.compacted}/upto={end}/_SUCCESS")), -1)


def accumulate_counters(
    spark: SparkSession,
    log_dir: str,
    state: StreamState,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume every log file available now and write per-batch counters.

    Runs the stream with trigger(availableNow=True) and returns when all files seen
    at the start have been processed; call it again when more files have arrived.
    Complete groups of batches are folded afterwards (see `compact_counters`).
    """
    counters_root = state.counters
    _tie_to_progress(spark, counters_root, state.checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        daily = table_daily_counters(batch)
        daily.write.mode("overwrite").parquet(f"{counters_root}/batch_id={batch_id}")

    query = (
        log_stream(spark, log_dir, file_format, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", state.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    compact_counters(spark, state)


COUNTER_SCHEMA = (
    "project_id string, dataset_id string, table_id string, run_date date, "
    "total_queries bigint, unfiltered_queries bigint, unfiltered_bytes decimal(38,0)"
)


def _sum_counters(df: DataFrame) -> DataFrame:
    return df.groupBy(*KEY, "run_date").agg(
        F.sum("total_queries").cast("long").alias("total_queries"),
        F.sum("unfiltered_queries").cast("long").alias("unfiltered_queries"),
        F.sum("unfiltered_bytes").cast("decimal(38,0)").alias("unfiltered_bytes"),
    )


def read_counters(spark: SparkSession, state: StreamState, upto: int | None = None) -> DataFrame:
    """Per-table, per-day counters summed over all committed batches (up to batch `upto`)."""
    last = _last_batch(spark, state) if upto is None else upto
    fold = _newest_fold(spark, state, last)
    folders = [f"{state.compacted}/upto={fold}"] * (fold >= 0) + [f"{state.counters}/batch_id={n}" for n in range(fold + 1, last + 1)]
    if not folders:
        return spark.createDataFrame([], COUNTER_SCHEMA)
    return _sum_counters(spark.read.schema(COUNTER_SCHEMA).parquet(*folders))


def compact_counters(spark: SparkSession, state: StreamState) -> int | None:
    """Fold the counters up to the last complete group of `fold_every` batches into one folder.

    Only committed batches are folded. Returns the last batch folded, or None when there was
    nothing new. Earlier folds and batch folders stay where they are; readers no longer open them.
    """
    last = _last_batch(spark, state)
    upto = (last + 1) // state.fold_every * state.fold_every - 1
    if upto < 0 or _newest_fold(spark, state, last) == upto:
        return None
    read_counters(spark, state, upto).write.mode("overwrite").parquet(f"{state.compacted}/upto={upto}")
    return upto


def audit_from_counters(
    catalog: DataFrame,
    counters: DataFrame,
    policy: AuditPolicy = DEFAULT_POLICY,
    window: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """The ordered rollout report from accumulated counters, optionally for run dates
    within `window` (both ends included)."""
    if window is not None:
        counters = counters.where(F.col("run_date").between(F.lit(window[0]), F.lit(window[1])))
    report = report_from_stats(catalog, stats_from_counters(counters), policy)
    return prioritize(report).select(*REPORT_COLUMNS)


def _ingested_schema() -> str:
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LOG_SCHEMA.fields)
    return f"{cols}, run_month int, batch_id bigint"


def _run_month(run_date: str = "run_date"):
    """yyyymm of the run date (0 when it is NULL): the ingested table's top partition column."""
    return F.coalesce((F.year(run_date) * 100 + F.month(run_date)).cast("int"), F.lit(0))


def _read_rows(spark: SparkSession, state: StreamState) -> DataFrame | None:
    """The rows written so far (partition columns run_month and batch_id), or None."""
    if not _exists(spark, state.rows):
        return None
    return spark.read.schema(_ingested_schema()).parquet(state.rows)


#: Rows of a month that are compared and written together.
ROWS_PER_PART = 1_000_000
#: Up to so many hashes of repeated rows are sent to every task instead of shuffling the written rows.
HASHES_TO_BROADCAST = 2_000_000


def ingest_deduplicated(
    spark: SparkSession,
    log_dir: str,
    state: StreamState,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Append the log to a Parquet table that holds each delivered row once.

    A row is identified by query_id and KEY, NULL equal to NULL (a job that read
    several tables keeps a row per table); copies agree in every column, run_date
    included. Each micro-batch is grouped by identity together with those rows of
    earlier batches that it may hold again, and what is new is written under
    run_month=<yyyymm>/batch_id=<n>.

    * Rows written earlier that the batch may hold again are found by a hash of their
      identity, so that only hashes of the others are shuffled. Two identities with one
      hash do no harm: the grouping compares the identities themselves.
    * Copies may arrive any time later, in any order: nothing is judged late, and no
      state store grows with the log; the written table is the only state.
    * The run month is the table's top partition column. The batch's months (bounded by
      the calendar, not by the data) are counted first and become a partition filter, so
      only those months are scanned.
    * A batch run again after a failure sees the same files, compares against the
      same earlier batches (batch_id < n) and replaces only its own partitions
      (dynamic partition overwrite), so restarts and replays add nothing.
    * Whole rows are shuffled once, by month and part of the month. A part holds about
      ROWS_PER_PART rows and becomes one file, so there are few files and no month lands
      whole in one task.
    """
    rows_root = state.rows
    _tie_to_progress(spark, rows_root, state.checkpoint)
    others = [f.name for f in LOG_SCHEMA.fields if f.name not in IDENTITY]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        hashed = F.xxhash64(*IDENTITY).alias("_hash")
        rows = batch.select(*IDENTITY, _run_month().alias("run_month"), hashed, F.struct(*others).alias("_rest"))
        months = {r.run_month: r["count"] for r in rows.groupBy("run_month").count().collect()}
        if not months:
            return
        repeated, earlier = None, _read_rows(spark, state)
        if earlier is not None:
            earlier = earlier.where((F.col("batch_id") < F.lit(batch_id)) & F.col("run_month").isin(list(months)))
            earlier = earlier.select(*IDENTITY, "run_month", hashed)
            repeated = earlier.select("_hash").join(rows.select("_hash"), "_hash", "left_semi").distinct().persist()
            few = repeated.count() <= HASHES_TO_BROADCAST
            again = earlier.join(F.broadcast(repeated) if few else repeated, "_hash", "left_semi")
            rows = rows.unionByName(again, allowMissingColumns=True)
        parts = F.create_map(*[F.lit(v) for month, n in months.items() for v in (month, n // ROWS_PER_PART + 1)])
        place = ["run_month", "_part"]
        (
            rows.withColumn("_part", F.pmod("_hash", parts[F.col("run_month")]))
            .repartition(*place)
            .groupBy(*place, *IDENTITY)
            .agg(F.first("_rest").alias("_rest"), F.bool_or(F.col("_rest").isNull()).alias("_written"))
            .where(~F.col("_written"))
            .select(*IDENTITY, "_rest.*", "run_month", F.lit(batch_id).cast("long").alias("batch_id"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_month", "batch_id")
            .parquet(rows_root)
        )
        if repeated is not None:
            repeated.unpersist()

    query = (
        log_stream(spark, log_dir, file_format, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", state.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_ingested(spark: SparkSession, state: StreamState) -> DataFrame:
    """The deduplicated log as written, in the nine log columns."""
    rows = _read_rows(spark, state)
    if rows is None:
        return spark.createDataFrame([], LOG_SCHEMA)
    return rows.select(*[f.name for f in LOG_SCHEMA.fields])

"""Data-quality checks on the audit's inputs and the storage statistics.

Defects in the catalog and the log change which tables are eligible and which
queries are matched, so they are profiled before anyone trusts a report. Joins of
the log against the catalog are done after the log has been aggregated per KEY,
never row by row, so a hot table cannot skew the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanwise.functions.exact import exact_sum, unfiltered_bytes
from scanwise.model import AUDIT_DATE, CATALOG_SCHEMA, KEY, LOG_SCHEMA, WINDOW_DAYS
from scanwise.operators.usage import utc_date


def _key_present() -> Column:
    return F.col("project_id").isNotNull() & F.col("dataset_id").isNotNull() & F.col("table_id").isNotNull()


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """Distinct catalog KEYs without NULL parts: the KEYs a log row can match."""
    return catalog.where(_key_present()).select(*KEY).distinct()


def _sum_long(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)



HISTORY_DEFECTS = [
    "rows",
    "repeated_rows",
    "null_dataset_rows",
    "null_flag_rows",
    "null_bytes_rows",
    "null_email_rows",
    "zero_byte_rows",
    "orphan_rows",
    "old_rows",
    "future_rows",
    "late_rows",
]

CATALOG_DEFECTS = [
    "rows",
    "repeated_rows",
    "repeated_keys",
    "null_key_rows",
    "null_eligibility_rows",
    "partitioned_without_column",
    "unpartitioned_with_column",
    "shared_table_ids",
]


def _weighted(cond: Column, name: str, weight: str = "_n") -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(weight))), F.lit(0)).cast("long").alias(name)


def history_quality_report(
    log: DataFrame, catalog: DataFrame, as_of: dt.date = AUDIT_DATE, days: int = WINDOW_DAYS
) -> DataFrame:
    """One row of defect counts over the query log.

    The log is folded to per-KEY defect counts (partial aggregation keeps a hot table
    small), matched against the catalog's KEYs for the orphan count, and summed to one
    row. Repeated rows are counted from the groups of copies.
    """
    start = as_of - dt.timedelta(days=days)
    per_key = log.withColumn("_n", F.lit(1)).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        _weighted(F.col("dataset_id").isNull(), "null_dataset_rows"),
        _weighted(F.col("used_partition_filter").isNull(), "null_flag_rows"),
        _weighted(F.col("bytes_processed").isNull(), "null_bytes_rows"),
        _weighted(F.col("user_email").isNull(), "null_email_rows"),
        _weighted(F.col("bytes_processed") == 0, "zero_byte_rows"),
        _weighted(F.col("run_date") < F.lit(start), "old_rows"),
        _weighted(F.col("run_date") > F.lit(as_of), "future_rows"),
        _weighted(F.datediff(utc_date("exported_at"), F.col("run_date")) > 1, "late_rows"),
    )
    known = catalog_keys(catalog).withColumn("_known", F.lit(True))
    matched = per_key.join(known, KEY, "left")
    orphans = _weighted(F.col("_known").isNull(), "orphan_rows", "rows")
    measures = [orphans if c == "orphan_rows" else _sum_long(c) for c in HISTORY_DEFECTS if c != "repeated_rows"]
    repeated = duplicate_history_rows(log).select((F.col("copies") - 1).alias("repeated_rows")).agg(_sum_long("repeated_rows"))
    return matched.agg(*measures).crossJoin(repeated).select(*HISTORY_DEFECTS)


def catalog_quality_report(catalog: DataFrame) -> DataFrame:
    """One row of catalog defects that change eligibility or matching.

    Three small aggregations (by whole row, by KEY, by table_id) each yield one row
    holding its own counts and zeros elsewhere; their union is summed into one row.
    """
    cols = [f.name for f in CATALOG_SCHEMA.fields]
    empty_column = F.col("partition_column").isNull() | (F.col("partition_column") == "")

    def one_row(df: DataFrame, **measures: Column) -> DataFrame:
        return df.select(*[measures.get(c, F.lit(0).cast("long")).alias(c) for c in CATALOG_DEFECTS])

    by_row = catalog.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    rows = by_row.agg(
        _sum_long("_n").alias("rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("repeated_rows"),
        _weighted(~_key_present(), "null_key_rows"),
        _weighted(
            F.col("is_partitioned").isNull() | F.col("require_partition_filter").isNull() | F.col("size_gb").isNull(),
            "null_eligibility_rows",
        ),
        _weighted(F.coalesce(F.col("is_partitioned") & empty_column, F.lit(False)), "partitioned_without_column"),
        _weighted(F.coalesce(~F.col("is_partitioned") & ~empty_column, F.lit(False)), "unpartitioned_with_column"),
    )
    repeated_keys = (
        catalog.where(_key_present())
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") >= 2).cast("long").alias("repeated_keys"))
    )
    shared = (
        catalog.where(F.col("table_id").isNotNull())
        .select("table_id", "project_id", "dataset_id")
        .distinct()
        .groupBy("table_id")
        .agg(F.count(F.lit(1)).alias("_homes"))
        .agg(F.count_if(F.col("_homes") >= 2).cast("long").alias("shared_table_ids"))
    )
    parts = (
        one_row(rows, **{c: F.col(c) for c in rows.columns})
        .unionByName(one_row(repeated_keys, repeated_keys=F.col("repeated_keys")))
        .unionByName(one_row(shared, shared_table_ids=F.col("shared_table_ids")))
    )
    return parts.agg(*[F.sum(c).cast("long").alias(c) for c in CATALOG_DEFECTS])


def orphan_history_tables(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Log KEYs (NULL parts grouping together) that match no catalog KEY exactly."""
    per_key = history.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        unfiltered_bytes().alias("unfiltered_bytes"),
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
    )
    return per_key.join(catalog_keys(catalog), KEY, "left_anti")


def duplicate_history_rows(log: DataFrame) -> DataFrame:
    """Groups of log rows identical in all nine columns, with two or more copies.

    Most rows occur once. Their hashes are counted first, and only rows whose hash repeats
    are grouped by all columns, so that no task holds every distinct row in memory."""
    cols = [f.name for f in LOG_SCHEMA.fields]
    hashed = log.select(*cols, F.xxhash64(*cols).alias("_hash"))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").select("_hash")
    groups = hashed.join(repeated, "_hash", "left_semi").groupBy("_hash", *cols).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).drop("_hash")


def storage_orphans(storage: DataFrame, catalog: DataFrame) -> DataFrame:
    """Storage KEYs that match no catalog KEY: partitions, bytes and last change."""
    per_key = storage.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("partitions"),
        exact_sum("size_bytes").alias("size_bytes"),
        F.max("last_modified_date").alias("last_modified_date"),
    )
    return per_key.join(catalog_keys(catalog), KEY, "left_anti")


__all__ = [
    "catalog_quality_report",
    "duplicate_history_rows",
    "history_quality_report",
    "orphan_history_tables",
    "storage_orphans",
]

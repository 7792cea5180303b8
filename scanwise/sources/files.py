"""Reading and writing the audit's inputs and its report.

Parquet tables are read as they are and brought to the declared schemas by the
`conform_*` functions. CSV exports are read with an explicit schema (no inference
pass over the data), in FAILFAST mode so that a malformed record fails the job
instead of silently becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructType

from scanwise.model import (
    CATALOG_SCHEMA,
    HISTORY_SCHEMA,
    LOG_SCHEMA,
    REPORT_SCHEMA,
    SCENARIO_SCHEMA,
    STORAGE_SCHEMA,
)
from scanwise.sources.publishing import new_version, newest

# Exported dates are ISO days and timestamps ISO-8601 in UTC with microseconds.
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, in its order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def conform_catalog(df: DataFrame) -> DataFrame:
    """A caller-supplied catalog in the declared ten-column schema.

    Extra columns are dropped; an empty partition_column becomes NULL, as an
    unpartitioned table has no partition column. Everything else is kept exactly.
    """
    out = _conform(df, CATALOG_SCHEMA)
    return out.withColumn("partition_column", F.nullif(F.col("partition_column"), F.lit("")))


def conform_history(df: DataFrame) -> DataFrame:
    """A caller-supplied query log in the declared eight-column schema the audit reads."""
    return _conform(df, HISTORY_SCHEMA)


def conform_log(df: DataFrame) -> DataFrame:
    """The query log with its export time, nine columns."""
    return _conform(df, LOG_SCHEMA)


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog table as stored (Parquet), in the declared schema."""
    return _conform(spark.read.parquet(table_path(folder, "table_catalog")), CATALOG_SCHEMA)


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """The whole query log as stored, with exported_at."""
    return conform_log(spark.read.parquet(table_path(folder, "query_history")))


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """The query log in the eight columns the audit reads."""
    return conform_history(spark.read.parquet(table_path(folder, "query_history")))


def read_storage(spark: SparkSession, folder: str) -> DataFrame:
    return _conform(spark.read.parquet(table_path(folder, "table_storage")), STORAGE_SCHEMA)


def read_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    return _conform(spark.read.parquet(table_path(folder, "audit_scenarios")), SCENARIO_SCHEMA)


#: How CSV exports are read, by batch jobs and by streams alike.
CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "multiLine": True,
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def every_value_parsed(df: DataFrame) -> DataFrame:
    """The same rows of a CSV source, with every column parsed. Spark parses only the columns
    a query needs, so a bad value elsewhere would go unnoticed; this condition, which always
    holds, needs them all."""
    return df.where(F.xxhash64(*df.columns) >= F.lit(-(2**63)))


def _read_csv(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    path = newest(spark, path)
    return every_value_parsed(spark.read.schema(schema).options(**CSV_OPTIONS).csv(path))


def _empty_to_null(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog exported as CSV files with a header into typed columns.

    Fails on a record with a wrong field count, an unparsable value or a header that
    does not name the declared columns.
    """
    return conform_catalog(_read_csv(spark, CATALOG_SCHEMA, path))


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a query log exported as CSV (nine columns, with exported_at); an empty
    field reads as NULL."""
    return _empty_to_null(_read_csv(spark, LOG_SCHEMA, path))


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    return _read_csv(spark, REPORT_SCHEMA, path)


def _export_value(c: Column, data_type) -> Column:
    # Booleans are exchanged as True/False; leading and trailing white space in
    # strings is part of the value and is kept.
    if isinstance(data_type, BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    return c


#: The most records in one exported file. A CSV file with line breaks inside values can only be
#: read from its start, by one task, so no file may grow with the table.
RECORDS_PER_FILE = 500_000


def _csv_writer(df: DataFrame):
    exported = df.select(*[_export_value(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])
    return (
        exported.write
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quoteAll", False)
        .option("escape", '"')
        .option("dateFormat", DATE_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def write_csv_folder(df: DataFrame, path: str) -> int:
    """Write a table as UTF-8 CSV part files with a header; returns the number of records,
    counted while they are written.

    The folder gets a new version, which replaces an earlier export for all readers (see
    `publishing`). NULL becomes an empty field; strings holding commas, quotes or line breaks
    are quoted so they read back intact. Each task writes its own parts of at most
    RECORDS_PER_FILE records, so that the export is written and read in parallel."""
    written = Observation()
    writer = _csv_writer(df.observe(written, F.count(F.lit(1)).alias("rows"))).option("maxRecordsPerFile", RECORDS_PER_FILE)
    writer.csv(new_version(df.sparkSession, path))
    return written.get["rows"]


def write_report_csv(report: DataFrame, path: str, order: list[Column]) -> str:
    """Write the ordered report as one CSV data file with a header, as a new version in the
    folder `path`, which replaces an earlier report; returns the version's own path. Missing
    parent folders are created.

    A single ordered file needs a single writer task, so only the report, which has
    one row per eligible table, goes through it, never the query log.
    """
    version = new_version(report.sparkSession, path)
    _csv_writer(report.repartition(1).sortWithinPartitions(*order)).csv(version)
    return version

"""Small made-up catalogs and query logs for the tests, by plain arithmetic on row numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanwise.model import CATALOG_SCHEMA, HISTORY_SCHEMA, KEY


def made_up_catalog(spark: SparkSession, tables: int) -> DataFrame:
    """Every fifth table is unpartitioned, every seventh governed; sizes run from 4 GB up."""
    i = F.col("id")
    values = {
        "project_id": F.lit("acme"), "dataset_id": F.concat(F.lit("area"), i % 3), "table_id": F.concat(F.lit("t"), i),
        "is_partitioned": i % 5 != 0, "partition_column": F.when(i % 5 != 0, F.lit("day")), "size_gb": 4.0 + i * 3,
        "row_count": i * 1000, "require_partition_filter": i % 7 == 0,
        "created_date": F.lit("2026-01-05").cast("date"), "last_modified_date": F.lit("2026-06-20").cast("date"),
    }
    return spark.range(tables).select(*[values[f.name].cast(f.dataType).alias(f.name) for f in CATALOG_SCHEMA.fields])


def made_up_history(catalog: DataFrame, days: int = 30) -> DataFrame:
    """Tables have from no query up to 40; the later a table's number, the fewer filters are left out."""
    i = F.substring("table_id", 2, 9).cast("int")
    rows = catalog.select(*KEY, i.alias("i"), F.explode(F.sequence(F.lit(0), i % 41)).alias("n")).where("n > 0")
    values = {
        "query_id": F.concat("table_id", F.lit("-"), "n"),
        "run_date": F.date_sub(F.lit("2026-07-01").cast("date"), (F.col("n") * 7 + F.col("i")) % days),
        "bytes_processed": (F.col("n").cast("long") + 1) * 10**9 * (F.col("i") + 1),
        "used_partition_filter": F.col("n") % (2 + F.col("i") % 30) != 1,
        "user_email": F.concat(F.lit("user"), F.col("n") % 9, F.lit("@example.com")),
    }
    return rows.select(*[values.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in HISTORY_SCHEMA.fields])

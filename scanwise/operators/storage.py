"""The catalog refreshed from per-partition storage statistics.

Storage is a newer snapshot than the exported catalog. It is aggregated to one row
per table before the join, so the join has at most one storage row per catalog row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanwise.model import BYTES_PER_GB, KEY


def storage_totals(storage: DataFrame) -> DataFrame:
    """Per storage KEY: summed bytes (NULL when all are NULL), rows and latest change."""
    return storage.groupBy(*KEY).agg(
        F.sum(F.col("size_bytes").cast("decimal(38,0)")).alias("_bytes"),
        F.sum("row_count").alias("_rows"),
        F.max("last_modified_date").alias("_modified"),
    )


def build_catalog(catalog: DataFrame, storage: DataFrame) -> DataFrame:
    """Each catalog row with size_gb, row_count and last_modified_date taken from storage.

    Storage rows match on exact KEY equality (a NULL part never matches); repeated
    storage rows all count. A table without storage (or only NULL sizes) gets a NULL
    size and is therefore ineligible for any audit.
    """
    totals = storage_totals(storage)
    joined = catalog.drop("size_gb", "row_count", "last_modified_date").join(totals, KEY, "left")
    return joined.select(
        *KEY,
        "is_partitioned",
        "partition_column",
        (F.col("_bytes").cast("double") / F.lit(BYTES_PER_GB)).alias("size_gb"),
        F.col("_rows").cast("long").alias("row_count"),
        "require_partition_filter",
        "created_date",
        F.col("_modified").alias("last_modified_date"),
    )


def catalog_size_drift(catalog: DataFrame, storage: DataFrame) -> DataFrame:
    """Exported catalog size against the size storage gives now, in percent."""
    totals = storage_totals(storage).where(F.col("_bytes").isNotNull())
    joined = catalog.where(F.col("size_gb").isNotNull()).join(totals, KEY, "inner")
    storage_gb = F.col("_bytes").cast("double") / F.lit(BYTES_PER_GB)
    return joined.select(
        *KEY,
        F.col("size_gb").alias("catalog_size_gb"),
        storage_gb.alias("storage_size_gb"),
        F.when(
            F.col("size_gb") != 0,
            F.lit(100.0) * (storage_gb - F.col("size_gb")) / F.col("size_gb"),
        ).alias("drift_pct"),
    )

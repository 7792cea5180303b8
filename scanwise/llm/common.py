"""Helpers the corpus operators share: running vectorised text functions next to a row's
own columns, and keeping intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanwise.plans.workspace import run_dir

BLOCK_BYTES = 1 << 20  # tasks need many times this in arrays


def named(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """df written once to the shared folder and read back. The rows no longer depend on
    any executor, and Spark plans the next joins from the table's real size."""
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_links(links: DataFrame) -> DataFrame:
    return stored(links, "component-links")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one UTF-8 byte array and the offsets (one more than there are texts)."""
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batch: pa.RecordBatch, column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch cut so that each piece holds about `size` bytes of text, or one long text."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def map_texts(
    rows: DataFrame, text: Column, make: Callable[[pa.Array], list[pa.Array]], made: T.StructType, keep: list[str]
) -> DataFrame:
    """Two columns: `row`, a struct of the kept columns, and `made`, a struct of what
    `make` returns for the texts (one array for each field of `made`). Being in structs of
    their own, columns of the input can't clash with new ones. Texts reach `make` whole,
    in blocks of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                arrays = make(block.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [block.column("row"), pa.StructArray.from_arrays(arrays, names=made.names)], names=["row", "made"]
                )

    source = rows.select(F.struct(*[named(c) for c in keep]).alias("row"), text.cast("string").alias("text"))
    schema = T.StructType([source.schema["row"], T.StructField("made", made)])
    return source.mapInArrow(run, schema)


def list_array(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))

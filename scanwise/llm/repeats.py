"""Removing byte strings that a document shares with earlier documents.

A depth-limited radix sort of all suffixes would bring equal windows of `width` bytes
together; only their first `width` bytes matter, and a suffix that is alone in its group
needs no further pass. The digits sorted by are hashes of ever finer parts. The first digit
of a window is the smallest hash of the short strings inside it: neighbouring windows mostly
share it and form one run, which travels as one row. The second digit is the run's whole
text, which settles the inside of every long repetition. Only runs that share the first
digit but not the second, as happens at the ends of a repetition, are opened, and their
single windows are sorted by the third digit, the window itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanwise.llm.common import blocks, named, stored, text_bytes
from scanwise.llm.shingles import BASE, INVERSE, _powers, mixed

BYTES = np.random.default_rng(9).integers(0, 1 << 64, 256, np.uint64)


class Windows:
    """Hashes of all windows of a block of texts; none reaches over the end of its text."""

    def __init__(self, texts: pa.Array, width: int):
        self.data, self.offsets = text_bytes(texts)
        size = 1 << max(10, len(self.data).bit_length())
        self.sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(BYTES[self.data] * _powers(BASE, size)[: len(self.data)], out=self.sums[1:])
        self.shifts, self.width = _powers(INVERSE, size), width

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.shifts[starts])

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first digit, start, end) of every run of windows that share their first digit."""
        inner = self.width // 2
        count = len(self.data) - self.width + 1
        if count <= 0:
            return (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 2
        every = len(self.data) - inner + 1
        least = mixed((self.sums[inner:] - self.sums[:every]) * self.shifts[:every])
        span, held = self.width - inner + 1, 1
        while held * 2 <= span:
            least = np.minimum(least[:-held], least[held:])
            held *= 2
        least = np.minimum(least[:count], least[span - held :][:count]) if span > held else least[:count]
        fits = np.zeros(count + 1, bool)
        lasts = self.offsets[1:] - self.width
        steps = np.zeros(count + 2, np.int32)
        some = lasts >= self.offsets[:-1]
        np.add.at(steps, self.offsets[:-1][some], 1)
        np.add.at(steps, lasts[some] + 1, -1)
        fits[:count] = np.cumsum(steps)[:count] > 0
        new = fits[:-1].copy()
        new[1:] &= (least[1:] != least[:-1]) | ~fits[:-2]
        new[self.offsets[:-1][some]] = True
        starts = np.flatnonzero(new)
        stops = np.flatnonzero(fits[:-1] & (np.append(new[1:], True) | ~fits[1:]))
        return least[starts], starts, stops + self.width


def _rows(texts: DataFrame, width: int, settled: bool) -> DataFrame:
    """The runs of all texts. Those that also occur in an earlier text of the same block are
    settled there; only the others travel on, so a string that very many documents share
    sends few rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                windows = Windows(block.column("text"), width)
                digit, starts, ends = windows.runs()
                owner = np.searchsorted(windows.offsets, starts, "right") - 1
                ids = block.column("id").to_numpy()[owner]
                whole = windows.hashes(starts, ends)
                order = np.lexsort((ids, whole))
                head = np.ones(len(order), bool)
                head[1:] = whole[order][1:] != whole[order][:-1]
                first = np.empty(len(order), np.int64)
                first[order] = ids[order][np.flatnonzero(head)[np.cumsum(head) - 1]] if len(order) else 0
                found = np.flatnonzero((first < ids) == settled)
                base = windows.offsets[:-1][owner]
                # Start and end travel as one number, as there are very many rows.
                columns = {"id": ids, "mark": block.column("mark").to_numpy()[owner], "span": (starts - base) << 32 | (ends - base)}
                if not settled:
                    columns |= {"digit": digit.view(np.int64), "whole": whole.view(np.int64)}
                yield pa.RecordBatch.from_pydict({k: pa.array(v[found]) for k, v in columns.items()})

    return texts.mapInArrow(run, "id long, mark int, span long" + ("" if settled else ", digit long, whole long"))


def _spread(rows: DataFrame) -> DataFrame:
    """The rows with start and end instead of span."""
    span = F.col("span")
    return rows.withColumns({"start": F.shiftright(span, 32).cast("int"), "end": (span % (1 << 32)).cast("int")}).drop("span")


def _opened(texts: DataFrame, width: int) -> DataFrame:
    """The single windows of the given runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                windows = Windows(block.column("text"), width)
                spans = block.column("spans")
                flat = spans.flatten()
                begin, end = (flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(2))
                owner = np.repeat(np.arange(len(block)), spans.value_lengths().to_numpy())
                counts = end - begin - width + 1
                row = np.repeat(np.arange(len(counts)), counts)
                start = begin[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                at = windows.offsets[:-1][owner[row]] + start
                columns = [windows.hashes(at, at + width).view(np.int64), *(block.column(c).to_numpy()[owner[row]] for c in ("id", "mark")), start.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["window", "id", "mark", "start"])

    return texts.mapInArrow(run, "window long, id long, mark int, start int")


def _kept(texts: DataFrame) -> DataFrame:
    kind = "id long, n_bytes long, n_removed long, removed array<struct<start:int,end:int>>, kept_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: [] for name in ("n_bytes", "n_removed", "removed", "kept_sha256")}
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data = text.as_py().encode()
                merged: list[list[int]] = []
                if spans.is_valid:
                    edges = np.stack([spans.values.field(i).to_numpy(zero_copy_only=False) for i in range(2)], 1)
                    for start, end in edges[np.argsort(edges[:, 0])].tolist():
                        if merged and start <= merged[-1][1]:
                            merged[-1][1] = max(end, merged[-1][1])
                        else:
                            merged.append([start, end])
                kept = hashlib.sha256()
                for (_, a), (b, _) in zip([[0, 0], *merged], [*merged, [len(data), 0]]):
                    kept.update(data[a:b])
                out["n_bytes"].append(len(data))
                out["n_removed"].append(sum(b - a for a, b in merged))
                out["removed"].append([{"start": a, "end": b} for a, b in merged])
                out["kept_sha256"].append(kept.hexdigest())
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(v, t) for v, t in zip(out.values(), kinds))], names=["id", *out])

    return texts.mapInArrow(run, kind)


def find_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 50) -> DataFrame:
    """Per document: the id, n_bytes, n_removed, removed (the byte spans that go, merged) and
    kept_sha256, a digest of what is left.

    A byte goes if it lies in a string of `width` bytes that also occurs in a document with a
    smaller id; all texts are taken as they came. Null texts are empty. Rows that share an id
    are not earlier than one another. Ids must be whole numbers; a null id counts as the
    largest."""
    none = F.lit((1 << 63) - 1)
    texts = docs.select(F.coalesce(named(id_col).cast("long"), none).alias("id"), F.coalesce(named(text_col).cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("mark", F.hash("text"))

    group, same = Window.partitionBy("digit"), Window.partitionBy("digit", "whole")
    # Dealt out by the digit alone, the runs travel once for both windows.
    runs = _rows(texts, width, settled=False).repartition("digit").withColumn("first", F.min("id").over(same))
    runs = runs.withColumn("low", F.min("first").over(group)).withColumn("high", F.max("first").over(group))
    runs = stored(_spread(runs.where("low < high or first < id")).drop("digit", "whole"), "repeated-runs")
    spans = F.struct("start", "end")
    opened = runs.where("first = id and low < high").groupBy("id", "mark").agg(F.collect_list(spans).alias("spans"))
    windows = _opened(texts.join(opened, ["id", "mark"]), width)
    windows = windows.withColumn("first", F.min("id").over(Window.partitionBy("window"))).where("first < id")

    found = runs.where("first < id").select("id", "mark", "start", "end")
    found = found.union(windows.select("id", "mark", "start", F.col("start") + width)).union(_spread(_rows(texts, width, settled=True)))
    found = found.groupBy("id", "mark").agg(F.collect_list(spans).alias("spans"))
    kept = _kept(texts.join(found, ["id", "mark"], "left"))
    return kept.select(F.nullif("id", none).alias(id_col), "n_bytes", "n_removed", "removed", "kept_sha256")

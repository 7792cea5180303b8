"""Repeated and nearly repeated lines across documents.

Lines that differ by at most a few byte edits are found by segments: a line cut into one
segment more than the edits allowed keeps at least one of them unchanged in every line
within reach. Each line is indexed by its segments and length, and looked up by those of
its substrings that could be a segment of a line of each possible length. Lines that meet
are compared with a banded bit-parallel edit distance, unless the parities of how often they hold
each byte and each three bytes in a row already tell them apart, as they do for most lines that
merely begin or end alike or are copies with more edits. Of each group of linked lines the first
occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanwise.functions.components import connected_components
from scanwise.llm.common import blocks, keep_links, list_array, named, stored, text_bytes
from scanwise.llm.shingles import BASE, INVERSE, _powers, mixed

BYTES = np.random.default_rng(5).integers(0, 1 << 64, 256, np.uint64)
#: One of 64 bits for each byte. Over a whole line they give the parity of 64 counts, of which
#: an edit changes at most two.
PARITIES = np.uint64(1) << (np.arange(256, dtype=np.uint64) % np.uint64(64))
#: Numbers of 64 bits for the parities of three bytes in a row, of which an edit changes at most six.
TRIPLES = 4


class Lines:
    """The lines of a block of texts: where each begins and ends, and hashes of any part."""

    def __init__(self, texts: pa.Array):
        self.data, offsets = text_bytes(texts)
        breaks = np.flatnonzero(self.data == 10)
        self.starts = np.concatenate([offsets[:-1], breaks + 1])
        order = np.lexsort((np.arange(len(self.starts)) >= len(offsets) - 1, self.starts))
        self.starts = self.starts[order]
        self.text = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1])[order]
        order = np.lexsort((self.starts, self.text))
        self.starts, self.text = self.starts[order], self.text[order]
        last = np.append(self.text[1:] != self.text[:-1], True)[: len(self.text)]
        self.ends = np.where(last, offsets[1:][self.text], np.append(self.starts[1:], 0)[: len(self.text)] - 1)
        self.number = np.arange(len(self.text)) - np.searchsorted(self.text, self.text)
        self.size = 1 << max(10, len(self.data).bit_length())
        self.sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(BYTES[self.data] * _powers(BASE, self.size)[: len(self.data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * _powers(INVERSE, self.size)[starts])

    def filled(self) -> np.ndarray:
        """Whether each line holds more than white space."""
        signs = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum((self.data != 32) & ((self.data < 9) | (self.data > 13)), out=signs[1:])
        return signs[self.ends] > signs[self.starts]

    def parities(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each line, which must have two bytes or more, 1 + TRIPLES numbers in a row."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.bitwise_xor.accumulate(PARITIES[self.data], out=sums[1:])
        found = [sums[starts] ^ sums[ends]]
        data = np.append(self.data, [0, 0]).astype(np.uint64)
        cells = mixed(data[:-2] << np.uint64(16) | data[1:-1] << np.uint64(8) | data[2:]) % np.uint64(64 * TRIPLES)
        bits = np.uint64(1) << cells % np.uint64(64)
        for i in range(TRIPLES):
            np.bitwise_xor.accumulate(np.where(cells >> np.uint64(6) == i, bits, np.uint64(0)), out=sums[1:])
            found.append(sums[starts] ^ sums[ends - 2])
        return np.stack(found, 1)


def segment_keys(lines: Lines, starts: np.ndarray, ends: np.ndarray, edits: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """(which lines, keys, own?): for every line the keys of its own segments, and the others
    under which it looks up lines up to `edits` bytes shorter. A substring can only match a
    segment if the edits before it and after it add up to no more than allowed."""
    length = ends - starts
    for shorter in range(edits + 1):
        other = length - shorter
        short, longer = other // (edits + 1), other % (edits + 1)
        for i in range(edits + 1):
            extra = np.maximum(0, i - (edits + 1 - longer))  # longer segments come last
            size = short + (i >= edits + 1 - longer)
            begin = i * short + extra
            key = lambda at, rows: mixed(lines.hashes(at, at + size[rows]) + (other[rows] * (edits + 1) + i).astype(np.uint64))
            if shorter == 0:
                every = np.arange(len(length))
                yield every, key(starts + begin, every), True
            low, high = max(-i, shorter - (edits - i)), min(i, shorter + (edits - i))
            for shift in range(low, high + 1):
                if shorter == shift == 0:
                    continue  # its own segment
                at = begin + shift
                fits = np.flatnonzero((at >= 0) & (at + size <= length))
                yield fits, key((starts + at)[fits], fits), False


def within_edits(a: list[bytes], b: list[bytes], edits: int) -> np.ndarray:
    """Whether each pair of byte strings is at most `edits` insertions, deletions or
    replacements apart. All pairs advance together, one byte at a time; the cells near the
    diagonal of each edit table are the bits of one number."""
    short, long = zip(*((x, y) if len(x) <= len(y) else (y, x) for x, y in zip(a, b))) if a else ((), ())
    n, m = np.array([len(x) for x in short], int), np.array([len(x) for x in long], int)
    result = m - n
    near = np.flatnonzero(result <= edits)
    width = 2 * edits + 1
    full = (1 << width) - 1
    for some in np.array_split(near[np.argsort(n[near])], max(1, len(near) // 2000)):
        if not len(some):
            continue
        steps = int(n[some].max())
        rows = np.zeros((len(some), steps + 2 * width), np.int16)
        columns = np.full((len(some), steps), -1, np.int16)
        for k, p in enumerate(some.tolist()):
            rows[k, edits : edits + m[p]] = np.frombuffer(long[p], np.uint8) + np.int16(1)
            columns[k, : n[p]] = np.frombuffer(short[p], np.uint8) + np.int16(1)
        bit = edits + result[some]
        up, down = np.full(len(some), full & ~((1 << edits) - 1)), np.zeros(len(some), int)
        for j in range(steps):
            same = sum((rows[:, j + k] == columns[:, j]).astype(int) << k for k in range(width))
            hit = same | down
            straight = (((hit & up) + up) ^ up) | hit
            right_up, right_down = (down | ~(straight | up)) & full, straight & up
            result[some] += (j < n[some]) & (straight >> bit & 1 == 0)
            shifted = (straight & full) >> 1
            up, down = (right_down | ~(shifted | right_up)) & full, shifted & right_up
    return result <= edits


def _may_be_near(edits: int) -> Column:
    """Whether parities leave it open that the lines a and b are at most `edits` edits apart."""
    differ = [F.bit_count(F.col("a.parities")[i].bitwiseXOR(F.col("b.parities")[i])) for i in range(1 + TRIPLES)]
    return (differ[0] <= 2 * edits) & (reduce(add, differ[1:]) <= 6 * edits)


def _passes(texts: DataFrame, least: int, edits: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Three tables: where each line occurs, short blank ones left out, and the keys and the text
    of those of at least `least` bytes. A line is named by a hash."""

    def each(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for block in blocks(batch, "text"):
                lines = Lines(block.column("text"))
                long = np.flatnonzero(lines.ends - lines.starts >= least)
                yield lines, long, lines.hashes(lines.starts[long], lines.ends[long]).view(np.int64)

    def places(batches):
        for batch in batches:
            for block in blocks(batch, "text"):
                lines = Lines(block.column("text"))
                some = np.flatnonzero(lines.filled() | (lines.ends - lines.starts >= least))
                names = lines.hashes(lines.starts[some], lines.ends[some]).view(np.int64)
                owner = pa.array(lines.text[some])
                columns = [block.column("id").take(owner), block.column("mark").take(owner), pa.array(lines.number[some].astype(np.int32)), pa.array(names)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "mark", "number", "line"])

    def keys(batches):
        for lines, long, names in each(batches):
            names, first = np.unique(names, return_index=True)
            starts, ends = lines.starts[long][first], lines.ends[long][first]
            for rows, found, own in segment_keys(lines, starts, ends, edits):
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(names[rows]), pa.array(np.full(len(rows), own))], names=["key", "line", "own"])

    def contents(batches):
        for lines, long, names in each(batches):
            names, first = np.unique(names, return_index=True)
            starts, ends = lines.starts[long][first], lines.ends[long][first]
            data, parities = lines.data.tobytes(), lines.parities(starts, ends).view(np.int64)
            parts = pa.array([data[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())
            parities = list_array(parities.ravel(), np.full(len(names), 1 + TRIPLES), pa.int64())
            yield pa.record_batch([pa.array(names), parts, parities], names=["line", "content", "parities"])

    kind = texts.schema["id"].dataType.simpleString()
    return (
        texts.mapInArrow(places, f"id {kind}, mark long, number int, line long"),
        texts.select("text").mapInArrow(keys, "key long, line long, own boolean"),
        texts.select("text").mapInArrow(contents, "line long, content binary, parities array<long>"),
    )


def _linked(pairs: DataFrame, contents: DataFrame, edits: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "content_a"):
                near = within_edits(block.column("content_a").to_pylist(), block.column("content_b").to_pylist(), edits)
                yield block.select(["a", "b"]).filter(pa.array(near))

    text = contents.select("line", "content")
    both = pairs.join(text.toDF("a", "content_a"), "a").join(text.toDF("b", "content_b"), "b")
    return both.mapInArrow(run, "a long, b long")


def find_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = 2, least: int = 30
) -> DataFrame:
    """Per document: the id, mark (a hash of its text), n_lines and repeated, the sorted
    numbers (from 0) of its lines that go because a line of their group occurs earlier.

    Lines are parted by newlines and ordered by document id and place; two are linked if at
    most `edits` byte edits apart. In lines of fewer than `least` bytes a few edits make another
    line, so only their exact copies are linked, and blank ones always stay. A null or empty text has one empty line. Equal
    rows that repeat an id count once and are judged alike; a null id comes last."""
    texts = docs.select(named(id_col).alias("id"), F.coalesce(named(text_col).cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("mark", F.xxhash64("text"))
    places, keys, contents = _passes(texts, least, edits)
    places = stored(places, "line-places")

    meeting = Window.partitionBy("key")
    shared = keys.withColumn("low", F.min("line").over(meeting)).withColumn("high", F.max("line").over(meeting)).where("low <> high")
    shared = stored(shared.distinct(), "shared-segments")
    pair = lambda a, b: [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]
    # Each line is first compared with two leaders, which joins most of a large group.
    ends = shared.groupBy("line").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    led = ends.select(*pair("line", "low")).union(ends.select(*pair("line", "high"))).where("a <> b").distinct()
    contents = stored(contents.join(shared.select("line").distinct(), "line", "left_semi").dropDuplicates(["line"]), "line-contents")
    links = stored(_linked(led, contents, edits), "line-links")

    # Only lines that are still in different groups are compared one with another.
    groups = connected_components(links, keep_links).withColumnRenamed("node", "line")
    grouped = shared.join(groups, "line", "left").select("key", "line", "own", F.coalesce("component", "line").alias("component"))
    mixed_keys = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    grouped = grouped.join(mixed_keys.select("key"), "key").join(contents.select("line", "parities"), "line")
    grouped = stored(grouped, "open-segments")
    a, b = grouped.alias("a"), grouped.where("own").alias("b")
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.component") != F.col("b.component")) & _may_be_near(edits))
    pairs = pairs.select(*pair("a.line", "b.line")).distinct().join(led, ["a", "b"], "left_anti")
    groups = connected_components(links.union(_linked(pairs, contents, edits)), keep_links).withColumnRenamed("node", "line")

    order = F.struct(F.col("id").isNull().alias("last"), "id", "number", "mark")
    placed = places.join(groups, "line", "left").select("id", "mark", "number", F.coalesce("component", "line").alias("line"), order.alias("place"))
    again = placed.groupBy("line").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first <> last")
    repeated = placed.join(again, "line").where("place <> first").groupBy("id", "mark").agg(F.sort_array(F.collect_set("number")).alias("repeated"))
    counted = texts.select("id", "mark", (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).alias("n_lines"))
    same = counted.id.eqNullSafe(repeated.id) & (counted.mark == repeated.mark)
    return counted.join(repeated, same, "left").select(
        counted.id.alias(id_col), counted.mark, "n_lines", F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated")
    )


def drop_repeated_lines(docs: DataFrame, repeated: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their repeated lines. One that has nothing else left goes."""
    found = repeated.where(F.size("repeated") > 0).select(named(id_col).alias("_id"), F.col("mark").alias("_mark"), F.col("repeated").alias("_repeated")).distinct()
    text = named(text_col)
    same = named(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("_mark"))
    kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("_repeated", i))
    joined = docs.join(found, same, "left").withColumn(text_col, F.when(F.col("_repeated").isNull(), text).otherwise(F.array_join(kept, "\n")))
    return joined.where(F.col("_repeated").isNull() | (F.trim(named(text_col)) != "")).select(*[named(c) for c in docs.columns])

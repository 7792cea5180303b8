"""Near-duplicate documents: a Jaccard join on word shingles with adaptive prefixes.

Two sets that overlap enough share a shingle among their rarest few (the prefix). If a
document's prefix holds frequent shingles, it would meet many candidates for little; its
prefix is then lengthened by one or two shingles, and in turn a candidate must share two or
three of them before the sets are compared. How far to go is decided for each document by
the estimated number of candidates.

Documents with equal sets are one node from the start. Near copies share many shingles that much
the same nodes have; such shingles are put together in one list, so that a pair meets once or a few
times and not at every shingle. Groups of thousands of near copies are not compared pair by pair:
every node is first compared with a few leaders of its lists, which joins nearly all of a group, and
only nodes still in different groups meet after that. Sizes, signatures and the places of shared
shingles rule out most unlike pairs, so few documents' whole sets are ever shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from math import ceil
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanwise.functions.components import connected_components
from scanwise.llm.common import blocks, keep_links, list_array, named, stored
from scanwise.llm.shingles import mixed, shingle_sets

CELLS = 1 << 22  # counters in the frequency table: 16 MB, whatever the size of the corpus
CHUNKS = 64
MOST = (1 << 20) - 1  # where counters stop
SIGNATURE = 8  # 64-bit numbers that tell most unlike sets apart
WIDE, LARGE = 128, 800  # the same for sets of at least LARGE shingles
DEEPEST = 3  # most shared prefix shingles that are asked for
ORDERS = 8  # in which lists choose their leaders: a group of near copies has up to twice as many


def _set_id(shingles: np.ndarray) -> int:
    """A hash of the whole set."""
    return int((mixed(shingles) * np.uint64(0x9E3779B97F4A7C15) ^ mixed(shingles + np.uint64(1))).sum(dtype=np.uint64).view(np.int64))


def _packed(counts: np.ndarray) -> bytes:
    return zlib.compress(np.minimum(counts, MOST).astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def _summaries(texts: DataFrame, width: int) -> DataFrame:
    """A row (id, n, node, parities, wide) for each document; and from each task, as rows with a
    chunk, how many of its documents hold the shingles that fall into each counter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int32)
        names = ["id", "n", "node", "parities", "wide", "chunk", "counts"]
        longs = pa.list_(pa.int64())
        for batch in batches:
            for block in blocks(batch, "text"):
                sets = list(shingle_sets(block.column("text"), width))
                np.add.at(counts, (np.concatenate(sets) % np.uint64(CELLS)).astype(np.int64), 1)
                rows = [block.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([_set_id(s) for s in sets], pa.int64())]
                rows.append(pa.array([_parities(s, SIGNATURE) for s in sets], longs))
                rows.append(pa.array([_parities(s, WIDE) if len(s) >= LARGE else None for s in sets], longs))
                none = [pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())]
                yield pa.RecordBatch.from_arrays(rows + none, names=names)
        parts = [_packed(p) for p in np.split(counts, CHUNKS)]
        none = [pa.nulls(CHUNKS, pa.int64())] * 3 + [pa.nulls(CHUNKS, longs)] * 2
        yield pa.RecordBatch.from_arrays([*none, pa.array(range(CHUNKS), pa.int32()), pa.array(parts, pa.binary())], names=names)

    return texts.mapInArrow(run, "id long, n long, node long, parities array<long>, wide array<long>, chunk int, counts binary")


def _frequencies(summaries: DataFrame) -> np.ndarray:
    """The counters of all tasks added up; a fixed size, so it can go to every task."""

    def add(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in rows:
            for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts")):
                sums[chunk] = sums.get(chunk, 0) + _unpacked(counts.as_buffer())
        yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([_packed(s) for s in sums.values()], pa.binary())], names=["chunk", "counts"])

    parts = summaries.where("chunk is not null").select("chunk", "counts").mapInArrow(add, "chunk int, counts binary")
    parts = parts.repartition(CHUNKS // 8, "chunk").mapInArrow(add, "chunk int, counts binary")
    total = np.zeros((CHUNKS, CELLS // CHUNKS), np.int32)
    for row in parts.collect():  # one row for each chunk
        total[row.chunk] += _unpacked(row.counts)
    return np.minimum(total.ravel(), MOST)


def _prefixes(texts: DataFrame, frequencies: DataFrame, width: int, percent: int) -> DataFrame:
    """(token, node, depth, place): the rarest shingles of each document. depth is how many a
    candidate must share; place counts the document's rarer shingles."""
    table = texts.sparkSession.sparkContext.broadcast(frequencies)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                tokens, nodes, depths, places = [], [], [], []
                for found in shingle_sets(block.column("text"), width):
                    if not len(found):
                        continue
                    base = len(found) - ceil(len(found) * percent / 100) + 1
                    often = table.value[(found % np.uint64(CELLS)).astype(np.int64)].astype(np.uint64)
                    rank = often << np.uint64(43) | found >> np.uint64(21)  # one order for all documents
                    size = min(len(found), base + DEEPEST - 1)
                    first = np.argpartition(rank, size - 1)[:size] if size < len(found) else np.arange(size)
                    first = first[np.argsort(rank[first])]
                    met = np.cumsum(often[first].astype(float))
                    # Rows to be joined, and candidates to be compared, which fall with each further match asked for.
                    cost = [met[min(size, base + d - 1) - 1] * (1 + 20 / d**2) for d in range(1, DEEPEST + 1)]
                    depth = min(int(np.argmin(cost)) + 1, size - base + 1)
                    count = base + depth - 1
                    tokens.append(found[first[:count]])
                    nodes.append(np.full(count, _set_id(found)))
                    depths.append(np.full(count, depth, np.int8))
                    places.append(np.arange(count, dtype=np.int32))
                if tokens:
                    arrays = [np.concatenate(tokens).view(np.int64), *map(np.concatenate, (nodes, depths, places))]
                    yield pa.record_batch([pa.array(a) for a in arrays], names=["token", "node", "depth", "place"])

    return texts.mapInArrow(run, "token long, node long, depth byte, place int")


def _parities(shingles: np.ndarray, size: int) -> np.ndarray:
    """Whether an odd number of shingles falls into each of 64 * size cells. Each shingle that
    only one of two sets has changes one cell, so sets differ in at least as many shingles as cells."""
    odd = np.bincount((shingles % np.uint64(64 * size)).astype(np.int64), minlength=64 * size) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _may_be_similar(percent: int) -> Column:
    """Whether sizes and parities leave it open that the sets of a and b are similar enough."""
    n_a, n_b = F.col("a.n"), F.col("b.n")
    differ = reduce(add, [F.bit_count(F.col("a.parities")[i].bitwiseXOR(F.col("b.parities")[i])) for i in range(SIGNATURE)])
    return (F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * percent) & (differ * (100 + percent) <= (n_a + n_b) * (100 - percent))


def _large_may_be_similar(percent: int) -> Column:
    """The same by the parities that only large sets have."""
    cells = F.zip_with("a.wide", "b.wide", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(cells, F.lit(0), lambda total, some: total + some)
    return F.coalesce(differ * (100 + percent) <= (F.col("a.n") + F.col("b.n")) * (100 - percent), F.lit(True))


def _early_enough(percent: int, depth: Column) -> Column:
    """Whether a and b can be similar enough if a shingle at these places is among the first
    `depth` that they share: all others they share come later in both."""
    left = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place")) - 1 + depth
    return (F.col("a.n") + F.col("b.n")) * percent <= left * (100 + percent)


def _lists(tokens: DataFrame) -> DataFrame:
    """(list, node, depth, place, shared): the nodes that have a shingle in common with others.
    Shingles whose nodes have the same ends in two orders are one list, of which `shared` counts
    a node's shingles and `place` is the first. So no pair that shares enough shingles is missed."""
    ends = tokens.groupBy("token").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
    shared = stored(tokens.join(ends, "token").distinct(), "shared-shingles")
    other = F.xxhash64("node")
    lists = shared.groupBy("token").agg(F.xxhash64(F.first("low"), F.first("high"), F.min(other), F.max(other)).alias("list"))
    return shared.join(lists, "token").groupBy("list", "node").agg(F.min("depth").alias("depth"), F.min("place").alias("place"), F.count("*").alias("shared"))


def _led(lists: DataFrame) -> DataFrame:
    """Pairs (a, b) of each node with the first and the last node of its lists, in one of a few orders."""
    turned = F.xxhash64(F.col("list") % ORDERS)
    order = F.col("node").bitwiseXOR(turned)
    ends = lists.groupBy("list").agg(F.min(order).alias("low"), F.max(order).alias("high"))
    met = lists.select("list", "node").join(ends, "list").select("node", F.explode(F.array(F.col("low").bitwiseXOR(turned), F.col("high").bitwiseXOR(turned))).alias("leader"))
    return met.where("node <> leader").select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()


def _sets(texts: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                sets = list(shingle_sets(block.column("text"), width))
                shingles = list_array(np.concatenate(sets).view(np.int64), np.array([len(s) for s in sets]), pa.int64())
                yield pa.record_batch([pa.array([_set_id(s) for s in sets], pa.int64()), shingles], names=["node", "shingles"])

    return texts.mapInArrow(run, "node long, shingles array<long>")


def _linked(pairs: DataFrame, marks: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose whole sets are similar enough. marks has a row for each
    node, with the id of a document that has its set."""
    a, b = marks.alias("a"), marks.alias("b")
    met = pairs.toDF("first", "second").join(a, F.col("first") == F.col("a.node")).join(b, F.col("second") == F.col("b.node"))
    met = met.where(_may_be_similar(percent)).where(_large_may_be_similar(percent))
    met = stored(met.select(F.col("first").alias("a"), F.col("second").alias("b"), F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b")), "candidate-pairs")
    owners = stored(met.select("id_a").union(met.select("id_b")).distinct().toDF("owner"), "shingle-owners")
    sets = stored(_sets(texts.join(owners, F.col("id").eqNullSafe(F.col("owner")), "left_semi"), width), "shingle-sets")
    both = met.select("a", "b").join(sets.toDF("a", "shingles_a"), "a").join(sets.toDF("b", "shingles_b"), "b")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    enough = shared * 100 >= (F.size("shingles_a") + F.size("shingles_b") - shared) * percent
    return stored(both.where(enough).select("a", "b").distinct(), "similar-pairs")


def group_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Per document: the id, n_shingles (size of its set of shingles) and component_id, the
    smallest id that can be reached over links, its own included.

    Two documents are linked if the sets of their shingles have a Jaccard similarity of at
    least percent / 100. Null and empty texts, and those of white space, have no shingles and
    no links. Rows that repeat an id are separate documents under one id; a null id is never
    the smallest of a group that has others. Ids must be whole numbers."""
    texts = docs.select(named(id_col).cast("long").alias("id"), named(text_col).cast("string").alias("text"))
    summaries = stored(_summaries(texts, width), "shingle-summaries")
    documents = summaries.where("chunk is null")
    nodes = documents.select("id", "n", "node")
    marks = stored(documents.where("n > 0").drop("chunk", "counts").dropDuplicates(["node"]), "shingle-signatures")
    tokens = stored(_prefixes(texts, _frequencies(summaries), width, percent), "shingle-prefixes")

    lists = stored(_lists(tokens), "shingle-lists")
    groups = connected_components(_linked(_led(lists), marks, texts, width, percent), keep_links)

    placed = lists.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_lists = placed.groupBy("list").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    placed = placed.join(open_lists.select("list"), "list").join(marks.select("node", "n", "parities"), "node")
    placed = stored(placed, "open-lists")
    a, b = placed.alias("a"), placed.alias("b")
    depth = F.least("a.depth", "b.depth")
    met = (F.col("a.list") == F.col("b.list")) & (F.col("a.component") < F.col("b.component"))
    pairs = a.join(b, met & _early_enough(percent, depth) & _may_be_similar(percent)).groupBy(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    pairs = pairs.agg(F.sum(F.least("a.shared", "b.shared")).alias("met"), F.min(depth).alias("depth")).where("met >= depth").select("a", "b")
    links = groups.toDF("a", "b").union(_linked(pairs, marks, texts, width, percent))

    groups = connected_components(links, keep_links)
    owners = nodes.where("n > 0").groupBy("node").agg(F.min("id").alias("owner"))
    owners = owners.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = owners.groupBy("component").agg(F.min("owner").alias("component_id"))
    owned = owners.join(least, "component").select("node", "component_id")
    placed = nodes.join(owned, (nodes.node == owned.node) & (nodes.n > 0), "left")
    return placed.select(nodes.id.alias(id_col), nodes.n.alias("n_shingles"), F.coalesce("component_id", nodes.id).alias("component_id"))

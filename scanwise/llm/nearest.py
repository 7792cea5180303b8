"""Nearest neighbours by largest inner product, with multiprobe p-stable hashing.

Each hash table projects vectors on a few random Gaussian directions and cuts the lines
into intervals; the intervals a vector falls into name its bucket. A near vector often lies
just across an interval's border, so a query also visits the neighbouring buckets, in the
order in which they are likely to hold near vectors: those behind the closest borders first.
The candidates of all tables are merged and ranked by the exact inner product.

A query first looks into its own bucket of the first table. The worst of the k found there
sets a floor: whatever scores lower in another bucket can't be an answer and is not passed on.

Vectors are hashed at unit length, where a larger inner product means a smaller distance
for vectors of similar length; scores are taken on the vectors as given.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanwise.llm.common import named, stored

BLOCK = 4096  # candidates that one unit of work compares with its queries
HELD = 1 << 20  # results a task holds before it keeps only the best of each query


@dataclass(frozen=True)
class Hashing:
    """tables: independent hash tables; directions: projections in each; width: length of
    an interval (unit vectors are at most 2 apart); probes: buckets a query visits in each."""

    tables: int = 3
    directions: int = 6
    width: float = 2.5
    probes: int = 60
    seed: int = 11

    def buckets(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """For each vector and table, the keys of the `probes` likeliest buckets, best first."""
        draw = np.random.default_rng([self.seed, vectors.shape[1]])
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        steps = np.array(list(product((0, -1, 1), repeat=self.directions)))
        out = []
        for _ in range(self.tables):
            lines = draw.normal(size=(vectors.shape[1], self.directions))
            place = (unit @ lines + draw.uniform(0, self.width, self.directions)) / self.width
            mix = draw.integers(1, 1 << 62, self.directions) * 2 + 1
            salt = int(draw.integers(1 << 62))
            cell = np.floor(place).astype(np.int64)
            inside = place - cell
            if probes == 1:
                out.append((cell @ mix + salt)[:, None])
                continue
            # The chance of finding a near vector falls with the squared distance to the borders crossed.
            cost = (inside**2) @ (steps == -1).T + ((1 - inside) ** 2) @ (steps == 1).T
            best = np.argsort(cost, axis=1, kind="stable")[:, :probes]
            out.append((cell[:, None, :] + steps[best]) @ mix + salt)
        return np.stack(out, 1)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _keyed(rows: DataFrame, hashing: Hashing, probes: int) -> DataFrame:
    """One row for each vector and bucket; `first` marks the vector's own bucket in the first table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes):
                same = batch.filter(pa.array(sizes == size))
                for start in range(0, len(same), 512):
                    part = same.slice(start, 512)
                    keys = hashing.buckets(_matrix(part.column("vector")), probes).reshape(len(part), -1)
                    owner = pa.array(np.repeat(np.arange(len(part)), keys.shape[1]))
                    first = np.tile(np.arange(keys.shape[1]) == 0, len(part))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id").take(owner), part.column("vector").take(owner), pa.array(keys.ravel() ^ int(size)), pa.array(first)],
                        names=["id", "vector", "bucket", "first"],
                    )

    return rows.mapInArrow(run, "id long, vector array<double>, bucket long, first boolean")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of the same bucket and part, which follow one another, as one table."""
    held, last = [], None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("bucket", "part")], 1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if held and tuple(keys[a]) != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = tuple(keys[a])
    if held:
        yield pa.Table.from_batches(held)


def _best(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """Of (query, candidate, score) rows the k best of each query, each candidate once."""
    query, other, score = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((other, -score, query))
    query, other, score = query[order], other[order], score[order]
    new = np.ones(len(query), bool)
    new[1:] = (query[1:] != query[:-1]) | (other[1:] != other[:-1])
    query, other, score = query[new], other[new], score[new]
    first = np.concatenate([[0], np.flatnonzero(query[1:] != query[:-1]) + 1]) if len(query) else np.zeros(0, int)
    place = np.arange(len(query)) - np.repeat(first, np.diff([*first, len(query)]))
    return [(query[place < k], other[place < k], score[place < k])]


def _compare(group: pa.Table, k: int) -> Iterator[tuple]:
    floors = group.column("floor").to_numpy()
    asks = ~np.isnan(floors)
    ids, vectors = group.column("id").to_numpy(), group.column("vector").combine_chunks()
    queries, others = np.flatnonzero(asks), np.flatnonzero(~asks)
    if not len(queries) or not len(others):
        return
    there, there_ids = _matrix(vectors.take(pa.array(others))), ids[others]
    for start in range(0, len(queries), 256):
        some = queries[start : start + 256]
        here = _matrix(vectors.take(pa.array(some)))
        close = here @ there.T
        close[ids[some][:, None] == there_ids] = -np.inf
        # Equal vectors may differ in the last digits of a matrix product: rank by rounded
        # scores and ids, then score those kept one by one.
        rank = np.lexsort((np.broadcast_to(there_ids, close.shape), -close.round(12)), axis=1)[:, :k]
        score = (here[:, None, :] * there[rank]).sum(-1)
        real = np.isfinite(np.take_along_axis(close, rank, 1)) & (score >= floors[some][:, None])
        yield np.broadcast_to(ids[some][:, None], rank.shape)[real], there_ids[rank][real], score[real]


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
    hashing: Hashing = Hashing(),
) -> DataFrame:
    """The k vectors found nearest to each query: query_id, rank from 1, the id and score.

    Queries are looked up among all vectors but the row with their own id; equal scores go
    to the smaller id. Rows with a null id, and vectors that are null, empty, zero or hold a
    null or non-finite component take no part; vectors of different lengths are never
    compared. A query that finds fewer than k in its buckets is compared with every vector of
    its length, in blocks; one without any candidate has no rows. Of many equal vectors only the
    k + 1 smallest ids can ever be answers, so the others are not indexed."""

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(named(id_col).cast("long").alias("id"), named(vector_col).cast("array<double>").alias("vector"))
        sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col("id").isNotNull() & sound & F.exists("vector", lambda x: x != 0))

    copies = Window.partitionBy("vector").orderBy("id")
    every = usable(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    indexed = _keyed(every, hashing, 1)
    asked = _keyed(usable(queries), hashing, hashing.probes)

    # Buckets too large for one task are compared in parts; each part sees all the queries.
    sizes = stored(indexed.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("parts")), "bucket-sizes")
    indexed = indexed.join(sizes, "bucket").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    asked = asked.join(sizes, "bucket").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for group in _groups(batches):
            for result in _compare(group, k):
                found.append(result)
                held += len(result[0])
            if held > HELD:
                found = _best(found, k)
                held = len(found[0][0])
                if held > HELD // 2:
                    yield pa.record_batch([pa.array(x) for x in found[0]], names=["query_id", "id", "score"])
                    found, held = [], 0
        if found:
            yield pa.record_batch([pa.array(x) for x in _best(found, k)[0]], names=["query_id", "id", "score"])

    def search(there: DataFrame, asking: DataFrame) -> DataFrame:
        columns = ["bucket", "part", "id", "vector"]
        work = there.select(*columns, F.lit(float("nan")).alias("floor")).union(asking.select(*columns, "floor"))
        work = work.repartition("bucket", "part").sortWithinPartitions("bucket", "part")
        return work.mapInArrow(run, "query_id long, id long, score double")

    def best(pairs: DataFrame) -> DataFrame:
        pairs = pairs.groupBy("query_id", "id").agg(F.max("score").alias("score"))
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
        return pairs.withColumn("rank", rank).where(F.col("rank") <= k)

    lowest = F.lit(float("-inf"))
    near = stored(best(search(indexed.where("first"), asked.where("first").withColumn("floor", lowest))), "first-neighbours")
    floors = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("floor"))
    others = asked.where("not first").join(floors, "id", "left").withColumn("floor", F.coalesce("floor", lowest))
    found = stored(best(near.select("query_id", "id", "score").union(search(indexed, others))), "neighbours")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    rest = stored(usable(queries).join(full, "id", "left_anti"), "queries-with-few-neighbours")
    if not rest.isEmpty():
        bucket = F.size("vector").cast("long").alias("bucket")
        parts = every.groupBy(bucket).agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
        there = every.select("*", bucket).join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
        asking = rest.select("*", bucket, lowest.alias("floor")).join(parts, "bucket").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        found = found.join(rest.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(best(search(there, asking)))
    return found.select("query_id", "rank", F.col("id").alias(id_col), "score")

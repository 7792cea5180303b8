"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _all_stars(edges: DataFrame) -> bool:
    """Whether every larger end a is tied to one smaller node b alone, and that one to none smaller."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("ties")).union(edges.select("b", F.lit(0)))
    ends = ends.groupBy("node").agg(F.sum("ties").alias("ties"), F.count("*").alias("ends"))
    return ends.where("ties > 0 and ends > 1").count() == 0


def connected_components(links: DataFrame, write: Callable[[DataFrame], DataFrame] = lambda links: links.checkpoint()) -> DataFrame:
    """(node, component): the smallest node that can be reached, for every node with a link.

    links has two bigint columns, a and b. Each round ties the larger neighbours of a node to
    its smallest one, then its smaller ones, so that every component shrinks to a star
    around its smallest node in a number of rounds that grows with the logarithm of its
    size. Minima are taken before rows are shuffled; no node's links meet in one task. Each
    round's links go through `write`, which keeps them in files that no lost executor takes along."""
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        edges = write(edges)
        if _all_stars(edges):
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = large.groupBy("a").agg(F.min("b").alias("least"))
        tied = large.join(small, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = tied.union(small).distinct()

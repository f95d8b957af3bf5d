"""Connected components of a large graph by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwatch.session import Scratch


def _nearest(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest neighbour of every node; combined before the shuffle."""
    return scratch.save(edges.groupBy("u").agg(F.min("v").alias("low")), "lowest")


def _large_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (
        both.join(_nearest(both, scratch), "u")
        .where("v > u")
        .select(F.col("v").alias("u"), F.least("u", "low").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    joined = edges.join(_nearest(edges, scratch), "u")
    return (
        joined.select(F.col("v").alias("u"), F.col("low").alias("v"))
        .unionAll(joined.select("u", F.col("low").alias("v")))
        .where("u <> v")
        .distinct()
    )


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest node that each node of an undirected graph can reach.

    ``edges`` has two integer columns ``u`` and ``v``; order, repeats and loops
    don't matter. Returns ``node`` and ``component``, a row for each node that
    has a smaller one in its component; all others are their own component.
    A busy node's edges are joined on plain shuffles, which Spark can split.
    """
    edges = scratch.save(
        edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges"
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        hung = scratch.save(_large_star(edges, scratch), "large-star")
        edges = scratch.save(_small_star(hung, scratch), "small-star")

"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _distinct_edges(edges: DataFrame) -> DataFrame:
    """Edges as (larger node, smaller node), without loops and repeats."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()


def _hook(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Ties every neighbour of a node to the node's smallest neighbour."""
    return edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node of ``edges``.

    ``edges`` has two columns ``a`` and ``b``.  Large and small stars take turns (Kiveris et al.,
    "Connected Components in MapReduce and Beyond"): each node ties its larger neighbours, then its
    smaller ones, to the smallest node it knows, until every component is a star.  A node with very
    many neighbours is only ever aggregated and joined, never gathered.  Each turn is stored, so the
    plan does not grow and a lost executor costs one turn.
    """
    edges = materialize(_distinct_edges(edges.toDF("a", "b")))
    before, now = None, _checksum(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = _distinct_edges(_hook(both.filter("b > a"), smallest))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = _hook(large, lowest).unionByName(lowest.select("a", F.col("low").alias("b")))
        edges = materialize(_distinct_edges(small))
        before, now = now, _checksum(edges)
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())

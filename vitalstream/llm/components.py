"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstream.llm.common import stored


def _star(edges: DataFrame) -> DataFrame:
    """Point every node's neighbours, and the node, at the smallest of them.

    The minimum is taken by a grouped aggregation and joined back, so a node
    with very many neighbours is never gathered in one place.
    """
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return edges.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``, any order; repeats and loops are fine).

    The component is its smallest node.  Alternates two steps until nothing
    changes: link larger neighbours to the smallest neighbour, then smaller
    ones; that takes a number of rounds in the order of the logarithm of the
    node count.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _star(large)
        edges = stored(small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
                       .where("a <> b").distinct(), "links")
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

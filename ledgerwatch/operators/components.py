"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import saved


def _to_lowest(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with the lowest neighbour of a, or a itself if lower."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(lowest, "a").withColumn("low", F.least("a", "low"))


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (a, b: long).

    A component is named by its smallest node.  Alternating large-star and
    small-star steps (Kiveris et al., 2014) move edges towards each node's
    lowest neighbour until only stars are left.  Every step is a grouping and
    a join, so a node with very many edges is combined before the shuffle and
    its join partition can be split.  Self-loops and repeats are harmless;
    edges with a null end are ignored.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.where("a > b").distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _to_lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _to_lowest(large).select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = saved(small.where("a > b").distinct())
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)

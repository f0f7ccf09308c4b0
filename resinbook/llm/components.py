"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resinbook.session import materialize


def _settled(edges: DataFrame) -> bool:
    """Whether every linked node has one link down, to a node that has none."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionAll(
        edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).filter("down > 1 or down = 1 and up = 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); the component is
    named by its smallest node.

    Alternates two steps until every node is linked to its component's smallest
    alone: every node links its larger neighbours to its smallest neighbour,
    then its smaller ones.  Chains halve in each round, so the number of rounds
    grows with the logarithm of the longest.  Each round is written to the
    shared checkpoint folder.
    """
    edges = materialize(links.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _settled(edges):
        both = edges.union(edges.select("b", "a"))
        # Larger neighbours move to the smallest of the neighbourhood.
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Smaller neighbours, and the node, move to the smallest.
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = materialize(large.join(lowest, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .union(lowest.select("a", F.col("m").alias("b"))).distinct())
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(members.select("component", "component").distinct())

"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.session import checkpoint_root


def connected(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of the edges (a, b); a component is named by its smallest node.

    Large-star and small-star steps alternate until every node hangs from its
    component's smallest node; rounds grow with the logarithm of the longest path.
    """
    checkpoint_root(edges.sparkSession)

    def state(stars: DataFrame) -> tuple:
        return tuple(stars.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    now, before = state(edges), None
    while now != before:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        linked = larger.join(least, "a")
        edges = linked.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(linked.select("a", "m")).distinct().checkpoint()
        now, before = state(edges), now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())

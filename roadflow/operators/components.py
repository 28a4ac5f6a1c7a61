"""Groups of nodes that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.operators.merges import cut_lineage


def label_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` (node) with ``label``, the smallest node each is connected to by ``links`` (a, b).

    Every round hangs a node's larger neighbours, and then the node itself, from its smallest
    neighbour, until each group is a star around its smallest node.  Long chains fold up, so
    rounds grow with the logarithm of their length.  The joins are always shuffled: a table
    broadcast in every round would pass through the driver each time.
    """
    links = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        centres = links.union(links.select("b", "b")).groupBy("a").agg(F.min("b").alias("centre"), F.max("b").alias("other"))
        if centres.where("centre != other").isEmpty():
            return nodes.hint("merge").join(centres, F.col("node") == F.col("a"), "left").select("node", F.coalesce("centre", "node").alias("label"))
        both = links.union(links.select("b", "a"))
        centre = both.groupBy("a").agg(F.least("a", F.min("b")).alias("centre"))
        hung = both.where("b > a").hint("merge").join(centre, "a").select(F.col("b").alias("a"), F.col("centre").alias("b")).distinct()
        hung = hung.hint("merge").join(hung.groupBy("a").agg(F.min("b").alias("centre")), "a")
        moved = hung.where("b != centre").select(F.col("b").alias("a"), F.col("centre").alias("b"))
        links = cut_lineage(moved.union(hung.select("a", "centre")).distinct())

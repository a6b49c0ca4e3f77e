"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginledger.llm.storage import materialise


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Move neighbours to the smallest node around each node.

    ``larger``: neighbours above a node move; otherwise those below it and the node itself.
    """
    around = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    if not larger:
        around = around.where("v < u")
    # Written out, so that the join below sees two plain shuffles and can split a node with many links.
    least = materialise(around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "least-neighbours")
    moved = around.join(least, "u").where("v > u" if larger else "v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not larger:
        moved = moved.union(least.select("u", F.col("m").alias("v")))
    return moved.where("u != v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``links`` (``a``, ``b``); the label is the smallest node reachable.

    Alternates between stars of larger and of smaller neighbours until nothing
    moves, which takes about as many rounds as the logarithm of the longest chain.
    """
    edges = materialise(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("u != v").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first()
        if state == before:
            break
        before = state
        edges = materialise(_star(_star(edges, larger=True), larger=False), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("label")).union(
        edges.select("v", "v").distinct())

"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.session import checkpoint_root


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node`` and ``root`` (the least node reachable) of every node that has an edge.

    ``edges`` has columns ``a`` and ``b``. Each round hooks all greater
    neighbours of a node, then all lesser ones, to the least neighbour, until
    every component is a star. The rounds only group for a minimum and join, so
    a node with very many edges is combined before the shuffle and split by
    adaptive execution in the join. Every round is checkpointed to shared
    storage. Loops and repeated edges do no harm.
    """
    checkpoint_root(edges.sparkSession)
    stars = edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    stars = stars.distinct().checkpoint()
    before = None
    for _ in range(max_rounds):
        both = stars.union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        hooked = hook(both, both.where(F.col("root") > F.col("node")))
        stars = hook(hooked, hooked, with_self=True).checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return stars
        before = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def hook(neighbours: DataFrame, moved: DataFrame, with_self: bool = False) -> DataFrame:
    """Point the neighbours in ``moved``, and the node itself if asked, at their node's least neighbour."""
    least = neighbours.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
    links = moved.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    if with_self:
        links = links.union(least.select("node", F.col("least").alias("root")))
    return links.where(F.col("node") != F.col("root")).distinct()

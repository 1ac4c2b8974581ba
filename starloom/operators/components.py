"""Connected components of a graph given as links, for graphs of any size and shape.

Each round hangs every node below the smallest node it can see: first its larger
neighbours, then its smaller ones. Long chains shorten by a constant factor per
round, so the number of rounds grows with the logarithm of the longest chain.
The loop ends when a round changes nothing; there is no limit on rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each node's smallest neighbour, and the edges with it."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    return least, edges.join(least, "node")


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``links``; NULL ends are ignored."""
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull()).distinct()
    alone = pairs.where("node = other").select("node")
    edges, before = pairs.where("node <> other").checkpoint(), None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        _, seen = _star(both)
        large = (seen.where("other > node")
                 .select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct())
        least, seen = _star(large)
        small = seen.where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        edges = small.unionByName(least.select("node", F.col("least").alias("other"))).distinct().checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    found = edges.select("node", F.col("other").alias("component"))
    roots = found.select(F.col("component").alias("node"), "component")
    return found.unionByName(roots).unionByName(alone.select("node", F.col("node").alias("component"))).groupBy(
        "node").agg(F.min("component").alias("component"))

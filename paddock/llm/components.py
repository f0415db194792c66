"""Connected components of a graph too large for one machine.

The edges are rewritten by alternating "large star" and "small star" steps until every
node points straight at the smallest node of its component. A step needs only each node's
smallest neighbour, which is a partial aggregate, so a hub with millions of neighbours
never gathers in one task. Each round is written to the shared folder: lineage stays short, and
a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.tables import RoundCopy


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour (or itself)."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.where("other > node")
        .join(least, "node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    rest = edges.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return rest.union(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node with an edge to another node.

    ``component`` is the smallest node reachable. NULL ends, self loops and repeated
    edges are ignored; a node without any other edge is not listed.
    """
    kept = RoundCopy()
    a, b = F.col(left), F.col(right)
    now = edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    now, before = kept.write(now), None
    while True:
        state = now.agg(F.count("high"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                now.select("low", "low").distinct()
            )
        before = state
        now = kept.write(_small_star(_large_star(now)))

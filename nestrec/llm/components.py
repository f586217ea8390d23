"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestrec.llm.storage import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node it can reach.

    Returns ``(node, component)`` for the nodes that have an edge to another node. Nodes are
    compared as values of their own type; self-loops, repeated edges and edges with a null end add
    nothing, and an empty table gives an empty result.

    Alternates two steps until every node hangs directly off its component's smallest node: first
    every larger neighbour of a node is re-hung onto the smallest one around it, then every node's
    smaller neighbours are. Each step only aggregates and joins, so a node with any number of
    neighbours is never gathered in one task, and the rounds grow with the logarithm of the graph.
    """
    links = checkpointed(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = _state(links)
    while state[0]:
        both = links.union(links.select("v", "u"))
        around = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        larger = both.where("v > u").join(around, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        below = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(below, "u")
        links = checkpointed(
            smaller.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
            .union(below.select("u", "low")).distinct())
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select("v", "v").distinct())


def _state(links: DataFrame) -> tuple:
    """Number of links and an order-free digest of them: equal when a round changed nothing."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.workspace import Workspace


def _smallest_lower(edges: DataFrame) -> DataFrame:
    """The smallest lower neighbour of each node that has one.

    Dealt out again: Spark can split the join of a hot node only if both sides come from a
    shuffle of their own, not straight from an aggregate.
    """
    best = edges.groupBy("high").agg(F.min("low").alias("best"))
    return best.withColumnRenamed("high", "node").repartition("node", "best")


def _lift(edges: DataFrame) -> DataFrame:
    """Link each node to the smallest neighbour of its lower neighbour instead."""
    best = _smallest_lower(edges)
    return (edges.join(best, edges["low"] == best["node"], "left")
            .select("high", F.coalesce("best", "low").alias("low")).distinct())


def _gather(edges: DataFrame) -> DataFrame:
    """Link a node and its lower neighbours to the smallest of them."""
    best = _smallest_lower(edges)
    moved = (edges.join(best, edges["high"] == best["node"]).filter("low > best")
             .select(F.col("low").alias("high"), F.col("best").alias("low")))
    return moved.union(best.select(F.col("node").alias("high"), F.col("best").alias("low"))
                       ).distinct()


def connected_components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """(id, component) for every id of the two-column `links`; component is the smallest id.

    Each round stores its edges and stops when they no longer change; the number of rounds
    grows with the logarithm of the longest chain, not with its length. Ids without a link
    are absent. Links to null or to itself are ignored.
    """
    a, b = links.columns
    edges = (links.filter(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    edges = work.store(edges, f"{name}-0")
    seen, step = None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % 1000003),
                          F.sum(F.xxhash64("low", "high") % 998244353)).first()
        if state == seen or not state[0]:
            break
        seen, step = state, step + 1
        edges = work.store(_gather(_lift(edges)), f"{name}-{step}")
        work.drop(f"{name}-{step - 1}")
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
        edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())

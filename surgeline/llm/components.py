"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame, towards_smaller: bool) -> DataFrame:
    """Link neighbours to the smallest node around each node: larger neighbours only, or smaller ones and the node."""
    if towards_smaller:
        around = edges
    else:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    linked = around.join(lowest, "a")
    if towards_smaller:
        moved = linked.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b"))
        )
    else:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable from it, for every node of ``edges`` (``a``, ``b``: long).

    Alternates large-star and small-star steps until every component is a star around its
    smallest node. A step aggregates per node before it joins, so a node with very many
    neighbours is never gathered anywhere; each step's edges are checkpointed.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before = edges.checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = _stars(_stars(edges, towards_smaller=False), towards_smaller=True).checkpoint()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)

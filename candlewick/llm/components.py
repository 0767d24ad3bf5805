"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tables import stored


def _smallest_neighbour(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang every neighbour of a node on the smallest one, over the node's larger (or smaller) neighbours."""
    ends = edges.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if both_ways:  # the node keeps its place between its larger neighbours and the smallest of all
        ends = ends.union(edges.select("b", "a"))
    least = ends.groupBy("node").agg(F.min("near").alias("low")).select("node", F.least("node", "low").alias("low"))
    moved = ends.join(least, "node").filter(F.col("near") > F.col("node") if both_ways else F.col("near") != F.col("low"))
    moved = moved.select(F.col("near").alias("a"), F.col("low").alias("b"))
    if not both_ways:
        moved = moved.union(least.filter("node > low").select("node", "low"))
    return moved.filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``: the smallest node it is linked to, itself included.

    Alternates two steps until the table no longer changes: each node hangs its
    larger neighbours, then its smaller ones, on the smallest node it knows.  In
    the end every node hangs directly on the smallest of its component.  No step
    gathers a component in one task, and only two totals reach the driver.
    """
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = stored(edges.distinct(), "components"), None
    while True:
        total = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if total == before or not total[0]:
            break
        before = total
        edges = stored(_smallest_neighbour(_smallest_neighbour(edges, True), False), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )

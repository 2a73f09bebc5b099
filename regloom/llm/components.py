"""Connected components of a large graph, as a sequence of joins.

The graph is never gathered anywhere: every round is one aggregation and one
join over the edge table, and is written to the shared scratch folder, so a
lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regloom.session import materialize


def _star(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them.

    With ``smaller_only`` a node passes on its smaller neighbours and itself,
    otherwise its larger neighbours.  Alternating the two turns every
    component into one star around its smallest node.
    """
    near = edges.select("node", "to")
    if not smaller_only:
        near = near.union(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    lowest = near.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("low"))
    linked = near.join(lowest.hint("merge"), "node")
    if smaller_only:
        linked = linked.select(F.explode(F.array("to", "node")).alias("node"), F.col("low").alias("to"))
    else:
        linked = linked.where("to > node").select(F.col("to").alias("node"), F.col("low").alias("to"))
    return linked.where("node > to").distinct()


def _is_stars(edges: DataFrame) -> bool:
    """Whether every node has one link only, to a node that has none itself."""
    out = edges.select("node", F.lit(1).alias("links"), F.lit(0).alias("root"))
    ends = out.union(edges.select("to", F.lit(0), F.lit(1)))
    links = ends.groupBy("node").agg(F.sum("links").alias("links"), F.max("root").alias("root"))
    return links.where("links > 1 or links = 1 and root = 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: ``node``, ``component``.

    ``edges`` holds two columns of the same integer type, in any direction and
    with repeats; a component is named after its smallest node.  Edges with a
    null end and edges from a node to itself are ignored.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    current = materialize(
        edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct(),
        "components",
    )
    while not _is_stars(current):
        current = materialize(_star(_star(current, smaller_only=False), smaller_only=True), "components")
    roots = current.select(F.col("to").alias("node")).distinct().withColumn("component", F.col("node"))
    return current.select("node", F.col("to").alias("component")).union(roots)

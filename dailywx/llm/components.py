"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailywx.session import checkpoint


def _hang_on_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the least node around it: the larger neighbours, or else the smaller and itself."""
    if both_ways:
        edges = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = F.least("u", F.min("v").over(Window.partitionBy("u")))
    near = edges.select("u", "v", least.alias("least"))
    if both_ways:
        found = near.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        found = near.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
    return found.where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b) but the least of each component, which is its name.

    Alternates between a node's larger and smaller neighbours until every node hangs on the least one of its component;
    the number of steps grows with the logarithm of the graph's diameter.  Each step is written to the shared folder.
    """
    edges = checkpoint(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges"
    )
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        edges = checkpoint(_hang_on_least(_hang_on_least(edges, True), False), "edges")

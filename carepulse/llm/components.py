"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.storage import stored
from carepulse.operators.sized_join import join_narrow


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One star step over links ``a > b``: neighbours are hung on the smallest one.

    The large step hangs the greater neighbours of every node, the small step
    the smaller ones; both keep what is connected connected.
    """
    links = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    # written first, so that a node with very many links is added up before the join and not dealt to one task
    least = stored(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least-neighbours")
    hung = join_narrow(links, least, "a", "inner")
    if large:
        return hung.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    kept = hung.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return kept.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every linked node: ``node`` and ``component``, its smallest node.

    ``edges`` has two columns of type long; null ends and loops are ignored, and
    nodes without links don't appear.  Alternating star steps halve the longest
    path each time, so their number grows with the logarithm of the path length.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    edges = stored(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    state = None
    while True:
        edges = stored(_star(_star(edges, large=True), large=False), "components", edges)
        before, state = state, edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.unionByName(roots)

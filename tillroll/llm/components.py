"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import cut_lineage


def _point_to_smallest(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of every node, seen from both ends, to its smallest neighbour."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    return (both.join(smallest, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _point_down(edges: DataFrame) -> DataFrame:
    """Connect the smaller neighbours of every node, and the node itself, to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    down = edges.join(smallest, "a").where(F.col("b") > F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return down.union(smallest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node that has an edge; ``root`` is the component's smallest node.

    ``edges`` has two columns of one orderable type; direction, repeats and loops do not
    matter. Each round rewires the edges towards the smallest neighbour until every
    component is a star. Rounds only group and join edge rows, so a component of any size
    stays spread over the cluster; every round is stored, so a lost executor costs one round.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = cut_lineage(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        seen = state
        edges = cut_lineage(_point_down(_point_to_smallest(edges)))

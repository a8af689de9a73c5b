"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.storage.scratch import (
    IterationScratch,
    materialize,
    materialize_with_totals,
)


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` in an edge list with its `component`, the smallest id reachable from it.

    Component roots are omitted. Duplicate edges, self-loops and null endpoints have no effect.

    Each iteration runs the connect, shortcut and alter steps (Liu and Tarjan, 2019): every node
    takes its smallest neighbour as parent and then jumps to its grandparent, and all other edges
    are relinked to the parents of their endpoints. The edge count never grows, and long paths halve
    in each iteration. The edges of a high-degree node are never collected in one task: the minimum
    uses partial aggregation, and adaptive query execution (AQE) can split the skewed joins.
    """
    src, dst = map(F.col, edge_list.columns)
    edges = edge_list.filter(src != dst).select(F.greatest(src, dst), F.least(src, dst))
    edges = materialize(edges.toDF("high", "low"))
    iterations = IterationScratch()
    while True:
        with iterations.next():
            parents = materialize(
                edges.groupBy("high").agg(F.min("low").alias("parent"))
            )
            relinked, totals = materialize_with_totals(
                _relink_to_parents(edges, parents), n_moved=F.count_if("has_moved")
            )
        if not totals["n_moved"]:
            return parents.toDF("node", "component")
        edges = relinked.filter("high != low").select("high", "low")


def _relink_to_parents(edges: DataFrame, parents: DataFrame) -> DataFrame:
    joined = edges.join(parents, "high").join(
        parents.toDF("low", "low_parent"), "low", "left"
    )
    is_parent_edge = F.col("low") == F.col("parent")
    src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent"))
    dst = F.coalesce("low_parent", "low")
    return joined.select(
        F.greatest(src, dst).alias("high"),
        F.least(src, dst).alias("low"),
        (~is_parent_edge | F.col("low_parent").isNotNull()).alias("has_moved"),
    )

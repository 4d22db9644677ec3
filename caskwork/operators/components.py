"""Connected components of a graph given as an edge list.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). Long chains converge in a logarithmic number of iterations, and no step adds edges. Every
step is a partial aggregation and a join, so a high-degree node's edges are never collected in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from caskwork.operators.joins import join_aggregate
from caskwork.storage.scratch import materialize


def build_edges_by_key(df: DataFrame, node_col: str, keys: Sequence[str]) -> DataFrame:
    """Connect nodes that share a key by linking each to the key's minimum node, avoiding all-pairs edges."""
    min_nodes = df.groupBy(*keys).agg(F.min(node_col).alias("right"))
    return join_aggregate(df, min_nodes, keys).select(
        col(node_col).alias("left"), "right"
    )


def with_connected_component(
    nodes: DataFrame, node_col: str, input_edges: DataFrame, output_col: str
) -> DataFrame:
    """Label each node with the minimum node in its component, given edges with ``left`` and ``right`` columns."""
    edges = _deduplicate_edges(
        input_edges, greatest("left", "right"), least("left", "right")
    )
    while not _is_forest_of_stars(edges):
        edges = _small_star(_large_star(edges))
    roots = edges.select(col("high").alias(node_col), col("low").alias(output_col))
    return nodes.join(roots, node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _deduplicate_edges(
    df: DataFrame, high: Column | str, low: Column | str
) -> DataFrame:
    edges = df.select(high, low).toDF("high", "low").filter("high != low")
    return materialize(edges.distinct(), "edges")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if it has one."""
    parents = edges.groupBy("high").agg(F.min("low")).toDF("low", "parent")
    return _deduplicate_edges(
        join_aggregate(edges, parents, ["low"], "left"),
        "high",
        coalesce("parent", "low"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its lower neighbours to the smallest of those neighbours."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    new_high = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    return _deduplicate_edges(
        join_aggregate(edges, parents, ["high"]), new_high, "parent"
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or("has_lower").alias("has_lower")
    )
    return degrees.filter("has_lower AND degree > 1").isEmpty()

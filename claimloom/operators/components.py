"""Compute the connected components of an arbitrary graph.

Implements the alternating algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
It never increases the edge count and halves path lengths at each step. It needs only each node's minimum neighbour,
so the neighbours of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from claimloom.operators.joins import join_skewed
from claimloom.sources.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (`node`, `neighbour`) edges, map each `node` to its `component`, identified by its minimum node.

    The minimum node of each component, which would map to itself, is omitted from the result.
    """
    endpoint_cols = "node", "neighbour"
    oriented_edges = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    oriented_edges = stage(oriented_edges.where(col("high") != col("low")).distinct())
    while not _has_converged(oriented_edges):
        oriented_edges = stage(_small_star(_large_star(oriented_edges)))
    return oriented_edges.select(
        col("high").alias("node"), col("low").alias("component")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined_df = join_skewed(edges, _min_neighbours(edges), {"node": "low"}, "left")
    return joined_df.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = join_skewed(edges, _min_neighbours(edges), {"node": "high"})
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined_df.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), bool_or(col("end") == "high").alias("is_high")
    )
    return degrees.where(col("is_high") & (col("edges") > 1)).isEmpty()

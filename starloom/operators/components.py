"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is logarithmic in the longest path length, the edge count never grows,
and a node's neighbours are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from starloom.operators.joins import lookup
from starloom.storage.work import IterationState


def component_roots(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` pairs for a two-column DataFrame of undirected edges.

    ``root`` is the smallest node in the component. Root nodes have no row of their own.
    """
    valid_edges = edge_list.dropna().toDF("a", "b").filter(col("a") != col("b"))
    oriented = valid_edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = IterationState(oriented, "links")
    edges.advance(lambda df: df.distinct())
    while not _is_forest_of_stars(edges.rows):
        edges.advance(_large_star)
        edges.advance(_small_star)
    return edges.rows.toDF("node", "root")


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_column)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if it is smaller."""
    joined = lookup(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _min_neighbours(edges, "high"), ["high"])
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("all"), F.sum("is_high").alias("lower")
    )
    return degrees.filter((col("lower") > 0) & (col("all") > 1)).isEmpty()

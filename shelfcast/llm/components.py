"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from shelfcast.llm.frames import store


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node id in its component.

    ``input_edges`` has two integer columns. This uses the alternating large-star/small-star
    algorithm of Kiveris et al. (2014): each node connects its larger neighbours, then its smaller
    ones, to its minimum neighbour until only stars remain. No step collects an adjacency list, so
    nodes can have any degree.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = store(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges


def add_component_roots(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each ``node``'s ``root``, defaulting to the node itself if absent from ``components``."""
    return nodes.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    # min(node) equals the grouping key, but joining on the aggregate forces a separate shuffle on
    # this side. Without it, Spark cannot split the skewed join partition of a high-degree node.
    min_neighbours = edges.groupBy("node").agg(
        F.min("node").alias("own"), F.min("root").alias("least")
    )
    return min_neighbours.select(col("own").alias(join_key), "least")


def _large_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_find_min_neighbours(edges, "root"), "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = edges.join(_find_min_neighbours(edges, "node"), "node")
    return joined.select(child.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple roots or is both a child and a root."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("as_root", "end"))
    role_counts = endpoints.groupBy("end").agg(
        (F.sum(1 - col("as_root")) + F.max("as_root")).alias("n")
    )
    return role_counts.filter(col("n") > 1).count() == 0

"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

The edge count never grows, and long chains converge in a logarithmic number of iterations. Each step
only aggregates minima and joins them back, so no task holds an entire component or the adjacency
list of a high-degree node in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.columns import explode_rows
from ebbtide.sources.scratch import broadcast_if_small, stored


def connected_components(raw_edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``parent``, the smallest node in its component.

    ``raw_edges_df`` has two node columns. Duplicate edges, self-loops and edges with a null endpoint
    are ignored. The result is itself an edge list with the same components.
    """
    node_cols = raw_edges_df.columns
    directed_df = raw_edges_df.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("parent")
    )
    edges_df = stored(directed_df.filter(F.col("node") > F.col("parent")).distinct())
    while not _is_forest_of_stars(edges_df):
        edges_df = stored(_small_star(_large_star(edges_df)))
    return edges_df


def _get_min_parents(edges_df: DataFrame) -> DataFrame:
    return broadcast_if_small(
        edges_df.groupBy("node").agg(F.min("parent").alias("least"))
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reattach each node to its parent's smallest parent, if there is one."""
    grandparents_df = _get_min_parents(edges_df).withColumnRenamed("node", "parent")
    return edges_df.join(grandparents_df, "parent", "left").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined_df = edges_df.join(_get_min_parents(edges_df), "node")
    return joined_df.select(
        child.alias("node"), F.col("least").alias("parent")
    ).distinct()


def _is_forest_of_stars(edges_df: DataFrame) -> bool:
    """Return whether every child node has exactly one edge."""
    endpoints = explode_rows(
        {"end": F.col(name), "is_child": name == "node"} for name in edges_df.columns
    )
    has_extra_edges = F.bool_or("is_child") & (F.count("*") > 1)
    return (
        edges_df.select(endpoints)
        .groupBy("end")
        .agg(has_extra_edges.alias("open"))
        .filter("open")
        .isEmpty()
    )

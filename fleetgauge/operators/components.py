"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

No step increases the edge count or collects a node's neighbours in one task, and the number of
iterations is logarithmic in the path length.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.joins import with_group_aggregates
from fleetgauge.sources.workspace import checkpointed


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node id in its component.

    ``input_edges`` has two columns of node ids. Root nodes have no row in the result.
    """
    node_columns = input_edges.columns
    edges = input_edges.select(
        F.greatest(*node_columns).alias("child"), F.least(*node_columns).alias("parent")
    )
    edges = checkpointed(edges.filter(F.col("child") != F.col("parent")))
    steps = cycle((_small_star, _large_star))
    while not _is_star_forest(edges):
        edges = checkpointed(next(steps)(edges))
    return edges.toDF("node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no other edges."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "child")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent, if it has one."""
    adjacency = edges.selectExpr(
        "stack(2, child, parent, parent, child) AS (node, other)"
    )
    min_parent = F.min(F.least("node", "other")).alias("parent")
    reparented = with_group_aggregates(
        adjacency, "node", min_parent, spread_by="other"
    ).filter("other > node")
    return reparented.select(F.col("other").alias("child"), "parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    child = F.col("child")
    parent = F.col("parent")
    min_parent = F.col("lowest")
    new_child = F.when(parent == min_parent, child).otherwise(parent)
    joined = with_group_aggregates(
        edges, "child", F.min(parent).alias("lowest"), spread_by="parent"
    )
    return joined.select(
        new_child.alias("child"), min_parent.alias("parent")
    ).distinct()

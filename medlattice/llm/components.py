"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.operators.grouping import salted_left_join
from medlattice.sources.scratch import materialize, scratch_scope


@scratch_scope(keep_last=True)
def connected_components(edges: DataFrame) -> DataFrame:
    """Given (``node``, ``root``) edges, return each ``node`` with the smallest node in its component as ``root``.

    The root itself gets no row. In each iteration a node takes its smallest neighbour as parent and then points to its
    grandparent, while its other edges are redirected to the parents (Liu and Tarjan, "Simple Concurrent Labeling
    Algorithms for Connected Components", 2019). The edge count never grows, path lengths halve with each iteration,
    and the join is salted to handle skew from high-degree roots.
    """
    node = F.col("node")
    root = F.col("root")
    parent = F.col("parent")
    edges = _orient_edges(edges, node, root)
    while True:
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        joined = salted_left_join(
            edges.join(parents, "node"),
            parents.toDF("root", "root_parent"),
            ["root"],
            "node",
        )
        updated = _orient_edges(
            joined,
            F.when(root == parent, node).otherwise(parent),
            F.coalesce("root_parent", root),
        )
        edges = materialize(updated, "components")
        if _is_star_forest(edges):
            return edges


def _orient_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Direct each edge from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    return df.filter(src != dst).select(*endpoints).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "id")
    )
    return (
        endpoints.groupBy("id")
        .agg((F.max("points") * F.count("*")).alias("edges"))
        .filter("edges > 1")
        .count()
        == 0
    )

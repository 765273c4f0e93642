"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, expr, greatest, least

from fleetprint.llm.keys import salted_join
from fleetprint.storage import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``id, component`` for each non-root node; ``component`` is the smallest reachable id.

    ``pairs`` has two id columns. Edges point from the larger id (child) to the smaller (parent).
    Each iteration links a node's parents to its minimum parent and shortcuts the node to its
    grandparent (Liu and Tarjan 2019), until every component is a star. A path graph converges in
    O(log n) iterations.
    """
    edges = _orient_edges(pairs, *pairs.columns)
    while True:
        nodes = _nodes(edges)
        if nodes.filter(
            "n_parents > 1 OR (n_parents > 0 AND n_children > 0)"
        ).isEmpty():
            return edges.toDF("id", "component")
        children = nodes.selectExpr(
            "id AS child", "lowest AS child_lowest", "n_parents"
        )
        parents = nodes.selectExpr(
            "id AS parent", "lowest AS parent_lowest", "n_children"
        )
        edges = salted_join(edges, children, "child", "n_parents", spread_by="parent")
        edges = salted_join(edges, parents, "parent", "n_children", spread_by="child")
        node_to_relink = expr("if(parent = child_lowest, child, child_lowest)")
        edges = _orient_edges(edges, node_to_relink, "parent_lowest")


def _orient_edges(pairs: DataFrame, src: Column | str, dst: Column | str) -> DataFrame:
    endpoints = greatest(src, dst).alias("child"), least(src, dst).alias("parent")
    return materialize(pairs.select(*endpoints).filter("child != parent").distinct())


def _nodes(edges: DataFrame) -> DataFrame:
    """Return each node's minimum parent (itself if it has none) and its parent and child counts."""
    endpoints = edges.select(explode(array("child", "parent")).alias("id"), "parent")
    return materialize(
        endpoints.groupBy("id").agg(
            F.min("parent").alias("lowest"),
            count_if(col("id") != col("parent")).alias("n_parents"),
            count_if(col("id") == col("parent")).alias("n_children"),
        )
    )

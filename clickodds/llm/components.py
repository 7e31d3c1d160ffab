"""Join-based connected components (Liu and Tarjan, "Simple Concurrent Labeling Algorithms", 2019)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
)

from clickodds.llm.tables import skew_join, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to `root`, its component's smallest ID.

    A node's parent is the minimum of itself and its neighbours. Each iteration shortcuts parent
    edges to the grandparent and moves every other edge to the parents of its endpoints, until
    every component is a star. The edge count never grows, and paths halve in length per iteration.
    """
    edges = _materialize_edges(edges, *map(col, edges.columns))
    while True:
        nodes = _materialize_nodes(edges)
        if nodes.filter("upward > 0 AND degree > 1").isEmpty():
            return edges.toDF("node", "root")
        for endpoint in ("high", "low"):
            parents = nodes.selectExpr(
                f"node AS {endpoint}", f"parent AS {endpoint}_parent", "degree"
            )
            edges = skew_join(edges, parents, endpoint, "degree").drop("degree")
        new_src = expr("if(low = high_parent, high, high_parent)")
        edges = _materialize_edges(edges, new_src, col("low_parent"))


def _materialize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    oriented_edges = edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    return materialize(oriented_edges.filter("high > low").distinct(), "links")


def _materialize_nodes(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("parent"),
        count("*").alias("degree"),
        count_if(col("node") > col("low")).alias("upward"),
    )
    return materialize(nodes, "nodes")

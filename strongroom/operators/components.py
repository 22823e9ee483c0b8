"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and a chain of n nodes needs about log n iterations rather than n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.operators.skew import skew_join
from strongroom.sources.scratch import materialise


def _with_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    """Add ``lowest``: the minimum of each edge's ``node_col`` endpoint and that node's neighbours."""
    minima = edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")
    return skew_join(edges, minima, node_col, "left").withColumn(
        "lowest", F.coalesce("lowest", node_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "low").selectExpr("high", "lowest AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    edges_with_min = _with_min_neighbour(edges, "high")
    return edges_with_min.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour is a leaf."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS is_inner")
    )
    return nodes.filter("is_inner").isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``pairs`` must have two non-null columns. Roots get no row of their own. Each iteration is
    materialised to shared storage, so losing an executor recomputes at most one iteration.
    """
    edges = pairs.toDF("a", "b").filter("a <> b")
    edges = edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    edges = materialise(edges, "edges")
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)), "edges")
    return edges.toDF("node", "root")

"""Connected components using alternating large-star and small-star operations.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows
with the logarithm of a component's size rather than its diameter, and the edge count never increases.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhall.operators.joins import skew_safe_join
from tallyhall.session import materialize, materialize_iteration


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges between ids `a` and `b`, return each connected `node` and its `component` (lowest reachable id)."""
    canonical_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    canonical_edges = materialize(canonical_edges.distinct())
    while not _is_star_forest(canonical_edges):
        canonical_edges = materialize_iteration(
            _small_star(_large_star(canonical_edges))
        )
    return canonical_edges.selectExpr(
        "explode(array(high, low)) AS node", "low AS component"
    ).distinct()


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return each node's component, computed in memory within one task. Nodes are indexed from 0."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a lower-id neighbour has no other neighbour."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("lowest"), count("*").alias("degree"))
    )
    return node_stats.filter("lowest < node AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher-id neighbours to the lowest id in its neighbourhood, including itself."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    return (
        skew_safe_join(edges, min_neighbours, ["low"])
        .selectExpr("high", "coalesce(lowest, low) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its lowest-id neighbour and reconnect its other lower-id neighbours to that one."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    rewired = skew_safe_join(edges, min_neighbours, ["high"]).selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    )
    return rewired.distinct()

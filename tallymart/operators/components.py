"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. A chain of n nodes takes about
log n iterations, compared with n for label propagation. The number of edges never grows, and no
step collects all of a node's neighbours in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.operators.joins import skew_join
from tallymart.operators.lineage import materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``, given a two-column edge list.

    The minimum nodes themselves are omitted from the result.
    """
    node_cols = edges.columns
    ordered_edges = edges.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    ordered_edges = materialize_as_table(
        ordered_edges.filter(F.col("high") != F.col("low")).distinct()
    )
    while not _has_converged(ordered_edges):
        ordered_edges = materialize_as_table(
            _small_star(_large_star(ordered_edges)).distinct()
        )
    return ordered_edges.toDF("node", "component")


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_join(edges, _find_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, _find_min_neighbours(edges, "high"), "high")
    return joined.select(
        F.coalesce(F.nullif("low", "least"), "high").alias("high"),
        F.col("least").alias("low"),
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg((F.bool_or("is_high") & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )

"""Compute the connected components of a graph by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows logarithmically with the longest path, and no step collects a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from quotemill.operators.groups import SaltedGroups
from quotemill.session import cached, checkpointed


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    node_groups = SaltedGroups(edges.sparkSession, ["node"], spread_by=["root"])
    return node_groups.with_values(edges, F.min("root").alias("least"))


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("root").alias("node"), col("node").alias("root"))
    return edges.select(inline(array(struct("node", "root"), reversed_edge)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrise_edges(edges))
        .filter(col("root") > col("node"))
        .select(col("root").alias("node"), least("node", "least").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return _with_min_neighbour(edges).select(
        source_node.alias("node"), col("least").alias("root")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, meaning each non-root node has exactly one edge."""
    nodes_df = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("root").alias("least"))
    )
    return nodes_df.filter((col("degree") > 1) & (col("least") < col("node"))).isEmpty()


def _checkpoint_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate and checkpoint edges, caching first so the checkpoint gets actual size statistics. Otherwise it
    inherits the plan's size estimate, which is squared each iteration until the huge number stalls query planning.
    """
    with cached(edges.distinct()) as cached_df:
        return checkpointed(cached_df)


def component_roots(links_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each linked non-root ``node`` to its ``root``, the minimum node in its connected component."""
    edges = links_df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = _checkpoint_edges(edges)
    while not _has_converged(edges):
        for step in (_large_star, _small_star):
            edges = _checkpoint_edges(step(edges))
    return edges

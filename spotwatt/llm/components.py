"""Distributed connected components over a DataFrame of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from spotwatt.llm.corpus import null_safe_join, settle

NODE = "node"
ROOT = "root"


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from a ``node`` to a smaller ``root``, map every node to the smallest node in its component.

    The smallest node itself has no output row. This alternates the large-star and small-star steps of Kiveris et al.
    (2014), which never increase the edge count and converge in O(log² n) iterations. Minima use partial aggregation and
    adaptive query execution splits high-degree nodes, so no task has to hold an entire component.
    """
    edges = settle(edges.select(NODE, ROOT).distinct())
    while not _is_star_forest(edges):
        edges = settle(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return (
        edges.groupBy(col(NODE).alias("owner"))
        .agg(F.min(ROOT).alias("least"))
        .withColumnRenamed("owner", join_key)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``root`` with that root's smallest neighbour, if it has a smaller one."""
    joined_df = null_safe_join(edges, _min_neighbours(edges, ROOT), [ROOT], "left")
    return joined_df.select(NODE, coalesce("least", ROOT).alias(ROOT))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour, and connect its other smaller neighbours to that neighbour."""
    joined_df = null_safe_join(edges, _min_neighbours(edges, NODE), [NODE])
    source_node = when(col(ROOT) == col("least"), col(NODE)).otherwise(col(ROOT))
    return joined_df.select(
        source_node.alias(NODE), col("least").alias(ROOT)
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(NODE, lit(True).alias("upper")).union(
        edges.select(ROOT, lit(False))
    )
    return (
        endpoints.groupBy(NODE)
        .agg((bool_or("upper") & (count("*") > 1)).alias("inner"))
        .filter("inner")
        .count()
        == 0
    )

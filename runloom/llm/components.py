"""Distributed connected components using the large-star/small-star algorithm.

Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected components in MapReduce and beyond", SoCC 2014.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, least, struct, when

from runloom.llm.common import stored
from runloom.operators.joins import hot_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``root``.

    The smallest node itself has no output row. The number of iterations is logarithmic in the component size.
    Adjacency lists are never collected: only each node's minimum neighbour is aggregated and joined back.
    """
    edges = stored(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = stored(_small_star(stored(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    pairs = (
        struct(col(a).alias("node"), col(b).alias("other"))
        for a, b in (("node", "root"), ("root", "node"))
    )
    return edges.select(inline(array(*pairs)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("smallest"), count("*").alias("degree"))
    )
    return (
        nodes.filter((col("smallest") < col("node")) & (col("degree") > 1)).count() == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and all its neighbours."""
    min_neighbours = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(least("node", F.min("other")).alias("smallest"))
    )
    joined = hot_join(edges, min_neighbours.withColumnRenamed("node", "root"), "root")
    return joined.select("node", col("smallest").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = hot_join(
        edges, edges.groupBy("node").agg(F.min("root").alias("smallest")), "node"
    )
    node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("smallest").alias("root")).distinct()

"""Shortest path lengths in directed, possibly cyclic graphs, in a number of passes logarithmic in the graph depth.

Once all distances up to d are known, any longer shortest path has a node exactly d steps from its source. Each pass
therefore extends only the pairs at distance d, and by whole paths instead of single edges. In a dense graph this would
produce many duplicate pairs, so candidates are counted first and the stride grows only while the count is small enough.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from runloom.operators.joins import hot_join, many_to_many_join
from runloom.sources.scratch import materialize, materialize_if_needed

# Doubling the stride may produce at most this many candidates per known path.
MAX_GROWTH = 8

# Broadcast the node ids of frontiers up to this size, so that only their outgoing hops are shuffled.
MAX_BROADCAST_NODES = 500_000


def shortest_paths(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return every reachable ``source``, ``target`` pair of different nodes, with the minimum link count as ``depth``.

    A *link* is a directed hyperedge from all its input nodes to all its output nodes. ``inputs`` holds distinct
    (``source``, ``link``) pairs, and ``outputs`` holds distinct (``link``, ``target``) pairs.
    """
    inputs, outputs = materialize_if_needed(inputs), materialize_if_needed(outputs)
    not_self_loop = col("source") != col("target")

    def join_link_outputs(source_links: DataFrame, depth: int) -> DataFrame:
        return many_to_many_join(source_links, outputs, "link").select(
            "source", "target", lit(depth).alias("depth")
        )

    paths = materialize(join_link_outputs(inputs, 1).filter(not_self_loop).distinct())
    reach = 1
    while growth := _estimate_growth(paths, reach):
        if growth <= MAX_GROWTH:
            candidates = _extended(paths, reach, paths)
            reach = 2 * reach
        else:
            source_links = many_to_many_join(
                _frontier(paths, reach),
                inputs.withColumnRenamed("source", "via"),
                "via",
            )
            candidates = join_link_outputs(
                source_links.drop("via").distinct(), reach + 1
            )
            reach = reach + 1
        paths = _shortest(paths, candidates.filter(not_self_loop))
    return paths


def distances_from(
    sources: DataFrame, edges: DataFrame, max_depth: float = math.inf
) -> DataFrame:
    """Return every ``target`` within ``max_depth`` edges of each distinct ``source``, including itself at ``depth`` 0.

    ``edges`` holds distinct (``source``, ``target``) pairs. All ``sources`` are expanded together using a table of the
    graph's paths up to the current stride. An expensive doubling of the stride is deferred until the passes run
    without it have cost as much. Nodes are encoded as numeric ids to avoid shuffling their names on every pass.
    """
    sources = materialize_if_needed(sources.select("source"))
    edges = materialize_if_needed(edges)
    names = (
        edges.select(explode(array("source", "target")))
        .union(sources)
        .toDF("name")
        .distinct()
    )
    node_ids = materialize(names.withColumn("number", monotonically_increasing_id()))
    encoded_edges = materialize(_remap_columns(edges, node_ids, "source", "target"))
    paths = _expand_paths(
        _remap_columns(sources, node_ids, "source"), encoded_edges, max_depth
    ).filter(col("depth") > 0)
    return _zero_length_paths(sources).unionByName(
        _remap_columns(paths, node_ids.select("number", "name"), "source", "target")
    )


def _remap_columns(df: DataFrame, lookup: DataFrame, *columns: str) -> DataFrame:
    """Replace the values in ``columns`` using ``lookup``, which maps its first column to its second."""
    for column in columns:
        df = (
            hot_join(df, lookup.toDF(column, "_new"), column)
            .drop(column)
            .withColumnRenamed("_new", column)
        )
    return df


def _zero_length_paths(sources: DataFrame) -> DataFrame:
    return sources.select(
        "source", col("source").alias("target"), lit(0).alias("depth")
    )


def _expand_paths(sources: DataFrame, edges: DataFrame, max_depth: float) -> DataFrame:
    paths = materialize(_zero_length_paths(sources))
    hops = edges.withColumn("depth", lit(1))
    stride = 1
    reach = 0
    n_passes = 0
    growth = _estimate_growth(hops, stride)
    while reach < max_depth and (frontier_size := _frontier(paths, reach).count()):
        if growth < MAX_GROWTH * n_passes and reach + stride < max_depth:
            hops = _shortest(
                hops,
                _extended(hops, stride, hops).filter(col("source") != col("target")),
            )
            stride, n_passes = 2 * stride, 0
            growth = _estimate_growth(hops, stride)
        frontier = _frontier(paths, reach).select(col("via").alias("source"))
        next_hops = (
            hops.join(broadcast(frontier), "source", "left_semi")
            if frontier_size <= MAX_BROADCAST_NODES
            else hops
        )
        paths = _shortest(
            paths, _extended(paths, reach, next_hops).filter(col("depth") <= max_depth)
        )
        reach, n_passes = reach + stride, n_passes + 1
    return paths


def _frontier(paths: DataFrame, reach: int) -> DataFrame:
    return paths.filter(col("depth") == reach).select(
        "source", col("target").alias("via")
    )


def _extended(paths: DataFrame, reach: int, hops: DataFrame) -> DataFrame:
    """Extend each path whose depth equals ``reach`` by every hop from its target."""
    next_hops = hops.select(
        col("source").alias("via"), "target", (col("depth") + reach).alias("depth")
    )
    return many_to_many_join(_frontier(paths, reach), next_hops, "via").drop("via")


def _shortest(paths: DataFrame, candidates: DataFrame) -> DataFrame:
    return materialize(
        paths.unionByName(candidates)
        .groupBy("source", "target")
        .agg(F.min("depth").alias("depth"))
    )


def _estimate_growth(paths: DataFrame, reach: int) -> float:
    """Return the number of candidates per path that extending ``paths`` with a self-join would produce."""
    endpoints = array(
        struct(col("source").alias("node"), lit(True).alias("leaves")),
        when(
            col("depth") == reach,
            struct(col("target").alias("node"), lit(False).alias("leaves")),
        ),
    )
    out_degree = count_if("leaves")
    in_degree = count_if(~col("leaves"))
    nodes = (
        paths.select(inline(endpoints))
        .groupBy("node")
        .agg(out_degree.alias("paths"), (out_degree * in_degree).alias("more"))
    )
    return nodes.agg(zeroifnull(try_divide(F.sum("more"), F.sum("paths")))).first()[0]

"""Artifact lineage: each version a run logs (output) is derived from every version that run used (input)."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count_if,
    explode,
    floor,
    lit,
    struct,
    when,
)

from runloom.functions.names import format_versioned_reference
from runloom.operators.closure import distances_from, shortest_paths
from runloom.operators.joins import many_to_many_join
from runloom.sources.scratch import materialize
from runloom.sources.tables import read_table

DIRECTIONS = ("upstream", "downstream")


def is_release() -> Column:
    """Return whether an artifact event logs a model version with the ``production`` alias."""
    is_logged_model = (col("action") == "log") & (col("artifact_type") == "model")
    return is_logged_model & array_contains("aliases", "production")


def run_version_pairs(
    artifact_events: DataFrame, action: str, version_col: str
) -> DataFrame:
    """Return the distinct (run, version) pairs for ``action``, with the versioned reference in ``version_col``."""
    events = artifact_events.filter(col("action") == action)
    return events.select(
        "run_id", format_versioned_reference("artifact", "version").alias(version_col)
    ).distinct()


def run_links(artifact_events: DataFrame) -> list[DataFrame]:
    """Return the versions each run used (``source``) and logged (``target``), both keyed by run id as ``link``."""
    pair_dfs = (
        run_version_pairs(artifact_events, action, name)
        for action, name in (("use", "source"), ("log", "target"))
    )
    return [df.withColumnRenamed("run_id", "link") for df in pair_dfs]


def artifact_upstream_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every artifact version back to all the versions that it was derived from."""
    paths = shortest_paths(*run_links(read_table(spark, data_dir, "artifact_events")))
    return paths.select(
        col("target").alias("node"), col("source").alias("ancestor"), "depth"
    )


def _directed_node(direction: Column, kind: Column, node: Column) -> Column:
    """Tag a node with its traversal direction, so both directions share one graph and no path mixes them."""
    return struct(direction.alias("direction"), kind.alias("kind"), node.alias("node"))


def lineage_edges(artifact_events: DataFrame, directions: Sequence[str]) -> DataFrame:
    """Build the distinct lineage edges: used version -> run -> logged version for downstream, reversed for upstream."""
    direction = col("direction")
    run = _directed_node(direction, lit("run"), col("run_id"))
    version = _directed_node(
        direction, lit("artifact"), format_versioned_reference("artifact", "version")
    )
    is_run_target = (col("action") == "use") == (direction == "downstream")
    endpoints = {
        "source": when(is_run_target, version).otherwise(run),
        "target": when(is_run_target, run).otherwise(version),
    }
    events = artifact_events.filter(col("action").isin("use", "log"))
    directed_events = events.withColumn("direction", explode(lit(list(directions))))
    return materialize(
        directed_events.withColumns(endpoints).select(*endpoints).distinct()
    )


def trace_lineage(
    artifact_events: DataFrame,
    start_nodes: DataFrame,
    direction: str = "both",
    max_depth: int | None = None,
) -> DataFrame:
    """Find every run and version within ``max_depth`` edges of ``start_nodes``.

    ``direction`` is ``upstream``, ``downstream`` or ``both``. Each start node has a ``kind`` (``run`` or ``artifact``)
    and a ``node`` (a run id or ``ARTIFACT:vVERSION``). Every other reachable node is returned with its shortest-path
    ``distance`` and its predecessor on that path, ``via``. Ties go to the lowest predecessor, so the rows for each
    start node and direction form a tree.
    """
    if direction not in (*DIRECTIONS, "both"):
        raise ValueError(
            f"direction must be one of {DIRECTIONS} or 'both', not {direction!r}"
        )
    directions = [d for d in DIRECTIONS if direction in (d, "both")]
    depth_limit = math.inf if max_depth is None else max_depth
    edges = lineage_edges(artifact_events, directions)
    source = _directed_node(col("direction"), col("kind"), col("node")).alias("source")
    sources = (
        start_nodes.withColumn("direction", explode(lit(directions)))
        .select(source)
        .distinct()
    )
    # Join the last edge of each path separately from the search, to recover the predecessor for ``via``.
    predecessors = distances_from(sources, edges, depth_limit - 1).filter(
        col("depth") < depth_limit
    )
    paths = many_to_many_join(
        predecessors.toDF("start", "source", "depth"), edges, "source"
    )
    shortest = F.min(
        struct((col("depth") + 1).alias("distance"), col("source.node").alias("via"))
    )
    reachable = (
        paths.filter(col("start") != col("target"))
        .groupBy("start", "target")
        .agg(shortest.alias("nearest"))
    )
    start_cols = (
        col("start")[name].alias(f"start_{name}") for name in ("kind", "node")
    )
    return reachable.select(*start_cols, "target.*", "nearest.*")


def release_lineage_graph(
    spark: SparkSession,
    data_dir: str,
    direction: str = "both",
    max_depth: int | None = None,
) -> DataFrame:
    """List every run and version upstream and downstream of each model's current production version."""
    events = read_table(spark, data_dir, "artifact_events")
    latest_releases = (
        events.filter(is_release())
        .groupBy("artifact")
        .agg(F.max("version").alias("version"))
    )
    start_nodes = latest_releases.select(
        lit("artifact").alias("kind"),
        format_versioned_reference("artifact", "version").alias("node"),
    )
    return trace_lineage(events, start_nodes, direction, max_depth).drop("start_kind")


def downstream_impact(artifact_events: DataFrame, artifact_type: str) -> DataFrame:
    """For each version of ``artifact_type``, count its descendants and the runs that used it or any descendant."""
    source = _directed_node(
        lit("downstream"),
        lit("artifact"),
        format_versioned_reference("artifact", "version"),
    ).alias("source")
    sources = (
        artifact_events.filter(col("artifact_type") == artifact_type)
        .select(source)
        .distinct()
    )
    is_version = col("target.kind") == "artifact"
    affected = distances_from(sources, lineage_edges(artifact_events, ["downstream"]))
    return affected.groupBy(col("source.node").alias("node")).agg(
        (count_if(is_version) - 1).alias("n_descendants"),
        floor(F.max("depth") / 2).cast("int").alias("max_depth"),
        count_if(~is_version).alias("n_runs"),
    )


def artifact_downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the downstream versions and runs that a defect in each dataset version would affect."""
    return downstream_impact(read_table(spark, data_dir, "artifact_events"), "dataset")

import random

import pytest

from runloom.plans.tracking.lineage import trace_lineage
from runloom.sources.tables import read_table
from tests.support import collect_sorted


def breadth_first(edges, start, max_depth):
    """Yield every other node within ``max_depth`` hops of ``start``, with its distance and smallest predecessor."""
    visited, frontier = {start}, {start}
    for distance in range(1, max_depth + 1):
        discovered = [
            (target, source)
            for source, target in edges
            if source in frontier and target not in visited
        ]
        frontier = {target for target, _ in discovered}
        visited |= frontier
        yield from (
            (
                *node,
                distance,
                min(parent for target, (_, parent) in discovered if target == node),
            )
            for node in frontier
        )


@pytest.mark.parametrize(
    "direction, max_depth", [("both", None), ("upstream", 3), ("downstream", 0)]
)
def test_lineage_matches_breadth_first_search(spark, tables, direction, max_depth):
    rng = random.Random(1)
    # One run ID collides with an artifact version name.
    run_ids = ["a:v1", *(f"r{i}" for i in range(14))]
    events = [
        {
            "event_id": i,
            "run_id": rng.choice(run_ids),
            "action": action,
            "version": rng.randrange(15),
        }
        for i, action in enumerate(["use", "log"] * 24)
    ]
    endpoints = [
        (
            ("run", event["run_id"]),
            ("artifact", f"a:v{event['version']}"),
            event["action"],
        )
        for event in events
    ]
    downstream = [
        (run, version) if action == "log" else (version, run)
        for run, version, action in endpoints
    ]
    edges = {"downstream": downstream, "upstream": [edge[::-1] for edge in downstream]}
    start_nodes = [
        ("artifact", "a:v1"),
        ("run", "a:v1"),
        ("run", "r3"),
        ("run", "unknown"),
    ]
    expected = [
        (*start, edge_direction, *bfs_row)
        for start in start_nodes
        for edge_direction in edges
        if direction in (edge_direction, "both")
        for bfs_row in breadth_first(
            edges[edge_direction], start, 99 if max_depth is None else max_depth
        )
    ]
    input_dir = tables(
        artifact_events=[{**event, "artifact": "a"} for event in events * 2]
    )
    start_nodes_df = spark.createDataFrame(start_nodes * 2, "kind string, node string")
    lineage_df = trace_lineage(
        read_table(spark, input_dir, "artifact_events"),
        start_nodes_df,
        direction,
        max_depth,
    )
    assert collect_sorted(lineage_df) == sorted(expected) and bool(expected) == (
        max_depth != 0
    )

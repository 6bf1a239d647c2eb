import json
import random

import pytest

from runloom.operators import closure
from runloom.operators.closure import distances_from, shortest_paths
from tests.support import collect_sorted


@pytest.mark.parametrize("hub_size", [0, 40])
def test_shortest_paths_match_breadth_first_search(spark, hub_size):
    rng = random.Random(4)
    chain = [([i], [i + 1]) for i in range(7 if hub_size else 37)]
    random_links = [
        (rng.sample(range(100, 130), 2), [rng.randrange(100, 130)]) for _ in range(20)
    ]
    hub = (range(200, 200 + hub_size), [0, *range(210, 210 + hub_size)])
    links = [*chain, *chain, ([6], [2]), ([5], [5]), *random_links, hub]
    expected = []
    for source in {node for sources, _ in links for node in sources}:
        visited, frontier, depth = {source}, {source}, 0
        while frontier:
            frontier = {
                node
                for sources, targets in links
                if frontier.intersection(sources)
                for node in targets
            } - visited
            visited, depth = visited | frontier, depth + 1
            expected += [(source, target, depth) for target in frontier]
    inputs, outputs = (
        spark.createDataFrame(
            [(i, node) for i, link in enumerate(links) for node in link[side]],
            ["link", name],
        )
        for side, name in enumerate(("source", "target"))
    )
    assert collect_sorted(shortest_paths(inputs, outputs)) == sorted(expected)
    start_nodes = [30, 100, 999] + [200, 215] * bool(hub_size)
    edges = inputs.join(outputs, "link").drop("link").distinct()
    distances = distances_from(
        spark.createDataFrame([(node,) for node in start_nodes], ["source"]), edges
    )
    assert collect_sorted(distances) == sorted(
        [(node, node, 0) for node in start_nodes]
        + [path for path in expected if path[0] in start_nodes]
    )


def test_thousand_edge_chain_converges_within_ten_iterations(monkeypatch, spark):
    calls, original_shortest = [], closure._shortest
    monkeypatch.setattr(
        closure,
        "_shortest",
        lambda *paths: calls.append(paths) or original_shortest(*paths),
    )
    edges = spark.range(1000).selectExpr("id as source", "id + 1 as target")
    distances = distances_from(spark.range(1).toDF("source"), edges)
    assert (
        collect_sorted(distances) == [(0, node, node) for node in range(1001)]
        and len(calls) <= 2 * 10
    )


def test_iteration_joins_only_frontier_edges_on_integer_ids(monkeypatch, spark):
    joined_hops = []
    original_extended = closure._extended
    monkeypatch.setattr(
        closure,
        "_extended",
        lambda *args: joined_hops.append(args[-1]) or original_extended(*args),
    )
    edges = spark.range(500).selectExpr(
        "concat('data', id) as source", "concat('model', id) as target"
    )
    start_nodes = spark.createDataFrame([("data7",), ("unknown",)], ["source"])
    distances = collect_sorted(distances_from(start_nodes, edges))
    assert distances == [
        ("data7", "data7", 0),
        ("data7", "model7", 1),
        ("unknown", "unknown", 0),
    ]
    assert joined_hops[0].count() == 1 and all(
        dict(hops.dtypes)["target"] == "bigint" for hops in joined_hops
    )

import random

import pytest

from runloom.operators.pareto import _grid_blocks, first_front, front_ranks
from tests.support import collect_sorted


def brute_force_pareto_fronts(points):
    """Map each point to its Pareto front rank by repeatedly removing the non-dominated points."""
    remaining, fronts = set(points), {}
    while remaining:
        front = {
            p
            for p in remaining
            if not any(q != p and all(a <= b for a, b in zip(q, p)) for q in remaining)
        }
        fronts |= dict.fromkeys(front, max(fronts.values(), default=0) + 1)
        remaining -= front
    return fronts


def generate_point_sets(n):
    rng = random.Random(n)
    groups = {
        f"{n_objectives} objectives": [
            tuple(float(rng.randrange(cardinality)) for _ in range(n_objectives))
            for _ in range(n)
        ]
        for n_objectives, cardinality in ((2, 25), (3, 9), (4, 5))
    }
    groups["all on the front"] = [(float(i), float(-i), 0.0) for i in range(n)]
    groups["a chain"] = [(float(i), float(i)) for i in range(50)]
    groups["copies"] = [(1.0, 1.0, 1.0)] * 5
    return groups


@pytest.mark.parametrize(("n", "split"), [(500, False), (130, True)])
def test_pareto_fronts_match_brute_force(request, spark, n, split):
    if split:
        request.getfixturevalue("tiny_blocks")
    groups = generate_point_sets(n)
    rows = [(key, list(point)) for key, points in groups.items() for point in points]
    df = spark.createDataFrame(rows, "key string, point array<double>")
    expected = sorted(
        (key, point, front)
        for key, points in groups.items()
        for point, front in brute_force_pareto_fronts(points).items()
    )
    assert collect_sorted(front_ranks(df, "key")) == expected
    assert collect_sorted(first_front(df, "key")) == [
        (key, point) for key, point, front in expected if front == 1
    ]


def test_blocks_of_large_group_are_ranked_in_parallel(spark):
    rng = random.Random(0)
    points = sorted([rng.random(), rng.random(), rng.random()] for _ in range(5000))
    rows = [("hot", point, index, len(points), 1) for index, point in enumerate(points)]
    numbered = spark.createDataFrame(
        rows, ["key", "point", "place", "n_points", "front"]
    )
    blocks = (
        _grid_blocks(numbered, "key", size=100)
        .groupBy("turn", "cell")
        .count()
        .collect()
    )
    assert max(block["count"] for block in blocks) <= 100
    assert len(blocks) == 125 and max(block.turn for block in blocks) == 13

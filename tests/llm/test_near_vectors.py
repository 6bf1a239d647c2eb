import math

import numpy as np
import pytest

from runloom.llm.grid_join import (
    GridJoinConfig,
    Interval,
    all_pairs_within_distance,
    find_candidate_rows,
    find_candidate_block_pairs,
    find_candidate_leaf_pairs,
    compute_principal_axes,
)
from runloom.llm.near_vectors import find_near_duplicate_vectors
from tests.llm import brute_force
from tests.llm.corpus import with_clashing_columns
from tests.support import collect_sorted

EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * 5,
    [0.0] * 5,
    [1.0, None],
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 1.0],
    [2.0],
    [3.0],
]
TINY_GRID = GridJoinConfig(
    n_axes=2,
    max_components=4,
    block_numbers=150,
    fan_out=4,
    leaf_vectors=6,
    wave_copies=4,
)


def find_duplicate_groups(spark, rows, **options):
    embeddings = with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )
    return collect_sorted(find_near_duplicate_vectors(embeddings, **options))


@pytest.mark.parametrize("grid", [GridJoinConfig(), TINY_GRID])
def test_groups_match_brute_force(request, spark, grid):
    if grid is TINY_GRID:
        request.getfixturevalue("tiny_blocks")
    rng = np.random.default_rng(0)
    random_vectors = (rng.normal(size=(250, 5)) * [2, 2, 1, 1, 1]).tolist()
    arc = [[math.cos(step / 4), math.sin(step / 4), 0.0] for step in range(20)]
    cluster = (random_vectors[0] + rng.normal(size=(60, 5)) / 100).tolist()
    vectors = [
        *random_vectors,
        *arc,
        *cluster,
        *[random_vectors[1]] * 40,
        *EDGE_CASE_VECTORS,
    ]
    vectors_by_id = dict(zip(rng.permutation(len(vectors)).tolist(), vectors))
    assert find_duplicate_groups(
        spark, vectors_by_id.items(), grid=grid
    ) == brute_force.cosine_groups(vectors_by_id, 0.95)


def test_dense_near_duplicate_clusters_preserve_all_edges(spark):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=16)
    core, periphery = (
        centre + rng.normal(size=(size, 16)) * noise
        for size, noise in ((200, 0.01), (100, 0.2))
    )
    vectors = np.vstack(
        [core, core[:30], periphery, -core[:50], rng.normal(size=(100, 16))]
    ).tolist()
    vectors_by_id = dict(zip(rng.permutation(len(vectors)).tolist(), vectors))
    assert find_duplicate_groups(
        spark, vectors_by_id.items(), grid=GridJoinConfig(leaf_vectors=16)
    ) == brute_force.cosine_groups(vectors_by_id, 0.95)


def test_all_pairs_within_distance_is_false_with_one_outlier():
    cluster = np.random.default_rng(0).normal(size=(40, 8)) / 100
    assert all_pairs_within_distance(cluster[:20], cluster[20:], 0.1)
    assert not all_pairs_within_distance(
        cluster[:20], np.vstack([cluster[20:], cluster[0] + 0.32 * np.eye(8)[0]]), 0.1
    )


def test_threshold_is_inclusive_at_any_scale_and_duplicate_rows_count_once(spark):
    axis = [1.0, 0, 0, 0, 0]
    at_threshold = [19.0, 5, 3, 2, 1]
    just_below = [19.0, -5, -3, -2, -1.0000001]
    rows = [
        (1, axis, 2.0**-700),
        (2, at_threshold, 2.0**700),
        (3, just_below, 1.0),
        (None, axis, 1.0),
    ] * 2
    actual = find_duplicate_groups(
        spark,
        [(vec_id, [x * scale for x in vector]) for vec_id, vector, scale in rows]
        + [(2, None)],
    )
    assert actual == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]


def test_handles_input_without_valid_vectors(spark):
    assert find_duplicate_groups(spark, []) == [] and find_duplicate_groups(
        spark, [(7, None)]
    ) == [(7, 0, 7, True)]


def test_first_principal_axis_has_highest_variance(spark):
    vectors = np.random.default_rng(0).normal(size=(300, 3)) * [0.01, 0.3, 0.01] + [
        1,
        0,
        0,
    ]
    packed_df = spark.createDataFrame(
        [(vector.tobytes(),) for vector in vectors], "vector binary"
    )
    assert abs(compute_principal_axes(packed_df, 3, 2)[1, 0]) > 0.99


def test_prunes_distant_intervals_at_block_and_leaf_level(spark):
    neighbours = [
        (left, right) for left in range(16) for right in (left, left + 1) if right < 16
    ]
    points_df = spark.range(64).selectExpr(
        "id div 4 as block", "array(double(id)) as point"
    )
    assert (
        collect_sorted(
            find_candidate_block_pairs(
                points_df, n_blocks=16, n_axes=1, reach=1.0, fan_out=4
            )
        )
        == neighbours
    )
    root = Interval.of(np.arange(64.0)[:, None], np.zeros(64, int), 0, 64, leaf_size=4)
    leaf_pairs = find_candidate_leaf_pairs(root, root, 1.0)
    assert (
        sorted(
            (left.rows.start // 4, right.rows.start // 4) for left, right in leaf_pairs
        )
        == neighbours
    )


def test_prunes_isotropic_vectors_without_missing_near_pairs(monkeypatch):
    rng = np.random.default_rng(0)
    max_sq_distance = 0.1
    retained_rows = []
    rows_near = Interval.rows_near
    monkeypatch.setattr(
        Interval,
        "rows_near",
        lambda *args: retained_rows.append(rows_near(*args)) or retained_rows[-1],
    )
    points = rng.normal(size=(1500, 16)) / 4
    points = np.vstack([points, points + rng.normal(size=points.shape) / 13])
    points = points[np.lexsort(np.floor(points / math.sqrt(max_sq_distance)).T[::-1])]
    is_candidate = np.zeros((len(points),) * 2, bool)
    for left, right in find_candidate_rows(
        points, len(points), len(points), max_sq_distance, leaf_size=64
    ):
        is_candidate[np.ix_(left, right)] = True
    is_near = np.triu(
        [np.square(points - point).sum(axis=1) <= max_sq_distance for point in points],
        1,
    )
    n_compared = sum(
        len(left) * len(right)
        for left, right in zip(retained_rows[::2], retained_rows[1::2])
    )
    assert (
        is_near.sum() > 500
        and is_candidate[is_near].all()
        and n_compared < 0.6 * math.comb(len(points), 2)
    )

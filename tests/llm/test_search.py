import math
from random import Random

import pytest
from pyspark.errors import PySparkException

from runloom.llm.search import TilingConfig, quantize, top_k
from tests.llm.corpus import with_clashing_columns
from tests.support import collect_sorted

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(
    "tiling",
    [
        TilingConfig(),
        TilingConfig(4, 7),
        TilingConfig(queries=2, candidates=3, numbers=24, fan_in=3),
    ],
)
def test_top_k_matches_brute_force_and_breaks_ties_by_smaller_id(spark, tiling):
    rng = Random(0)
    rows = {
        vec_id: rng.choices([-1, 0, 1], k=rng.choice([0, 2, 3, 3, 3]))
        for vec_id in range(-20, 100)
    }
    vectors = with_clashing_columns(
        spark.createDataFrame(list(rows.items()), "vec_id long, vector array<long>")
    )
    expected = [
        (query_id, rank, neighbor_id, -neg_score)
        for query_id in range(-20, 100, 5)
        for rank, (neg_score, neighbor_id) in enumerate(
            sorted(
                (-sum(a * b for a, b in zip(rows[query_id], rows[vec_id])), vec_id)
                for vec_id in rows
                if vec_id != query_id
            )[:5],
            1,
        )
    ]
    assert (
        collect_sorted(top_k(vectors.filter("vec_id % 5 = 0"), vectors, 5, tiling))
        == expected
    )


def test_quantize_drops_invalid_vectors_and_deduplicates_ids(spark):
    invalid_rows = [
        (3, None),
        (4, [1.0, None]),
        (5, [math.nan]),
        (6, [-math.inf]),
        (None, [1.0]),
    ]
    rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, [0.0, 0.0]),
        (2, [1.0, 0.999]),
        *invalid_rows,
    ]
    vectors = quantize(
        with_clashing_columns(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    )
    assert collect_sorted(vectors) == [(1, (128, -1)), (2, (256, 255))]
    assert collect_sorted(top_k(vectors, vectors, 5)) == [
        (1, 1, 2, 32513),
        (2, 1, 1, 32513),
    ]


def test_large_scores_are_exact_and_int64_overflow_raises(spark):
    rows = [(0, [2**31 + 1]), (1, [2**31 - 1]), (2, [2**62])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert collect_sorted(
        top_k(vectors.filter("vec_id = 0"), vectors.filter("vec_id < 2"), 2)
    ) == [(0, 1, 1, 2**62 - 1)]
    with pytest.raises(PySparkException, match="64 bits"):
        top_k(vectors.filter("vec_id = 0"), vectors, 2).collect()
    with pytest.raises(PySparkException, match="64 bits"):
        quantize(spark.createDataFrame([(0, [1e30])], EMBEDDINGS_SCHEMA))


def test_grid_uses_fewest_blocks_and_shards_within_task_limits(spark):
    vectors = spark.range(200_000).selectExpr(
        "id as vec_id", "array_repeat(id, 9) as vector"
    )
    assert TilingConfig(numbers=100_000).grid(
        vectors.filter("vec_id % 10 = 0"), vectors
    ) == (2, 20)


def test_short_vectors_are_not_padded_to_longest_vector(spark):
    vectors = spark.range(5000).selectExpr(
        "id as vec_id", "array_repeat(id + 1, if(id < 2, 1000000, 2)) as vector"
    )
    assert collect_sorted(top_k(vectors.filter("vec_id = 0"), vectors, 2)) == [
        (0, 1, 1, 2_000_000),
        (0, 2, 4999, 10_000),
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors = quantize(
        spark.createDataFrame([(1, [1.0]), (2, [1.0])], EMBEDDINGS_SCHEMA)
    )
    empty_df = quantize(spark.createDataFrame([], EMBEDDINGS_SCHEMA))
    assert (
        top_k(vectors, empty_df, 5).count() == top_k(empty_df, vectors, 5).count() == 0
    )

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql.functions import lit

from runloom.llm.best_position import ImpactLists
from runloom.llm.lexical_index import build_index
from runloom.llm.lexical_search import ShardingConfig, rank_documents
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, with_clashing_columns
from tests.support import collect_sorted


def top(impacts, k, stride=1):
    """Run a top-k search on a (posting list, document) impact matrix. Negative entries mark missing postings."""
    impacts = np.array(impacts)
    list_ids, doc_ids = np.nonzero(impacts >= 0)
    return ImpactLists(list_ids, doc_ids, impacts[list_ids, doc_ids]).top(
        np.unique(list_ids), k, stride
    )


def run_ranking(
    spark, docs, items, k, segment_bytes=1 << 20, sharding=ShardingConfig()
):
    def create_df(rows, id_col):
        extra_columns = dict.fromkeys(
            ["term", "segment", "query_id", "rank"], lit("extra")
        )
        return with_clashing_columns(
            spark.createDataFrame(rows, f"{id_col} long, text string")
        ).withColumns(extra_columns)

    index = build_index(create_df(docs, "doc_id"), segment_bytes)
    return collect_sorted(
        rank_documents(index, create_df(items, "item_id"), k, sharding=sharding)
    )


@settings(max_examples=300, deadline=None)
@given(
    arrays(
        int,
        array_shapes(min_dims=2, max_dims=2, max_side=14),
        elements=st.integers(-2, 3),
    ),
    st.integers(1, 5),
)
def test_best_position_search_matches_exhaustive_scoring(impacts, k):
    expected = sorted(
        (-score, doc_id)
        for doc_id, score in enumerate(impacts.clip(0).sum(axis=0))
        if score
    )[:k]
    for stride in (1, 3):
        result = top(impacts, k, stride)
        assert list(zip(-result.scores, result.documents)) == expected


def test_random_access_tightens_bound_beyond_scanned_positions():
    # After one sorted access per list, the last-read impacts sum to 20, which alone would not rule out a higher score.
    result = top([[10, 9, 1, 1, 1], [8, 10, 1, 1, 1]], k=1)
    assert (list(result.documents), list(result.scores), result.n_scored) == (
        [1],
        [19],
        2,
    )


def test_search_continues_while_unseen_document_could_tie():
    assert list(top([[2, 4, -1], [2, -1, 4]], k=1).documents) == [0]


def test_early_termination_skips_most_documents_in_long_posting_lists():
    impacts = (np.random.default_rng(0).pareto(2, (5, 20_000)) * 1000).astype(int)
    result = top(impacts, k=10, stride=8)
    assert (
        list(result.documents) == list(np.argsort(-impacts.sum(axis=0))[:10])
        and result.n_scored < 4000
    )


@pytest.mark.parametrize(
    "segment_bytes, sharding",
    [(1 << 20, ShardingConfig()), (700, ShardingConfig(150, 100, 2))],
)
def test_rankings_match_brute_force_regardless_of_sharding(
    spark, segment_bytes, sharding
):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, rng.randint(1, 80)) for _ in range(150)),
        *["Tied text"] * 12,
    ]
    docs = list(zip(rng.sample(range(-99, 999), len(texts)), texts))
    items = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "TIED tied",
                "unknown",
                generate_prose(rng, 400),
                *texts[20:30],
            ]
        )
    )
    assert run_ranking(
        spark, docs, items, 7, segment_bytes, sharding
    ) == brute_force.bm25_ranking(docs, items, 7)


def test_handles_long_texts_duplicate_rows_and_null_ids(spark):
    docs = [(1, "hay " * 500_000 + "needle"), (2, "pin"), (2, "pin"), (3, "hay")]
    actual = run_ranking(
        spark,
        [*docs, (None, "pin")],
        [(0, "needle"), (0, "needle"), (0, "pin"), (None, "hay")],
        5,
    )
    assert (
        actual == brute_force.bm25_ranking(docs, [(0, "needle pin")], 5)
        and len(actual) == 3
    )


def test_handles_empty_input(spark):
    assert (
        run_ranking(spark, [], [(0, "word")], 3)
        == run_ranking(spark, [(0, "word")], [], 3)
        == []
    )

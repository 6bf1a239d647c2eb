from random import Random

import pytest
from pyspark.sql.functions import col, lit

from runloom.llm.ngram_model import score_documents
from tests.llm.brute_force import NgramModel
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_sorted


@pytest.mark.parametrize(
    "order, block_bytes, fan_in", [(2, 600, 3), (3, 600, 512), (4, 4 << 20, 512)]
)
def test_automaton_scores_match_reference_model(spark, order, block_bytes, fan_in):
    rng = Random(order)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, rng.randint(1, 150)) for _ in range(40)),
        generate_prose(rng, 30_000),
    ]
    docs = with_clashing_columns(documents(spark, texts))
    result = score_documents(
        docs, col("doc_id") % 3 != 0, order, block_bytes=block_bytes, fan_in=fan_in
    )
    model = NgramModel([text for i, text in enumerate(texts) if i % 3], order)
    assert_same_rows(
        result.collect(),
        [(i, i % 3 == 0, *model.scores(text)) for i, text in enumerate(texts)],
    )


def test_reference_probabilities_sum_to_one_for_any_history():
    model = NgramModel(["a b a c", "b a b", ""], order=3)
    for history in [(model.END,), ("a", "b"), ("c", "c"), ("new", "a")]:
        assert sum(
            model.probability(history, token)
            for token in ["a", "b", "c", model.END, "new"]
        ) == pytest.approx(1)


def test_word_order_affects_score(spark):
    texts = ["the cat sat on the mat"] * 30 + [
        "the cat sat on the mat",
        "mat the on sat cat the",
    ]
    natural, shuffled = (
        score_documents(documents(spark, texts), col("doc_id") < 30)
        .orderBy("doc_id")
        .tail(2)
    )
    assert natural.score > natural.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < shuffled.base_score


def test_handles_duplicate_rows_null_ids_no_training_data_and_empty_input(spark):
    docs = spark.createDataFrame(
        [(1, "a b", None, None)] * 2 + [(None, "a c", None, None)], DOCUMENTS_SCHEMA
    )
    actual = collect_sorted(
        score_documents(docs, col("doc_id") == 1),
        "doc_id",
        "held_out",
        "n_known",
        "train_tokens",
    )
    assert actual == [(None, True, 2, 6)] + [(1, False, 3, 6)] * 2
    assert (
        collect_sorted(
            score_documents(docs, lit(False)), "n_known", "base_score", "score"
        )
        == [(0, 0.0, 0.0)] * 3
    )
    assert score_documents(docs.limit(0), lit(True)).count() == 0

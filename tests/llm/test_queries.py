"""Validate the corpus queries against equivalent SQL, brute-force implementations and held-out labels."""

import os
import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, when
from tokenizers import Tokenizer

from runloom.llm import common, queries
from runloom.plans.equivalents import equivalent_sql
from tests.llm import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    collect_sorted,
    run_sql,
)

SMALL = data_dir("sf0.001")
LARGER = data_dir("sf0.1")


@pytest.fixture(scope="module")
def texts():
    return dict(run_sql("select doc_id, text from documents order by doc_id", SMALL)[1])


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.host_quality_rules, "document_measures"),
        (queries.top_inner_products, "top_inner_products"),
        (queries.language_model_scores, "unigram_scores"),
        (queries.embedding_groups, "embedding_groups"),
        (queries.lexical_ranking, "lexical_ranking"),
    ],
)
def test_sql_expressible_columns_match_equivalent_sql(spark, query, sql):
    columns, _ = run_sql(equivalent_sql(sql), SMALL)
    assert_matches_sql(query(spark, SMALL).select(*columns), equivalent_sql(sql), SMALL)


def test_repeated_passage_removal(spark, texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for (doc_id, text), (retained_bytes, spans) in zip(
            texts.items(), brute_force.remove_repeated_spans(texts.values(), 100)
        )
    ]
    assert collect_sorted(queries.repeated_passage_removal(spark, SMALL)) == expected


def test_simhash_groups(spark, texts):
    ids = list(texts)
    fingerprints = list(map(brute_force.simhash, texts.values()))
    groups = zip(ids, fingerprints, brute_force.hamming_components(fingerprints, 3))
    expected = [
        (doc_id, f"{fingerprint:016x}", ids[root])
        for doc_id, fingerprint, root in groups
    ]
    assert collect_sorted(queries.simhash_groups(spark, SMALL)) == expected


def test_personal_data_spans(spark, texts):
    rows = queries.personal_data_spans(spark, SMALL).collect()
    assert sorted(row.doc_id for row in rows) == list(texts) and any(
        row.spans for row in rows
    )
    for row in rows:
        spans = brute_force.find_pattern_spans(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)
        assert row[1:5] == tuple(
            serialized_spans.count(kind) for kind in ("email", "ip", "card", "phone")
        )


# In the sample tables, some texts labelled toxic contain no toxic words, and some clean texts contain toxic words.
@pytest.mark.parametrize(
    "query, label, modulus, remainder, least_recalls",
    [
        (queries.quality_scores, "quality", 5, 0, (0.97, 0.99)),
        (queries.toxicity_scores, "toxic", 3, 1, (0.99, 0.85)),
    ],
)
def test_classifier_recall_on_held_out_documents(
    spark, query, label, modulus, remainder, least_recalls
):
    scores = query(spark, LARGER)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % modulus == remainder)
        for row in scores.collect()
    )
    held_out_df = scores.where("held_out").join(
        queries.read_corpus_table(spark, LARGER, "labels"), "doc_id"
    )
    recalls = (
        held_out_df.groupBy(label)
        .agg(avg((col("predicted") == col(label)).cast("int")))
        .collect()
    )
    assert len(recalls) == 2 and all(
        recall > least_recalls[class_label] for class_label, recall in recalls
    )


@pytest.mark.parametrize(
    "query, fold",
    [
        (queries.quality_scores, queries.QUALITY_HOLDOUT),
        (queries.toxicity_scores, queries.TOXICITY_HOLDOUT),
    ],
)
def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, tmp_path, query, fold
):
    docs, labels = (
        queries.read_corpus_table(spark, SMALL, name)
        for name in ("documents", "labels")
    )
    flipped_labels = {
        name: when(common.in_fold(*fold), 1 - col(name)).otherwise(col(name))
        for name in ("quality", "toxic")
    }
    docs.withColumns({"lang": lit("xx"), "source": lit("other")}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels.withColumns(flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(
        *(
            collect_sorted(query(spark, str(input_dir)), "doc_id", "score")
            for input_dir in (tmp_path, SMALL)
        )
    )


def test_domain_mixing_matches_language_weights(spark, texts):
    rows = queries.domain_mixing(spark, SMALL).collect()
    totals = sum(row.rate * row.n_tokens * np.array(row.posteriors) for row in rows)
    assert sorted(row.doc_id for row in rows) == list(texts)
    assert totals / totals.sum() == pytest.approx(
        list(queries.LANGUAGE_MIXTURE.weights.values()), rel=0.005
    )


def test_bpe_round_trip(spark, texts):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    expected = []
    for doc_id, text in texts.items():
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (
                " ".join(map(str, ids)),
                reference_tokenizer.decode(ids, False),
            )
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted(queries.bpe_round_trip(spark, SMALL)) == expected


@pytest.mark.parametrize("query", [queries.host_quality_rules, queries.domain_mixing])
def test_native_query_plans_contain_no_python_operators(spark, monkeypatch, query):
    captured_dfs = []
    original_materialize = common.materialize
    monkeypatch.setattr(
        common,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )
    captured_dfs.append(query(spark, SMALL))
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    assert len(captured_dfs) > 1 and not any(
        keyword in plans for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )

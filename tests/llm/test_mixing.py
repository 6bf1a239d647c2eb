from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, split

from runloom.llm.mixing import (
    Mixture,
    MixtureTargetError,
    fit_domain_classifier,
    mix_documents,
    compute_sampling_rates,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(0)
    languages = rng.choices(["en", "de", "fr"], [6, 2, 2], k=600)
    rows = [
        (i, generate_prose(rng, rng.randint(1, 120), lang), lang, None)
        for i, lang in enumerate(languages)
    ]
    return with_clashing_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))


def fit_classifier(docs, domains):
    return fit_domain_classifier(
        docs, docs.select("doc_id", col("lang").alias("domain")), domains, max_rows=300
    )


@pytest.fixture(scope="module")
def classifier(docs):
    return fit_classifier(docs, ["en", "de", "fr", "absent"])


def expected_tokens(rates, rate_expr="rate"):
    return sum(
        row[0] * row.n_tokens * np.array(row.posteriors)
        for row in rates.selectExpr(rate_expr, "*").collect()
    )


def test_expected_token_counts_match_targets(docs, classifier):
    mixture = Mixture({"en": 1, "de": 2, "fr": 1, "absent": 9}, tokens=20_000)
    rates = compute_sampling_rates(docs, classifier, mixture, keep=["lang"])
    assert classifier.domains == ["en", "de", "fr"]
    assert expected_tokens(rates) == pytest.approx([5000, 10_000, 5000], rel=0.01)
    assert rates.filter("domain = lang").count() > 590
    assert rates.filter("array_max(posteriors) < 0.99").count() > 0
    assert (
        rates.filter("rate < 0 or n_copies not in (floor(rate), ceil(rate))").count()
        == 0
    )


def test_rare_domains_meet_targets_and_rates_match_projected_gradient_descent(
    docs, classifier
):
    skewed_docs = docs.filter("lang = 'en' or doc_id % 10 = 0")
    rows = compute_sampling_rates(
        skewed_docs, classifier, Mixture({"en": 1, "de": 2, "fr": 1}, tolerance=1e-5)
    ).collect()
    posteriors = np.array([row.posteriors for row in rows])
    rates = np.ones(len(rows))
    tokens = posteriors * [[row.n_tokens] for row in rows]
    targets = tokens.sum() * np.array([0.25, 0.5, 0.25])
    for _ in range(500):
        rates = np.maximum(
            rates - posteriors @ ((rates @ tokens - targets) / tokens.sum(axis=0)), 0
        )
    assert [row.rate for row in rows] == pytest.approx(
        rates, abs=1e-3
    ) and rates.max() > 8
    assert [row.rate for row in rows] @ tokens == pytest.approx(targets, rel=1e-4)


def test_converges_quickly_for_similar_domains(docs, classifier):
    weak_classifier = replace(
        classifier, log_likelihoods=(np.array(classifier.log_likelihoods) / 12).tolist()
    )
    rates = compute_sampling_rates(
        docs,
        weak_classifier,
        Mixture({"en": 0.5, "de": 0.27, "fr": 0.23}, tokens=30_000, max_steps=20),
    )
    assert expected_tokens(rates) == pytest.approx([15_000, 8100, 6900], rel=0.001)


def test_rates_are_clipped_when_targets_are_infeasible(docs, classifier):
    with pytest.warns(MixtureTargetError, match="de gets"):
        rates = compute_sampling_rates(
            docs,
            classifier,
            Mixture({"en": 0, "de": 1, "fr": 0}, max_rate=2),
            keep=["lang"],
        )
    unambiguous_rates = rates.filter("n_tokens > 40").select("lang", F.round("rate", 2))
    assert collect_sorted(unambiguous_rates.distinct()) == [
        ("de", 2.0),
        ("en", 0.0),
        ("fr", 0.0),
    ]


def test_unweighted_domains_keep_their_token_counts(docs):
    rates = compute_sampling_rates(
        docs, fit_classifier(docs, ["en", "de"]), Mixture({"en": 1, "de": 1})
    )
    en_tokens, de_tokens, other_tokens = expected_tokens(rates, "1.0D")
    assert expected_tokens(rates) == pytest.approx(
        [(en_tokens + de_tokens) / 2] * 2 + [other_tokens], rel=0.01
    )


def test_sampled_documents_are_unchanged_and_approximate_target_weights(
    docs, classifier
):
    mixed = mix_documents(docs, classifier, Mixture({"en": 1, "de": 1, "fr": 1}))
    assert mixed.columns == docs.columns and set(mixed.collect()) <= set(docs.collect())
    token_counts = np.array(
        [
            count
            for _, count in mixed.groupBy("lang")
            .agg(F.sum(size(split("text", r"\s"))))
            .collect()
        ]
    )
    assert token_counts / token_counts.sum() == pytest.approx([1 / 3] * 3, abs=0.04)


def test_handles_edge_case_rows_missing_labels_and_empty_input(spark, classifier):
    edge_case_docs = documents(
        spark, [*EDGE_CASE_TEXTS, generate_prose(Random(1), 100_000, "de")], lang=None
    )
    edge_case_docs = edge_case_docs.union(edge_case_docs).union(
        spark.createDataFrame([(None,) * 4], DOCUMENTS_SCHEMA)
    )
    mixture = Mixture({"en": 1, "de": 1}, max_steps=3)
    rates = compute_sampling_rates(edge_case_docs, classifier, mixture)
    assert (
        rates.count() == edge_case_docs.count()
        and rates.distinct().count() == edge_case_docs.distinct().count()
    )
    assert rates.filter("doc_id = 0").first().posteriors == pytest.approx(
        np.exp(classifier.log_priors)
    )
    untrained_classifier = fit_classifier(edge_case_docs, ["en", "de"])
    assert collect_sorted(
        mix_documents(edge_case_docs, untrained_classifier, mixture)
    ) == collect_sorted(edge_case_docs)
    assert mix_documents(edge_case_docs.limit(0), classifier, mixture).count() == 0

from random import Random

import pytest
from pyspark.sql.functions import col

from runloom.llm.host_rules import (
    METRIC_COLUMNS,
    apply_host_rules,
    fit_prior,
    extract_host,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import collect_sorted


def test_metrics_match_brute_force_on_edge_case_repetitive_and_long_texts(spark):
    rng = Random(0)
    short_texts = [" ".join(rng.choices("abc", k=size)) for size in range(12)]
    texts = [
        *EDGE_CASE_TEXTS,
        *short_texts,
        generate_prose(rng, 60_000),
        "again and " * 20_000,
    ]
    result = apply_host_rules(with_clashing_columns(documents(spark, texts)))
    assert collect_sorted(result, "doc_id", *METRIC_COLUMNS) == [
        (i, *brute_force.text_metrics(text)) for i, text in enumerate(texts)
    ]


def test_base_rule_thresholds_are_inclusive(spark):
    unique_words = [f"word{i}" for i in range(50)]
    texts = [
        unique_words[:49],
        unique_words,
        ["same"] * 25 + unique_words[:25],
        ["same"] * 26 + unique_words[:24],
    ]
    result = apply_host_rules(documents(spark, map(" ".join, texts)))
    assert collect_sorted(result, "doc_id", "base_failed", "kept") == [
        (0, True, False),
        (1, False, True),
        (2, False, True),
        (3, True, False),
    ]


def test_rejects_host_only_with_sufficient_evidence(spark):
    rng = Random(1)
    host_counts = {f"site{i}": (i % 5, 20) for i in range(30)}
    host_counts |= {"spam": (54, 60), "new": (2, 3), None: (9, 10)}
    pages = [
        (host, page < n_failed)
        for host, (n_failed, n_pages) in host_counts.items()
        for page in range(n_pages)
    ]
    rows = [
        (i, "short" if fails else generate_prose(rng, 80), "en", host)
        for i, (host, fails) in enumerate(pages)
    ]
    passing_df = apply_host_rules(spark.createDataFrame(rows, DOCUMENTS_SCHEMA)).filter(
        "not base_failed"
    )
    assert collect_sorted(passing_df.filter("not kept").groupBy("host").count()) == [
        ("spam", 6)
    ]
    assert 0.2 < passing_df.filter("host = 'new'").first().host_failure_rate < 0.5


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = Random(2)
    rows = [
        (size, rng.binomialvariate(size, rng.betavariate(2, 8)))
        for size in [5, 20, 80] * 1500
    ]
    prior = fit_prior(spark.createDataFrame(rows, "n_documents long, n_failed long"))
    assert (prior.mean, 1 / prior.correlation - 1) == pytest.approx((0.2, 10), rel=0.1)
    rows = [
        (5000, rng.binomialvariate(5000, rng.betavariate(200, 800)))
        for _ in range(2000)
    ]
    prior = fit_prior(spark.createDataFrame(rows, "n_documents long, n_failed long"))
    assert 1 / prior.correlation - 1 == pytest.approx(1000, rel=0.1)


def test_extracts_host_from_urls_and_plain_names(spark):
    origins = [
        "https://WWW.Example.org:80/a?b",
        "http://blog.example.org",
        " Feed ",
        "http://a b",
        "",
        None,
    ]
    hosts = spark.createDataFrame(
        [(origin,) for origin in origins], "origin string"
    ).select(extract_host(col("origin")))
    expected = ["example.org", "blog.example.org", "feed", "http://a b", None, None]
    assert [host for (host,) in hosts.collect()] == expected


def test_handles_duplicate_rows_null_ids_passthrough_columns_and_empty_input(spark):
    docs = with_clashing_columns(
        spark.createDataFrame(
            [(1, "a", None, "s")] * 2 + [(None,) * 4], DOCUMENTS_SCHEMA
        )
    )
    result = apply_host_rules(docs, keep=["doc_id", "a.b", "kept"])
    assert (
        collect_sorted(result, "doc_id", "`a.b`", "kept")
        == [(None, "extra", False)] + [(1, "extra", False)] * 2
    )
    assert apply_host_rules(docs.limit(0)).count() == 0

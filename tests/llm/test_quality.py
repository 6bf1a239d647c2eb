from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from runloom.llm.quality import (
    STATISTICS,
    Shrinkage,
    fit_quality_classifier,
    compute_text_statistics,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def score_texts(spark, classifier, texts):
    scored_df = documents(spark, texts).select("doc_id", classifier.score(col("text")))
    return [score for _, score in sorted(scored_df.collect())]


def generate_labelled_texts(rng, count):
    """Return (text, label) pairs: clean prose labelled 1, and prose corrupted in one of three ways labelled 0."""
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", "$$$ "),
        lambda text: text[:9] * 70,
    ]
    texts = [generate_prose(rng, rng.randint(30, 300)) for _ in range(count)]
    return [
        (text, 1) if i % 4 else (corruptions[i % 3](text), 0)
        for i, text in enumerate(texts)
    ]


def test_text_statistics_match_hand_computed_values():
    text_stats, empty_stats = compute_text_statistics(
        pa.array(["Go go go! 42 # #", ""])
    )
    ratios = dict(zip(STATISTICS[2:], np.sin(text_stats[2:]) ** 2))
    assert np.expm1(text_stats[:2]) == pytest.approx([6, 11 / 6])
    assert ratios == pytest.approx(
        {"short_words": 1, "distinct_words": 5 / 6, "doubled_words": 1 / 6}
        | {
            "capitals": 1 / 11,
            "digits": 2 / 11,
            "sentence_marks": 0,
            "loud_marks": 1 / 11,
            "symbols": 2 / 11,
        }
    )
    assert not empty_stats.any()


def test_classifier_matches_numpy_and_classifies_unseen_texts(spark):
    rng, shrinkage = Random(0), Shrinkage()
    texts, labels = map(np.array, zip(*generate_labelled_texts(rng, 200)))
    label_rows = [*enumerate(labels.tolist()), (1, 1), (2, None), (None, 0), (999, 0)]
    docs = with_clashing_columns(documents(spark, texts.tolist()))
    classifier = fit_quality_classifier(
        docs, with_clashing_columns(spark.createDataFrame(label_rows, LABELS_SCHEMA))
    )

    features = compute_text_statistics(pa.array(texts))
    bad_cov, good_cov = (
        np.cov(features[labels == label].T, bias=True) for label in (0, 1)
    )
    blended_cov = (1 - shrinkage.pooled) * good_cov + shrinkage.pooled * (
        bad_cov + 3 * good_cov
    ) / 4
    ridge = np.diag(shrinkage.diagonal * features.var(axis=0) + shrinkage.min_variance)
    precision = classifier.good.whitening.T @ classifier.good.whitening
    assert classifier.good.mean == pytest.approx(features[labels == 1].mean(axis=0))
    assert np.linalg.inv(precision) == pytest.approx(
        (1 - shrinkage.diagonal) * blended_cov + ridge, abs=1e-9
    )

    def compute_weighted_density(label, covariance, point):
        shrunk_cov = (1 - shrinkage.diagonal) * (
            (1 - shrinkage.pooled) * covariance + shrinkage.pooled * pooled_cov
        ) + ridge
        offset = point - features[labels == label].mean(axis=0)
        prior = (labels == label).sum() + 1
        return (
            prior
            * np.exp(-offset @ np.linalg.solve(shrunk_cov, offset) / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )

    pooled_cov = (bad_cov + 3 * good_cov) / 4
    posteriors = [
        1
        / (
            1
            + compute_weighted_density(0, bad_cov, point)
            / compute_weighted_density(1, good_cov, point)
        )
        for point in features[:12]
    ]
    assert score_texts(spark, classifier, texts[:12].tolist()) == pytest.approx(
        posteriors, rel=1e-6, abs=0
    )

    new_texts, new_labels = zip(
        *generate_labelled_texts(rng, 60), (generate_prose(rng, 200_000), 1)
    )
    assert [score > 0.5 for score in score_texts(spark, classifier, new_texts)] == list(
        new_labels
    )
    edge_case_scores = score_texts(spark, classifier, EDGE_CASE_TEXTS)
    assert (
        all(0 <= score <= 1 for score in edge_case_scores)
        and edge_case_scores[0] == edge_case_scores[1]
    )


@pytest.mark.parametrize(
    "marks, expected", [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0)], 1 / 3)]
)
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, marks, expected
):
    docs = documents(spark, ["some text", None][: len(marks)])
    classifier = fit_quality_classifier(
        docs, spark.createDataFrame(marks, LABELS_SCHEMA)
    )
    assert score_texts(spark, classifier, EDGE_CASE_TEXTS) == pytest.approx(
        [expected] * len(EDGE_CASE_TEXTS)
    )

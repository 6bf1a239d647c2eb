"""Classify text quality with regularised quadratic discriminant analysis over document-level statistics.

Each class is modelled as a Gaussian. Spark aggregates its mean and covariance over all labelled documents, so only
these small aggregates are collected to the driver.

Friedman, "Regularized discriminant analysis", Journal of the American Statistical Association 84 (1989).
"""

import string
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit

from runloom.llm.batches import (
    byte_lengths,
    to_flat_bytes,
    logistic,
    map_texts,
    split_words,
    run_start_mask,
)
from runloom.llm.common import binary_labels, stored, text_or_empty
from runloom.operators.joins import hot_join
from runloom.operators.rows import ensure_parallelism

CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": ".,;:",
    "loud_marks": "!?",
    "symbols": "#*$%&|<>{}[]\\^~",
}
STATISTICS = (
    "words",
    "word_length",
    "short_words",
    "distinct_words",
    "doubled_words",
    *CHARACTER_CLASSES,
)
SHORT_WORD_BYTES = 3


@dataclass(frozen=True)
class Shrinkage:
    """Weights for shrinking a class covariance towards the pooled covariance, then the overall covariance's diagonal."""

    pooled: float = 0.1
    diagonal: float = 0.2
    min_variance: float = 1e-3


@dataclass(frozen=True)
class Gaussian:
    """The distribution of one class. ``whitening`` is the precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return (
            self.log_prior
            + np.log(np.diag(self.whitening)).sum()
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityClassifier:
    bad: Gaussian
    good: Gaussian

    def score(self, text: Column) -> Column:
        """Return the probability that a text is good, using only the text. Null is treated as an empty string."""
        return map_texts(
            coalesce(text, lit("")),
            lambda texts: self._scores(compute_text_statistics(texts)),
            "double",
        )

    def score_measured(self, statistics: Column) -> Column:
        """Compute ``score`` from the ``statistics`` column precomputed by ``compute_document_statistics``."""

        def score_batch(vectors: pa.Array) -> pa.Array:
            return self._scores(
                vectors.flatten().to_numpy().reshape(-1, len(STATISTICS))
            )

        return arrow_udf(score_batch, "double")(statistics)

    def _scores(self, features: np.ndarray) -> pa.Array:
        return pa.array(
            logistic(self.good.log_density(features) - self.bad.log_density(features))
        )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Materialise ``doc_id`` and ``statistics`` for every row, so fitting and scoring need not rescan the texts."""
    feature_vector = map_texts(
        text_or_empty(),
        lambda texts: pa.array(list(compute_text_statistics(texts))),
        "array<double>",
    )
    return stored(
        ensure_parallelism(docs).select(
            col("doc_id").cast("long"), feature_vector.alias("statistics")
        )
    )


def fit_quality_classifier(
    docs: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    shrinkage: Shrinkage = Shrinkage(),
) -> QualityClassifier:
    """Fit a classifier on documents whose ``label_col`` in ``labels_df`` is 1 (good) or 0 (bad), joined on ``doc_id``.

    Null ids, null labels and other columns are ignored. Duplicate documents are each counted. Null and empty texts
    have all-zero statistics, and long texts are not truncated. A class with no documents uses the other class's
    distribution, so every score equals the smoothed fraction of good labels (0.5 for empty input).
    """
    return fit_from_statistics(
        compute_document_statistics(docs), labels_df, label_col, shrinkage
    )


def fit_from_statistics(
    statistics_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    shrinkage: Shrinkage = Shrinkage(),
) -> QualityClassifier:
    """Fit a classifier on the output of ``compute_document_statistics``. See ``fit_quality_classifier``."""
    n_features = len(STATISTICS)
    x = col("statistics")
    index_pairs = list(combinations_with_replacement(range(n_features), 2))
    moments_df = (
        hot_join(statistics_df, binary_labels(labels_df, label_col), "doc_id")
        .groupBy("label")
        .agg(
            F.count("*"),
            array(*(F.sum(x[i]) for i in range(n_features))),
            array(*(F.sum(x[i] * x[j]) for i, j in index_pairs)),
        )
    )
    counts = np.zeros(2)
    sums = np.zeros((2, n_features))
    products = np.zeros((2, n_features, n_features))
    rows, columns = np.transpose(index_pairs)
    for label, count, class_sums, class_products in moments_df.collect():
        counts[label], sums[label] = count, class_sums
        products[label, rows, columns] = products[label, columns, rows] = class_products
    return QualityClassifier(*_fit_gaussians(counts, sums, products, shrinkage))


def _fit_gaussians(
    counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: Shrinkage
) -> list[Gaussian]:
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        counts, sums, products = (
            np.stack([moment.sum(axis=0)] * 2) for moment in (counts, sums, products)
        )
    counts = np.maximum(counts, 1)
    means = sums / counts[:, None]
    covariances = (
        products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    )
    pooled_covariance = np.average(covariances, axis=0, weights=counts)
    variances = np.diag(products.sum(axis=0)) / counts.sum() - np.square(
        sums.sum(axis=0) / counts.sum()
    )
    covariances = (
        1 - shrinkage.pooled
    ) * covariances + shrinkage.pooled * pooled_covariance
    ridge = np.diag(shrinkage.diagonal * variances + shrinkage.min_variance)
    whitening_matrices = np.linalg.inv(
        np.linalg.cholesky((1 - shrinkage.diagonal) * covariances + ridge)
    )
    return list(map(Gaussian, means, whitening_matrices, log_priors))


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text, applying log1p to sizes and the arcsine square root to ratios."""
    words = split_words(texts)
    text_indices = np.repeat(np.arange(len(texts)), words.counts)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts))

    vocab_bytes = to_flat_bytes(words.vocabulary)[0]
    word_lengths = byte_lengths(words.vocabulary)
    byte_to_word = np.repeat(np.arange(len(word_lengths)), word_lengths)
    n_words = np.maximum(words.counts, 1)
    n_bytes = sum_per_text(word_lengths[words.codes])
    text_word_keys = text_indices * len(word_lengths) + words.codes
    ratios = [
        sum_per_text(word_lengths[words.codes] <= SHORT_WORD_BYTES) / n_words,
        sum_per_text(run_start_mask(np.sort(text_word_keys))) / n_words,
        sum_per_text(~run_start_mask(text_word_keys)) / n_words,
    ]
    for characters in CHARACTER_CLASSES.values():
        is_in_class = np.isin(np.arange(256), list(characters.encode()))
        counts_per_word = np.bincount(
            byte_to_word[is_in_class[vocab_bytes]], minlength=len(word_lengths)
        )
        ratios.append(
            sum_per_text(counts_per_word[words.codes]) / np.maximum(n_bytes, 1)
        )
    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(n_bytes / n_words),
            *np.arcsin(np.sqrt(ratios)),
        ]
    )

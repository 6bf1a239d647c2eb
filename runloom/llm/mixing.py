"""Resample a corpus to match target domain weights, using soft domain assignments.

A classifier trained on a labelled table assigns each document a posterior over the domains. A document sampled at
rate ``r`` contributes an expected ``r * tokens * posterior`` tokens to each domain. Projected gradient descent then
fits one non-negative sampling rate per document, minimising the squared error between these totals and the targets.

Uses only built-in Spark functions.
"""

import json
import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    col,
    count_if,
    element_at,
    exp,
    explode,
    floor,
    from_json,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode_outer,
    shiftrightunsigned,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from runloom.llm.common import (
    pack_passthrough_columns,
    document_key,
    hash_sample,
    evaluate_once,
    stored,
    text_or_empty,
    unpack_passthrough_columns,
    split_on_whitespace,
)
from runloom.operators.rows import ensure_parallelism

# Stop early if at least PLATEAU_SHARE of the loss remains after the last PLATEAU_STEPS steps.
PLATEAU_STEPS = 5
PLATEAU_SHARE = 0.95


class MixtureTargetError(UserWarning):
    """Warning issued when the fitted sampling rates miss the token target of one or more domains."""


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes over hashed words. ``log_likelihoods`` has a row per domain and a column per hash bucket."""

    domains: Sequence[str | None]
    log_priors: Sequence[float]
    log_likelihoods: Sequence[Sequence[float]]

    def posteriors(self, words: Column) -> Column:
        """Return domain probabilities. Words are not independent, so log-likelihoods are divided by sqrt(n_words)."""

        def compute_logits(buckets: Column) -> Column:
            damping = sqrt(greatest(size(buckets), lit(1)))
            scores = (
                _sum_at_indices(_array_literal(row), buckets) / damping
                for row in self.log_likelihoods
            )
            return array(
                *(
                    log_prior + score
                    for log_prior, score in zip(self.log_priors, scores)
                )
            )

        n_buckets = len(self.log_likelihoods[0])
        return evaluate_once(
            evaluate_once(
                transform(words, lambda word: _hash_bucket(word, n_buckets)),
                compute_logits,
            ),
            _softmax,
        )


@dataclass(frozen=True)
class Mixture:
    """Target domain ``weights`` and their total budget, ``tokens``, which defaults to their current token count.

    Fitting stops when every target is met within the relative ``tolerance``, or earlier if the loss plateaus.
    Sampling rates and the number of steps are unbounded unless ``max_rate`` or ``max_steps`` is set.
    """

    weights: Mapping[str, float]
    tokens: float | None = None
    max_rate: float = math.inf
    tolerance: float = 1e-3
    max_steps: float = math.inf
    seed: int = 0

    def __post_init__(self):
        if not all(0 <= weight < math.inf for weight in self.weights.values()):
            raise ValueError("weights must be finite and not negative")


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_rows: int = 20_000,
    n_buckets: int = 2048,
) -> DomainClassifier:
    """Train a classifier on a hash sample of at most ``max_rows`` rows of ``labels`` (``doc_id``, ``domain``).

    Domains not listed in ``domains`` are grouped into a catch-all class, ``None``. Domains with no labelled documents
    are omitted; if none has any, only the catch-all class remains. Rows with a null id or domain are ignored.
    """
    domain = col("domain").cast("string")
    class_label = when(domain.isin(*domains), domain).alias("domain")
    valid_labels_df = stored(
        labels.dropna(subset=["doc_id", "domain"])
        .select("doc_id", class_label)
        .distinct()
    )
    sample_df = hash_sample(valid_labels_df, max_rows, "doc_id", "domain")
    train_df = (
        ensure_parallelism(docs)
        .select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sample_df), "doc_id")
    )
    counts_df = (
        train_df.select(
            "domain",
            posexplode_outer(split_on_whitespace(col("text"))).alias("place", "word"),
        )
        .groupBy("domain", _hash_bucket(col("word"), n_buckets).alias("bucket"))
        .agg(F.count("word"), count_if(zeroifnull("place") == 0))
    )
    word_counts, doc_counts = {}, {}
    for name, bucket, n_words, n_documents in counts_df.collect() or [(None, 0, 0, 1)]:
        word_counts.setdefault(name, [1] * n_buckets)[bucket] += n_words
        doc_counts[name] = doc_counts.get(name, 0) + n_documents
    classes = [name for name in (*domains, None) if name in word_counts]
    return DomainClassifier(
        classes,
        _log_proportions([doc_counts[name] for name in classes]),
        [_log_proportions(word_counts[name]) for name in classes],
    )


def compute_sampling_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    mixture: Mixture,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Fit each document's sampling rate and stochastically round it to a copy count.

    Returns one row per input row with the ``keep`` columns, ``n_tokens`` (word count), ``posteriors`` (in classifier
    order), the most likely ``domain`` (the first on a tie), ``rate`` and ``n_copies``. Domains without a weight are
    unconstrained, and weights of domains unknown to the classifier are redistributed among the rest. If the targets
    are unreachable, fitting stops when the loss plateaus and a ``MixtureTargetError`` warning reports the token counts.

    Null or empty text has no tokens and falls back to the priors. Long text is never truncated. Duplicate rows each
    count, and get the same rate and copy count. Rows with a null id are sampled by a hash of their text. Empty input
    returns an empty result. Other columns are ignored, and output columns overwrite ``keep`` columns of the same name.
    """
    classified_df = stored(_classify_documents(docs, classifier, mixture.seed, keep))
    domain_names = array(*(lit(name).cast("string") for name in classifier.domains))
    predicted_domain = element_at(
        domain_names, array_position("posteriors", array_max("posteriors")).cast("int")
    )
    rates_df = _sample_copy_counts(
        classified_df,
        _fit_gradient_steps(classified_df, classifier.domains, mixture),
        mixture,
    ).withColumn("domain", predicted_domain)
    return unpack_passthrough_columns(
        rates_df, ["n_tokens", "posteriors", "domain", "rate", "n_copies"]
    )


def mix_documents(
    docs: DataFrame, classifier: DomainClassifier, mixture: Mixture
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated ``n_copies`` times as given by ``compute_sampling_rates``.

    Documents are classified again during sampling to avoid materialising or shuffling their text.
    """
    steps = _fit_gradient_steps(
        stored(_classify_documents(docs, classifier, mixture.seed, ["doc_id"])),
        classifier.domains,
        mixture,
    )
    copy_counts_df = _sample_copy_counts(
        _classify_documents(docs, classifier, mixture.seed, docs.columns),
        steps,
        mixture,
    )
    return copy_counts_df.select(
        "row", explode(array_repeat(lit(True), col("n_copies")))
    ).select("row.*")


def _classify_documents(
    docs: DataFrame, classifier: DomainClassifier, seed: int, keep: Sequence[str]
) -> DataFrame:
    classification = evaluate_once(
        split_on_whitespace(text_or_empty()),
        lambda words: struct(
            size(words).cast("long").alias("n_tokens"),
            classifier.posteriors(words).alias("posteriors"),
        ),
    )
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(seed), *document_key().values()), 11) / 2**53
    )
    return ensure_parallelism(docs).select(
        pack_passthrough_columns(keep),
        uniform_draw.alias("draw"),
        inline(array(classification)),
    )


def _sample_copy_counts(
    classified_df: DataFrame, steps: Sequence[Sequence[float]], mixture: Mixture
) -> DataFrame:
    rates_df = classified_df.withColumn("rate", _sampling_rate(steps, mixture.max_rate))
    return rates_df.withColumn("n_copies", floor(col("rate") + col("draw")).cast("int"))


def _fit_gradient_steps(
    classified_df: DataFrame, domains: Sequence[str | None], mixture: Mixture
) -> list[list[float]]:
    """Minimise the sum of ``(expected - target) ** 2 / available`` over domains by gradient descent from rate 1.

    With documents weighted by token count, each document's gradient is the dot product of its posterior and a vector
    shared by all documents. Each step therefore costs one aggregation, and only that vector is stored. A step size of
    1 is always safe but converges slowly for similar domains, so the step size is estimated from the curvature along
    the previous step (Barzilai and Borwein, 1988), with backtracking if the loss does not decrease.
    """
    expected = available = _evaluate_steps(
        classified_df, [], len(domains), mixture.max_rate
    )[0]
    weights = {
        k: mixture.weights[name]
        for k, name in enumerate(domains)
        if name in mixture.weights and available[k]
    }
    budget = (
        sum(available[k] for k in weights) if mixture.tokens is None else mixture.tokens
    )
    targets = {
        k: budget * weight / (sum(weights.values()) or 1)
        for k, weight in weights.items()
    }
    tolerances = {
        k: mixture.tolerance * (target or available[k]) for k, target in targets.items()
    }

    def squared_distance(
        totals: Sequence[float], reference: Sequence[float] | Mapping[int, float]
    ) -> float:
        return sum((totals[k] - reference[k]) ** 2 / available[k] for k in targets)

    steps, step_size, losses = [], 1.0, [squared_distance(expected, targets)]
    while unmet_targets := [
        k for k in targets if abs(expected[k] - targets[k]) > tolerances[k]
    ]:
        has_plateaued = (
            len(steps) >= PLATEAU_STEPS
            and losses[-1] >= PLATEAU_SHARE * losses[-1 - PLATEAU_STEPS]
        )
        if has_plateaued or len(steps) >= mixture.max_steps:
            messages = (
                f"{domains[k]} gets {expected[k]:.0f} tokens instead of {targets[k]:.0f}"
                for k in unmet_targets
            )
            warnings.warn("; ".join(messages), MixtureTargetError, stacklevel=3)
            break
        step = [
            step_size * (total - targets[k]) / available[k] if k in targets else 0.0
            for k, total in enumerate(expected)
        ]
        new_expected, step_sq_norm = _evaluate_steps(
            classified_df, [*steps, step], len(domains), mixture.max_rate
        )
        if step_size > 1 and squared_distance(new_expected, targets) >= losses[-1]:
            step_size = max(1.0, step_size / 4)
            continue
        step_size = max(
            1.0, step_sq_norm / (squared_distance(new_expected, expected) or math.inf)
        )
        steps, losses, expected = (
            [*steps, step],
            [*losses, squared_distance(new_expected, targets)],
            new_expected,
        )
    return steps


def _evaluate_steps(
    classified_df: DataFrame, steps: list[list[float]], n_domains: int, max_rate: float
) -> tuple[list, float]:
    """Return the expected tokens per domain after ``steps`` and the token-weighted squared norm of the last step."""
    rates_df = classified_df.withColumns(
        {
            "rate": _sampling_rate(steps, max_rate),
            "before": _sampling_rate(steps[:-1], max_rate),
        }
    )
    totals = (
        F.sum(col("n_tokens") * col("rate") * col("posteriors")[k])
        for k in range(n_domains)
    )
    step_sq_norm = F.sum(col("n_tokens") * (col("rate") - col("before")) ** 2)
    return rates_df.agg(array(*map(zeroifnull, totals)), step_sq_norm).first()


def _sampling_rate(steps: Sequence[Sequence[float]], max_rate: float) -> Column:
    """Return a document's sampling rate after applying ``steps``, clipping to ``[0, max_rate]`` after each one."""

    def apply_step(rate: Column, step: Column) -> Column:
        gradient = sum(col("posteriors")[k] * step[k] for k in range(len(steps[0])))
        return least(lit(float(max_rate)), greatest(lit(0.0), rate - gradient))

    initial_rate = lit(min(1.0, float(max_rate)))
    steps_array = from_json(lit(json.dumps(steps)), "array<array<double>>")
    return aggregate(steps_array, initial_rate, apply_step) if steps else initial_rate


def _hash_bucket(word: Column, n_buckets: int) -> Column:
    return pmod(F.hash(word), lit(n_buckets))


def _array_literal(values: Sequence[float]) -> Column:
    """Build a constant array, passed to Spark as a single string instead of one literal per element."""
    return split(lit(" ".join(f"{value:.7g}" for value in values)), " ").cast(
        "array<double>"
    )


def _sum_at_indices(values: Column, indices: Column) -> Column:
    return aggregate(indices, lit(0.0), lambda acc, i: acc + values[i])


def _softmax(logits: Column) -> Column:
    def normalise(weights: Column) -> Column:
        return transform(
            weights,
            lambda weight: weight
            / aggregate(weights, lit(0.0), lambda acc, x: acc + x),
        )

    return evaluate_once(
        transform(logits, lambda logit: exp(logit - array_max(logits))), normalise
    )


def _log_proportions(counts: Sequence[int]) -> list[float]:
    total = sum(counts)
    return [math.log(count / total) for count in counts]

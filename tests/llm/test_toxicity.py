from random import Random

import numpy as np
import pyarrow as pa
import pytest

from runloom.llm import convolution
from runloom.llm.convolution import (
    NetworkConfig,
    Network,
    hash_words,
    loss_gradients,
    train_network,
)
from runloom.llm.toxicity import (
    SampleLimits,
    fit_toxicity_classifier,
    flag_toxic,
    tune_language_thresholds,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import collect_sorted

LABELS_SCHEMA = "doc_id long, toxic int"
SMALL_ARCHITECTURE = NetworkConfig(bucket_bits=16)

# Made-up words used as placeholders for insults.
INSULTS = ["blorg", "Quxxy", "zimzam!", "VRAK"]


def generate_labelled_texts(rng, count):
    for i in range(count):
        words = generate_prose(rng, rng.randint(10, 200)).split()
        for insult in rng.sample(INSULTS, 2) if i % 5 == 0 else []:
            words.insert(rng.randint(0, len(words)), insult)
        yield " ".join(words), int(i % 5 == 0)


def random_network():
    rng = np.random.default_rng(0)
    return Network(
        *(
            rng.normal(0, 0.5, shape).astype(np.float32)
            for shape in [(64, 2), (6, 4), 4, 4, 1]
        )
    )


def test_classifies_held_out_texts_including_trailing_insults(spark):
    rng = Random(0)
    long_text = generate_prose(rng, 50_000)
    texts, true_labels = zip(
        *generate_labelled_texts(rng, 500),
        (long_text, 0),
        (f"{long_text} blorg,vrak", 1),
    )
    docs = with_clashing_columns(documents(spark, [*texts, *EDGE_CASE_TEXTS]))
    labels = spark.createDataFrame(
        [*enumerate(true_labels[:400]), (0, 1), (None, 1), (401, None)], LABELS_SCHEMA
    )
    network = fit_toxicity_classifier(
        docs, labels, limits=SampleLimits(documents=250), shape=SMALL_ARCHITECTURE
    )
    scores = [
        score
        for _, score in collect_sorted(
            flag_toxic(docs, labels, network), "doc_id", "score"
        )
    ]
    assert [score >= 0.7 for score in scores[400:]] == [
        *true_labels[400:],
        *[0] * len(EDGE_CASE_TEXTS),
    ]


def test_gradients_match_finite_differences():
    network = random_network()
    texts = pa.array(["one two three four five", "", "six one"])
    labels = np.array([1, 0, 0])
    buckets, codes, counts = hash_words(texts, 6)
    layer_grads, active_buckets, bucket_grads = loss_gradients(
        network, np.split(buckets[codes], np.cumsum(counts)[:-1]), labels
    )
    embedding_grads = np.zeros_like(network.embeddings)
    embedding_grads[active_buckets] = bucket_grads

    def compute_perturbed_loss(weights, index, delta):
        weights[index] += delta
        scores = network.probabilities(texts).to_numpy()
        weights[index] -= delta
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for weights, gradient in zip(
        vars(network).values(), [embedding_grads, *layer_grads]
    ):
        loss_diffs = [
            compute_perturbed_loss(weights, index, 1e-3)
            - compute_perturbed_loss(weights, index, -1e-3)
            for index in np.ndindex(weights.shape)
        ]
        assert gradient.ravel() == pytest.approx(np.divide(loss_diffs, 2e-3), abs=2e-3)


def test_forward_pass_matches_reference_implementation(monkeypatch):
    def compute_reference_score(text):
        buckets, codes, _ = hash_words(pa.array([text]), 6)
        padding = [np.zeros(2)]
        vectors = (
            padding * 2
            + [
                sum(network.embeddings[bucket] for bucket in buckets[code])
                for code in codes
            ]
            + padding * 3
        )
        logit = network.output_bias[0]
        for weights, bias, output_weight in zip(
            network.filters.T, network.filter_bias, network.output
        ):
            responses = [
                np.concatenate(vectors[start : start + 3]) @ weights
                for start in range(len(vectors) - 2)
            ]
            logit += output_weight * max(max(responses) + bias, 0)
        return 1 / (1 + np.exp(-logit))

    monkeypatch.setattr(convolution, "WINDOWS_AT_ONCE", 5)
    network = random_network()
    texts = [*EDGE_CASE_TEXTS[1:], generate_prose(Random(0), 40)]
    assert network.probabilities(pa.array(texts)).to_pylist() == pytest.approx(
        list(map(compute_reference_score, texts)), abs=1e-6
    )


def test_network_learns_word_order():
    rng = Random(3)
    labels = np.arange(2500) % 2
    texts = []
    for label in labels:
        words = generate_prose(rng, rng.randint(10, 200)).split()
        words.insert(
            rng.randint(0, len(words)), "blorg vrak" if label else "vrak blorg"
        )
        texts.append(" ".join(words))
    buckets, codes, counts = hash_words(
        pa.array(texts[:2000]), NetworkConfig.bucket_bits
    )
    network = train_network(
        np.split(buckets[codes], np.cumsum(counts)[:-1]), labels[:2000]
    )
    assert (
        np.mean(
            (network.probabilities(pa.array(texts[2000:])).to_numpy() >= 0.7)
            == labels[2000:]
        )
        > 0.95
    )


def test_score_is_independent_of_other_texts_in_batch():
    network = random_network()
    texts = ["one", "", "two three", "four five six seven", ""]
    unbatched_scores = [
        network.probabilities(pa.array([text]))[0].as_py() for text in texts
    ]
    assert network.probabilities(pa.array(texts)).to_pylist() == pytest.approx(
        unbatched_scores
    )


def test_tuned_thresholds_separate_classes_per_language(spark):
    scores = {"shy": (0.105, 0.405), "plain": (0.1, 0.9), "loud": (0.805, 0.95)}
    rows = [
        (lang, score, label)
        for lang, class_scores in scores.items()
        for label, score in enumerate(class_scores)
    ] * 10
    rows += [("rare", 0.2, 1), ("rare", 0.1, 0)]
    labelled = spark.createDataFrame(rows, "lang string, score double, label int")
    assert collect_sorted(tune_language_thresholds(labelled, default=0.7)) == [
        ("loud", 0.81),
        ("plain", 0.7),
        ("shy", 0.4),
    ]


def test_handles_missing_labels_nulls_duplicates_and_empty_input(spark):
    docs = spark.createDataFrame(
        [(1, "text", "en", None)] * 2 + [(None,) * 4], DOCUMENTS_SCHEMA
    )
    labels = spark.createDataFrame([], LABELS_SCHEMA)
    network = fit_toxicity_classifier(docs.limit(0), labels, shape=SMALL_ARCHITECTURE)
    assert (
        collect_sorted(flag_toxic(docs, labels, network))
        == [(None, 0.5, 0.7, False)] + [(1, 0.5, 0.7, False)] * 2
    )
    assert flag_toxic(docs.limit(0), labels, network).count() == 0

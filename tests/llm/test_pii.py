"""All names, addresses, numbers and credentials in these tests are synthetic."""

import math
import subprocess
import sys
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import col, lit

from runloom.llm import pii_tagger
from runloom.llm.pii import find_pii, fit_tagger, mask_pii
from runloom.llm.pii_examples import generate_synthetic_examples
from runloom.llm.pii_patterns import pattern_spans
from runloom.llm.semi_crf import OUTSIDE_LABEL, Lattice, Segment, SemiCrf
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import collect_sorted

FRAGMENTS = [
    *"a@.-+ ()1",
    "25",
    "256",
    "a@b.c",
    "1.2.3.4",
    "4111 1111 1111 1111",
    "+1 (555) 555-0100",
    "é",
    "٣",
]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(0)
    return fit_tagger(
        with_clashing_columns(
            documents(
                spark,
                [*EDGE_CASE_TEXTS, *(generate_prose(rng, 60) for _ in range(300))],
            )
        )
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_pattern_spans_match_brute_force(text):
    assert pattern_spans(text) == brute_force.find_pattern_spans(text)


def test_patterns_handle_long_character_runs_without_rescanning():
    assert pattern_spans(f"{'a' * 300_000} @ {'0' * 300_000} {'0' * 5000}1.2.3.4") == [
        ("ip", 600_004, 605_011)
    ]


def segmentations(is_candidate, n_labels, first=0):
    if first == len(is_candidate):
        yield []
    for last in range(first, min(first + is_candidate.shape[1], len(is_candidate))):
        for label in range(n_labels):
            if (
                is_candidate[last, last - first]
                if label != OUTSIDE_LABEL
                else last == first
            ):
                yield from (
                    [(first, last, label), *rest]
                    for rest in segmentations(is_candidate, n_labels, last + 1)
                )


@pytest.mark.parametrize("seed", range(20))
def test_dynamic_programming_matches_exhaustive_enumeration(seed):
    rng = np.random.default_rng(seed)
    is_candidate = (rng.random((6, 3)) < 0.7) & np.tri(6, 3, dtype=bool)
    lattice = Lattice(is_candidate, rng.integers(20, size=(is_candidate.sum(), 2)))
    model = SemiCrf(rng.normal(size=(20, 3)), rng.normal(size=(3, 3)))
    model.transitions[OUTSIDE_LABEL, OUTSIDE_LABEL] = 0
    scores = model.scores(lattice)
    paths = list(segmentations(is_candidate, 3))
    path_transitions = [
        list(pairwise([OUTSIDE_LABEL, *(label for _, _, label in path), OUTSIDE_LABEL]))
        for path in paths
    ]
    weights = [
        math.exp(
            sum(scores[last, last - first, label] for first, last, label in path)
            + sum(model.transitions[pair] for pair in pairs)
        )
        for path, pairs in zip(paths, path_transitions)
    ]
    expected_segments = np.zeros(scores.shape)
    expected_transitions = np.zeros((3, 3))
    for path, pairs, weight in zip(paths, path_transitions, weights):
        np.add.at(expected_transitions, tuple(zip(*pairs)), weight / sum(weights))
        for first, last, label in path:
            expected_segments[last, last - first, label] += weight / sum(weights)

    actual_segments, actual_transitions = model.marginals(scores[None])
    assert actual_segments[0] == pytest.approx(
        expected_segments
    ) and actual_transitions == pytest.approx(expected_transitions)
    for threshold in (model.floor(), [math.inf, -100, -100]):
        indices = np.argwhere(scores > threshold).tolist()
        scored_segments = sorted(
            (Segment(last - offset, last, label), scores[last, offset, label])
            for last, offset, label in indices
        )
        assert model.best_segments(scored_segments) == [
            segment
            for segment in paths[np.argmax(weights)]
            if segment[2] != OUTSIDE_LABEL
        ]


def test_predicts_exact_spans_and_types_for_unseen_entities_in_another_language(tagger):
    rng = Random(1)
    examples = list(
        generate_synthetic_examples(
            [generate_prose(rng, 30, "fr").split() for _ in range(100)], 600, seed=1
        )
    )
    is_correct = [tagger.spans([text], [[]]) == [spans] for text, spans in examples]
    assert np.mean(is_correct[::2]) > 0.9 and np.mean(is_correct[1::2]) > 0.97


def test_detects_pii_in_handwritten_sentences_without_requiring_cue_words(tagger):
    annotated_texts = [
        "Please contact <John Smith> if anything is unclear.",
        "Yesterday <Maria Okonkwo> resigned from the board.",
        "The prize went to <Peter Vandermolen> and nobody else.",
        "<Susan Ferreira> wrote the first draft.",
        "We spoke with Mrs. <Abernathy> about the lease.",
        "A parcel for <Tomoko Ishida> is waiting downstairs.",
        "The detective rented <221B Baker Street> for years.",
        "Our office moved from <48 Willow Lane> last spring.",
        "Deliveries go to <1700 North Harbor Boulevard> on weekdays.",
        "export PASSWORD=<hunterTwo> before you start",
        "the file had token: <9f8e7d6c5b4a39281706> in it",
        "You can ring the shop on <(415) 555-0132> until six.",
        "The number on the form was <078-05-1120> in blue ink.",
        "The patient was born on <1984-03-17> in a small town.",
        "Wire the rent to <DE89 3704 0044 0532 0130 00> by Friday.",
        "Mail <sam [at] sample [dot] org> with questions.",
    ]
    clean_texts = [
        "Dear Customer, your order has shipped.",
        "The United Nations met in New York on 12 March.",
        "See section 4.2 on page 117 for the 3 main results.",
        "Please contact support if the password is lost.",
        "The river is 1230 km long and drains 185000 square km.",
        "12 345 6 7890 23 45 678 9 1011 12",
        "Python 3.12 added the type statement in 2023.",
    ]
    texts = [
        text.replace("<", "").replace(">", "") for text in annotated_texts + clean_texts
    ]
    detected = [
        [span[1:] for span in spans] for spans in tagger.spans(texts, [[]] * len(texts))
    ]
    is_correct = [
        spans == [(text.index("<"), text.index(">") - 1)]
        for text, spans in zip(annotated_texts, detected)
    ]
    assert (
        np.mean(is_correct) > 0.8
        and is_correct[0]
        and is_correct[6]
        and is_correct[9]
        and not any(detected[len(annotated_texts) :])
    )


def test_spans_are_independent_of_batching_and_chunk_boundaries(monkeypatch, tagger):
    texts = [text for text, _ in generate_synthetic_examples([], 100, seed=2)]
    unbatched_spans = [tagger.spans([text], [[]])[0] for text in texts]
    monkeypatch.setattr(pii_tagger, "TOKENS_AT_ONCE", 7)
    assert tagger.spans(texts, [[]] * len(texts)) == unbatched_spans


def test_pickled_tagger_runs_without_package_installed(tagger, tmp_path):
    program = "import pickle, sys; sys.modules['runloom'] = None; assert pickle.load(sys.stdin.buffer)(['a'], [[]])"
    subprocess.run(
        [sys.executable, "-c", program],
        input=cloudpickle.dumps(tagger.spans),
        cwd=tmp_path,
        check=True,
    )


def test_find_pii_combines_pattern_and_model_spans_without_false_positives(
    spark, tagger
):
    pii_text = "😀 write to Dr. Ada Quill at ada@example.org or use password=3f9a0c1d2e4b5a6978 from 10.0.0.1 today"
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "Licensed under the Apache License, Version 2.0.\nThe end",
        "4111 1111 1111 1112 at 300.1.1.1",
    ]
    long_text = generate_prose(Random(2), 250_000)
    texts = [f"{long_text} and {pii_text}", pii_text, *clean_texts]
    single_partition_df = documents(spark, texts).coalesce(1)
    detected = [
        spans
        for _, spans in collect_sorted(
            single_partition_df.select("doc_id", find_pii(col("text"), tagger))
        )
    ]
    expected = {
        "email": "ada@example.org",
        "ip": "10.0.0.1",
        "name": "Ada Quill",
        "secret": "3f9a0c1d2e4b5a6978",
    }
    for text, spans in zip(texts[:2], detected):
        assert [(kind, text[start:end]) for kind, start, end in spans] == list(
            expected.items()
        )
    assert detected[2:] == [()] * len(clean_texts)


def test_masking_merges_overlaps_and_preserves_rows_and_columns(spark, tagger):
    docs = documents(
        spark,
        ["é to me@10.0.0.1 or +1 (555) 555-0100.", None, "", "plain"],
        lang=None,
        source=None,
    )
    docs = with_clashing_columns(docs.union(docs).withColumn("n_chars", lit(0)))
    masked = mask_pii(docs, tagger)
    expected = [
        (0, "é to [EMAIL] or [PHONE].", 24),
        (1, None, None),
        (2, "", 0),
        (3, "plain", 5),
    ]
    assert masked.columns == docs.columns
    assert collect_sorted(masked, "doc_id", "text", "n_chars") == [
        row for row in expected for _ in range(2)
    ]
    assert (
        mask_pii(docs.limit(0), fit_tagger(docs.limit(0), n_examples=50)).count() == 0
    )

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runloom.llm.repeats import remove_duplicate_substrings
from runloom.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import collect_sorted

repetitive_bytes = st.lists(
    st.tuples(
        st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=5),
        st.integers(1, 150),
    ),
    max_size=5,
).map(
    lambda parts: b"".join(bytes(pattern) * n_repeats for pattern, n_repeats in parts)
)


def assert_equals_brute_force(result, texts, min_bytes):
    actual = [
        (bytes(row.kept), list(map(tuple, row.removed_spans)))
        for row in result.orderBy("doc_id").collect()
    ]
    assert actual == brute_force.remove_repeated_spans(texts, min_bytes)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=150, deadline=None, database=None)
@given(repetitive_bytes, st.sampled_from([3, 50, 10_000]))
def test_sorted_buckets_concatenate_to_suffix_array(text, bucket_size):
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).sorted_buckets(
        np.arange(len(text)), bucket_size
    )
    assert [start for bucket in buckets for start in bucket] == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_substring_deduplication_matches_brute_force(spark):
    rng = Random(0)
    passage = generate_prose(rng, 70, "fr")
    long_text = generate_prose(rng, 25_000)
    at_threshold = "".join(rng.choices("abcdefgh", k=100))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_prose(rng, 30)} {passage} {generate_prose(rng, 30)}"
            for _ in range(5)
        ),
        *(
            at_threshold,
            at_threshold[:99],
            at_threshold,
            f"1{at_threshold}2{at_threshold}{at_threshold}",
            at_threshold[:50],
            at_threshold[50:],
        ),
        *("x" * 100, "x" * 101, "ab" * 400, "é" * 60, "\0" * 250),
        long_text,
        long_text[:40_000] + "changed" + long_text[40_000:],
    ]
    assert_equals_brute_force(
        remove_duplicate_substrings(with_clashing_columns(documents(spark, texts))),
        texts,
        100,
    )


@pytest.mark.parametrize("min_bytes", [8, 21, 64])
def test_matches_brute_force_with_frequent_anchors_and_small_blocks(spark, min_bytes):
    rng = Random(min_bytes)
    phrases = [
        "".join(rng.choices("ab", k=rng.randint(1, min_bytes))) for _ in range(6)
    ]
    texts = ["".join(rng.choices(phrases, k=rng.randint(0, 12))) for _ in range(80)]
    assert_equals_brute_force(
        remove_duplicate_substrings(documents(spark, texts), min_bytes, block_pieces=8),
        texts,
        min_bytes,
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_prose(Random(1), 40)
    docs = spark.createDataFrame(
        [(doc_id, text, None, None) for doc_id in (None, 7, -3, -3)], DOCUMENTS_SCHEMA
    )
    assert collect_sorted(remove_duplicate_substrings(docs), "doc_id", "kept") == [
        (None, b"")
    ] + [(-3, text.encode())] * 2 + [(7, b"")]
    assert remove_duplicate_substrings(docs.limit(0)).count() == 0


def test_large_periodic_texts_retain_only_first_period(spark):
    size = 8_000_000
    docs = spark.range(2).selectExpr(
        "id as doc_id", f"repeat(if(id = 0, '  ', 'ab'), {size // 2}) as text"
    )
    actual = collect_sorted(
        remove_duplicate_substrings(docs), "doc_id", "kept", "removed_spans"
    )
    assert actual == [(0, b" ", ((1, size),)), (1, b"ab", ((2, size),))]

from itertools import product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from runloom.llm import periodic
from runloom.llm.periodic import (
    Run,
    find_periodic_runs,
    collapse_runs,
    most_repeated_run,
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

NESTED_REPEATS = st.recursive(
    st.text("abc", min_size=1, max_size=5),
    lambda children: st.builds(
        lambda parts, n: ("".join(parts) * n)[:300],
        st.lists(children, max_size=3),
        st.integers(1, 6),
    ),
)


def assert_all_runs_detected(words):
    for min_words, min_block_size in ((6, 4), (4, 2)):
        detected = [
            run
            for run in find_periodic_runs(words, min_block_size)
            if run.length >= max(min_words, 4 * run.period)
        ]
        assert sorted(detected) == sorted(
            brute_force.periodic_runs(words, min_words)[0]
        )


def test_detects_runs_in_all_short_binary_sequences():
    for words in product("ab", repeat=13):
        assert_all_runs_detected(words)


@settings(max_examples=400, deadline=None)
@given(NESTED_REPEATS)
def test_detects_nested_runs(words):
    assert_all_runs_detected(words)


def test_detects_shortest_run_of_each_period_at_any_offset():
    for period, start in product(range(2, 36), range(33)):
        for pattern in (
            range(period),
            [0] * (period - 1) + [1],
            [i % 3 for i in range(period - 1)] + [3],
        ):
            assert Run(start, 4 * period, period) in find_periodic_runs(
                [*range(-start, 0), *[*pattern] * 4, -1], 4
            )


def test_run_is_emitted_at_first_mismatching_word():
    words = iter("x" + "abc" * 5 + "yz")
    assert next(find_periodic_runs(words)) == Run(1, 15, 3) and list(words) == ["z"]


@pytest.mark.parametrize(
    "words", ["a" * 40_000, ("a" * 9_999 + "b") * 4, ("ab" * 3_000 + "a") * 6], ids=len
)
def test_comparison_count_is_bounded_for_long_runs(monkeypatch, words):
    calls, advance = [], periodic.BlockMatcher.advance
    monkeypatch.setattr(
        periodic.BlockMatcher,
        "advance",
        lambda matcher, position: calls.append(position) or advance(matcher, position),
    )
    assert any(run.length == len(words) for run in find_periodic_runs(words, 4))
    assert len(calls) < 20 * len(words)


def test_collapse_runs_matches_brute_force(spark):
    rng = Random(0)
    repetitive_texts = [
        f"{generate_prose(rng, 30)} {(generate_prose(rng, n) + ' ') * 5}{generate_prose(rng, 9)}"
        for n in (1, 2, 7, 33)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "é é é é é é 😀 " * 4,
        generate_prose(rng, 500),
    ]
    expected = (brute_force.periodic_runs(brute_force.words(text)) for text in texts)
    assert collect_sorted(collapse_runs(documents(spark, texts))) == [
        (doc_id, tuple(runs), " ".join(retained_words))
        for doc_id, (runs, retained_words) in enumerate(expected)
    ]


def test_processes_very_long_text_without_truncation(spark):
    text = "one two " * 400_000 + "end " * 6
    assert collect_sorted(collapse_runs(documents(spark, [text]))) == [
        (0, ((0, 800_000, 2), (800_000, 6, 1)), "one two end")
    ]


def test_most_repeated_run_returns_first_on_tie(spark):
    result = collapse_runs(
        documents(spark, ["a b " * 6 + "c " * 6, "a b " * 6 + "c " * 7, "no runs"])
    )
    top_runs = result.select("doc_id", most_repeated_run(col("runs")))
    assert collect_sorted(top_runs) == [(0, (0, 12, 2)), (1, (12, 7, 1)), (2, None)]


def test_handles_duplicate_rows_null_ids_clashing_columns_and_empty_input(spark):
    docs = spark.createDataFrame([(None, "a " * 6, None, None)] * 2, DOCUMENTS_SCHEMA)
    docs = with_clashing_columns(docs).withColumns({"runs": lit(1), "found": lit(2)})
    assert (
        collect_sorted(collapse_runs(docs, keep=["doc_id", "found", "runs"]))
        == [(None, 2, ((0, 6, 1),), "a")] * 2
    )
    assert collect_sorted(collapse_runs(documents(spark, []))) == []
    with pytest.raises(ValueError, match="min_repeats"):
        collapse_runs(docs, min_repeats=3)

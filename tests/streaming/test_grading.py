"""Tests for the stream-stream join of model calls and their verdicts."""

import pytest
from pyspark.sql import functions as F

from runloom.sources.tables import read_table
from runloom.streaming.grading import stream_grading
from tests.support import at, collect_sorted


def make_event(line_no, seconds, sample_id, event_type, **data):
    line = {"sample_id": sample_id, "type": event_type, "data": data}
    return {"run_id": "run", "line_no": line_no, "logged_at": at(seconds), "line": line}


def call(line_no, seconds, sample_id):
    return make_event(line_no, seconds, sample_id, "sampling", usage_total_tokens=500)


@pytest.fixture
def deliver(spark, tables, feed, store):
    """Feed log lines to the grading job, with a 30-second watermark delay and a 10-second verdict timeout."""
    runs = read_table(
        spark,
        tables(runs=[{"run_id": "run", "config": {"model": {"name": "tiny"}}}]),
        "runs",
    )
    return feed(
        "eval_log",
        lambda lines: stream_grading(lines, runs, store, 30, 10, (("tiny", 4.0),)),
        True,
    )


def test_emits_each_call_once_and_evicts_join_state(
    spark, deliver, store, crashing_at, state_of
):
    def count_state_rows(side):
        reader = spark.read.format("statestore").options(operatorId=1, joinSide=side)
        return reader.load(f"{store.root}/_checkpoints/grading").count()

    deliver(
        call(1, 100, "on the deadline"),
        call(2, 100, "overdue"),
        make_event(3, 101, "graded too early", "match", correct=True),
        call(4, 102, "graded too early"),
        make_event(7, 106, "overtaken", "match", correct=True),
        {"run_id": "run", "line_no": 8, "logged_at": at(107), "line": '{"cut off'},
    )
    assert store.read("settled_calls").isEmpty() and (
        count_state_rows("left"),
        count_state_rows("right"),
    ) == (3, 2)
    with crashing_at("settled_calls"):
        deliver(
            call(0, 20, "beyond the delay"),
            call(1, 100, "on the deadline"),
            call(5, 103, "overtaken"),
            make_event(6, 103, "overtaken", "metrics", choice="N"),
            make_event(9, 110, "on the deadline", "match", correct=True),
            make_event(10, 110.000001, "overdue", "match", correct=True),
        )
    deliver({"logged_at": at(200)})
    assert collect_sorted(
        store.read("settled_calls").drop("run_id", "tokens", "model")
    ) == [
        ("graded too early", 4, None, None, None, 2.0),
        ("on the deadline", 1, 9, True, 10.0, 2.0),
        ("overdue", 2, None, None, None, 2.0),
        ("overtaken", 5, 6, False, 0.0, 2.0),
    ]
    assert store.read("stream_progress").agg(
        F.sum("n_received"), F.sum("n_late")
    ).first() == (12, 1)
    assert (
        count_state_rows("left") == count_state_rows("right") == 0
        and state_of("grading").isEmpty()
    )

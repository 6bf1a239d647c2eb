"""Tests that micro-batches avoid unnecessary reads and writes without losing edge-case rows."""

import pytest
from pyspark.errors import StreamingQueryException

from runloom.sources.store import Store
from runloom.sources.tables import read_table
from runloom.streaming import eval_results, metrics
from tests.streaming.test_late_rows import make_log_line, make_points
from tests.support import collect_sorted

# The prompt and the truncated config are synthetic test data.
RUNS = [
    {"run_id": "named", "config": {"model": {"name": "ada"}}},
    {"run_id": "prompted", "config": {"model": {"override_prompt": "Be brief."}}},
    {"run_id": "pinned", "config": {"registry": "evals:v2"}},
    {"run_id": "training", "config": {"epochs": 3}},
    {"run_id": "garbled", "config": '{"model'},
    {"run_id": "bare"},
    {"run_id": None},
    *[{"run_id": "twice"}] * 2,
]


def test_excludes_runs_without_settings_from_static_join(
    spark, tables, feed, store, frames_written
):
    runs = read_table(spark, tables(runs=RUNS), "runs")
    feed(
        "eval_log", lambda stream: eval_results.follow_eval_results(stream, runs, store)
    )
    (run_settings,) = frames_written
    assert collect_sorted(run_settings, "run_id") == [
        ("named",),
        ("pinned",),
        ("prompted",),
        ("twice",),
        ("twice",),
    ]


def test_includes_answers_regardless_of_run_config(spark, tables, feed, store):
    runs = read_table(spark, tables(runs=RUNS), "runs")
    deliver = feed(
        "eval_log", lambda stream: eval_results.follow_eval_results(stream, runs, store)
    )
    deliver(
        *(
            {**make_log_line(0, "sampling"), "run_id": run["run_id"]}
            for run in [*RUNS, {"run_id": "unknown"}]
        )
    )
    assert collect_sorted(
        store.read("live_results"),
        "run_id",
        "model",
        "override_prompt",
        "registry_version",
    ) == [
        (None, None, None, None),
        ("bare", None, None, None),
        ("garbled", None, None, None),
        ("named", "ada", None, None),
        ("pinned", None, None, "v2"),
        ("prompted", None, "Be brief.", None),
        ("training", None, None, None),
        *[("twice", None, None, None)] * 2,
        ("unknown", None, None, None),
    ]


def test_writes_metric_batch_once(feed, store, frames_written):
    deliver = feed(
        "metric_history", lambda stream: metrics.follow_metric_history(stream, store)
    )
    deliver(*make_points({0: 1.0, 1: 2.0}))
    assert len(frames_written) == 2, "the delivery to the inbox, and the batch"
    assert collect_sorted(store.read("metric_points"), "step", "value") == [
        (0, 1.0),
        (1, 2.0),
    ]


def test_stores_points_with_nulls_once_despite_crashes_around_commit(
    monkeypatch, feed, store, crashing_at
):
    deliver = feed(
        "metric_history", lambda stream: metrics.follow_metric_history(stream, store)
    )
    points = [
        *make_points({0: None, None: 1.0}),
        {"run_id": None, "step": 0, "value": 2.0},
    ]
    commit = Store._commit

    def commit_and_crash(*args):
        commit(*args)
        raise OSError("crash")

    with crashing_at("metric_points"):
        deliver(*points, *points)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(Store, "_commit", commit_and_crash)
        deliver()
    deliver(*points)
    assert store.last_change("metric_points").isEmpty()
    stored_rows = collect_sorted(store.read("metric_points"), "run_id", "step", "value")
    assert stored_rows == [(None, 0, 2.0), ("run", None, 1.0), ("run", 0, None)]

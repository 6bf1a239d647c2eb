"""Tests for closing records with sharded state, where multiple trials share one state row."""

import math
import random

from runloom.plans.sweeps.trials import read_study
from runloom.streaming import closings
from runloom.streaming.trial_events import build_run_events
from tests.streaming.test_allowed_delay import make_finished_run, make_heartbeat, report
from tests.support import at, collect_sorted

SWEEPS = [{"sweep_id": "s", "metric": "loss", "goal": "minimize"}]


def test_sharded_processing_matches_per_trial_processing():
    rng = random.Random(8)
    values = [*map(float, range(20)), math.nan]
    events = [
        (t, rng.random() < 0.1, rng.choice("abcde"), t, rng.choice(values), 1)
        for t in range(600)
    ]
    records, state = [], None
    for start in range(0, 700, 50):
        rows, state, _ = closings.advance_shard(
            9, 0, state, events[start : start + 50], start + 49
        )
        records += rows
    events_by_run = {
        run_id: [event[:2] + event[3:] for event in events if event[2] == run_id]
        for run_id in "abcde"
    }
    expected = [
        row
        for run_id, run_events in events_by_run.items()
        for row in closings.advance_trial(9, run_id, None, run_events, 699).rows
    ]
    assert sorted(records) == sorted(expected) and state is None
    assert {record[1] for record in records} == {"COMPLETE", "PRUNED", "FAIL", "SILENT"}


def test_evicts_finished_and_silent_trials_from_shard_state(
    spark, tables, feed, store, state_of
):
    _, trials = read_study(
        spark,
        tables(
            sweeps=SWEEPS,
            runs=[{"run_id": run_id, "sweep_id": "s"} for run_id in "abc"],
        ),
    )

    def build_writer(*streams):
        return closings.follow_run_closings(
            build_run_events(*streams), trials, store, 10, 100, n_shards=1
        )

    deliver = feed("metric_history runs", build_writer)
    deliver(
        report("a", 1, 3.0),
        report("b", 2),
        report("c", 5),
        make_heartbeat(80),
        runs=[make_finished_run("a", 9)],
    )
    [state_row] = state_of("closings").collect()
    assert sorted(state_row.value.groupState.memory.live) == ["b", "c"]
    deliver(make_heartbeat(500), runs=[make_finished_run("b", 90)])
    expected = [
        ("a", "COMPLETE", at(9), 1, 3.0, 3.0),
        ("b", "COMPLETE", at(90), 1, 1.0, 1.0),
    ]
    assert collect_sorted(store.read("run_closings")) == expected
    assert collect_sorted(store.read("silent_runs"), "run_id", "closed_at") == [
        ("c", at(105))
    ]
    assert state_of("closings").isEmpty()


def test_replay_stores_one_state_row_per_shard(spark, tables, store):
    runs = [{**make_finished_run(f"r{i}", i), "sweep_id": "s"} for i in range(50)]
    config = closings.ClosingConfig(n_deliveries=1, n_shards=2, output_dir=store.root)
    assert (
        closings.stream_run_closings(
            spark, tables(sweeps=SWEEPS, runs=runs), config
        ).count()
        == 50
    )
    first_batch_reader = spark.read.format("statestore").option("batchId", 0)
    assert first_batch_reader.load(f"{store.root}/_checkpoints/closings").count() == 2

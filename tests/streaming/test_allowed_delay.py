"""Tests for watermarked streams: results, late-row dropping, and state eviction."""

import math
import statistics
from collections import defaultdict

import hypothesis
import numpy as np
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runloom.plans.sweeps.trials import read_study
from runloom.sources.tables import read_table
from runloom.streaming import closings, metrics, scheduler, servers
from runloom.streaming.runner import TICKS_PER_DELIVERY, compute_delivery_boundaries
from runloom.streaming.scheduler import PruningRule, SchedulerConfig, advance_study
from runloom.streaming.trial_events import build_run_events
from tests.support import assert_same_rows, at, data_dir, collect_sorted, run_sql

TRIAL_EVENTS_SQL = """
    with trials as (
        select run_id, sweep_id, finished_at, metric, if(goal = 'minimize', 1, -1) as sign
        from runs join sweeps using (sweep_id)
        where metric is not null
    )
    select sweep_id, logged_at, false, run_id, step, value, sign
    from metric_history join trials using (run_id, metric)
    where isfinite(value)
    union
    select sweep_id, finished_at, true, run_id, 0, 0, sign from trials where finished_at is not null
    order by all"""


def expected_closings(
    sweep_id, events, threshold_fn=statistics.median, startup_trials=5
):
    """Return the expected closing records for one sweep, recomputing each threshold from scratch."""
    reports, closed = defaultdict(list), {}
    for time, is_end_event, run_id, _, value, sign in events:
        if run_id in closed:
            continue
        run_values = reports[run_id]
        if is_end_event:
            closed[run_id] = (
                "COMPLETE" if run_values else "FAIL",
                time,
                len(run_values),
                run_values[-1] if run_values else None,
                None,
            )
            continue
        run_values.append(value)
        completed = [
            reports[peer_id]
            for peer_id, record in closed.items()
            if record[0] == "COMPLETE"
        ]
        peers = [
            sign * values[len(run_values) - 1]
            for values in completed
            if len(values) >= len(run_values)
        ]
        if (
            len(completed) >= startup_trials
            and peers
            and min(sign * x for x in run_values) > threshold_fn(peers)
        ):
            closed[run_id] = (
                "PRUNED",
                time,
                len(run_values),
                value,
                sign * threshold_fn(peers),
            )
    return [(run_id, sweep_id, *record) for run_id, record in closed.items()]


@pytest.mark.parametrize("sample", [None, "sf0.01"])
def test_scheduler_matches_reference_implementation(
    spark, settings, odd_folder, sample
):
    input_dir = data_dir(sample) if sample else odd_folder
    events_by_sweep = defaultdict(list)
    for sweep_id, *event in run_sql(TRIAL_EVENTS_SQL, input_dir)[1]:
        events_by_sweep[sweep_id].append(event)
    expected = [
        record
        for sweep in events_by_sweep.items()
        for record in expected_closings(*sweep)
    ]
    with settings({"spark.sql.session.timeZone": "America/New_York"}):
        result = scheduler.stream_sweep_scheduler(
            spark, input_dir, SchedulerConfig(delay_seconds=20 * 86400)
        )
    assert {record[2] for record in expected} == {"PRUNED", "COMPLETE", "FAIL"}
    assert_same_rows(result.collect(), expected)


@hypothesis.settings(max_examples=200, deadline=None, database=None)
@hypothesis.given(
    st.lists(
        st.tuples(st.sampled_from("abcdefgh"), st.integers(-1, 4)),
        min_size=20,
        max_size=60,
    ),
    st.sampled_from([0, 25, 75, 100]),
    st.sampled_from([1, -1]),
    st.integers(0, 60),
)
def test_percentile_pruning_is_independent_of_batch_split(
    raw_events, percentile, sign, split_index
):
    events = [
        (time, value < 0, run_id, time, float(value), sign)
        for time, (run_id, value) in enumerate(raw_events)
    ]
    rule = PruningRule(percentile, startup_trials=1)
    first_result = advance_study(rule, "s", None, events[:split_index], 0)
    records = (
        first_result.rows
        + advance_study(rule, "s", first_result.memory, events[split_index:], 0).rows
    )
    assert records == expected_closings(
        "s", events, lambda peers: np.percentile(peers, percentile), 1
    )


def test_fixed_bounds_prune_without_peer_state():
    values = [("a", 5.0), ("b", 9.5), ("c", 0.5), ("b", 5.0)]
    events = [
        (time, False, run_id, time, value, -1)
        for time, (run_id, value) in enumerate(values)
    ]
    result = advance_study(
        PruningRule(None, 0, 1, 9), "s", None, [*events, (7, True, "a", 0, 0.0, -1)], 0
    )
    verdicts = [
        (run_id, outcome, threshold)
        for run_id, _, outcome, *_, threshold in result.rows
    ]
    assert (
        verdicts == [("b", "PRUNED", 9), ("c", "PRUNED", 1), ("a", "COMPLETE", None)]
        and result.memory[-1] == []
    )


def report(run_id, seconds, value=1.0):
    return {"run_id": run_id, "step": seconds, "value": value, "logged_at": at(seconds)}


def make_heartbeat(seconds):
    return {"logged_at": at(seconds), "probed_at": at(seconds)}


def make_finished_run(run_id, seconds):
    return {"run_id": run_id, "finished_at": at(seconds)}


def n_late(store):
    return store.read("stream_progress").agg(F.sum("n_late")).first()[0]


@pytest.fixture
def feed_trials(spark, tables, feed, store):
    """Set up a job for trials ``a`` to ``d`` of one sweep, with a 10-second watermark delay."""
    runs = [{"run_id": run_id, "sweep_id": "s"} for run_id in "abcd"]
    _, trials = read_study(
        spark,
        tables(
            sweeps=[{"sweep_id": "s", "metric": "loss", "goal": "minimize"}], runs=runs
        ),
    )

    def make_feed(job_fn, *args):
        return feed(
            "metric_history runs",
            lambda *streams: job_fn(
                build_run_events(*streams), trials, store, 10, *args
            ),
            True,
        )

    return make_feed


def test_trial_completed_mid_stream_affects_later_verdicts(
    feed_trials, store, crashing_at, state_of
):
    deliver = feed_trials(scheduler.follow_sweeps, PruningRule(startup_trials=1))
    deliver(
        *map(report, "abcd", (1, 20, 25, 31), (6.0, 2.0, 5.0, 5.0)),
        runs=[make_finished_run("a", 2)],
    )
    assert collect_sorted(store.read("closed_trials"), "run_id") == [("a",)]
    # b's end event arrives after d's report but precedes it in event time, lowering the median from 6 to 4.
    with crashing_at("closed_trials"):
        deliver(
            report("d", 31, 5.0),
            report("d", 32, 0.0),
            report("c", 3, 9.0),
            make_heartbeat(50),
            runs=[make_finished_run("b", 30)],
        )
    deliver(runs=[make_finished_run("d", 45)], metric_history=[make_heartbeat(99)])
    assert collect_sorted(store.read("closed_trials").drop("sweep_id")) == [
        ("a", "COMPLETE", at(2), 1, 6.0, None),
        ("b", "COMPLETE", at(30), 1, 2.0, None),
        ("d", "PRUNED", at(31), 1, 5.0, 4.0),
    ]
    state = state_of("sweep_scheduler").first().value.groupState
    assert (
        state.memory.live == {"c": np.float64(5).tobytes()}
        and not state.waiting
        and n_late(store) == 1
    )


def test_evicts_state_for_closed_and_silent_runs(feed_trials, store, state_of):
    deliver = feed_trials(closings.follow_run_closings, 100)
    deliver(
        report("a", 1, 3.0),
        report("a", 9, 4.0),
        report("b", 2, math.nan),
        report("c", 5),
        runs=[make_finished_run("a", 9)],
    )
    deliver(
        report("a", 4, 2.0),
        report("a", 9, 4.0),
        report("d", 60),
        make_heartbeat(80),
        runs=[make_finished_run("b", 30)] * 2,
    )
    assert collect_sorted(state_of("closings"), "key.run_id") == [("c",), ("d",)]
    deliver(make_heartbeat(500), runs=[make_finished_run("d", 160)])
    assert collect_sorted(store.read("run_closings")) == [
        ("a", "COMPLETE", at(9), 3, 2.0, 4.0),
        ("b", "PRUNED", at(30), 0, None, None),
        ("d", "COMPLETE", at(160), 1, 1.0, 1.0),
    ]
    assert collect_sorted(store.read("silent_runs"), "run_id", "closed_at") == [
        ("c", at(105))
    ]
    assert state_of("closings").isEmpty() and state_of("closings", 1).isEmpty()


def test_replays_hot_key_in_bounded_batches(spark, tables, store):
    history = [
        report("busy", seconds, abs(seconds - 7000.0)) for seconds in range(14_000)
    ]
    runs = [
        {**make_finished_run(run_id, 14_000), "sweep_id": "s"}
        for run_id in ("busy", "idle")
    ]
    input_dir = tables(
        sweeps=[{"sweep_id": "s", "metric": "loss", "goal": "minimize"}],
        runs=runs,
        metric_history=history,
    )
    config = closings.ClosingConfig(
        n_deliveries=1, delay_seconds=100, max_key_rows=5000, output_dir=store.root
    )
    assert collect_sorted(
        closings.stream_run_closings(spark, input_dir, config).drop("closed_at")
    ) == [
        ("busy", "COMPLETE", 14_000, 0.0, 6999.0),
        ("idle", "FAIL", 0, None, None),
    ]
    batch_sizes = [
        size
        for (size,) in collect_sorted(store.read("stream_progress"), "n_received")
        if size
    ]
    assert (
        len(batch_sizes) == 3
        and max(batch_sizes) <= 5000
        and sum(batch_sizes) == 14_002
    )


def test_splits_deliveries_that_exceed_load_limit():
    midpoint = TICKS_PER_DELIVERY
    assert compute_delivery_boundaries({}, 2, 10) == [0, midpoint, 2 * midpoint]
    loads = {1: 6, 2: 4, 5: 1, 7: 99, 9: 3, midpoint - 1: 7, midpoint: 10}
    assert compute_delivery_boundaries(loads, 2, 10) == [
        0,
        5,
        7,
        9,
        midpoint,
        2 * midpoint,
    ]


def test_watermark_bounds_dedup_state_and_late_rows_are_counted(
    feed, store, state_of, caplog
):
    deliver = feed(
        "metric_history",
        lambda stream: metrics.follow_recent_metrics(stream, store, 10),
        True,
    )
    deliver(*(report("a", seconds) for seconds in range(0, 101, 4)))
    deliver(report("a", 100), report("a", 90), report("a", 89), report("a", 0))
    assert collect_sorted(store.read("timely_points"), "step") == [
        (step,) for step in sorted([*range(0, 101, 4), 90])
    ]
    assert state_of("recent_metrics").count() <= 7
    assert collect_sorted(
        store.read("stream_progress").filter("n_received > 0"), "n_received", "n_late"
    ) == [(4, 2), (26, 0)]
    assert "dropped 2 rows" in caplog.text


def test_appends_session_after_watermark_closes_it(
    spark, tables, feed, store, state_of
):
    def make_probes(*times):
        return [
            {
                "probe_id": int(s),
                "run_id": "run",
                "probed_at": at(s),
                "status_code": 199 + int(s),
            }
            for s in times
        ]

    runs = read_table(
        spark, tables(runs=[{"run_id": "run", "job": "suite_checkpoint"}]), "runs"
    )
    deliver = feed(
        "server_probes",
        lambda stream: servers.follow_probe_sessions(stream, runs, store, 40),
        True,
    )
    deliver(*make_probes(0, 30, 45.000001))
    assert store.read("probe_sessions").isEmpty()
    deliver(*make_probes(15, 30, 50), make_heartbeat(90))
    assert collect_sorted(
        store.read("probe_sessions"), "first_probe_id", "n_probes"
    ) == [(0, 3)]
    deliver(*make_probes(35), make_heartbeat(200))
    sessions = servers.summarize_sessions(store.read("probe_sessions")).drop("run_id")
    assert collect_sorted(sessions) == [
        (0, 3, 2, 30.0, None),
        (45, 2, 2, 4.999999, 15.000001),
    ]
    assert state_of("probe_sessions").isEmpty() and n_late(store) == 1

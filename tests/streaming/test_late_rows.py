"""Tests for streaming jobs with in-order, late and duplicate rows, and with mid-batch crashes."""

import json
import math
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from runloom.plans import evals as eval_jobs
from runloom.plans.sweeps import commands
from runloom.plans.sweeps.trials import read_study
from runloom.sources.raw_files import stream_log_chunks
from runloom.sources.scratch import materialize
from runloom.sources.tables import read_table, read_tables
from runloom.streaming import eval_results, evals, metrics, servers, sweeps
from runloom.streaming.runner import build_batch_writer
from runloom.streaming.state import join_static, deduplicate_stream
from tests.support import assert_same_rows, at, collect_sorted

SWEEP = [{"sweep_id": "s", "metric": "loss", "goal": "minimize"}]


def make_points(values_by_step):
    return [
        {"run_id": "run", "step": step, "value": value}
        for step, value in values_by_step.items()
    ]


def test_stores_each_point_once_regardless_of_lateness(feed, store):
    deliver = feed(
        "metric_history", lambda stream: metrics.follow_metric_history(stream, store)
    )
    recent, late = (
        {"run_id": "run", "step": step, "logged_at": at(time)}
        for step, time in enumerate((10**8, 0))
    )
    deliver(recent, recent)
    deliver(recent, late)
    assert collect_sorted(store.read("metric_points"), "step") == [(0,), (1,)]


def test_deduplicates_rows_before_shuffle(spark):
    df = spark.range(0, 3000, 1, 2).selectExpr(
        "if(id < 2990, 0, id) as id", "cast('NaN' as double) as value"
    )
    deduplicated_df = deduplicate_stream(df, ["id"])
    assert_same_rows(
        deduplicated_df.collect(), [(i, math.nan) for i in (0, *range(2990, 3000))]
    )
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange") < plan.index("MapInArrow")


def test_late_nan_updates_closing_record(spark, tables, feed, store):
    _, trials = read_study(
        spark, tables(sweeps=SWEEP, runs=[{"run_id": "run", "sweep_id": "s"}])
    )
    deliver = feed(
        "metric_history",
        lambda stream: metrics.follow_run_lifecycle(stream, trials, store),
    )
    for values, expected_record in [
        ({0: 5.0, 6: 1.0}, ("COMPLETE", 2, 1.0, 1.0)),
        ({4: math.nan, 6: 1.0}, ("PRUNED", 1, 5.0, 5.0)),
        ({2: 7.0, 9: 0.0}, ("PRUNED", 2, 5.0, 7.0)),
    ]:
        deliver(*make_points(values))
        assert collect_sorted(store.read("closing_records")) == [
            ("run", *expected_record)
        ]


def test_pruned_verdict_is_revised_only_by_earlier_steps(spark, tables, feed, store):
    _, trials = read_study(
        spark,
        tables(
            sweeps=SWEEP, runs=[{"run_id": "run", "sweep_id": "s", "state": "running"}]
        ),
    )
    thresholds = spark.createDataFrame(
        [("s", 1, 9.0), ("s", 4, 2.0)], "sweep_id string, step bigint, threshold double"
    )
    deliver = feed(
        "metric_history",
        lambda stream: metrics.stream_pruning(stream, trials, thresholds, store),
    )
    for values, expected_verdict in [
        ({1: 3.0}, (1, 3.0, None)),
        ({4: 8.0}, (4, 3.0, 2.0)),
        ({7: 0.5}, (4, 3.0, 2.0)),
        ({2: 2.0}, (7, 0.5, None)),
    ]:
        deliver(*make_points(values))
        assert collect_sorted(
            store.read("pruning_verdicts"), "step", "best_value", "threshold"
        ) == [expected_verdict]


@pytest.mark.parametrize("n_recent", [1, 100])
def test_streaks_span_batches_and_late_valid_trial_retracts_stop(
    monkeypatch, spark, tables, feed, store, n_recent
):
    monkeypatch.setattr(sweeps, "RECENT_ENDINGS", n_recent)
    history = [{"run_id": "r2", "step": 0, "value": math.nan}]
    static_dfs = read_tables(
        spark, tables(sweeps=SWEEP, metric_history=history), "sweeps", "metric_history"
    )
    deliver = feed(
        "runs",
        lambda stream: sweeps.stream_misconfigured_runs(stream, *static_dfs, store),
    )
    for run_numbers, expected_state, expected_stops in [
        ((1, 3), (2, 2), []),
        ((4,), (3, 3), ["r4"]),
        ((2,), (4, 2), [None]),
        ((5, 6), (5, 3), ["r5"]),
    ]:
        deliver(
            *(
                {"run_id": f"r{n}", "sweep_id": "s", "finished_at": at(n)}
                for n in run_numbers
            )
        )
        assert collect_sorted(store.read("breaker_states"), "n_runs", "streak") == [
            expected_state
        ]
        assert [
            run_id
            for (run_id,) in collect_sorted(store.read("stopped_sweeps"), "run_id")
        ] == expected_stops


def test_late_unknown_command_fails_sweep_and_is_recorded_once_despite_crash(
    feed, store, crashing_at
):
    deliver = feed(
        "agent_commands", lambda stream: sweeps.follow_sweep_commands(stream, store)
    )
    first, unknown, second = (
        {"command_id": i, "sweep_id": "s", "type": command_type, "run_id": f"r{i}"}
        for i, command_type in enumerate(["run", "?", "run"])
    )
    deliver(first, second)
    assert collect_sorted(store.read("live_sweep_states"), "state", "n_started") == [
        ("open", 2)
    ]
    with crashing_at("live_sweep_states"):
        deliver(unknown, unknown, first)
    deliver(unknown)
    assert collect_sorted(
        store.read("live_sweep_states"), "state", "n_started", "n_ignored"
    ) == [("failed", 1, 1)]
    assert collect_sorted(store.read("unknown_commands"), "command_id") == [(1,)]


def test_out_of_order_commands_match_batch_sweep_states(spark, tables, feed, store):
    rng = random.Random(3)
    rows = [
        {
            "command_id": i,
            "sweep_id": f"s{i % 25}",
            "run_id": rng.choice("abcd"),
            "type": command_type,
        }
        for i, command_type in enumerate(
            rng.choices(["run", "stop", "?"], [20, 1, 1], k=400)
        )
    ]
    deliver = feed(
        "agent_commands", lambda stream: sweeps.follow_sweep_commands(stream, store)
    )
    out_of_order_rows = sorted(rows, key=lambda row: rng.gauss(row["command_id"], 100))
    for start in range(0, len(rows), 100):
        deliver(*out_of_order_rows[start : start + 120])
    batch_df = read_table(spark, tables(agent_commands=rows), "agent_commands")
    expected = commands.sweep_states(commands.assign_actions(batch_df))
    columns = expected.drop("reason").columns
    assert collect_sorted(store.read("live_sweep_states"), *columns) == collect_sorted(
        expected, *columns
    )


def test_late_line_updates_totals_without_table_reads(feed, store, tables_read):
    def make_sampling_lines(ids, line_no, tokens):
        event = {"type": "sampling", "data": {"usage_total_tokens": tokens}}
        return [
            {
                "run_id": "run",
                "line_no": 9 * i + line_no,
                "line": {**event, "sample_id": f"{i}"},
            }
            for i in ids
        ]

    deliver = feed("eval_log", lambda stream: evals.stream_eval_logs(stream, store))
    deliver(*make_sampling_lines(range(2001), 5, 1))
    deliver(*make_sampling_lines([7], 1, 1000))
    assert not tables_read and store.last_change("live_samples").count() == 1
    assert collect_sorted(store.read("live_totals"), "n_samples", "tokens") == [
        (2001, 3000)
    ]


def make_trials(spark, state):
    """Build trials ``run``, ``run1``, ``run2``, etc. for a single sweep that minimizes loss."""
    common_columns = (
        "'s' as sweep_id",
        "'loss' as metric",
        "1 as sign",
        f"'{state}' as state",
    )
    return spark.range(3000).selectExpr(
        "concat_ws('', 'run', nullif(id, 0)) as run_id", *common_columns
    )


def test_pruning_state_stays_bounded_for_long_trial(
    spark, feed, store, tables_read, state_of
):
    trials = make_trials(spark, "running")
    thresholds = spark.range(10).selectExpr(
        "'s' as sweep_id", "id as step", "double(id) as threshold"
    )
    deliver = feed(
        "metric_history",
        lambda stream: metrics.stream_pruning(stream, trials, thresholds, store),
    )
    deliver(*make_points({7: 8.0} | {step: -step for step in range(100, 30_000)}))
    assert not tables_read and collect_sorted(
        state_of("pruning"), "value.groupState.steps"
    ) == [((7, 29_999),)]
    assert collect_sorted(
        store.read("pruning_verdicts"), "run_id", "step", "threshold"
    ) == [("run", 7, 7.0)]


def test_in_order_points_do_not_trigger_journal_reads(spark, feed, store, tables_read):
    trials = make_trials(spark, "finished")
    deliver = feed(
        "metric_history",
        lambda stream: metrics.follow_run_lifecycle(stream, trials, store),
    )
    for values in ({0: 2.0}, {1: math.nan}, {2: 1.0}):
        deliver(*make_points(values))
    assert not tables_read
    outcomes = store.read("closing_records").groupBy("outcome", "best_value").count()
    assert collect_sorted(outcomes) == [("FAIL", None, 2999), ("PRUNED", 2.0, 1)]


def test_large_static_join_spreads_hot_key_across_partitions(
    spark, settings, tiny_blocks
):
    skewed_df = spark.range(1000).selectExpr("id", "0L as key")
    static_df = spark.range(9).selectExpr("id as key", "-id as value")
    with settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    ):
        partition_sizes = (
            join_static(skewed_df, static_df, ["key"])
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert (
        sum(size for _, size in partition_sizes) == 1000
        and max(size for _, size in partition_sizes) < 400
    )


def test_any_probe_advances_event_time_and_late_success_reverts_timeout(
    spark, tables, feed, store
):
    runs = read_table(
        spark, tables(runs=[{"run_id": "run", "job": "suite_checkpoint"}]), "runs"
    )
    deliver = feed(
        "server_probes",
        lambda stream: servers.stream_health_checks(stream, runs, store),
    )
    for run_id, seconds, status_code, expected_status in [
        ("run", 5, None, ("waiting", None, 1)),
        ("other", 900, 200, ("timed_out", None, 1)),
        ("run", 899, 204, ("healthy", 899, 1)),
    ]:
        deliver(
            {
                "probe_id": seconds,
                "run_id": run_id,
                "probed_at": at(seconds),
                "status_code": status_code,
            }
        )
        assert collect_sorted(store.read("server_statuses")) == [
            ("run", *expected_status, at(900))
        ]


def make_log_line(line_no, event_type, sample_id="a", **data):
    event = {"sample_id": sample_id, "type": event_type, "data": data}
    return {
        "run_id": "run",
        "line_no": line_no,
        "logged_at": at(line_no),
        "line": event,
    }


def test_joins_answers_to_verdicts_in_any_arrival_order(
    spark, tables, feed, store, crashing_at
):
    # The chat turns and the truncated line are synthetic test data.
    prompt = [{"role": "user", "content": "2+2?"}]
    malformed = {"run_id": "run", "line_no": 9, "line": '{"sample'}
    batches = [
        [
            make_log_line(5, "sampling", sampled=["Y"]),
            make_log_line(8, "match", "b", correct=False),
            malformed,
        ],
        [
            make_log_line(6, "match", correct=True),
            make_log_line(7, "sampling", "b", sampled=["5"]),
            malformed,
        ],
        [
            make_log_line(
                1, "sampling", prompt=prompt, sampled=["4"], usage_total_tokens=500
            ),
            make_log_line(3, "metrics", choice="Y"),
        ],
    ]
    input_dir = tables(
        runs=[{"run_id": "run", "config": {"model": {"name": "gpt-4"}}}],
        eval_log=sum(batches, []),
    )
    runs = read_table(spark, input_dir, "runs")
    deliver = feed(
        "eval_log", lambda stream: eval_results.follow_eval_results(stream, runs, store)
    )

    def collect_results():
        return collect_sorted(
            store.read("live_results"),
            "sample_id",
            "verdict_line",
            "sampled",
            "wait_seconds",
        )

    deliver(*batches[0])
    assert collect_results() == [("a", None, ("Y",), None)]
    deliver(*batches[1])
    assert collect_results() == [("a", 6, ("Y",), 1), ("b", 8, ("5",), 1)]
    with crashing_at("live_results"):
        deliver(*batches[2], *batches[1])
    deliver()
    assert collect_results() == [
        ("a", 3, ("4",), 2),
        ("a", 6, ("4",), 5),
        ("b", 8, ("5",), 1),
    ]
    graded_row = store.read("live_results").filter("verdict_line = 6").first()
    assert (graded_row.modelgraded_sampled, graded_row.completion_cost) == (["Y"], 0.03)
    assert graded_row.markdown == "# user\n2+2?\n\n# assistant\n4\n\n"
    assert collect_sorted(store.read("quarantined_lines"), "line_no") == [(9,)]
    batch_df = eval_jobs.eval_sample_table(spark, input_dir)
    assert (
        collect_sorted(eval_results.live_sample_table(store), *batch_df.columns)
        == collect_sorted(batch_df)
        != []
    )


def test_handles_overlapping_and_out_of_order_log_chunks(
    spark, tables, store, tmp_path
):
    inbox = tmp_path / "logs"
    runs = read_table(spark, tables(), "runs")
    inbox.mkdir()
    answer, verdict = (
        json.dumps(row["line"])
        for row in (
            make_log_line(0, "sampling", sampled=["4"]),
            make_log_line(0, "match"),
        )
    )
    writer = eval_results.follow_eval_results(
        stream_log_chunks(spark, str(inbox)), runs, store
    )
    for first_line_no, text in (
        (11, f"\r\n{verdict}"),
        (10, f"{answer}\n\n{verdict}\n"),
    ):
        (inbox / f"my run.v1.{first_line_no}.jsonl").write_text(text)
        writer.trigger(availableNow=True).start().awaitTermination()
    assert collect_sorted(
        store.read("live_results"), "run_id", "verdict_line", "sampled"
    ) == [("my run.v1", 12, ("4",))]
    assert collect_sorted(store.read("quarantined_lines"), "line_no", "line") == [
        (11, "")
    ]


def test_totals_recover_from_crash_between_table_writes(feed, store, crashing_at):
    deliver = feed("eval_log", lambda stream: evals.stream_eval_logs(stream, store))
    # The truncated line is synthetic test data.
    malformed = {"run_id": "run", "line_no": 9, "line": '{"sample'}
    deliver(
        make_log_line(5, "sampling", usage_total_tokens=7),
        make_log_line(6, "metrics", choice="Y"),
        malformed,
    )
    with crashing_at("live_samples"):
        deliver(
            make_log_line(1, "sampling", usage_total_tokens=100),
            make_log_line(2, "match", correct=False),
            malformed,
        )
    deliver()
    assert collect_sorted(store.read("live_totals")) == [("run", 1, 1, 0, 100, False)]
    assert collect_sorted(
        store.read("live_samples"), "sampling_line", "match_line"
    ) == [(1, 2)]
    assert collect_sorted(store.read("live_broken_lines"), "line_no") == [(9,)]


def test_cleans_up_intermediate_tables_after_batch(feed, store):
    files = []
    deliver = feed(
        "metric_history",
        lambda stream: build_batch_writer(
            stream,
            store,
            "job",
            lambda batch_df, _: files.extend(materialize(batch_df).inputFiles()),
        ),
    )
    deliver(*make_points({0: 1.0}))
    assert files and not any(
        Path(file.removeprefix("file:")).exists() for file in files
    )

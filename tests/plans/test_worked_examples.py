"""Small test cases with hand-computed expected results. All chat turns and malformed responses are synthetic."""

import hashlib
import math

import pytest

from runloom.plans import deploy, evals, suites, sweeps, tracking, training
from runloom.plans.config import JobConfig
from runloom.plans.suites.outcomes import CheckpointSuiteConfig
from tests.plans.test_evals import make_event
from tests.plans.test_sweeps import MINIMIZE_LOSS, curve
from tests.support import assert_same_rows, at, collect_sorted


@pytest.fixture
def config(store):
    return JobConfig(output_dir=store.root)


def make_runs(job, **configs):
    return [
        {"run_id": run_id, "job": job, "config": config}
        for run_id, config in configs.items()
    ]


def make_trials(*run_ids, **columns):
    return [
        {"run_id": run_id, "sweep_id": "s", "trial_no": i, **columns}
        for i, run_id in enumerate(run_ids)
    ]


def make_numbered_rows(key, columns, *rows, **common):
    return [
        {key: i, **dict(zip(columns.split(), row)), **common}
        for i, row in enumerate(rows)
    ]


def name_list(path, *names):
    return [{"path": f"lists/{path}", "kind": "name_list", "body": list(names)}]


def test_conversation_assembly(spark, tables):
    turns = [
        (1, 2, "user", "b"),
        (1, 2, "user", "b"),
        (1, 2, None, "z"),
        (1, 0, "user", None),
        (2, None, "user", "x"),
    ]
    input_dir = tables(
        conversations=[
            dict(zip(("conv_id", "turn", "role", "text"), turn)) for turn in turns
        ]
    )
    assert collect_sorted(evals.conversation_assembly(spark, input_dir)) == [
        (1, 3, (("user", None), (None, "z"), ("user", "b")))
    ]


def test_completion_extraction(spark, tables):
    choices = [
        {"message": {"content": "a"}},
        {"text": "b"},
        {"message": {}, "text": None},
    ]
    usage = {"total_tokens": 3}
    responses = [
        ({"object": kind, "choices": choices, "usage": usage},)
        for kind in ("chat", "text", "Chat")
    ]
    input_dir = tables(
        sample_lines=make_numbered_rows(
            "line_no", "response", *responses, ('{"usage": {',), (None,), path="p"
        )
    )
    assert collect_sorted(
        evals.completion_extraction(spark, input_dir).drop("path")
    ) == [
        (0, "chat", ("a", None), 3),
        (1, "text", ("b", None), 3),
        (2, "other", (), 3),
        (3, "invalid", (), None),
    ]


def test_eval_model_cost_ranking(spark, tables):
    lines = [
        ("big", make_event("a", "sampling", usage_total_tokens=500)),
        ("big", make_event("a", "sampling", usage_total_tokens=9)),
        ("big", make_event("a", "metrics", choice="Y")),
        ("big", make_event("a", "match", correct=False)),
        ("big", make_event("b", "sampling")),
        ("big", make_event("b", "metrics", choice="Y")),
        ("big", make_event("ungraded", "sampling", usage_total_tokens=9)),
        ("own", make_event("a", "sampling", usage_total_tokens=7)),
        ("own", make_event("a", "match", correct=True)),
    ]
    configs = {
        run_id: {"eval": "e", "model": {"name": name}}
        for run_id, name in (("big", "gpt-4-32k"), ("own", "x"))
    }
    input_dir = tables(
        eval_log=make_numbered_rows("line_no", "run_id line", *lines) * 2,
        runs=make_runs("llm_eval", **configs),
    )
    expected = [("e", "gpt-4-32k", 2, 0.5, 500, 0.03, 2), ("e", "x", 1, 1.0, 7, 0.0, 1)]
    assert_same_rows(
        evals.eval_model_cost_ranking(spark, input_dir).collect(), expected
    )


def test_eval_model_versions(spark, tables):
    models = {
        "a": {"name": "m"},
        "b": {"name": "m", "override_prompt": "p"},
        "c": {"name": "m"},
        "d": {},
    }
    input_dir = tables(
        runs=make_runs(
            "llm_eval", **{run_id: {"model": model} for run_id, model in models.items()}
        )
    )
    assert collect_sorted(
        evals.eval_model_versions(spark, input_dir), "run_id", "version"
    ) == [("a", 0), ("b", 1), ("c", 0)]


def test_eval_name_resolution(spark, tables):
    names = ["x.v1", "x-meta", "x.v12", "a .v1"]
    input_dir = tables(
        config_files=[
            {
                "path": "evals/file.yaml",
                "kind": "eval_registry",
                "body": dict.fromkeys(names, {}),
            }
        ],
        runs=make_runs(
            "llm_eval", **{name: {"eval": name} for name in (*names, "file", "File")}
        ),
    )
    assert collect_sorted(
        evals.eval_name_resolution(spark, input_dir).drop("run_id")
    ) == [
        ("File", "rejected", None, None),
        ("a .v1", "exact", "a .v1", False),
        ("file", "alias", "x-meta", True),
        ("x-meta", "exact", "x-meta", True),
        ("x.v1", "rejected", None, None),
        ("x.v12", "exact", "x.v12", False),
    ]


def test_prompt_kinds(spark, tables, store, config):
    cases = {
        '"é😀"': ("text", 2),
        "[]": ("tokens", 0),
        '["a", ""]': ("strings", 2),
        "[{}]": ("messages", 1),
    }
    cases |= dict.fromkeys(['["a", null]', "[1.0]"], ("invalid", None))
    input_dir = tables(
        sample_lines=make_numbered_rows("line_no", "input", *zip(cases), path="p")
    )
    assert [
        row[2:] for row in collect_sorted(evals.prompt_kinds(spark, input_dir, config))
    ] == list(cases.values())
    assert collect_sorted(store.read("invalid_prompts"), "input") == [
        ('["a", null]',),
        ("[1.0]",),
    ]


def test_checkpoint_suite_status(spark, tables, store):
    run_config = {"artifact_path": "t/p/net:v0"}
    probes = [
        ("Slow__!", at(900)),
        ("bare", at(0)),
        ("mixed", at(899)),
        ("fine", at(1)),
    ]
    attempts = [("a", False), ("a", True), ("b", True), ("b", None)]
    input_dir = tables(
        runs=make_runs(
            "suite_checkpoint",
            **{"Slow__!": run_config},
            bare={"artifact_path": ""},
            mixed=run_config,
            fine=run_config,
        ),
        server_probes=make_numbered_rows(
            "probe_id", "run_id probed_at", *probes, status_code=200
        ),
        task_results=make_numbered_rows(
            "result_id", "task success", *attempts, run_id="mixed"
        ),
    )
    suites.checkpoint_suite_status(
        spark, input_dir, CheckpointSuiteConfig(output_dir=store.root)
    )
    assert collect_sorted(store.read("checkpoint_statuses")) == [
        ("Slow__!", "evals-slow-lab-team", "server_timeout", 0, ()),
        ("bare", "evals-bare-lab-team", "no_artifact", 0, ()),
        ("fine", "evals-fine-lab-team", "ok", 0, ()),
        ("mixed", "evals-mixed-lab-team", "tasks_failed", 2, ("b",)),
    ]


def test_health_check_gaps(spark, tables):
    probes = make_numbered_rows(
        "probe_id",
        "probed_at status_code",
        (at(30.5), 200),
        (at(0), 503),
        (at(15), None),
        run_id="r",
    )
    input_dir = tables(
        runs=make_runs("suite_checkpoint", r=None), server_probes=probes * 2
    )
    assert collect_sorted(suites.health_check_gaps(spark, input_dir)) == [
        (0, "r", 15.5, None, 200)
    ]


def test_leaderboard_ranking_and_table(spark, tables):
    scores = [
        ("a", {"acc": 0.1, "f1": 0.9}),
        ("a", {"acc": 0.7, "stderr": 1}),
        ("b", {"acc": 0.7, "f1": 0.2}),
    ]
    results = [
        (model, {"output": {"s": values}})
        for model, values in [*scores, ("odd", {"own": 0.0})]
    ]
    common = {"run_id": "r", "success": True, "evaluation_ref": "e"}
    input_dir = tables(
        runs=[{"run_id": "r"}],
        task_results=make_numbered_rows(
            "result_id", "model summary", *results, **common
        ),
    )
    assert [
        row[3:] for row in collect_sorted(suites.leaderboard_ranking(spark, input_dir))
    ] == [
        ("s.acc", "a", 0.7, 1),
        ("s.acc", "b", 0.7, 1),
        ("s.f1", "a", 0.9, 1),
        ("s.f1", "b", 0.2, 2),
        ("s.own", "odd", 0.0, 1),
    ]
    ranks = collect_sorted(
        suites.leaderboard_table(spark, input_dir), "model", "mean_rank", "place"
    )
    assert ranks == [("a", 5 / 3, 1), ("b", 2.0, 2), ("odd", 7 / 3, 3)]


def test_model_provider_resolution(spark, tables):
    names = {"a": "", "b": "plain", "c": "Native/m", "d": "my-cloud/m"}
    runs = make_runs(
        "suite_api",
        **{run_id: {"model": {"model_name": name}} for run_id, name in names.items()},
    )
    input_dir = tables(runs=runs, config_files=name_list("providers", "native"))
    assert collect_sorted(suites.model_provider_resolution(spark, input_dir)) == [
        ("a", "missing", None, None, None),
        ("b", "invalid", None, None, None),
        ("c", "native", "native", "Native/m", None),
        ("d", "compatible", "my-cloud", "openai-api/my-cloud/m", "MY_CLOUD_BASE_URL"),
    ]


def test_suite_input_audit(spark, tables):
    valid = {
        "tasks": ["qa"],
        "limit": 2.0,
        "model": {"model_name": "m", "base_url": "u", "api_key_var": "K"},
    }
    too_many_tasks = valid | {"tasks": ["qa"] * 4 + ["QA"], "limit": "10"}
    no_tasks = valid | {
        "tasks": [],
        "limit": -1,
        "model": valid["model"] | {"base_url": ""},
    }
    runs = make_runs("suite_api", valid=valid, crowded=too_many_tasks, sparse=no_tasks)
    input_dir = tables(runs=runs, config_files=name_list("allowed_tasks", "qa"))
    assert collect_sorted(suites.suite_input_audit(spark, input_dir)) == [
        ("crowded", "limit", "not_integer"),
        ("crowded", "tasks", "not_allowed"),
        ("crowded", "tasks", "too_many"),
        ("sparse", "limit", "negative"),
        ("sparse", "model.base_url", "missing"),
        ("sparse", "tasks", "too_few"),
    ]


def test_suite_task_outcomes(spark, tables, store, config):
    attempts = [
        ("a", False, None, None),
        ("a", True, None, "old"),
        ("b", None, "DatasetNotFoundError", "gated"),
    ]
    results = make_numbered_rows(
        "result_id", "task success error_type error", *attempts, run_id="r"
    )
    input_dir = tables(
        runs=make_runs("suite_api", r={"tasks": ["a", "b", "c", "a", None]}),
        task_results=results * 2,
    )
    assert collect_sorted(suites.suite_task_outcomes(spark, input_dir, config)) == [
        ("r", "a", 2, "succeeded", None, False, 1),
        ("r", "b", 1, "error", "gated", True, 1),
        ("r", "c", 0, "not_run", None, False, 1),
    ]
    assert collect_sorted(store.read("suite_exits"), "failed_tasks", "exit_code") == [
        (("b",), 1)
    ]


def test_alive_runs_by_worker(spark, tables):
    runs = (
        make_trials("b", "a", state="running", worker_id=1)
        + make_trials("c", state="pending")
        + make_trials("ended")
    )
    input_dir = tables(runs=[*runs, {"run_id": "alone", "state": "running"}])
    assert collect_sorted(sweeps.alive_runs_by_worker(spark, input_dir)) == [
        ("s", None, 1, ("c",)),
        ("s", 1, 2, ("a", "b")),
    ]


def test_grid_trials(spark, tables):
    search_space = [
        {"param": "a", "values": ["x", "y"]},
        {"param": "a"},
        {"param": "b", "values": ["1", "1", "2"]},
    ]
    with_range = [*search_space, {"param": "c", "min": 0.0, "max": 1.0}]
    input_dir = tables(
        sweeps=[
            {"sweep_id": "s", "parameters": search_space},
            {"sweep_id": "open", "parameters": with_range},
        ]
    )
    values = collect_sorted(
        sweeps.grid_trials(spark, input_dir), "grid_no", "param", "value"
    )
    assert "".join(value for *_, value in values) == "x1x1x2y1y1y2"


def test_missing_metric_report(spark, tables):
    history = make_numbered_rows(
        "step",
        "run_id metric",
        ("off", "acc"),
        ("off", "Loss"),
        ("fine", "loss"),
        ("fine", "acc"),
    )
    input_dir = tables(
        sweeps=[{"sweep_id": "s", **MINIMIZE_LOSS}],
        runs=make_trials("off", "fine", "silent"),
        metric_history=history,
    )
    assert collect_sorted(sweeps.missing_metric_report(spark, input_dir)) == [
        ("off", "s", ("loss",), ("Loss", "acc"), 1)
    ]


def test_prune_median_as_of(spark, tables):
    history = [
        row
        for run_id, value in zip("abcdef", range(1, 7))
        for row in curve(run_id, value, value)
    ]
    input_dir = tables(
        sweeps=[{"sweep_id": "s", **MINIMIZE_LOSS}],
        runs=make_trials(*"abcdef", finished_at=at(10))
        + make_trials("behind", "level"),
        metric_history=history
        + curve("behind", 4.0, 9.0, start=10)
        + curve("level", 3.5, 9.0, start=11),
    )
    assert collect_sorted(sweeps.prune_median_as_of(spark, input_dir)) == [
        ("behind", "s", 1, 4.0, 3.5)
    ]


def test_prune_successive_halving(spark, tables):
    curves = {"a": [9, 1, 9, 9, 5], "b": [9, 2, 9, 9, 4], "short": [0]} | dict.fromkeys(
        "cdefgh", [0, 2, 0, 0, 0]
    )
    history = [
        row for run_id, values in curves.items() for row in curve(run_id, *values)
    ]
    input_dir = tables(
        sweeps=[{"sweep_id": "s", **MINIMIZE_LOSS}],
        runs=make_trials(*curves),
        metric_history=history,
    )
    expected = [
        ("a", 1, 4),
        ("b", 2, None),
        *((run_id, 0, 1) for run_id in "cdefgh"),
        ("short", 0, None),
    ]
    assert (
        collect_sorted(
            sweeps.prune_successive_halving(spark, input_dir).drop("sweep_id")
        )
        == expected
    )


def test_search_space_intersection(spark, tables):
    lr_param = {"name": "lr", "dist": "log"}
    size_param = {"name": "size", "dist": "int"}
    runs = make_trials("a", params=[lr_param, size_param, size_param]) + make_trials(
        "b", params=[lr_param, size_param | {"dist": "Int"}]
    )
    input_dir = tables(runs=runs + make_trials("c", state="failed"))
    assert collect_sorted(sweeps.search_space_intersection(spark, input_dir)) == [
        ("s", "lr", "log", 2)
    ]


def test_study_summary_and_best_models(spark, tables):
    artifacts = [(4, "model"), (2, "model"), (9, "dataset")]
    input_dir = tables(
        sweeps=[{"sweep_id": "s", "metric": "loss", "goal": "Minimize"}],
        runs=make_trials("a", "b", "c", "silent")
        + make_trials("live", state="running"),
        metric_history=curve("a", 0.5)
        + curve("b", 9.0, 0.5)
        + curve("c", 0.015625, math.inf)
        + curve("live", 99.0),
        artifact_events=make_numbered_rows(
            "event_id",
            "version artifact_type",
            *artifacts,
            run_id="a",
            artifact="t/p/net",
        ),
    )
    summary = [("b", "s", "trial-2", 2, 9.0), ("c", "s", "trial-3", 1, 0.01562)]
    assert collect_sorted(sweeps.study_summary(spark, input_dir, n_trials=2)) == summary
    assert collect_sorted(sweeps.study_summary(spark, input_dir, n_trials=1001)) == [
        ("a", "s", "trial-1", 1, 0.5),
        *summary,
    ]
    assert collect_sorted(sweeps.sweep_best_models(spark, input_dir)) == [
        ("s", "a", 0.5, None, "artifact://t/p/net:v2")
    ]


def test_study_summary_multi_objective(spark, tables, store, config):
    objectives = [{"name": "loss", "goal": "minimize"}, {"name": "acc", "goal": "up"}]
    accuracies = [row | {"metric": "acc"} for row in curve("whole", 0.123456, math.nan)]
    input_dir = tables(
        sweeps=[{"sweep_id": "s", "objectives": objectives}],
        runs=make_trials("whole", "partial"),
        metric_history=curve("whole", 2.0, 1.0) + accuracies + curve("partial", 1.0),
    )
    assert collect_sorted(
        sweeps.study_summary_multi_objective(spark, input_dir, config)
    ) == [
        ("whole", 0, "s", "loss", "Minimize", 0, 2.0),
        ("whole", 1, "s", "acc", "Maximize", 0, 0.12346),
    ]
    assert collect_sorted(store.read("trials_with_partial_objectives"), "run_id") == [
        ("partial",)
    ]


def test_sweep_config_validation(spark, tables, store, config):
    ranges = [
        {"param": "a"},
        {"param": "b", "min": 0.0},
        {"param": "c", "min": 0.0, "max": 1.0, "log": True},
    ]
    rows = [
        {
            "sweep_id": "bad",
            "objectives": [{"name": "loss"}],
            "pruner": "Median",
            "parameters": ranges,
        },
        {"sweep_id": "empty", "sampler": ""},
        {
            "sweep_id": "good",
            **MINIMIZE_LOSS,
            "parameters": [{"param": "a", "min": 0.0, "max": 0.0}],
        },
    ]
    expected_errors = (
        "bad_objective",
        "bad_pruner",
        "bad_range",
        "missing_max",
        "unknown_parameter",
    )
    assert collect_sorted(
        sweeps.sweep_config_validation(spark, tables(sweeps=rows), config)
    ) == [
        ("bad", 1, "Median", "tpe", expected_errors, False),
        (
            "empty",
            0,
            "median",
            "",
            ("bad_sampler", "no_metric", "no_parameters"),
            False,
        ),
        ("good", 1, "median", "tpe", (), True),
    ]
    assert collect_sorted(store.read("valid_sweeps"), "sweep_id", "pruner") == [
        ("good", "median")
    ]


def test_unstarted_commanded_runs(spark, tables):
    rows = [("run", "new", at(9), 1), ("resume", "new", at(2), 7)]
    rows += [("stop", "other", at(0), 1), ("run", "known", at(0), 1)]
    commands = make_numbered_rows(
        "command_id", "type run_id issued_at worker_id", *rows, sweep_id="s"
    )
    input_dir = tables(agent_commands=commands * 2, runs=[{"run_id": "known"}])
    assert collect_sorted(sweeps.unstarted_commanded_runs(spark, input_dir)) == [
        ("s", "new", 2, 1, 7)
    ]


def test_latency_benchmark_summary(spark, tables):
    latencies = {"before": [math.nan, 99.0, 10.0, 30.0], "after": [99.0, 5.0]}
    history = [
        row | {"metric": f"{phase}_opt_inference_time_ms"}
        for phase in latencies
        for row in curve("r", *latencies[phase])
    ]
    input_dir = tables(
        runs=make_runs("optimize", r={"warmup_rounds": 1}), metric_history=history * 2
    )
    expected = [
        ("r", "after", 1, 5.0, 5.0, 5.0, 5.0, 4.0),
        ("r", "before", 2, 20.0, 20.0, 29.0, 29.8, 4.0),
    ]
    assert_same_rows(
        deploy.latency_benchmark_summary(spark, input_dir).collect(), expected
    )


def test_ready_models(spark, tables):
    entries = [("m", "9", "READY"), ("m", "09", "READY"), ("m", "10", "READY")]
    entries += [("m", "11", "ready"), ("n", "x", "READY")]
    models = [dict(zip(("name", "version", "state"), entry)) for entry in entries]
    probes = [
        ("r", models[:1]),
        ("r", models),
        ("r", None),
        ("emptied", models),
        ("emptied", []),
    ]
    input_dir = tables(
        server_probes=make_numbered_rows("probe_id", "run_id models", *probes)
    )
    assert collect_sorted(deploy.ready_models(spark, input_dir)) == [
        ("r", "m", 2, 10),
        ("r", "n", 0, None),
    ]


def test_classifier_accuracy_and_class_names(spark, tables):
    tied_scores = [0.0, 2.0, 2.0] + [0.0] * 7
    last_class_scores = [0.0] * 9 + [math.inf]
    examples = [
        (0, tied_scores, 1),
        (0, [1.0, 0.0], 1),
        (0, last_class_scores, 10),
        (1, [math.nan] * 10, 0),
    ]
    input_dir = tables(
        class_scores=make_numbered_rows(
            "example_no", "epoch scores label", *examples, run_id="r"
        )
        * 2
    )
    assert collect_sorted(training.classifier_accuracy(spark, input_dir)) == [
        ("r", 0, 2, 1, 1, 0.5),
        ("r", 1, 0, 1, 0, None),
    ]
    expected_names = [
        ("r", 0, 0, 1, "trouser", "trouser"),
        ("r", 0, 2, 9, "ankle_boots", None),
    ]
    assert (
        collect_sorted(training.predicted_class_names(spark, input_dir))
        == expected_names
    )


def test_image_feature_arrays(spark, tables):
    pixels = [0] * 30 + [255] + [0] * 753
    input_dir = tables(
        images=make_numbered_rows(
            "image_id", "pixels", (pixels,), (pixels[1:],), ([256] * 784,)
        )
    )
    [image] = training.image_feature_arrays(spark, input_dir).collect()
    assert image.features == [
        [float((row, column) == (1, 2)) for column in range(28)] for row in range(28)
    ]


def test_seeded_subsets(spark, tables):
    input_dir = tables(
        images=make_numbered_rows(
            "image_id", "split", *zip(["train"] * 9 + ["test", "other"])
        )
    )
    first_id, second_id = sorted(
        range(9), key=lambda image_id: hashlib.md5(b"42:%d" % image_id).hexdigest()
    )[:2]
    subsets_df = training.seeded_subsets(spark, input_dir, {"train": 2, "test": 5})
    expected = [("test", 1, 9), ("train", 1, first_id), ("train", 2, second_id)]
    assert collect_sorted(subsets_df, "split", "position", "image_id") == expected


def test_artifact_downstream_impact(spark, tables):
    inputs = [("fit", "data"), ("tune", "base"), ("loop", "tuned"), ("serve", "tuned")]
    outputs = [("fit", "base"), ("tune", "tuned"), ("loop", "data"), ("maker", "spare")]
    events = [
        (run_id, action, name, "dataset" if name in ("data", "spare") else "model")
        for action, pairs in (("use", inputs), ("log", outputs))
        for run_id, name in pairs
    ]
    input_dir = tables(
        artifact_events=make_numbered_rows(
            "event_id", "run_id action artifact artifact_type", *events, version=0
        )
    )
    assert collect_sorted(tracking.artifact_downstream_impact(spark, input_dir)) == [
        ("data:v0", 2, 2, 4),
        ("spare:v0", 0, 0, 0),
    ]


def test_artifact_alias_resolution(spark, tables):
    events = [(1, at(0), ["best"]), (2, at(1), None), (0, at(2), ["best"])]
    input_dir = tables(
        runs=make_runs(
            "optimize",
            **{
                alias: {"artifact": f"artifact://n:{alias}"}
                for alias in ("best", "latest", "v2")
            },
        ),
        artifact_events=make_numbered_rows(
            "event_id", "version event_at aliases", *events, artifact="n"
        ),
    )
    expected = [("best", 1, 1, False), ("latest", 1, 2, True), ("v2", None, 2, False)]
    assert (
        collect_sorted(tracking.artifact_alias_resolution(spark, input_dir)) == expected
    )


def test_report_latest_values(spark, tables):
    history = (
        curve("r", 1.0, math.inf, None) * 2
        + curve("empty", None)
        + curve("unknown", 1.0)
    )
    input_dir = tables(runs=make_trials("r", "empty"), metric_history=history)
    assert collect_sorted(tracking.report_latest_values(spark, input_dir)) == [
        ("r", "loss", "team", "lab", 10, math.inf, 2)
    ]

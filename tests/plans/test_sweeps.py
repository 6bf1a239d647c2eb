import hashlib
import math
import random

import numpy as np
import pytest

from runloom.plans import sweeps
from runloom.plans.config import JobConfig
from runloom.plans.sweeps.proposals import ProposalConfig
from runloom.plans.sweeps.pruning import ThresholdRule, RungSchedule, PercentileRule
from runloom.plans.sweeps.search import RandomSearchConfig, enumerate_tree
from runloom.plans.sweeps.studies import ResumeConfig
from runloom.plans.sweeps.tradeoffs import with_crowding_distance
from runloom.plans.sweeps.training_sweep import SweepConfig
from tests.support import at, data_dir, collect_sorted

MINIMIZE_LOSS = {"metric": "loss", "goal": "minimize"}


def curve(run_id, *values, start=0):
    return [
        {"run_id": run_id, "step": 10 * i, "value": value, "logged_at": at(start + i)}
        for i, value in enumerate(values)
    ]


def test_invalid_search_spaces_are_rejected_and_fixed_param_leaves_others_unchanged(
    spark, tables, store
):
    valid_params = [
        {"param": "x", "min": 0.0, "max": 1.0},
        {"param": "c", "values": ["a", "b"]},
    ]
    ignored_params = [{"param": "x", "min": 5.0}, {"min": 9.0}, None]
    spaces = {
        "good": valid_params + ignored_params,
        "bad": [*valid_params, {"param": "y", "min": 0.0, "max": 1.0, "log": True}],
    }
    input_dir = tables(
        sweeps=[
            {"sweep_id": name, "run_cap": 3, "parameters": space}
            for name, space in spaces.items()
        ]
    )
    sampled_df = sweeps.sweep_random_trials(
        spark, input_dir, RandomSearchConfig(output_dir=store.root)
    )
    assert collect_sorted(
        store.read("rejected_spaces"), "sweep_id", "broken_ranges"
    ) == [("bad", ("y",))]
    fixed_df = sweeps.partially_fixed_trials(spark, input_dir, {"c": "z"}).where(
        "sweep_id = 'good'"
    )
    assert (
        collect_sorted(fixed_df.where("param = 'x'"))
        == collect_sorted(sampled_df.where("param = 'x'"))
        and sampled_df.count() == 6
    )
    assert (
        collect_sorted(fixed_df.where("param = 'c'"), "text_value", "number_value")
        == [("z", None)] * 3
    )


def test_enumerate_tree_sets_only_params_of_selected_branch(spark):
    tree = {
        "model": {
            "tree": {"boost": {True: {"depth": range(2, 7, 4)}, False: {}}},
            "line": {},
        }
    }
    assert collect_sorted(
        enumerate_tree(spark.range(1), tree), "model", "boost", "depth"
    ) == [
        ("line", None, None),
        ("tree", False, None),
        ("tree", True, 2),
        ("tree", True, 6),
    ]


def test_warm_up_interval_min_peers_and_tolerance_delay_pruning(spark, tables):
    runs = [{"run_id": name, "sweep_id": "s"} for name in ("long", "short")]
    input_dir = tables(
        sweeps=[{"sweep_id": "s", **MINIMIZE_LOSS}],
        runs=[*runs, {"run_id": "live", "sweep_id": "s", "state": "running"}],
        metric_history=curve("long", *[1.0] * 6)
        + curve("short", 1.0, 9.0)
        + curve("live", 2.0, 2.1, 2.1, 3.0, 3.0),
    )
    for rule, report_no in (
        (PercentileRule(warm_up=1, interval=2), 3),
        (PercentileRule(warm_up=1, min_peers=2), None),
    ):
        assert collect_sorted(
            sweeps.prune_percentile(spark, input_dir, rule), "report_no"
        ) == [(report_no,)]
    assert collect_sorted(
        sweeps.prune_patient(spark, input_dir, 1, tolerance=0.5), "run_id", "report_no"
    ) == [("live", 4)]


def test_later_poll_upserts_trial_outcomes(spark, tables, store):
    config = JobConfig(output_dir=store.root)
    sweep_rows = [{"sweep_id": "s", **MINIMIZE_LOSS}]
    runs = [
        {"run_id": "slow", "sweep_id": "s", "state": "running"},
        {"run_id": "silent", "sweep_id": "s"},
    ]
    sweeps.sweep_trial_outcomes(
        spark,
        tables(sweeps=sweep_rows, runs=runs, metric_history=curve("slow", 3.0)),
        config,
    )
    updated_dir = tables(
        sweeps=sweep_rows,
        runs=[{**runs[0], "state": "crashed"}],
        metric_history=curve("slow", 3.0, 1.0, 2.0, math.nan),
    )
    outcomes = collect_sorted(
        sweeps.sweep_trial_outcomes(spark, updated_dir, config),
        "run_id",
        "outcome",
        "best_value",
        "final_value",
    )
    assert outcomes == [("silent", "FAIL", None, None), ("slow", "COMPLETE", 1.0, 2.0)]
    assert collect_sorted(store.read("trials_without_metric"), "run_id") == [
        ("silent",)
    ]


def test_study_resumes_from_saved_state_without_earlier_history(spark, tables, store):
    study = {
        "sweeps": [{"sweep_id": "s", **MINIMIZE_LOSS}],
        "runs": [{"run_id": "r", "sweep_id": "s"}],
    }
    history = curve("r", 5.0, 4.0, 3.0, 2.0, 1.0)
    config = ResumeConfig(stop_at=str(at(2)), output_dir=store.root)
    initial_df = sweeps.sweep_study_resume(
        spark, tables(**study, metric_history=history[:3] * 2), config
    )
    assert (
        collect_sorted(initial_df) == [("s", 1, 1, 3, 2, "r", 3.0)]
        and store.latest_version("study_state") == 2
    )
    resumed_df = sweeps.sweep_study_resume(
        spark, tables(**study, metric_history=history[2:]), config
    )
    assert collect_sorted(resumed_df) == [("s", 1, 1, 5, 3, "r", 1.0)]


def test_dispatch_queues_each_run_once_and_records_sweep_close_reason(
    spark, tables, store
):
    command_specs = [
        ("run", "a"),
        ("resume", "a"),
        ("run", "b"),
        ("Run", "c"),
        ("stop", None),
    ]
    commands = [
        {
            "command_id": i,
            "sweep_id": "s",
            "type": command_type,
            "run_id": run_id,
            "args": f"{i}",
        }
        for i, (command_type, run_id) in enumerate(command_specs)
    ]
    sweeps.sweep_command_dispatch(
        spark, tables(agent_commands=commands * 2), JobConfig(output_dir=store.root)
    )
    assert collect_sorted(store.read("run_queue"), "run_id", "args", "state") == [
        ("a", "0", "pending"),
        ("b", "2", "pending"),
    ]
    assert collect_sorted(store.read("sweep_states")) == [
        ("s", "failed", 3, 2, 1, 1, "fail_unknown_type")
    ]


def test_resume_with_late_and_duplicate_reports_matches_full_recompute(
    spark, tables, store
):
    study = {"sweeps": [{"sweep_id": name, **MINIMIZE_LOSS} for name in "ab"]}
    study["runs"] = [{"run_id": name, "sweep_id": name} for name in "ab"]
    on_time, late = curve("b", 5.0, 0.5, start=49)
    config = ResumeConfig(stop_at=str(at(1000)), output_dir=store.root)
    sweeps.sweep_study_resume(
        spark,
        tables(**study, metric_history=[*curve("a", 1.0, start=100), on_time]),
        config,
    )
    resumed_df = sweeps.sweep_study_resume(
        spark, tables(**study, metric_history=[late, on_time]), config
    )
    assert collect_sorted(resumed_df, "sweep_id", "n_reports", "best_value") == [
        ("a", 1, 1.0),
        ("b", 2, 0.5),
    ]


@pytest.mark.parametrize(
    "rule, verdict",
    [
        (lambda reports: reports.where("value = 2"), (0, 4)),
        (ThresholdRule(upper=2.5, warm_up=0), (2, 3)),
        (PercentileRule(min_trials=1, interval=4), (0, 4)),
        (RungSchedule(eta=2), (1, 3)),
    ],
)
def test_patience_applies_to_custom_and_built_in_rules(spark, tables, rule, verdict):
    input_dir = tables(
        sweeps=[{"sweep_id": "s", **MINIMIZE_LOSS}],
        sweep_settings=[{"sweep_id": "s", "patience": 1}],
        runs=[
            {"run_id": "done", "sweep_id": "s"},
            {"run_id": "live", "sweep_id": "s", "state": "running"},
        ],
        metric_history=curve("done", *[1.0] * 5)
        + curve("live", 2.0, 1.5, 3.0, 3.0, 2.0),
    )
    assert collect_sorted(sweeps.prune_supplied_rule(spark, input_dir, rule)) == [
        ("live", "s", *verdict)
    ]


def test_sweep_stops_training_pruned_trials_and_saves_study(spark, tables, store):
    loss_curves = iter([[4, 4, 4], [8, 2, 3], [5, 3, 0], [9, 0, 0], [1, 9, 3]])
    reported_losses = []

    def fake_train(batches, params):
        for loss in next(loss_curves):
            reported_losses.append(loss)
            yield loss, 0.5

    space = [
        {"param": "epochs", "value": "3"},
        {"param": "learning_rate", "min": 0.1, "max": 0.2},
    ]
    input_dir = tables(
        images=[{"image_id": i, "label": 0, "pixels": [i] * 784} for i in range(3)]
    )
    config = SweepConfig(job=fake_train, parameters=space, output_dir=store.root)
    result_df = sweeps.sweep_training_end_to_end(spark, input_dir, config)
    assert (
        reported_losses
        == [4, 4, 4, 8, 2, 3, 5, 3, 9, 1, 9, 3]
        == [row[4] for row in collect_sorted(result_df)]
    )
    assert collect_sorted(
        store.read("study"), "trial_no", "state", "final_value", "is_best"
    ) == [
        (0, "COMPLETE", 4, False),
        (1, "COMPLETE", 3, True),
        (2, "PRUNED", 3, False),
        (3, "PRUNED", 9, False),
        (4, "COMPLETE", 3, False),
    ]
    assert store.read("metric_history").count() == 2 * len(reported_losses)
    assert sweeps.sweep_training_end_to_end(spark, tables()).count() == 0


def test_best_image_sweep_trial_generalises(spark):
    best_trial_df = sweeps.sweep_training_end_to_end(spark, data_dir("sf0.01")).where(
        "is_best and epoch = epochs - 1"
    )
    [(accuracy,)] = collect_sorted(best_trial_df, "val_accuracy")
    assert accuracy >= 0.5


def test_nsga2_uses_per_sweep_population_size(spark, tables):
    space = [{"param": "x", "min": 0.0, "max": 99.0}]
    population_sizes = {"narrow": 2, "wide": 1}
    trials = [(f"{name}{x}", name, x) for name in population_sizes for x in range(40)]
    input_dir = tables(
        sweeps=[
            {"sweep_id": name, "sampler": "nsga2", "parameters": space, **MINIMIZE_LOSS}
            for name in population_sizes
        ],
        sweep_settings=[
            {"sweep_id": name, "population_size": size}
            for name, size in population_sizes.items()
        ],
        runs=[
            {
                "run_id": run_id,
                "sweep_id": name,
                "params": [{"name": "x", "value": str(x)}],
            }
            for run_id, name, x in trials
        ],
        metric_history=[
            report for run_id, _, x in trials for report in curve(run_id, x)
        ],
    )
    proposals_df = sweeps.sweep_model_based_trials(
        spark, input_dir, ProposalConfig(n_trials=60)
    )
    inherited_df = proposals_df.where("abs(number_value - round(number_value)) < 1e-6")
    max_inherited = dict(inherited_df.groupBy("sweep_id").max("number_value").collect())
    assert max_inherited["narrow"] <= 1 < max_inherited["wide"]


def test_proposals_stay_within_search_space_and_outperform_random_search(spark, tables):
    space = [
        {"param": "rate", "min": 1e-4, "max": 1.0, "log": True},
        {"param": "size", "min": 10.0, "max": 105.0, "is_int": True, "step": 10.0},
        {"param": "kind", "values": ["a", "b", "c"]},
        {"param": "fixed", "value": "x"},
    ]
    multi_objective = {
        "objectives": [
            {"name": "loss", "goal": "minimize"},
            {"name": "gain", "goal": "maximize"},
        ]
    }
    configs = {
        "tpe": MINIMIZE_LOSS,
        "cma_es": {"sampler": "cma_es", "metric": "gain", "goal": "maximize"},
        "motpe": {"sampler": "motpe", **multi_objective},
        "nsga2": {"sampler": "nsga2", **multi_objective},
        "nearly full": {**MINIMIZE_LOSS, "run_cap": 151},
        "grid": {**MINIMIZE_LOSS, "sampler": "grid"},
    }

    def compute_loss(rate, size, kind):
        return abs(math.log10(rate) + 3) + abs(size - 80) / 30 + (kind != "b")

    rng = random.Random(7)
    runs = []
    history = []
    baseline_losses = []
    for name in configs:
        for trial_no in range(150):
            values = {
                "rate": 10 ** rng.uniform(-4, 0),
                "size": 10 * rng.randint(1, 10),
                "kind": rng.choice("abc"),
            }
            baseline_losses.append(compute_loss(**values))
            params = [
                {"name": key, "value": str(value)} for key, value in values.items()
            ]
            malformed_params = {
                0: None,
                1: [
                    None,
                    {"name": "rate", "value": "NaN"},
                    {"name": "kind", "value": "other"},
                ],
            }
            runs.append(
                {
                    "run_id": f"{name}{trial_no}",
                    "sweep_id": name,
                    "trial_no": trial_no,
                    "params": malformed_params.get(trial_no, params),
                }
            )
            metrics = {
                "loss": baseline_losses[-1],
                "gain": rng.gauss(-baseline_losses[-1], 0.1),
            }
            history += [
                {
                    "run_id": f"{name}{trial_no}",
                    "step": 0,
                    "metric": key,
                    "value": value,
                }
                for key, value in metrics.items()
            ]
    sweep_rows = [
        {"sweep_id": name, "parameters": space, **config}
        for name, config in {**configs, "new": MINIMIZE_LOSS}.items()
    ]
    input_dir = tables(sweeps=sweep_rows, runs=runs, metric_history=history)

    result_df = sweeps.sweep_model_based_trials(
        spark, input_dir, ProposalConfig(n_trials=40)
    )
    proposals = {}
    for row in result_df.collect():
        trial = proposals.setdefault((row.sweep_id, row.strategy), {}).setdefault(
            row.trial_no, {}
        )
        trial[row.param] = row.text_value or row.number_value
    assert {key: sorted(trials) for key, trials in proposals.items()} == {
        **{
            (name, name): list(range(150, 190))
            for name in ("tpe", "cma_es", "motpe", "nsga2")
        },
        ("nearly full", "tpe"): [150],
        ("new", "random"): list(range(40)),
    }
    for (name, strategy), trials in proposals.items():
        for trial in trials.values():
            assert trial.pop("fixed") == "x" and trial["kind"] in "abc"
            assert 1e-4 <= trial["rate"] <= 1 and trial["size"] in range(10, 101, 10)
        if name == strategy:
            assert np.mean(
                [compute_loss(**trial) for trial in trials.values()]
            ) < 0.75 * np.mean(baseline_losses), name
            assert len({trial["rate"] for trial in trials.values()}) > 15
    assert collect_sorted(
        sweeps.sweep_model_based_trials(spark, input_dir, ProposalConfig(n_trials=40))
    ) == collect_sorted(result_df)


def test_crowding_distance_is_infinite_at_pareto_front_boundaries(spark):
    rows = [(f"r{x}", "s", 1, [float(x), 10.0 - x]) for x in (0, 1, 2, 10)]
    trials_df = spark.createDataFrame(
        rows, "run_id string, sweep_id string, front int, losses array<double>"
    )
    distances = dict(
        collect_sorted(with_crowding_distance(trials_df), "run_id", "crowding")
    )
    assert distances == {"r0": math.inf, "r1": 0.4, "r2": 1.8, "r10": math.inf}


def test_surrogate_outperforms_mean_baseline_on_held_out_trials(spark):
    held_out = sweeps.trial_value_surrogate(spark, data_dir("sf0.01")).toPandas()
    baseline_mae = (held_out.actual - held_out.actual.mean()).abs().mean()
    assert (held_out.actual - held_out.predicted).abs().mean() <= 0.8 * baseline_mae


def test_surrogate_ignores_held_out_history_and_handles_edge_case_params(spark, tables):
    edge_case_params = [
        None,
        [],
        [None],
        [{"name": "x", "value": None}],
        [{"name": "x", "value": "-inf"}],
        [{"name": "x", "value": "0"}],
    ]
    runs = [
        {
            "run_id": f"r{i}",
            "sweep_id": "s",
            "params": edge_case_params[i % len(edge_case_params)],
        }
        for i in range(90)
    ]
    held_out_ids = {
        run["run_id"]
        for run in runs
        if hashlib.md5(run["run_id"].encode()).hexdigest()[0] in "0123"
    }
    history = [
        {
            "run_id": f"r{i}",
            "step": 0,
            "metric": "val_loss",
            "value": 1000.0 if f"r{i}" in held_out_ids else 1 + i % 2,
        }
        for i in range(90)
    ]
    predictions = dict(
        collect_sorted(
            sweeps.trial_value_surrogate(
                spark, tables(runs=runs, metric_history=history)
            ),
            "run_id",
            "predicted",
        )
    )
    assert set(predictions) == held_out_ids and all(
        0.9 < value < 2.1 for value in predictions.values()
    )
    assert len(
        {
            (int(run_id[1:]) % len(edge_case_params), value)
            for run_id, value in predictions.items()
        }
    ) <= len(edge_case_params)

"""Tests for configured pruning against a reference that replays reports in order and scans all trials for peers."""

import math
import random
import zlib
from dataclasses import dataclass

import numpy as np
import pytest

from runloom.plans import sweeps
from runloom.plans.sweeps import configured_pruning
from runloom.session import BLOCK_ROWS
from tests.plans.test_sweeps import MINIMIZE_LOSS, curve
from tests.support import assert_same_rows, at, collect_sorted

PRUNER_SETTINGS = {
    "median": {},
    "percentile": {
        "percentile": 75,
        "startup_trials": 2,
        "warmup": 1,
        "check_every": 2,
    },
    "halving": {"min_resource": 2, "reduction_factor": 2},
    "hyperband": {"reduction_factor": 3},
}


@dataclass
class Trial:
    number: int
    bracket: int
    start: int
    losses: list[float]
    end: float
    pruned_at: float = math.inf


def simulate_pruning(pruner, trials):
    """Yield the trial number, report number and exceeded threshold for each pruned trial."""
    params = {
        "startup_trials": 5,
        "warmup": 0,
        "check_every": 1,
        "min_resource": 1,
        "percentile": 50,
    } | PRUNER_SETTINGS[pruner]
    eta = params.get("reduction_factor")
    for now, trial_no, k in sorted(
        (t.start + k, t.number, k) for t in trials for k in range(len(t.losses))
    ):
        trial = trials[trial_no]
        unpruned = [
            t for t in trials if t.pruned_at >= now and t.losses and t is not trial
        ]
        if eta:
            should_check = k in [
                params["min_resource"] * eta**rung for rung in range(trial.bracket, 5)
            ]
            peers = [
                t for t in unpruned if t.bracket == trial.bracket and t.start + k < now
            ]
            trial_loss, q = trial.losses[k], 1 / eta
        else:
            peers = [t for t in unpruned if t.end < now]
            should_check = (
                k in range(params["warmup"], 99, params["check_every"])
                and len(peers) >= params["startup_trials"]
            )
            trial_loss = min(trial.losses[: k + 1])
            q = params["percentile"] / 100
        losses = [t.losses[k] for t in peers if k < len(t.losses)]
        if (
            trial.pruned_at > now
            and should_check
            and losses
            and trial_loss > (threshold := float(np.quantile(losses, q)))
        ):
            trial.pruned_at = now
            yield trial_no, k, threshold


@pytest.mark.parametrize(
    "n_trials, block_rows",
    [(500, 50_000), (40, 25)],
    ids=["a task per sweep", "shared tasks"],
)
def test_peer_based_pruners_match_sequential_simulation(
    spark, settings, tables, n_trials, block_rows
):
    rng = random.Random(6)
    sweep_rows = []
    runs = []
    history = []
    expected = []
    for pruner, sign in zip(PRUNER_SETTINGS, (1, -1, -1, 1)):
        goal = "minimize" if sign > 0 else "maximize"
        configured_pruner = None if pruner == "median" else pruner
        sweep_rows.append(
            {
                "sweep_id": pruner,
                "metric": "loss",
                "goal": goal,
                "pruner": configured_pruner,
            }
        )
        trials = []
        for i in range(n_trials):
            losses, start = [rng.random() for _ in range(rng.randrange(12))], 2 * i
            end = None if i % 10 == 9 else start + len(losses)
            hash_bucket = (
                zlib.crc32(f"{pruner}_{i}".encode()) % 49
                if pruner == "hyperband"
                else 0
            )
            trials.append(
                Trial(
                    i,
                    sum(hash_bucket >= bound for bound in (27, 39, 45)),
                    start,
                    losses,
                    end or math.inf,
                )
            )
            runs.append(
                {
                    "run_id": f"{pruner}{i}",
                    "sweep_id": pruner,
                    "trial_no": i,
                    "finished_at": end and at(end),
                }
            )
            history += (
                curve(
                    f"{pruner}{i}",
                    *(sign * loss for loss in losses),
                    None,
                    math.inf,
                    start=start,
                )
                * 2
            )
        expected += [
            (f"{pruner}{i}", k, sign * threshold)
            for i, k, threshold in simulate_pruning(pruner, trials)
        ]

    settings_rows = [
        {"sweep_id": pruner, **params} for pruner, params in PRUNER_SETTINGS.items()
    ]
    input_dir = tables(
        sweeps=sweep_rows,
        runs=runs,
        metric_history=history,
        sweep_settings=settings_rows,
    )
    with settings({BLOCK_ROWS: str(block_rows)}):
        decisions = sweeps.sweep_configured_pruning(spark, input_dir).collect()
    assert_same_rows(
        [(row.run_id, row.report_no, row.threshold) for row in decisions if row.pruned],
        expected,
    )
    assert len(decisions) == len(runs) and len(expected) > n_trials


def test_settings_apply_per_sweep_and_invalid_values_use_defaults(spark, tables):
    sweep_configs = {
        "strict": ("percentile", {"percentile": 0, "startup_trials": 2}),
        "lenient": ("percentile", {"percentile": 100, "startup_trials": 2}),
        "out of range": (
            "percentile",
            {"percentile": math.nan, "startup_trials": 2, "check_every": 0},
        ),
        "bounded": (
            "threshold",
            {"lower_bound": math.inf, "upper_bound": 3, "warmup": 2},
        ),
        "unbounded": ("threshold", {}),
        "hasty": ("patient", {"patience": 0}),
        "patient": ("patient", {"patience": -1}),
        "idle": ("none", {}),
        "unknown": ("unheard of", {}),
    }
    trials = [
        ("good", at(1), 0, [1.0]),
        ("poor", at(1), 0, [3.0]),
        ("late", None, 5, [2.0, 9.0, 2.5, 9.0, 2.5]),
    ]
    runs = [
        (name, name + run, *rest) for name in sweep_configs for run, *rest in trials
    ]
    input_dir = tables(
        sweeps=[
            {"sweep_id": name, "pruner": pruner, **MINIMIZE_LOSS}
            for name, (pruner, _) in sweep_configs.items()
        ],
        sweep_settings=[
            {"sweep_id": name, **params} for name, (_, params) in sweep_configs.items()
        ],
        runs=[
            {"run_id": run, "sweep_id": name, "finished_at": end}
            for name, run, end, *_ in runs
        ],
        metric_history=[
            row
            for _, run, _, start, values in runs
            for row in curve(run, *values, start=start)
        ],
    )
    decisions_df = sweeps.sweep_configured_pruning(spark, input_dir)
    assert decisions_df.count() == 3 * (len(sweep_configs) - 1)
    assert collect_sorted(
        decisions_df.filter("pruned"), "sweep_id", "report_no", "threshold"
    ) == [
        ("bounded", 3, 3.0),
        ("hasty", 1, 2.0),
        ("out of range", 0, 1.5),
        ("patient", 4, 2.0),
        ("strict", 0, 1.0),
    ]


def test_cascading_pruning_decisions_resolve_in_one_pass(
    monkeypatch, spark, settings, tables
):
    # Each trial would pass if the previous trial had not been pruned.
    losses = [0.0, *(float(loss) for loss in range(30, 0, -1))]
    input_dir = tables(
        sweeps=[{"sweep_id": "s", "pruner": "percentile", **MINIMIZE_LOSS}],
        sweep_settings=[{"sweep_id": "s", "percentile": 100, "startup_trials": 1}],
        runs=[
            {"run_id": f"r{i}", "sweep_id": "s", "finished_at": at(2 * i + 1)}
            for i in range(len(losses))
        ],
        metric_history=[
            row
            for i, loss in enumerate(losses)
            for row in curve(f"r{i}", loss, start=2 * i)
        ],
    )
    materialized_dfs = []
    materialize = configured_pruning.materialize
    monkeypatch.setattr(
        configured_pruning,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    with settings({BLOCK_ROWS: "5"}):
        pruned_df = sweeps.sweep_configured_pruning(spark, input_dir).filter("pruned")
        assert collect_sorted(pruned_df, "run_id", "threshold") == sorted(
            (f"r{i}", 0.0) for i in range(1, 31)
        )
    assert len(materialized_dfs) == 1


@pytest.mark.parametrize("q", [0, 0.25, 1 / 3, 0.5, 1])
def test_running_quantile_matches_numpy_after_adds_and_removes(q):
    rng = random.Random(2)
    running_quantile = configured_pruning.RunningQuantile(q)
    losses = []
    for _ in range(2000):
        if losses and rng.random() < 0.47:
            running_quantile.remove(losses.pop(rng.randrange(len(losses))))
        else:
            losses.append(float(rng.randrange(-6, 6)))
            running_quantile.add(losses[-1])
        if losses and rng.random() < 0.3:
            assert running_quantile.limit() == pytest.approx(np.quantile(losses, q))

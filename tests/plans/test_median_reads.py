"""Tests that the median pruner materializes and samples peers only for sweeps large enough to split across tasks."""

import pytest

from runloom.plans import sweeps
from tests.support import at, collect_sorted


def make_study(n_sweeps, n_trials):
    """Build input rows for sweeps whose trials run sequentially with increasing loss."""
    trials = [
        (f"s{sweep}", f"s{sweep}-{n}", n)
        for sweep in range(n_sweeps)
        for n in range(n_trials)
    ]
    return {
        "sweeps": [
            {"sweep_id": f"s{sweep}", "metric": "loss", "goal": "minimize"}
            for sweep in range(n_sweeps)
        ],
        "runs": [
            {"run_id": run, "sweep_id": sweep, "finished_at": at(2 * n + 1)}
            for sweep, run, n in trials
        ],
        "metric_history": [
            {
                "run_id": run,
                "step": 0,
                "metric": "loss",
                "value": float(n),
                "logged_at": at(2 * n),
            }
            for _, run, n in trials
        ],
    }


@pytest.mark.parametrize(
    ("n_sweeps", "n_trials", "is_stored"), [(1, 7, False), (9, 7, False), (1, 63, True)]
)
def test_peers_are_materialized_only_for_large_sweeps(
    spark, tables, tiny_blocks, frames_written, n_sweeps, n_trials, is_stored
):
    pruned_df = sweeps.prune_median_as_of(
        spark, tables(**make_study(n_sweeps, n_trials))
    )
    expected = [
        (f"s{sweep}-{n}", (n - 1) / 2)
        for sweep in range(n_sweeps)
        for n in range(5, n_trials)
    ]
    assert collect_sorted(pruned_df, "run_id", "threshold") == sorted(expected)
    assert (
        any(
            "asked_at" in df.columns and "_rank" not in df.columns
            for df in frames_written
        )
        == is_stored
    )


def test_result_is_empty_without_trials(spark, tables):
    assert sweeps.prune_median_as_of(spark, tables(**make_study(0, 0))).isEmpty()


def test_pruning_ignores_duplicates_and_null_keys_or_values(spark, tables):
    rows = make_study(1, 6)
    history = rows["metric_history"]
    history += [
        *history,
        {**history[0], "run_id": None},
        {**history[0], "step": 1, "value": None},
    ]
    rows["runs"] += [
        *rows["runs"],
        {"run_id": None, "sweep_id": "s0"},
        {"run_id": "loose", "sweep_id": None},
    ]
    assert collect_sorted(sweeps.prune_median_as_of(spark, tables(**rows))) == [
        ("s0-5", "s0", 0, 5.0, 2.0)
    ]

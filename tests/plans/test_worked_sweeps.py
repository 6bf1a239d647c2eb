"""Tests for the sweep jobs, with hand-computed expected results."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from runloom.plans import sweeps
from tests.plans.test_sweeps import MINIMIZE_LOSS, curve
from tests.plans.test_worked_examples import make_trials
from tests.support import assert_same_rows, at, collect_sorted


def test_conditional_trials(spark, tables):
    input_dir = tables(
        sweeps=[
            {"sweep_id": "s", "sampler": "brute_force"},
            {"sweep_id": "t", "sampler": "random"},
        ]
    )
    branches = (
        sweeps.conditional_trials(spark, input_dir)
        .distinct()
        .groupBy("sweep_id", "dataset", "randomize")
    )
    assert collect_sorted(
        branches.agg(F.min("batch_size"), F.max("batch_size"), count("*"))
    ) == [
        *(("s", "large", randomize, 16, 64, 11 * 49) for randomize in (False, True)),
        ("s", "medium", None, 64, 256, 11 * 193),
        *(("s", "small", randomize, 16, 64, 11 * 49) for randomize in (False, True)),
    ]


def test_halton_trials(spark, tables):
    parameters = [
        {"param": "rate", "min": 1.0, "max": 16.0, "log": True},
        {"param": "reversed", "min": 2.0, "max": 1.0},
        {"param": "size", "min": 0.0, "max": 5.0, "is_int": True},
    ]
    trials_df = sweeps.halton_trials(
        spark,
        tables(sweeps=[{"sweep_id": "s", "run_cap": 2, "parameters": parameters}]),
    )
    expected = [
        (0, "rate", 1 / 2, 4.0),
        (1, "rate", 1 / 4, 2.0),
        (0, "size", 1 / 3, 2.0),
        (1, "size", 2 / 3, 4.0),
    ]
    assert_same_rows(trials_df.drop("sweep_id").collect(), expected)


def test_misconfigured_run_streaks(spark, tables):
    runs = make_trials(*"abcefg", finished_at=at(0)) + make_trials(
        "d", finished_at=at(0), state="crashed"
    )
    input_dir = tables(
        sweeps=[{"sweep_id": "s", **MINIMIZE_LOSS}],
        runs=runs,
        metric_history=curve("b", math.nan),
    )
    streaks = collect_sorted(
        sweeps.misconfigured_run_streaks(spark, input_dir).drop("sweep_id")
    )
    assert streaks == [
        ("a", 1, False),
        ("c", 1, False),
        ("e", 2, False),
        ("f", 3, True),
        ("g", 4, False),
    ]


def test_prune_threshold(spark, tables):
    final_values = {
        "high": (2.0, math.inf),
        "low": (0.3, 0.29),
        "nan": (math.nan, 9.0),
        "fine": (None, 1.0),
    }
    history = [
        point
        for run_id, values in final_values.items()
        for point in curve(run_id, 9.0, math.nan, 0.0, *values)
    ]
    input_dir = tables(
        sweeps=[{"sweep_id": "s", **MINIMIZE_LOSS}],
        runs=make_trials(*final_values),
        metric_history=history * 2,
    )
    pruned_trials = collect_sorted(
        sweeps.prune_threshold(spark, input_dir).drop("sweep_id")
    )
    assert pruned_trials == [
        ("high", 4, 40, "above"),
        ("low", 4, 40, "below"),
        ("nan", 3, 30, "nan"),
    ]


@pytest.fixture
def tradeoffs(tables):
    points = {
        "a": (1, 1),
        "b": (2, 3),
        "c": (3, 4),
        "d": (5, 5),
        "e": (3, 2),
        "f": (4, 2),
    }
    objectives = [
        {"name": "loss", "goal": "minimize"},
        {"name": "acc", "goal": "maximize"},
    ]
    history = [
        {
            "run_id": run_id,
            "step": 0,
            "metric": objective["name"],
            "value": float(value),
        }
        for run_id, point in {**points, "alive": (0, 9)}.items()
        for objective, value in zip(objectives, point)
    ]
    runs = make_trials(*points) + make_trials("alive", state="running")
    return tables(
        sweeps=[{"sweep_id": "s", "objectives": objectives}],
        runs=runs,
        metric_history=history,
    )


def test_pareto_front(spark, tradeoffs):
    front = collect_sorted(sweeps.pareto_front(spark, tradeoffs), "run_id", "point")
    assert front == [("a", (1, 1)), ("b", (2, 3)), ("c", (3, 4)), ("d", (5, 5))]


def test_pareto_front_ranks(spark, tradeoffs):
    ranks = collect_sorted(
        sweeps.pareto_front_ranks(spark, tradeoffs), "run_id", "front"
    )
    assert ranks == list(zip("abcdef", (1, 1, 1, 1, 2, 3)))


def test_evolutionary_selection(spark, tradeoffs):
    parents_df = sweeps.evolutionary_selection(spark, tradeoffs, population=3)
    assert collect_sorted(parents_df, "place", "run_id", "selected") == [
        (rank, run_id, rank <= 3) for rank, run_id in enumerate("adbcef", 1)
    ]

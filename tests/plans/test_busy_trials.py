"""Tests for pruning on skewed data, where one trial holds most of the metric history."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from runloom.plans import sweeps
from runloom.plans.equivalents import equivalent_sql
from runloom.plans.sweeps import pruning, trials
from tests.plans.test_sweeps import MINIMIZE_LOSS, curve
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "name", ["prune_threshold", "prune_hyperband", "prune_successive_halving"]
)
def test_join_spreads_skewed_trial_across_partitions(
    monkeypatch, spark, tables, settings, tiny_blocks, name
):
    losses_by_run = {
        "busy": [1.0] * 3000 + [9.0],
        **{f"short{i}": [i / 4] * 5 for i in range(9)},
    }
    input_dir = tables(
        sweeps=[{"sweep_id": "s", **MINIMIZE_LOSS}],
        runs=[
            {"run_id": run_id, "sweep_id": "s", "trial_no": i}
            for i, run_id in enumerate(losses_by_run)
        ],
        metric_history=[
            row
            for run_id, losses in losses_by_run.items()
            for row in curve(run_id, *losses)
        ],
    )
    joined, objective_rows = [], trials.objective_rows
    for module in (trials, pruning):
        monkeypatch.setattr(
            module,
            "objective_rows",
            lambda *args: joined.append(objective_rows(*args)) or joined[-1],
        )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(
            getattr(sweeps, name)(spark, input_dir), equivalent_sql(name), input_dir
        )
        partition_sizes = [
            size
            for _, size in joined[0].groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 3046 and max(partition_sizes) < 1000


def test_skewed_trial_is_deduplicated_in_small_partitions(spark, tables, tiny_blocks):
    history = curve("busy", *map(float, range(4000)))
    input_dir = tables(
        sweeps=[
            {"sweep_id": "s", **MINIMIZE_LOSS},
            {"sweep_id": "t", "metric": "other"},
        ],
        runs=[{"run_id": "busy", "sweep_id": "s"}] * 2
        + [{"run_id": "idle", "sweep_id": "t"}],
        metric_history=[
            *history,
            *history[::4],
            {**history[0], "metric": "other", "value": -1.0},
        ],
    )
    reports = (
        trials.trial_reports(*trials.read_study(spark, input_dir))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row.value for row in reports) == list(range(4000))
    assert max(Counter(row.task for row in reports).values()) < 600

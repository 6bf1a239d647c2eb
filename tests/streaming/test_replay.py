"""Tests for splitting replayed input into micro-batches."""

from pathlib import Path

from runloom.streaming import scheduler
from runloom.streaming.runner import estimate_hot_key_loads
from tests.streaming.test_allowed_delay import make_finished_run, report
from tests.support import collect_sorted


def test_non_objective_metrics_do_not_add_batches(spark, tables, store):
    history = [
        {**report("a", seconds), "metric": name}
        for seconds in range(300)
        for name in ("loss", "acc", "lr")
    ]
    sweeps = [{"sweep_id": "s", "metric": "loss"}]
    runs = [{**make_finished_run("a", 300), "sweep_id": "s"}]
    config = scheduler.SchedulerConfig(
        n_deliveries=1, delay_seconds=10, max_key_rows=200, output_dir=store.root
    )
    result = scheduler.stream_sweep_scheduler(
        spark, tables(sweeps=sweeps, runs=runs, metric_history=history), config
    )
    assert collect_sorted(result, "run_id", "outcome", "n_reports") == [
        ("a", "COMPLETE", 300)
    ]
    batch_sizes = [
        size
        for (size,) in collect_sorted(store.read("stream_progress"), "n_received")
        if size
    ]
    assert len(batch_sizes) == 2 and sum(batch_sizes) == 901
    assert [path.name for path in Path(store.root, "_inbox").iterdir()] == [
        "sweep_scheduler"
    ]


def test_hot_key_loads_exclude_keys_that_fit_in_one_batch(spark):
    events = spark.range(400).selectExpr(
        "if(id < 100, 0, id div 10) as run_id", "id div 50 as _tick"
    )
    keys = spark.range(40).selectExpr("id as run_id", "id as key")
    assert estimate_hot_key_loads(events, keys, 60) == {0: 50, 1: 50}

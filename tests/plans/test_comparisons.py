"""Tests for leaderboard rankings and run-over-run regressions."""

from pyspark.sql.functions import col

from runloom.plans import evals, suites
from runloom.plans.config import JobConfig
from runloom.plans.suites.standings import StandingsConfig, set_direction
from tests.support import assert_same_rows, at, collect_sorted


def test_minimized_metric_ranks_ascending_and_direction_override_persists(
    spark, tables, store
):
    def make_result(result_id, model, accuracy, seconds):
        summary = {
            "output": {"qa": {"acc": accuracy, "Acc": 0, "stderr": 1}},
            "timing": {"all": {"mean": seconds}},
        }
        task = {
            "result_id": result_id,
            "run_id": "run",
            "success": True,
            "evaluation_ref": "e",
        }
        return {**task, "model": model, "summary": summary}

    results = [
        make_result(0, "a", 0.1, 1),
        make_result(1, "a", 0.9, 7),
        make_result(2, "b", 0.9, 2),
        make_result(3, "c", 0.5, None),
    ]
    input_dir = tables(runs=[{"run_id": "run"}], task_results=results)
    config = StandingsConfig(output_dir=store.root)
    standings_df = suites.leaderboard_standings(spark, input_dir, config)
    assert standings_df.columns[3:] == [
        "model",
        "output_qa_acc",
        "output_qa_acc_",
        "timing_all_mean",
    ]
    assert collect_sorted(
        standings_df, "model", "output_qa_acc_", "timing_all_mean"
    ) == [
        ("a", (0.9, 1), (7, 2)),
        ("b", (0.9, 1), (2, 1)),
        ("c", (0.5, 3), None),
    ]
    set_direction(store, col("metric_path") == "output.qa.acc", True)
    reranked_df = suites.leaderboard_standings(spark, input_dir, config)
    assert collect_sorted(reranked_df, "model", "output_qa_acc_.rank") == [
        ("a", 2),
        ("b", 2),
        ("c", 1),
    ]


def test_baseline_is_previous_graded_run(spark, tables, store):
    events_by_run = {
        "old": [
            *(
                (sample_id, "match", {"correct": sample_id == "c"})
                for sample_id in "abcd"
            ),
            ("a", "sampling", {"sampled": ["5"]}),
        ],
        "unjudged": [("a", "match", {"correct": None})],
        "new": [
            ("a", "sampling", {"sampled": ["4"]}),
            ("a", "match", {"correct": True}),
            ("b", "match", {"correct": None}),
            ("b", "metrics", {"choice": "Y"}),
            ("c", "metrics", {"choice": "y"}),
            ("d", "match", {"correct": False}),
            ("d", "match", {"correct": True}),
        ],
        "apart": [("z", "match", {"correct": True})],
    }
    runs = [
        {
            "run_id": run_id,
            "job": "llm_eval",
            "created_at": at(time),
            "config": {"eval": "sums"},
        }
        for time, run_id in enumerate(events_by_run)
    ]
    log = [
        {
            "run_id": run_id,
            "line_no": line_no,
            "line": dict(zip(("sample_id", "type", "data"), event)),
        }
        for run_id, events in events_by_run.items()
        for line_no, event in enumerate(events)
    ]
    result = evals.eval_run_regressions(
        spark, tables(runs=runs, eval_log=log * 2), JobConfig(output_dir=store.root)
    )
    assert_same_rows(
        result.drop("eval").collect(),
        [("new", "old", 4, 2, 1, 0.25, 3**-0.5), ("apart", "new", 0, 0, 0, None, None)],
    )
    assert collect_sorted(
        store.read("changed_samples"),
        "sample_id",
        "change",
        "baseline_sampled",
        "sampled",
    ) == [
        ("a", "fixed", ("5",), ("4",)),
        ("b", "fixed", None, None),
        ("c", "broken", None, None),
    ]

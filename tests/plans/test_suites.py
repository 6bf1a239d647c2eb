import json
from pathlib import Path

from runloom.plans import suites
from runloom.plans.config import JobConfig
from runloom.plans.suites.leaderboard import LeaderboardConfig
from tests.support import at, collect_sorted


def test_leaderboard_merge_is_order_independent_and_idempotent(spark, tables, store):
    results = [
        {
            "result_id": i,
            "run_id": "run",
            "success": True,
            "finished_at": at(i),
            "evaluation_ref": "qa",
            "summary": {"output": {"match": dict.fromkeys(metric_names, 0.5)}},
        }
        for i, metric_names in enumerate([["z"], ["a", "z", "stderr"], ["a"]])
    ]
    config = LeaderboardConfig(output_dir=store.root)
    for batch in (results[1:], results[:2]):
        merged_df = suites.leaderboard_column_merge(
            spark, tables(runs=[{"run_id": "run"}], task_results=batch), config
        )
    actual = collect_sorted(
        merged_df, "position", "metric_path", "first_result_id", "last_result_id"
    )
    assert (
        actual == [(1, "match.z", 0, 1), (2, "match.a", 1, 2)]
        and store.latest_version("leaderboard") == 4
    )


def test_writes_sorted_json_task_list_per_catalog(spark, tables, store):
    tasks = [{"name": name} for name in ("b", "a", "b")]
    catalogs = {
        "open": [{"tasks": tasks}],
        "closed": [{"tasks": tasks, "metadata": {"sandbox": None}}],
    }
    files = [
        {"path": path, "kind": "task_listing", "body": body}
        for path, body in catalogs.items()
    ]
    suites.eligible_task_list(
        spark, tables(config_files=files), JobConfig(output_dir=store.root)
    )
    text = "".join(
        path.read_text()
        for path in Path(store.locations("task_lists")[0]).glob("*.json")
    )
    tasks_by_catalog = {
        entry["path"]: entry["tasks"] for entry in map(json.loads, text.splitlines())
    }
    assert tasks_by_catalog == {"open": ["a", "b", "b"], "closed": []}

from bisect import bisect_left, bisect_right

from runloom.plans import tracking
from runloom.plans.config import JobConfig
from runloom.plans.equivalents import equivalent_sql
from runloom.plans.tracking.reports import PERCENTILES, SeriesConfig, read_line_series
from tests.support import collect_sorted, run_sql


def test_metric_log_append_is_idempotent_and_renumbers_steps_on_late_arrival(
    spark, tables, store
):
    log_rows = [
        {"run_id": "run", "line_no": line_no, "line": {"type": "metrics", "data": data}}
        for line_no, data in enumerate([{"a": 1}, {"note": "text"}, {"a": 3, "b": 4}])
    ]
    config = JobConfig(output_dir=store.root)
    on_time_dir = tables(eval_log=[log_rows[0], log_rows[2]])
    for _ in range(2):
        tracking.metric_log_append(spark, on_time_dir, config)
    assert store.last_change("history").isEmpty() and store.read("history").count() == 3
    history_df = tracking.metric_log_append(
        spark, tables(eval_log=log_rows), config
    ).drop("run_id")
    assert collect_sorted(history_df) == [
        (0, "a", 1, False),
        (2, "a", 3, True),
        (2, "b", 4, True),
    ]
    assert collect_sorted(store.read("summary"), "metric", "value") == [
        ("a", 3),
        ("b", 4),
    ]


def test_read_line_series_returns_only_requested_projects(spark, tables, store):
    projects = [("a", "lab"), ("b", "lab"), ("b", "é/" * 200), ("a", "")]
    input_dir = tables(
        runs=[
            {"run_id": f"r{i}", "entity": entity, "project": name}
            for i, (entity, name) in enumerate(projects)
        ],
        metric_history=[{"run_id": f"r{i}", "step": 0, "value": 1.0} for i in range(4)],
    )
    tracking.report_line_series(
        spark, input_dir, SeriesConfig(metric="loss", output_dir=store.root)
    )
    assert collect_sorted(read_line_series(store, projects[1:]), "run_id") == [
        ("r1",),
        ("r2",),
        ("r3",),
    ]


def test_approx_percentiles_are_logged_values_within_rank_tolerance(
    spark, odd_and_large_folder
):
    input_dir = odd_and_large_folder
    groups = {
        tuple(key): values
        for *key, values in run_sql(equivalent_sql("sorted_metric_values"), input_dir)[
            1
        ]
    }
    for row in tracking.approx_metric_percentiles(spark, input_dir).collect():
        values = groups.pop(row[:3])
        assert row.n_values == len(values)
        for name, q in PERCENTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            tolerance = 0.01 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * len(values) <= max_rank + tolerance
            )
    assert not groups

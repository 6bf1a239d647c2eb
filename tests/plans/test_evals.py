"""Tests for evaluation jobs. All chat messages and malformed log lines are synthetic."""

import json
from pathlib import Path

import pytest

from runloom.plans import evals
from runloom.plans.config import JobConfig
from runloom.plans.equivalents import equivalent_sql
from runloom.plans.evals.completions import ChatModel, CompletionConfig
from runloom.plans.evals.evaluation import EvaluationConfig
from runloom.plans.evals.results import ResultsConfig
from runloom.sources.raw_files import read_log_files
from tests.support import assert_same_rows, collect_sorted, run_sql

QUESTION = [{"role": "user", "content": "1 < 2?"}]


def make_event(sample_id, event_type, **data):
    return {"sample_id": sample_id, "type": event_type, "data": data}


@pytest.fixture
def logs(tables):
    lines = [
        {"spec": {"eval_name": "sums.v1", "completion_fns": ["gpt-4"]}},
        make_event(
            "a", "sampling", prompt=QUESTION, sampled=["yes"], usage_total_tokens=500
        ),
        make_event("b", "sampling", prompt="unscored", sampled=["?"]),
        make_event(
            "a", "sampling", prompt=QUESTION, sampled=["Y"], usage_total_tokens=7
        ),
        make_event("a", "metrics", choice="Y", score=1, detail={"n": 2, "N": "x"}),
        make_event("a", "Rate Limit", wait=None),
        '{"sample_id": "cut',
        {"final_report": 0.5},
        {"spec": {"eval_name": "second"}},
    ]
    rows = [
        {"run_id": "run", "line_no": 2 * i, "line": line}
        for i, line in enumerate(lines)
    ]
    config = {
        "eval": "sums",
        "model": {"name": "gpt-4", "override_prompt": "Be brief."},
        "registry": "t/p/r:v3",
    }
    return tables(
        eval_log=[
            *reversed(rows),
            *rows,
            {"run_id": "headless", "line_no": 0, "line": {"type": "match"}},
        ],
        runs=[{"run_id": "run", "job": "llm_eval", "config": config}],
    )


@pytest.fixture
def requests(tables):
    def make_run(run_id, eval_name, **overrides):
        config = {
            "eval": eval_name,
            "model": {"name": "gpt-4", "override_prompt": "new"},
            **overrides,
        }
        return {"run_id": run_id, "job": "llm_eval", "config": config}

    registry = {
        "sums": {"id": "sums.v1"},
        "sums-meta": {"id": "sums.v1"},
        "sums.v1": {"args": {"samples_jsonl": "sums.jsonl"}},
        "bare": {"id": "nowhere"},
    }
    inputs = [
        [{"role": "system", "content": "old"}, *QUESTION],
        '"only text"',
        [{**QUESTION[0], "name": "ann"}],
    ]
    return tables(
        runs=[
            make_run("all", "sums"),
            make_run("two", "sums-meta", max_samples=2),
            make_run("bare", "bare"),
            make_run("lost", "other"),
        ],
        config_files=[
            {"path": "evals/math.yaml", "kind": "eval_registry", "body": registry}
        ],
        sample_lines=[
            {
                "path": "sums.jsonl",
                "line_no": 5 * i,
                "input": value,
                "ideal": "old",
                "response": "{}",
            }
            for i, value in enumerate(inputs)
        ],
    )


def test_ingest_writes_each_line_type_to_separate_table(spark, logs, store):
    evals.eval_log_ingest(spark, logs, JobConfig(output_dir=store.root))
    assert collect_sorted(store.read("events"), "line_no") == [
        (2,),
        (4,),
        (6,),
        (8,),
        (10,),
    ]
    assert collect_sorted(store.read("specs"), "line_no") == [(0,)]
    assert collect_sorted(store.read("final_reports")) == [("run", 14, "0.5")]
    assert collect_sorted(store.read("broken_lines"), "kind", "line") == [
        ("corrupt", '{"sample_id": "cut'),
        ("incomplete", '{"type": "match"}'),
    ]
    assert collect_sorted(store.read("runs_without_spec")) == [("headless",)]


def test_sample_table_is_written_with_wide_flat_schema(spark, logs, store):
    evals.eval_sample_table(
        spark, logs, ResultsConfig(output_dir=store.root, rates=[("gpt", 2)])
    )
    samples_df = store.read("eval_samples")
    [row] = samples_df.collect()
    assert (row.completion_cost, row.override_prompt, row.completion_fns) == (
        1,
        "Be brief.",
        '["gpt-4"]',
    )
    assert json.loads(row.transcript) == [
        *QUESTION,
        {"role": "assistant", "content": "yes", "correct": True},
    ]
    assert (
        row.modelgraded_markdown == "# user\n1 < 2?\n\n# assistant\nY\n\n"
        and "1 &lt; 2?" in row.html
    )
    assert (
        json.loads(row.metrics_data)["detail"] == {"n": 2, "N": "x"}
        and row.match_data is None
    )
    assert row.meta_modelgraded_transcript is None and not any(
        "<" in data_type for _, data_type in samples_df.dtypes
    )
    assert collect_sorted(
        store.read("unused_lines").filter("run_id = 'run'"), "line_no"
    ) == [(10,), (12,)]


def test_run_summary_versions_raw_logs(spark, logs, store):
    for _ in range(2):
        evals.eval_run_summary(spark, logs, ResultsConfig(output_dir=store.root))
    assert (
        store.latest_version("results") == 2
        and store.read("results").distinct().count() == 10
    )
    assert collect_sorted(
        store.read("run_summaries"), "report", "tokens_generated"
    ) == [('{"final_report":0.5}', 500)]
    assert collect_sorted(store.read("unclosed_runs")) == [("headless", True, True)]


def test_each_event_type_table_has_its_own_schema(spark, logs, store, tmp_path):
    evals.eval_events_by_type(spark, logs, JobConfig(output_dir=store.root))
    [metrics] = (
        store.read("events_metrics").drop("run_id", "line_no", "sample_id").collect()
    )
    assert metrics.asDict() == {
        "data.choice": "Y",
        "data.detail.N": "x",
        "data.detail.n#2": 2.0,
        "data.score": 1.0,
    }
    [unknown_type_dir] = (tmp_path / "output").glob("events_rate_limit-*")
    assert store.read(unknown_type_dir.name).columns[-1] == "data.wait"


def test_writes_one_table_per_type_for_many_event_types(spark, tables, store):
    lines = [
        {
            "run_id": "run",
            "line_no": i,
            "line": make_event("a", f"t{i}", **{f"field{i}": i}),
        }
        for i in range(150)
    ]
    assert (
        evals.eval_events_by_type(
            spark, tables(eval_log=lines), JobConfig(output_dir=store.root)
        ).count()
        == 150
    )
    assert all(store.latest_version(f"events_t{i}") == 1 for i in range(150))
    assert store.read("events_t149").first().asDict() == {
        "run_id": "run",
        "line_no": 149,
        "sample_id": "a",
        "data.field149": 149,
    }


def test_writes_html_pages_and_chart_points(spark, logs, store):
    config = JobConfig(output_dir=store.root)
    [(html,)] = collect_sorted(evals.conversation_html(spark, logs, config), "html")
    [(page,)] = collect_sorted(store.read("conversation_pages"), "page")
    assert page.startswith("<style>") and page.endswith("</style>\n" + html)
    evals.prompt_experiment_grid(spark, logs, config)
    points = collect_sorted(
        store.read("score_points"),
        "score",
        "override_prompt",
        "registry_version",
        "hover",
    )
    assert points == [(1, "Be brief.", "v3", "# user\n1 < 2?\n\n# assistant\nyes\n\n")]


def test_distinct_prompt_estimates_are_within_five_percent(spark, odd_and_large_folder):
    input_dir = odd_and_large_folder
    estimates = collect_sorted(evals.approx_distinct_prompts(spark, input_dir))
    exact = sorted(run_sql(equivalent_sql("exact_distinct_prompts"), input_dir)[1])
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    assert all(
        abs(actual[2] - expected[2]) <= max(2, 0.05 * expected[2])
        for actual, expected in zip(estimates, exact)
    )


def test_prompt_override_preserves_other_fields_and_quarantines_invalid_inputs(
    spark, requests, store
):
    evals.eval_dataset_prompt_override(
        spark, requests, JobConfig(output_dir=store.root)
    )
    files = Path(store.locations("rewritten_samples")[0]).glob("*.json")
    written = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    unchanged = {"path": "sums.jsonl", "ideal": "old", "response": "{}"}
    system_message = {"role": "system", "content": "new"}
    assert sorted(written, key=lambda sample: sample["line_no"]) == [
        {
            "run_id": "all",
            "line_no": line_no,
            "input": [system_message, {**QUESTION[0], **extra_fields}],
            **unchanged,
        }
        for line_no, extra_fields in ((0, {}), (10, {"name": "ann"}))
    ]
    assert collect_sorted(store.read("rejected_samples"), "line_no", "input") == [
        (5, '"only text"')
    ]
    assert collect_sorted(store.read("runs_without_samples"), "run_id") == [("bare",)]


def test_end_to_end_evaluation_uses_supplied_model(spark, requests, store):
    def echo_first_message(batch):
        assert all(
            (request["model"], request["tokens"]) == ("gpt-4", 100) for request in batch
        )
        batch_choices = ([{"message": request["messages"][0]}] for request in batch)
        return [
            json.dumps(
                {"object": "chat", "choices": choices, "usage": {"total_tokens": 100}}
            )
            for choices in batch_choices
        ]

    model = ChatModel(echo_first_message, {"tokens": 100})
    config = EvaluationConfig(output_dir=store.root, model=model, options={"tokens": 1})
    totals = evals.eval_run_end_to_end(spark, requests, config).collect()
    assert_same_rows(
        totals,
        [("all", "gpt-4", 2, 0.0, 200, 0.012), ("two", "gpt-4", 1, 1.0, 100, 0.006)],
    )
    assert collect_sorted(store.read("unknown_evals"), "run_id") == [
        ("bare",),
        ("lost",),
    ]
    [results_dir] = store.locations("results")
    [file] = Path(results_dir).glob("log=two.0/*.json")
    lines = file.read_text().splitlines()
    assert collect_sorted(
        read_log_files(spark, results_dir).filter("run_id = 'two'"), "line_no", "line"
    ) == list(enumerate(lines))
    spec, sampling, match, report = map(json.loads, lines)
    assert spec == {"spec": {"completion_fns": ["gpt-4"], "eval_name": "sums-meta"}}
    assert (sampling["data"]["sampled"], match["data"]) == (
        ["old"],
        {"correct": True, "expected": "old"},
    )
    assert report == {"final_report": {"accuracy": 1}}


def test_logs_over_folder_limit_are_unpartitioned_and_read_back_identically(
    spark, requests, store
):
    def evaluate(max_log_folders):
        config = EvaluationConfig(
            output_dir=store.root, max_log_folders=max_log_folders
        )
        totals = collect_sorted(evals.eval_run_end_to_end(spark, requests, config))
        lines = collect_sorted(
            read_log_files(spark, *store.locations("results")).drop("logged_at")
        )
        return totals, lines, collect_sorted(store.read("eval_samples"))

    partitioned_outputs = evaluate(2)
    assert evaluate(1) == partitioned_outputs and all(partitioned_outputs)
    assert not any(
        path.is_dir() for path in Path(store.locations("results")[0]).iterdir()
    )


def test_batch_completion_records_completions_and_skipped_inputs(
    spark, requests, store
):
    default_model = CompletionConfig().model
    config = CompletionConfig(
        output_dir=store.root,
        model=ChatModel(default_model.call, {"max_tokens": 2}, batch_size=1),
    )
    completions_df = evals.batch_completion(spark, requests, config)
    assert collect_sorted(completions_df, "line_no", "completion", "total_tokens") == [
        (0, "1 <", 6),
        (10, "1 <", 5),
    ]
    assert (
        collect_sorted(store.read("sampling_events"), "type", "data.sampled")
        == [("sampling", ("1 <",))] * 2
    )
    assert collect_sorted(store.read("skipped_inputs"), "line_no") == [(5,)]


def test_resolves_inline_and_artifact_model_specs(spark, tables, store):
    models = {
        "inline": {"name": "a", "override_prompt": 7},
        "none": "",
        "lost": "t/p/net",
    }
    models |= {
        "stored": "artifact://t/p/net:best",
        "bare": "t/p/net:v1",
        "cut": "t/p/net:latest",
    }
    specs = {0: {"name": "b", "override_prompt": ""}, 2: '{"name": "c"} {'}
    input_dir = tables(
        runs=[
            {"run_id": name, "job": "llm_eval", "config": {"model": model}}
            for name, model in models.items()
        ],
        artifact_events=[
            {
                "event_id": i,
                "artifact": "t/p/net",
                "version": i,
                "aliases": ["best"] * (i == 0),
            }
            for i in range(3)
        ],
        artifact_files=[
            {"version": i, "path": "model_spec.json", "content": spec}
            for i, spec in specs.items()
        ]
        * 2,
    )
    assert collect_sorted(
        evals.eval_model_spec_resolution(
            spark, input_dir, JobConfig(output_dir=store.root)
        )
    ) == [
        ("bare", "no_spec_file", 1, None, None),
        ("cut", "bad_spec", 2, None, None),
        ("inline", "inline", None, "a", None),
        ("lost", "unknown_artifact", None, None, None),
        ("none", "no_model", None, None, None),
        ("stored", "artifact", 0, "b", ""),
    ]
    assert collect_sorted(store.read("used_model_artifacts"), "run_id", "version") == [
        ("bare", 1),
        ("cut", 2),
        ("stored", 0),
    ]

from types import SimpleNamespace

import pytest

from runloom.operators.external import Request
from runloom.plans.evals.registry import registry_entries, sample_files
from runloom.session import SQL_DEFAULTS
from runloom.sources import raw_files
from runloom.sources.http import HttpSender
from runloom.sources.raw_files import (
    read_config_files,
    read_log_files,
    read_sample_files,
)
from runloom.sources.scratch import materialize, get_checkpoint_root
from runloom.sources.tables import SCHEMAS, read_optional_table, read_table
from tests.support import data_dir, collect_sorted


@pytest.mark.parametrize("name", SCHEMAS)
def test_declared_schemas_match_parquet_schemas(spark, name):
    input_dir = data_dir("sf0.001")
    assert dict(read_table(spark, input_dir, name).dtypes) == dict(
        spark.read.parquet(f"{input_dir}/{name}.parquet").dtypes
    )


def test_log_line_order_is_preserved_across_splits(spark, settings, tmp_path):
    logs = {
        "run +1": [f'{{"event_id": {i}}}' if i % 9 else "" for i in range(400)],
        "b": ["not json"],
    }
    for run_id, lines in logs.items():
        (tmp_path / f"{run_id}.jsonl").write_text("\n".join(lines) + "\n")
    with settings({"spark.sql.files.maxPartitionBytes": "500"}):
        log_df = read_log_files(spark, str(tmp_path))
        actual = collect_sorted(log_df, "run_id", "line_no", "line")
    assert actual == sorted(
        (run_id, *line) for run_id, lines in logs.items() for line in enumerate(lines)
    )
    assert log_df.dtypes == read_table(spark, data_dir("sf0.001"), "eval_log").dtypes


def test_segmented_log_round_trip_preserves_order(monkeypatch, spark, store):
    monkeypatch.setattr(raw_files, "SEGMENT_LINES", 100)
    rows = [
        (run_id, i, i)
        for run_id, n_lines in (("é a/b+%=", 350), ("", 2))
        for i in range(n_lines)
    ]
    records_df = spark.createDataFrame(
        rows[::-1], "run_id string, line_no long, event_id long"
    )
    written_df = store.publish(
        "logs", raw_files.to_log_segments(records_df), "jsonl", raw_files.SEGMENT_KEY
    )
    actual = collect_sorted(
        read_log_files(spark, *store.locations("logs")), "run_id", "line_no", "line"
    )
    assert actual == sorted((run_id, i, f'{{"event_id":{i}}}') for run_id, i, _ in rows)
    assert len(written_df.inputFiles()) == 5


def test_bundled_logs_write_one_file_per_task_regardless_of_run_ids(spark, store):
    run_ids = ["", "é a/b+%=", 'a\\","line_no":7,\n', *(f"run{i}" for i in range(200))]
    rows = [(run_id, i, i) for run_id in run_ids for i in range(3)]
    records_df = spark.createDataFrame(
        rows[::-1], "run_id string, line_no long, event_id long"
    )
    written_df = store.publish("logs", raw_files.to_log_bundles(records_df), "jsonl")
    log_df = read_log_files(spark, *store.locations("logs"))
    assert collect_sorted(log_df.drop("logged_at")) == sorted(
        (run_id, i, f'{{"event_id":{i}}}') for run_id, i, _ in rows
    )
    assert (
        log_df.dtypes == spark.createDataFrame([], SCHEMAS["eval_log"]).dtypes
        and len(written_df.inputFiles()) == 4
    )


def test_read_table_does_not_modify_session_config(spark):
    session = spark.newSession()
    read_table(session, data_dir("sf0.001"), "runs")
    assert all(session.conf.get(key, None) is None for key in SQL_DEFAULTS)


def test_missing_optional_table_returns_empty_dataframe(spark, tmp_path):
    df = read_optional_table(spark, str(tmp_path), "sweep_settings")
    assert (
        df.count() == 0
        and df.dtypes == read_table(spark, data_dir("sf0.001"), "sweep_settings").dtypes
    )


def test_on_disk_registry_resolves_sample_files(spark, tmp_path):
    # These samples, including the truncated one, are synthetic test data.
    files = {
        "evals/math.yaml": "sums:\n  id: a.v0\na.v0:\n  args: {samples_jsonl: my sums/all.jsonl}\n",
        "data/my sums/all.jsonl": '{"input": "1+1", "ideal": "2"}\n{"input": [{"role": "user"}]}\n{"inp',
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(text)
    entries_df = registry_entries(
        read_config_files(spark, str(tmp_path), "eval_registry")
    )
    lines_df = sample_files(entries_df).join(
        read_sample_files(spark, f"{tmp_path}/data/"), "path"
    )
    assert collect_sorted(
        lines_df, "registry_path", "place", "line_no", "input", "ideal"
    ) == [
        ("evals/math.yaml", 0, 0, '"1+1"', "2"),
        ("evals/math.yaml", 0, 1, '[{"role":"user"}]', None),
        ("evals/math.yaml", 0, 2, '{"inp', None),
    ]


def test_materialize_writes_under_checkpoint_root(spark):
    root = get_checkpoint_root(spark).removeprefix("file:")
    assert all(root in path for path in materialize(spark.range(3)).inputFiles())


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_http_sender_includes_token_only_in_header(monkeypatch):
    sent_requests = []
    monkeypatch.setattr(
        "urllib.request.urlopen",
        lambda request, timeout: SimpleNamespace(
            close=lambda: sent_requests.append(request)
        ),
    )
    # Dummy token for this test.
    monkeypatch.setenv("HOOK_TOKEN", "made-up")
    sender = HttpSender("https://ci.example", "HOOK_TOKEN")
    sender(Request("run-1", "/repos/é/dispatches", '{"ref":"main"}', 1))
    [request] = sent_requests
    assert (request.full_url, request.data) == (
        "https://ci.example/repos/%C3%A9/dispatches",
        b'{"ref":"main"}',
    )
    assert (
        request.get_header("Authorization"),
        request.get_header("Idempotency-key"),
    ) == ("Bearer made-up", "run-1")
    assert "made-up" not in repr(sender)
    with pytest.raises(ValueError):
        HttpSender()(Request("run-1", "file:///somewhere", "{}", 1))

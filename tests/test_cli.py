from pathlib import Path

import pytest
import yaml

from runloom.catalog import JOBS
from runloom.cli import main, run_job
from tests.support import data_dir, collect_sorted

ROOT = Path(__file__).parent.parent


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(": ", 1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)
    assert all(description.endswith(".") for _, description in lines)


def test_readme_lists_every_job():
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_run_applies_config_file_and_publishes_result(spark, store):
    args = ["--data", data_dir("sf0.001"), "--output", store.root]
    main(
        [
            "run",
            "prune_hyperband",
            *args,
            "--config",
            str(ROOT / "examples/hyperband.yaml"),
        ]
    )
    rungs = {
        rung for (rung,) in collect_sorted(store.read("prune_hyperband"), "pruned_at")
    }
    assert 2 in rungs and rungs <= {None, 1, 2, 4, 8, 16}


def test_loads_raw_log_files_and_runs_job(spark, store, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/first.jsonl").write_text(
        '{"spec": {"eval_name": "sums"}}\n{"final_report": 1}\n'
    )
    main(
        [
            "load",
            "eval_log",
            "--source",
            str(tmp_path / "raw"),
            "--data",
            str(tmp_path / "tables"),
        ]
    )
    main(
        [
            "run",
            "eval_log_ingest",
            "--data",
            str(tmp_path / "tables"),
            "--output",
            store.root,
        ]
    )
    assert collect_sorted(store.read("eval_log_ingest"), "line_no", "kind") == [
        (0, "spec"),
        (1, "final_report"),
    ]


def test_settings_populate_nested_configs_and_resolve_functions(spark, tables, store):
    # The chat turn is synthetic test data.
    input_dir = tables(
        sample_lines=[
            {
                "path": "a",
                "line_no": 0,
                "input": [{"role": "user", "content": "one two"}],
            }
        ]
    )
    settings = yaml.safe_load((ROOT / "examples/evaluation.yaml").read_text())
    assert collect_sorted(
        run_job(spark, "batch_completion", input_dir, store.root, settings),
        "completion",
    ) == [("one",)]
    assert store.latest_version("sampling_events") == 1


def test_loads_search_spaces_and_schemas_from_config_files(spark, tables, store):
    runs = [
        {
            "run_id": "run",
            "job": "image_prompts",
            "config": {"model_id": "m", "prompts": ["a", ""], "fp_bits": 8},
        }
    ]
    input_dir = tables(sweeps=[{"sweep_id": "s", "run_cap": 30}], runs=runs)
    examples = {
        "conditional_random_trials": "conditional_search",
        "job_schema_validation": "input_schemas",
    }
    trials, violations = (
        run_job(
            spark,
            job,
            input_dir,
            store.root,
            yaml.safe_load((ROOT / f"examples/{name}.yaml").read_text()),
        )
        for job, name in examples.items()
    )
    assert trials.select("param").distinct().count() == 5
    assert collect_sorted(violations, "path", "rule") == [
        ("fp_bits", "enum"),
        ("prompts[1]", "required"),
    ]


def test_unknown_settings_are_rejected(spark, store):
    with pytest.raises(ValueError, match="no settings .*patients"):
        run_job(spark, "prune_patient", "anywhere", store.root, {"patients": 2})

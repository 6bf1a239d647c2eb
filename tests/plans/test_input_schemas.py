import json

import pytest
from pyspark.sql.functions import col

from runloom.functions.json_schema import find_violations
from runloom.plans import suites
from tests.support import collect_sorted

DEPLOYMENT_SCHEMA = {
    "type": "object",
    "required": ["name", "owner"],
    "properties": {
        "name": {"type": "string", "maxLength": 4, "pattern": "^[a-z]+$"},
        "bits": {"enum": [16, "auto", False]},
        "rate": {"type": ["number", "string"], "exclusiveMinimum": 0, "maximum": 1},
        "pools": {
            "type": "array",
            "items": {
                "type": "object",
                "properties": {
                    "gpu.ids": {"required": True, "items": {"type": "integer"}}
                },
            },
        },
    },
}


def collect_violations(spark, tables, job, configs, schemas=None):
    runs = [
        {"run_id": run_id, "job": job, "config": config}
        for run_id, config in configs.items()
    ]
    allowlists = [
        {"path": "lists/allowed_tasks", "kind": "name_list", "body": ["qa", "7", None]}
    ]
    violations_df = suites.job_schema_validation(
        spark,
        tables(runs=[*runs, {"run_id": "other"}], config_files=allowlists),
        schemas,
    )
    return [
        " ".join(row) for row in collect_sorted(violations_df, "run_id", "path", "rule")
    ]


def test_reports_first_violated_rule_per_value(spark, tables):
    model = {"model_name": "m", "base_url": "u", "api_key_var": "K"}
    configs = {
        "a": {
            "tasks": ["qa"],
            "limit": 1e1,
            "create_leaderboard": None,
            "model": model,
            "extra": 1,
        },
        "b": {
            "tasks": ["qa", "QA", "", None, 7],
            "limit": -0.5,
            "model": {**model, "base_url": 3},
        },
        "c": {"tasks": "qa", "limit": "10", "create_leaderboard": "true", "model": []},
        "d": {"tasks": [], "limit": -1, "model": model},
        "e": None,
    }
    assert collect_violations(spark, tables, "suite_api", configs) == [
        *("b limit type", "b model.base_url type", "b tasks maxItems"),
        *(
            "b tasks[1] enum",
            "b tasks[2] required",
            "b tasks[3] required",
            "b tasks[4] type",
        ),
        *("c create_leaderboard type", "c limit type", "c model type", "c tasks type"),
        *("d limit minimum", "d tasks minItems"),
        *(
            f"e {path} required"
            for path in (
                "model.api_key_var",
                "model.base_url",
                "model.model_name",
                "tasks",
            )
        ),
    ]


def test_validates_custom_schema_without_code_changes(spark, tables):
    configs = {
        "a": {
            "name": "net",
            "owner": 0,
            "bits": 16.0,
            "rate": "slow",
            "pools": [{"gpu.ids": [0]}],
        },
        "b": {
            "name": "Net",
            "bits": "16",
            "rate": 0,
            "pools": [{"gpu.ids": [0, 1.5]}, {}, 3],
        },
        "c": {"name": "Network", "owner": False, "bits": 0, "rate": 1.5},
        # Synthetic config with deliberately truncated JSON.
        "d": '{"name": ',
    }
    assert collect_violations(
        spark, tables, "deploy", configs, {"deploy": json.dumps(DEPLOYMENT_SCHEMA)}
    ) == [
        *("b bits enum", "b name pattern", "b owner required"),
        *(
            "b pools[0].gpu.ids[1] type",
            "b pools[1].gpu.ids required",
            "b pools[2] type",
            "b rate exclusiveMinimum",
        ),
        *("c bits enum", "c name maxLength", "c rate maximum", "d  type"),
    ]


def test_hosted_model_schema_validation_matches_input_audit(spark, odd_folder):
    audit_codes = {"required": "missing", "type": "not_integer", "minimum": "negative"}
    audit_codes |= {"minItems": "too_few", "maxItems": "too_many"}
    violations_df = suites.job_schema_validation(spark, odd_folder).filter(
        "job = 'suite_api'"
    )
    audit_rows = {
        (
            (run_id, "tasks", "not_allowed")
            if "[" in path
            else (run_id, path, audit_codes[rule])
        )
        for run_id, path, _, rule in violations_df.collect()
    }
    assert (
        sorted(audit_rows)
        == collect_sorted(suites.suite_input_audit(spark, odd_folder))
        != []
    )


@pytest.mark.parametrize(
    "schema", [{"items": {"oneOf": []}}, {"type": "text"}, {"enum": [[1]]}]
)
def test_rejects_unsupported_schema_rules(spark, schema):
    with pytest.raises(ValueError):
        find_violations(col("document"), schema)

"""Validate run inputs against their job's JSON Schema."""

import json
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    lit,
    when,
)

from runloom.functions import variant
from runloom.functions.json_schema import VIOLATIONS_SCHEMA, Schema, find_violations
from runloom.operators.joins import hot_join
from runloom.operators.rows import with_computed
from runloom.sources.tables import read_tables


def suite_schemas() -> dict[str, str]:
    """Load the JSON Schemas of the two benchmark suites, keyed by job."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).with_name("schemas").glob("*.json")
    }


def validate_inputs(
    runs: DataFrame, schemas: Mapping[str, Schema | str], config_files: DataFrame
) -> DataFrame:
    """Return one row per run and invalid config value, with its ``path``, ``job`` and the ``rule`` it violates.

    ``schemas`` maps each job to validate to its schema, either parsed or as a JSON string. An ``enumFile`` in a schema
    is the path of a list in ``config_files``; these lists are checked with a join, so they can be any length. A null
    config is treated as empty, and a config that is not valid JSON is treated as a string.
    """
    document = coalesce(
        variant.parse_json_strict("config"), col("config").cast("variant")
    )
    job_checks = (
        when(
            col("job") == job,
            find_violations(
                col("document"),
                json.loads(schema) if isinstance(schema, str) else schema,
            ),
        )
        for job, schema in schemas.items()
    )
    parsed = with_computed(runs.filter(col("job").isin(*schemas)), "document", document)
    candidates = parsed.select(
        "run_id",
        "job",
        inline(coalesce(*job_checks, lit(None).cast(VIOLATIONS_SCHEMA))),
    )
    enum_values = explode(array_distinct(from_json("body", "array<string>"))).alias(
        "text"
    )
    allowed_values = config_files.select(col("path").alias("list"), enum_values)
    return hot_join(candidates, allowed_values, ["list", "text"], "left_anti").select(
        "run_id", "path", "job", "rule"
    )


def job_schema_validation(
    spark: SparkSession,
    data_dir: str,
    schemas: Mapping[str, Schema | str] | None = None,
) -> DataFrame:
    """Find invalid input values for jobs that have a JSON Schema. Defaults to the benchmark suite schemas."""
    runs, config_files = read_tables(spark, data_dir, "runs", "config_files")
    return validate_inputs(
        runs, suite_schemas() if schemas is None else schemas, config_files
    )

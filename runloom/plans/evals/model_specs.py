"""Resolve each evaluation run's model spec, defined inline or by an artifact reference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, nullif, when

from runloom.functions import variant
from runloom.operators.joins import hot_join
from runloom.operators.rows import with_computed
from runloom.plans.config import JobConfig, with_settings
from runloom.plans.tracking.artifacts import resolve_artifacts
from runloom.sources.scratch import materialize
from runloom.sources.tables import read_tables

SPEC_FILE = "model_spec.json"

# Maps each job to the config key that specifies its model.
MODEL_SETTINGS = {"llm_eval": "model", "suite_checkpoint": "artifact_path"}


def resolve_model_specs(
    runs: DataFrame, artifact_events: DataFrame, artifact_files: DataFrame
) -> DataFrame:
    """Return each run's resolution ``status``, referenced ``artifact`` and ``version``, ``model`` and ``override_prompt``."""
    schema = ", ".join(f"{name} variant" for name in MODEL_SETTINGS.values())
    model_setting = coalesce(
        *(when(col("job") == job, col(name)) for job, name in MODEL_SETTINGS.items())
    )
    requests = with_settings(runs, schema, *MODEL_SETTINGS).select(
        "run_id",
        when(variant.is_object(model_setting), model_setting).alias("inline_spec"),
        nullif(variant.as_text(model_setting), lit("")).alias("reference"),
    )
    artifact_refs = requests.filter(isnotnull("reference")).withColumn(
        "artifact", col("reference")
    )
    spec_files = artifact_files.filter(col("path") == SPEC_FILE).select(
        "artifact", "version", "path", "content"
    )
    spec_files = with_computed(
        spec_files.distinct(), "stored_spec", variant.parse_json_strict("content")
    )
    resolved = hot_join(
        resolve_artifacts(artifact_refs, artifact_events),
        spec_files,
        ["artifact", "version"],
        "left",
    )

    status = (
        when(isnotnull("inline_spec"), "inline")
        .when(isnull("reference"), "no_model")
        .when(isnull("version"), "unknown_artifact")
        .when(isnull("path"), "no_spec_file")
        .when(variant.is_object("stored_spec"), "artifact")
        .otherwise("bad_spec")
    )
    spec = coalesce("inline_spec", "stored_spec")
    return resolved.unionByName(
        requests.filter(isnull("reference")), allowMissingColumns=True
    ).select(
        "run_id",
        status.alias("status"),
        "artifact",
        "version",
        variant.as_text(variant.field(spec, "name", "variant")).alias("model"),
        variant.as_text(variant.field(spec, "override_prompt", "variant")).alias(
            "override_prompt"
        ),
    )


def eval_model_spec_resolution(
    spark: SparkSession, data_dir: str, config: JobConfig = JobConfig()
) -> DataFrame:
    """Resolve each evaluation run's model name and system prompt, and record the source artifact version."""
    specs = materialize(
        resolve_model_specs(
            *read_tables(spark, data_dir, "runs", "artifact_events", "artifact_files")
        )
    )
    used_artifacts = specs.filter(isnotnull("version")).select(
        "run_id", "artifact", "version"
    )
    return config.open_store(spark).publish_all(
        run_models=specs.drop("artifact"), used_model_artifacts=used_artifacts
    )[0]

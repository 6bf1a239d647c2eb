"""Publish versioned artifacts, and parse and resolve the artifact references in run configs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    min_by,
    struct,
)

from runloom.functions import names
from runloom.functions.common import fill_null
from runloom.operators import ordered
from runloom.operators.joins import hot_join
from runloom.operators.rows import union_all
from runloom.plans.config import JobConfig, with_settings
from runloom.sources.tables import read_table, read_tables

LABEL_KEY = ["artifact", "label"]


def labelled_versions(artifact_events: DataFrame) -> DataFrame:
    """Explode each log event into one row per ``label``: ``latest``, its version and each of its aliases."""
    implicit_labels = array(lit("latest"), concat(lit("v"), "version"))
    labels = array_union(implicit_labels, coalesce(array_compact("aliases"), array()))
    return artifact_events.filter(col("action") == "log").withColumn(
        "label", explode(labels)
    )


def resolve_artifacts(requests: DataFrame, artifact_events: DataFrame) -> DataFrame:
    """Resolve each request's ``artifact`` to the highest ``version`` with its label, or null if there is none.

    ``artifact`` is stripped to ``entity/project/name``. Metadata comes from the version's first log event.
    """
    metadata = struct(
        "version", "artifact_type", "description", "aliases", "commit_hash"
    )
    resolved = min_by(metadata, struct(-col("version"), "event_id")).alias("meant")
    versions = (
        labelled_versions(artifact_events)
        .groupBy(*LABEL_KEY)
        .agg(resolved)
        .select(*LABEL_KEY, "meant.*")
    )
    return hot_join(
        requests.withColumns(names.split_reference("artifact")),
        versions,
        LABEL_KEY,
        "left",
    )


def artifact_ref_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the artifact reference in each run's config into its components, flagging malformed references."""
    runs = with_settings(
        read_table(spark, data_dir, "runs"), "artifact string, artifact_path string"
    )
    references = runs.select(
        "run_id", coalesce("artifact", "artifact_path").alias("ref")
    ).filter(isnotnull("ref"))
    return references.withColumns(names.parse_reference("ref"))


def versions_over_time(runs: DataFrame, artifact_events: DataFrame) -> DataFrame:
    """For each run with an ``artifact`` setting, resolve the version as of the run's start and the current version.

    Runs and log events are unioned into one timeline per label, avoiding a many-to-many join on hot labels.
    """
    run_starts = (
        with_settings(runs, "artifact string")
        .filter(isnotnull("artifact"))
        .withColumns(names.split_reference("artifact"))
        .select(*LABEL_KEY, col("created_at").alias("at"), "run_id")
    )
    label_events = (
        labelled_versions(artifact_events)
        .select(*LABEL_KEY, col("event_at").alias("at"), "version")
        .distinct()
    )
    max_version = ordered.running_max("version")
    # Log events have a null run_id here, so they sort before runs that start at the same timestamp.
    timeline = ordered.with_running_values(
        union_all([run_starts, label_events]),
        LABEL_KEY,
        ["at", "run_id", "version"],
        {"version_at_start": max_version, "version_now": max_version.over_group()},
    )
    version_changed = fill_null(col("version_at_start") != col("version_now"), False)
    return timeline.filter(isnotnull("run_id")).select(
        "run_id", "version_at_start", "version_now", version_changed.alias("moved")
    )


def artifact_alias_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run's artifact reference still resolves to the same version as when the run started."""
    return versions_over_time(*read_tables(spark, data_dir, "runs", "artifact_events"))


def dataset_version_publish(
    spark: SparkSession, data_dir: str, config: JobConfig = JobConfig()
) -> DataFrame:
    """Publish two dataset versions (all samples, then answered samples only) and summarise ``v1`` and ``latest``."""
    store = config.open_store(spark)
    sample_lines = read_table(spark, data_dir, "sample_lines")
    store.publish("samples", sample_lines)
    store.publish("samples", sample_lines.filter(isnotnull("ideal")))
    versioned_samples = union_all(
        store.read("samples", label).withColumns(
            {"request": lit(label), "version": lit(store.resolve("samples", label))}
        )
        for label in ("v1", "latest")
    )
    return versioned_samples.groupBy("request", "path", "version").agg(
        count("*").alias("n_lines"), count("ideal").alias("n_answered")
    )

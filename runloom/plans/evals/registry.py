"""Look up registered evals and their sample files, and version the model specs used by evaluation runs.

A registry file maps an eval's name to an id, and that id to arguments such as sample files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    inline,
    isnotnull,
    lit,
    map_entries,
    min_by,
    regexp_replace,
    sha2,
    struct,
    transform,
)

from runloom.functions import variant
from runloom.functions.common import fill_null
from runloom.functions.names import base_name
from runloom.operators.joins import hot_join
from runloom.operators.ordered import number_rows
from runloom.operators.rows import with_computed
from runloom.plans.config import files_of_kind
from runloom.plans.evals import log
from runloom.sources.tables import read_table, read_tables

# A key with this suffix is a versioned eval id, not a name that users can request.
VERSION_SUFFIX = r"[\p{L}\p{N}_][.-]v[0-9]\z"


def registry_entries(config_files: DataFrame) -> DataFrame:
    """Return one row per top-level registry key, with its ``eval_id`` and the ``args`` of the entry that id references."""
    files = with_computed(
        files_of_kind(config_files, "eval_registry"),
        "entries",
        from_json("body", variant.OBJECT_MAP_TYPE),
    )

    def parse_entry(entry: Column, index: Column) -> Column:
        eval_id = variant.field(entry["value"], "id")
        args = variant.field(col("entries")[eval_id], "args", variant.OBJECT_MAP_TYPE)
        return struct(
            index.alias("place"),
            entry["key"].alias("eval_name"),
            eval_id.alias("eval_id"),
            args.alias("args"),
        )

    return files.select(
        col("path").alias("registry_path"),
        inline(transform(map_entries("entries"), parse_entry)),
    )


def eval_names(entries: DataFrame) -> DataFrame:
    """Map each accepted ``eval`` name to its registry entry.

    Users confuse eval names with file names, so each file's stem is also accepted as an alias for its first eval.
    """
    stem = regexp_replace(base_name("registry_path"), r"\.[^.]*\z", "")
    candidate_names = array(
        struct(col("eval_name").alias("eval"), lit("exact").alias("status")),
        struct(stem.alias("eval"), lit("alias").alias("status")),
    )
    match_priority = struct(col("status") == "alias", "registry_path", "place")
    return (
        entries.filter(~col("eval_name").rlike(VERSION_SUFFIX))
        .select("*", inline(candidate_names))
        .groupBy("eval")
        .agg(
            min_by(struct("status", "eval_name", "args"), match_priority).alias("meant")
        )
        .select("eval", "meant.*")
    )


def sample_files(entries: DataFrame) -> DataFrame:
    """Return one row per entry and argument (``arg``) that references a JSON Lines file, with the file's ``path``."""
    arguments = entries.select("*", explode("args").alias("arg", "value"))
    files = arguments.withColumn("path", variant.as_text("value")).drop("args", "value")
    return files.filter(col("path").endswith(".jsonl"))


def with_sample_path(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``path``: the main sample file of the entry whose key exactly matches ``eval``, or null if unmatched."""
    path = variant.as_text(col("args")["samples_jsonl"])
    sample_paths = (
        entries.filter(col("eval_id").isNotNull())
        .groupBy(col("eval_name").alias("eval"))
        .agg(min_by(path, "registry_path").alias("path"))
    )
    return hot_join(requests, sample_paths, "eval", "left")


def eval_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run's requested eval by name or registry file stem, marking unmatched requests as rejected."""
    runs, config_files = read_tables(spark, data_dir, "runs", "config_files")
    resolved = hot_join(
        log.eval_settings(runs, "llm_eval"),
        eval_names(registry_entries(config_files)),
        "eval",
        "left",
    )
    return resolved.select(
        "run_id",
        col("eval").alias("requested"),
        fill_null("status", "rejected").alias("status"),
        col("eval_name").alias("resolved"),
        log.is_meta_eval(col("eval_name")).alias("is_meta"),
    )


def eval_dataset_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sample files of every registered eval, with their line counts."""
    config_files, sample_lines = read_tables(
        spark, data_dir, "config_files", "sample_lines"
    )
    files = hot_join(
        sample_files(registry_entries(config_files)),
        sample_lines.groupBy("path").count(),
        "path",
        "left",
    )
    return files.select(
        "registry_path",
        "eval_name",
        "arg",
        "eval_id",
        col("path").alias("sample_path"),
        fill_null("count", 0).alias("n_lines"),
    )


def eval_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a version to each evaluation run's model spec (model name and system prompt).

    Within a project, identical specs share a version, numbered from 0 in order of first use. This makes runs
    comparable without repeating their prompts.
    """
    runs = read_table(spark, data_dir, "runs")
    project_keys = ["entity", "project"]
    field_hashes = concat(
        sha2(col("model"), 256), sha2(fill_null("requested_prompt", ""), 256)
    )
    run_specs = (
        log.eval_settings(runs, "llm_eval")
        .filter(isnotnull("model"))
        .join(runs.select("run_id", *project_keys, "created_at"), "run_id")
        .withColumn("digest", sha2(field_hashes, 256))
    )
    distinct_specs = run_specs.groupBy(*project_keys, "digest").agg(
        F.min(struct("created_at", "run_id")).alias("first_use")
    )
    versions = number_rows(distinct_specs, project_keys, ["first_use"], "version")
    return hot_join(run_specs, versions, [*project_keys, "digest"]).select(
        "run_id", *project_keys, "model", "digest", "version"
    )

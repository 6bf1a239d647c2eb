"""Validate and resolve benchmark suite inputs: tasks, sample limit and model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    sort_array,
    split,
    struct,
    substring_index,
    translate,
    upper,
    when,
)

from runloom.functions import variant
from runloom.functions.common import is_null_or_empty
from runloom.operators.joins import hot_join
from runloom.plans.config import JobConfig, files_of_kind, listed_names, with_settings
from runloom.sources.tables import read_table, read_tables

ALLOWED_TASKS = "lists/allowed_tasks"
BLOCKED_TASKS = "lists/blocked_tasks"
NATIVE_PROVIDERS = "lists/providers"

MAX_TASKS = 4
MODEL_FIELDS = ("model_name", "base_url", "api_key_var")
SUITE_SETTINGS = """
    tasks array<string>, limit variant, model struct<model_name: string, base_url: string, api_key_var: string>"""
CATALOG = "array<struct<tasks: array<struct<name: string>>, metadata: struct<sandbox: variant>>>"

# This prefix routes models through the gateway when their provider has no native support.
GATEWAY_PREFIX = "openai-api/"


def input_violations(runs: DataFrame, allowed_tasks: DataFrame) -> DataFrame:
    """Return input violations for hosted-model suite runs, one row per run, ``field`` and ``problem``."""
    suites = with_settings(runs, SUITE_SETTINGS, "suite_api")
    limit = variant.as_number("limit")
    is_integer = (limit % 1).eqNullSafe(0)
    rules = [
        ("tasks", "missing", isnull("tasks")),
        ("tasks", "too_few", array_size("tasks") == 0),
        ("tasks", "too_many", array_size("tasks") > MAX_TASKS),
        ("limit", "not_integer", variant.is_present("limit") & ~is_integer),
        ("limit", "negative", is_integer & (limit < 0)),
        *(
            (f"model.{name}", "missing", is_null_or_empty(f"model.{name}"))
            for name in MODEL_FIELDS
        ),
    ]
    checks = [
        struct(
            lit(name).alias("field"),
            lit(problem).alias("problem"),
            is_violated.alias("broken"),
        )
        for name, problem, is_violated in rules
    ]
    violations = (
        suites.select("run_id", inline(array(*checks))).filter("broken").drop("broken")
    )
    unmatched = hot_join(
        suites.select("run_id", explode("tasks").alias("task")),
        allowed_tasks,
        "task",
        "left_anti",
    )
    not_allowed = unmatched.select(
        "run_id", lit("tasks").alias("field"), lit("not_allowed").alias("problem")
    )
    return violations.unionByName(not_allowed.distinct())


def suite_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the inputs of every hosted-model suite run. Valid runs produce no rows."""
    runs, config_files = read_tables(spark, data_dir, "runs", "config_files")
    return input_violations(runs, listed_names(config_files, ALLOWED_TASKS, "task"))


def resolve_providers(models: DataFrame, native_providers: DataFrame) -> DataFrame:
    """Resolve each run's ``model_name`` (``provider/model``) to a status, provider, full name and base URL variable."""
    name = col("model_name")
    resolved_name = col("resolved_name")
    provider = when(name.contains("/"), lower(substring_index(name, "/", 1)))
    native_lookup = native_providers.withColumn("is_native", lit(True))
    status = (
        when(is_null_or_empty(name), "missing")
        .when(isnull("provider"), "invalid")
        .when(col("is_native"), "native")
        .otherwise("compatible")
    )
    full_name = when(col("is_native"), name).when(
        isnotnull("provider"), concat(lit(GATEWAY_PREFIX), name)
    )
    service = translate(upper(get(split(resolved_name, "/"), 1)), "-", "_")
    base_url_var = when(
        resolved_name.startswith(GATEWAY_PREFIX), concat(service, lit("_BASE_URL"))
    )
    return (
        models.withColumn("provider", provider)
        .transform(hot_join, native_lookup, "provider", "left")
        .select(
            "run_id",
            status.alias("status"),
            "provider",
            full_name.alias("resolved_name"),
        )
        .withColumn("base_url_var", base_url_var)
    )


def model_provider_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each suite run's model to a native provider or the gateway, and derive its base URL variable name."""
    runs, config_files = read_tables(spark, data_dir, "runs", "config_files")
    models = with_settings(runs, SUITE_SETTINGS, "suite_api").select(
        "run_id", "model.model_name"
    )
    return resolve_providers(
        models, listed_names(config_files, NATIVE_PROVIDERS, "provider")
    )


def eligible_tasks(catalogs: DataFrame, blocked_tasks: DataFrame) -> DataFrame:
    """Return each catalog's sorted ``tasks``, excluding those that are unnamed, blocked or require a sandbox."""
    entries = catalogs.select("path", inline(from_json("body", CATALOG))).filter(
        isnull("metadata.sandbox")
    )
    task_names = entries.select("path", explode("tasks.name").alias("task")).filter(
        col("task") != ""
    )
    task_lists = (
        hot_join(task_names, blocked_tasks, "task", "left_anti")
        .groupBy("path")
        .agg(collect_list("task").alias("tasks"))
    )
    sorted_tasks = sort_array(coalesce("tasks", array()))
    return catalogs.join(task_lists, "path", "left").select(
        "path", sorted_tasks.alias("tasks")
    )


def eligible_task_list(
    spark: SparkSession, data_dir: str, config: JobConfig = JobConfig()
) -> DataFrame:
    """Publish a sorted JSON list of user-selectable tasks for each task catalog."""
    config_files = read_table(spark, data_dir, "config_files")
    task_lists = eligible_tasks(
        files_of_kind(config_files, "task_listing"),
        listed_names(config_files, BLOCKED_TASKS, "task"),
    )
    entries = (
        config.open_store(spark)
        .publish("task_lists", task_lists, "jsonl")
        .select("path", posexplode("tasks"))
    )
    return entries.select(
        "path",
        (col("pos") + 1).cast("bigint").alias("position"),
        col("col").alias("task"),
    )

"""Compute the final status of benchmark suite runs. Retried tasks take the outcome of their latest attempt."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    isnull,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from runloom.functions.common import is_null_or_empty, fill_null, size_or_zero
from runloom.functions.names import to_dns_label
from runloom.plans.config import JobConfig, with_settings
from runloom.plans.suites import servers
from runloom.sources.tables import read_tables

# The error that a task raises when its dataset needs an access token.
GATED_DATASET_ERROR = "DatasetNotFoundError"
FAILED_STATUSES = ("unsuccessful", "error")


@dataclass(frozen=True, kw_only=True)
class CheckpointSuiteConfig(JobConfig):
    """Checkpoint suite configuration. Servers time out unless healthy within ``startup_seconds`` of run creation."""

    startup_seconds: int = servers.STARTUP_SECONDS


def last_attempts(task_results: DataFrame) -> DataFrame:
    """Return ``n_attempts`` and the latest attempt's ``success``, ``error_type`` and ``error`` per run and task."""
    outcome = struct("success", "error_type", "error").alias("outcome")
    attempts = task_results.select(
        "run_id", "task", "finished_at", "result_id", outcome
    ).distinct()
    latest_outcome = max_by("outcome", struct("finished_at", "result_id")).alias("last")
    tasks = attempts.groupBy("run_id", "task").agg(
        count("*").alias("n_attempts"), latest_outcome
    )
    return tasks.select("run_id", "task", "n_attempts", "last.*")


def task_outcomes(runs: DataFrame, task_results: DataFrame) -> DataFrame:
    """Return one outcome row per hosted-model suite run and requested task."""
    requested_task = explode(array_distinct(array_compact("tasks"))).alias("task")
    tasks = with_settings(runs, "tasks array<string>", "suite_api").select(
        "run_id", requested_task
    )
    status = (
        when(isnull("n_attempts"), "not_run")
        .when(col("success"), "succeeded")
        .when(~col("success"), "unsuccessful")
        .otherwise("error")
    )
    is_error = col("status") == "error"
    # A run's tasks all come from a single config, so each window partition is small.
    exit_code = F.max(col("status").isin(*FAILED_STATUSES).cast("int")).over(
        Window.partitionBy("run_id")
    )
    return (
        tasks.join(last_attempts(task_results), ["run_id", "task"], "left")
        .withColumn("status", status)
        .select(
            "run_id",
            "task",
            fill_null("n_attempts", 0).alias("n_attempts"),
            "status",
            when(is_error, col("error")).alias("error"),
            (is_error & col("error_type").eqNullSafe(GATED_DATASET_ERROR)).alias(
                "gated_hint"
            ),
            exit_code.alias("exit_code"),
        )
    )


def suite_task_outcomes(
    spark: SparkSession, data_dir: str, config: JobConfig = JobConfig()
) -> DataFrame:
    """Publish the task outcomes, task errors and exit code of each hosted-model suite run.

    Tasks fail independently. ``gated_hint`` flags tasks that are probably missing a dataset access token.
    """
    store = config.open_store(spark)
    outcomes = store.publish(
        "task_outcomes",
        task_outcomes(*read_tables(spark, data_dir, "runs", "task_results")),
    )
    failed_tasks = sort_array(
        collect_list(when(col("status").isin(*FAILED_STATUSES), col("task")))
    )
    store.publish(
        "suite_exits",
        outcomes.groupBy("run_id", "exit_code").agg(failed_tasks.alias("failed_tasks")),
    )
    return outcomes


def checkpoint_statuses(
    runs: DataFrame, probes: DataFrame, task_results: DataFrame, startup_seconds: int
) -> DataFrame:
    """Return one row per checkpoint suite run, with ``status`` set to its first failure, or ``ok`` if none."""
    healthy_probes = servers.filter_startup_probes(
        probes.filter(servers.is_success()),
        servers.startup_windows(runs, startup_seconds),
    )
    started_servers = healthy_probes.select(
        "run_id", lit(True).alias("came_up")
    ).distinct()
    failed_tasks = sort_array(
        collect_list(when(~fill_null("success", False), col("task")))
    )
    task_summary = (
        last_attempts(task_results)
        .groupBy("run_id")
        .agg(count("*").alias("n_tasks"), failed_tasks.alias("failed_tasks"))
    )
    status = (
        when(isnull("came_up"), "server_timeout")
        .when(is_null_or_empty("artifact_path"), "no_artifact")
        .when(size_or_zero("failed_tasks") > 0, "tasks_failed")
        .otherwise("ok")
    )
    return (
        with_settings(servers.checkpoint_runs(runs), "artifact_path string")
        .join(started_servers, "run_id", "left")
        .join(task_summary, "run_id", "left")
        .select(
            "run_id",
            to_dns_label(
                concat_ws("-", lit("evals"), "run_id", "project", "entity")
            ).alias("endpoint"),
            status.alias("status"),
            fill_null("n_tasks", 0).alias("n_tasks"),
            coalesce("failed_tasks", array()).alias("failed_tasks"),
        )
    )


def checkpoint_suite_status(
    spark: SparkSession,
    data_dir: str,
    config: CheckpointSuiteConfig = CheckpointSuiteConfig(),
) -> DataFrame:
    """Publish each checkpoint suite run's endpoint, failed tasks and status (startup, artifact and task checks)."""
    tables = read_tables(spark, data_dir, "runs", "server_probes", "task_results")
    return config.open_store(spark).publish(
        "checkpoint_statuses", checkpoint_statuses(*tables, config.startup_seconds)
    )

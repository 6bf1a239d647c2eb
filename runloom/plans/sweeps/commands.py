"""Dispatch sweep commands to workers and track each worker's runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from runloom.functions.common import is_null_or_empty, fill_null
from runloom.operators.joins import hot_join
from runloom.plans.config import JobConfig
from runloom.plans.sweeps.trials import is_active
from runloom.sources.scratch import materialize
from runloom.sources.tables import read_table, read_tables

START_TYPES = ("run", "resume")
STOP_TYPES = ("stop", "exit")


def command_order() -> Column:
    """Return the sort key for applying a sweep's commands."""
    return struct("issued_at", "command_id")


def closing_action() -> Column:
    """Return the stop or failure action of a command that closes its sweep, or null for a valid start command."""
    return (
        when(col("type").isin(*STOP_TYPES), "stop")
        .when(~fill_null("type", "").isin(*START_TYPES), "fail_unknown_type")
        .when(is_null_or_empty("run_id"), "fail_no_run_id")
    )


def assign_actions(commands: DataFrame) -> DataFrame:
    """Add an ``action`` column to deduplicated commands.

    The action depends only on each sweep's first closing command and each run's first start command, so two
    ``min`` aggregations replace a per-sweep sort.
    """
    sort_key = command_order()
    close_action = closing_action()
    first_closes = (
        commands.filter(close_action.isNotNull())
        .groupBy("sweep_id")
        .agg(F.min(sort_key).alias("closed_at"))
    )
    first_starts = (
        commands.filter(close_action.isNull())
        .groupBy("sweep_id", "run_id")
        .agg(F.min(sort_key).alias("started_at"))
    )
    action = coalesce(
        when(sort_key > col("closed_at"), "ignored"),
        close_action,
        when(sort_key > col("started_at"), "duplicate").otherwise("start"),
    )
    joined = hot_join(
        hot_join(commands, first_closes, "sweep_id", "left"),
        first_starts,
        ["sweep_id", "run_id"],
        "left",
    )
    return joined.select(*commands.columns, action.alias("action"))


def sweep_states(dispatched: DataFrame) -> DataFrame:
    """Return each sweep's ``state``, closing command and reason, and command counts by action."""
    action = col("action")
    is_closing = ~action.isin("start", "duplicate", "ignored")
    is_stopped = bool_or(action == "stop")
    is_closed = bool_or(is_closing)
    return dispatched.groupBy("sweep_id").agg(
        when(is_stopped, "stopped")
        .when(is_closed, "failed")
        .otherwise("open")
        .alias("state"),
        F.max(when(is_closing, col("command_id"))).alias("closed_by"),
        count_if(action == "start").alias("n_started"),
        count_if(action == "duplicate").alias("n_duplicates"),
        count_if(action == "ignored").alias("n_ignored"),
        F.max(when(is_closing, action)).alias("reason"),
    )


def sweep_command_dispatch(
    spark: SparkSession, data_dir: str, config: JobConfig = JobConfig()
) -> DataFrame:
    """Apply each sweep's commands in order: queue every run once, skip duplicates, and stop or fail the sweep."""
    dispatched = materialize(
        assign_actions(read_table(spark, data_dir, "agent_commands").distinct())
    )
    started = dispatched.filter(col("action") == "start")
    config.open_store(spark).publish_all(
        run_queue=started.select(
            "sweep_id",
            "run_id",
            "worker_id",
            "args",
            "logs",
            lit("pending").alias("state"),
        ),
        sweep_states=sweep_states(dispatched),
    )
    return dispatched.select("command_id", "sweep_id", "worker_id", "run_id", "action")


def unstarted_runs(commands: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the start command count and first start command per sweep and run, for runs missing from ``runs``."""
    start_commands = commands.filter(closing_action().isNull()).select(
        "sweep_id", "run_id", "issued_at", "command_id", "worker_id"
    )
    requested_runs = (
        start_commands.distinct()
        .groupBy("sweep_id", "run_id")
        .agg(
            count("*").alias("n_commands"),
            min_by("command_id", command_order()).alias("first_command_id"),
            min_by("worker_id", command_order()).alias("worker_id"),
        )
    )
    return hot_join(requested_runs, runs, "run_id", "left_anti").select(
        requested_runs.columns
    )


def unstarted_commanded_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that have a start command but are not yet in the ``runs`` table."""
    return unstarted_runs(*read_tables(spark, data_dir, "agent_commands", "runs"))


def alive_runs_by_worker(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the runs that each sweep worker reports as alive in its heartbeat."""
    active_runs = read_table(spark, data_dir, "runs").filter(
        isnotnull("sweep_id") & is_active()
    )
    return active_runs.groupBy("sweep_id", "worker_id").agg(
        count("*").alias("n_alive"), sort_array(collect_list("run_id")).alias("run_ids")
    )

"""Trials (the runs of a sweep) and their reported objective values.

A *loss* is a value multiplied by its objective's ``sign``, so lower is better regardless of the goal.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    count,
    exists,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from runloom.functions.common import is_null_or_empty, is_finite, size_or_zero
from runloom.operators.joins import hot_join, salted_join
from runloom.session import is_small
from runloom.sources.tables import read_tables

ACTIVE_STATES = ("pending", "running")

MAX_LISTED_METRICS = 1000


def is_active() -> Column:
    return col("state").isin(*ACTIVE_STATES)


def goal_sign(goal: Column) -> Column:
    """Return 1 if the goal is exactly ``minimize``, otherwise -1 (maximise)."""
    return when(goal == "minimize", 1).otherwise(-1)


def loss() -> Column:
    return col("value") * col("sign")


def is_bad_objective(objective: Column) -> Column:
    return is_null_or_empty(objective["name"]) | is_null_or_empty(objective["goal"])


def single_objective_trials(sweeps: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the runs of single-objective sweeps, with the sweep's ``metric``, ``sign`` and ``pruner``."""
    objectives = sweeps.filter(isnotnull("metric")).withColumn(
        "sign", goal_sign(col("goal"))
    )
    return hot_join(
        runs, objectives.select("sweep_id", "metric", "sign", "pruner"), "sweep_id"
    )


def read_study(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the metric history and the trials of single-objective sweeps."""
    sweeps, runs, history = read_tables(
        spark, data_dir, "sweeps", "runs", "metric_history"
    )
    return history, single_objective_trials(sweeps, runs)


def objective_prefilter(trials: DataFrame) -> Column:
    """Build a pre-join filter that drops rows whose ``metric`` is not the objective of any trial.

    All rows pass if there are more than ``MAX_LISTED_METRICS`` distinct objective metrics.
    """
    metric_names = [
        name
        for (name,) in trials.select("metric").distinct().take(MAX_LISTED_METRICS + 1)
    ]
    return (
        col("metric").isin(metric_names)
        if len(metric_names) <= MAX_LISTED_METRICS
        else lit(True)
    )


def objective_rows(history: DataFrame, trials: DataFrame) -> DataFrame:
    """Join each trial to the non-null history values of its objective metric, without deduplicating."""
    values = history.filter(isnotnull("value"))
    if not is_small(history):
        values = values.filter(objective_prefilter(trials))
    joined = salted_join(
        values,
        trials.withColumnRenamed("metric", "_wanted"),
        "run_id",
        ["step"],
        keep_tile=True,
    )
    # Avoid a plain equality: Spark would turn it into an extra join key and reshuffle both sides.
    return joined.filter(array_contains(array("_wanted"), col("metric"))).drop(
        "_wanted"
    )


def deduplicate_reports(rows: DataFrame, *columns: str) -> DataFrame:
    """Select the distinct ``run_id``, ``step`` and ``columns`` of ``objective_rows``, reusing its join partitioning."""
    return rows.select("_tile", "run_id", "step", *columns).distinct().drop("_tile")


def trial_reports(history: DataFrame, trials: DataFrame, *columns: str) -> DataFrame:
    """Return each trial's deduplicated reports (finite objective values), with ``sign`` and any extra ``columns``."""
    finite_rows = objective_rows(history.filter(is_finite("value")), trials)
    return deduplicate_reports(finite_rows, "value", "sign", *columns)


def trial_results(history: DataFrame, trials: DataFrame) -> DataFrame:
    """Add each trial's ``n_reports``, ``best_value``, ``outcome`` and, once it is complete, ``final_value``."""
    summaries = (
        trial_reports(history, trials)
        .groupBy("run_id")
        .agg(
            count("*").alias("n_reports"),
            min_by("value", loss()).alias("best_value"),
            max_by("value", "step").alias("final_value"),
        )
    )
    outcome = (
        when(is_active(), "RUNNING")
        .when(col("n_reports") > 0, "COMPLETE")
        .otherwise("FAIL")
    )
    results = trials.join(summaries, "run_id", "left").fillna(0, "n_reports")
    return results.withColumns(
        {"outcome": outcome, "final_value": when(~is_active(), col("final_value"))}
    )


def objective_list() -> Column:
    """Return a sweep's objectives as an array, whether it defines a single metric or a list."""
    return when(
        isnotnull("metric"), array(struct(col("metric").alias("name"), "goal"))
    ).otherwise(col("objectives"))


def multi_objective_sweeps(sweeps: DataFrame) -> DataFrame:
    """Filter to sweeps with two or more objectives, all of them valid."""
    return sweeps.filter(
        isnull("metric")
        & (size_or_zero("objectives") >= 2)
        & ~exists("objectives", is_bad_objective)
    )


def ended_trials(sweeps: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the runs of ``sweeps`` that are no longer active, with their sweep's ``objectives``."""
    return hot_join(
        runs.filter(~is_active()), sweeps.select("sweep_id", "objectives"), "sweep_id"
    )


def final_points(history: DataFrame, trials: DataFrame) -> DataFrame:
    """Add each trial's ``point`` (its objective values at the last ``step`` where all are finite) and ``losses``.

    These are null if no single step has all objectives. Trials with no finite objective values are dropped.
    """
    trial_objectives = trials.select(
        "run_id",
        size("objectives").alias("n_objectives"),
        posexplode("objectives.name").alias("place", "metric"),
    )
    steps = (
        history.filter(is_finite("value"))
        .transform(hot_join, trial_objectives, ["run_id", "metric"])
        .groupBy("run_id", "step", "n_objectives")
        .agg(sort_array(collect_set(struct("place", "value")))["value"].alias("point"))
    )
    complete_step = when(size("point") == col("n_objectives"), col("step"))
    points = steps.groupBy("run_id").agg(
        F.max(complete_step).alias("step"),
        max_by("point", complete_step).alias("point"),
    )
    # Adding 0.0 normalises -0.0 to 0.0, so that equal points also match when used as keys.
    losses = zip_with(
        "point",
        "objectives",
        lambda value, objective: value * goal_sign(objective["goal"]) + 0.0,
    )
    return trials.join(points, "run_id").withColumn("losses", losses)

"""Detect trials that never log their sweep's objective metric, usually because script and config name it differently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    collect_list,
    isnotnull,
    lit,
    sort_array,
    when,
)

from runloom.functions.common import fill_null, size_or_zero
from runloom.operators import ordered
from runloom.operators.joins import hot_join
from runloom.plans.sweeps.trials import read_study
from runloom.sources.scratch import materialize_if_needed
from runloom.sources.tables import read_tables

MAX_STREAK = 3
FINISH_ORDER = ["finished_at", "run_id"]


def logged_metrics(history: DataFrame) -> DataFrame:
    """Return the distinct ``(run_id, metric)`` pairs that have a non-null value."""
    return history.filter(isnotnull("value")).select("run_id", "metric").distinct()


def classify_ended_trials(trials: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Flag each ended trial: ``is_good`` if it logged its metric, ``strikes`` = 1 if it finished cleanly without it."""
    has_metric = isnotnull("was_logged")
    misconfigured_flag = (~has_metric & (col("state") == "finished")).cast("bigint")
    return (
        trials.filter(isnotnull("finished_at"))
        .join(
            run_metrics.withColumn("was_logged", lit(True)),
            ["run_id", "metric"],
            "left",
        )
        .select(
            "sweep_id",
            *FINISH_ORDER,
            has_metric.alias("is_good"),
            misconfigured_flag.alias("strikes")
        )
    )


def with_streaks(ended_trials: DataFrame, limit: int) -> DataFrame:
    """Add ``streak``, the number of misconfigured trials since the last trial that logged its metric.

    The first trial whose streak reaches ``limit`` is flagged ``stops_sweep``; later ones are flagged ``after_stop``.
    """
    streak = col("_strikes") - fill_null("_forgiven", 0)
    reaches_limit = (col("strikes") > 0) & (streak == limit)
    running_counts = ordered.with_running_values(
        ended_trials,
        ["sweep_id"],
        FINISH_ORDER,
        {"_strikes": ordered.total("strikes")},
        {"_forgiven": ordered.running_max(when(col("is_good"), col("_strikes")))},
        {"_trips": ordered.count(reaches_limit)},
    )
    stops_sweep = reaches_limit & (col("_trips") == 1)
    streak_columns = {
        "streak": streak,
        "stops_sweep": stops_sweep,
        "after_stop": (col("_trips") > 0) & ~stops_sweep,
    }
    return running_counts.withColumns(streak_columns).drop(
        "_strikes", "_forgiven", "_trips"
    )


def misconfigured_run_streaks(
    spark: SparkSession, data_dir: str, limit: int = MAX_STREAK
) -> DataFrame:
    """Find finished trials that never logged their sweep's metric, and flag where ``limit`` in a row stop the sweep."""
    history, trials = read_study(spark, data_dir)
    streaks = with_streaks(
        classify_ended_trials(trials, logged_metrics(history)), limit
    )
    return streaks.filter(col("strikes") > 0).select(
        "run_id", "sweep_id", "streak", "stops_sweep"
    )


def missing_metrics(
    sweeps: DataFrame, runs: DataFrame, history: DataFrame
) -> DataFrame:
    """Return trials that have metric history, but none for their sweep's objective metrics."""
    objective_names = array_distinct(
        F.filter("objectives.name", lambda name: name != "")
    )
    expected_metrics = when(isnotnull("metric"), array("metric")).otherwise(
        sort_array(objective_names)
    )
    sweep_metrics = sweeps.select("sweep_id", expected_metrics.alias("wanted")).filter(
        size_or_zero("wanted") > 0
    )
    trials = hot_join(runs.select("run_id", "sweep_id"), sweep_metrics, "sweep_id")
    series = materialize_if_needed(
        hot_join(
            history.groupBy("run_id", "metric").agg(F.max("step").alias("step")),
            trials,
            "run_id",
        )
    )
    matched_runs = series.filter(array_contains("wanted", col("metric"))).select(
        "run_id"
    )
    return (
        hot_join(series, matched_runs, "run_id", "left_anti")
        .groupBy("run_id", "sweep_id", "wanted")
        .agg(
            sort_array(collect_list("metric")).alias("logged"),
            F.max("step").alias("last_step"),
        )
    )


def missing_metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trials that log metrics, but none of their sweep's objective metrics."""
    return missing_metrics(
        *read_tables(spark, data_dir, "sweeps", "runs", "metric_history")
    )

"""Multi-objective sweeps: final objective values and Pareto dominance between trials."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    isnotnull,
    isnull,
    posexplode,
    try_divide,
    when,
)

from runloom.functions.common import fill_null
from runloom.operators import ordered, pareto
from runloom.operators.joins import hot_join
from runloom.plans.config import JobConfig
from runloom.plans.sweeps.studies import SUMMARY_DECIMALS, SUMMARY_TRIALS, latest_trials
from runloom.plans.sweeps.trials import (
    ended_trials,
    final_points,
    multi_objective_sweeps,
    goal_sign,
)
from runloom.sources.scratch import materialize, materialize_if_needed
from runloom.sources.tables import read_tables

POPULATION = 50


def _read_points(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    sweeps, runs, history = read_tables(
        spark, data_dir, "sweeps", "runs", "metric_history"
    )
    points = final_points(history, ended_trials(multi_objective_sweeps(sweeps), runs))
    return materialize(points.select("run_id", "sweep_id", "point", *columns))


def _loss_points(trials: DataFrame) -> DataFrame:
    return trials.filter(isnotnull("losses")).select(
        "sweep_id", col("losses").alias("point")
    )


def with_fronts(trials: DataFrame) -> DataFrame:
    """Add ``front``, each trial's Pareto rank within its sweep. Trials without ``losses`` are dropped."""
    fronts = pareto.front_ranks(_loss_points(trials), "sweep_id").withColumnRenamed(
        "point", "losses"
    )
    return hot_join(trials, fronts, ["sweep_id", "losses"])


def with_crowding_distance(trials: DataFrame) -> DataFrame:
    """Add the ``crowding`` distance within each ``front`` (Deb et al., 2002). It is infinite for boundary points."""
    objective_losses = trials.select(
        "run_id", "sweep_id", "front", posexplode("losses").alias("objective", "loss")
    )
    window_columns = {
        "lower": ordered.lag_value("loss"),
        "higher": ordered.lead_value("loss"),
        "lowest": ordered.running_min("loss").over_group(),
        "highest": ordered.running_max("loss").over_group(),
    }
    gap = col("higher") - col("lower")
    distance = when(gap.isNull(), float("inf")).otherwise(
        fill_null(try_divide(gap, col("highest") - col("lowest")), 0)
    )
    windowed = ordered.with_running_values(
        objective_losses,
        ["sweep_id", "front", "objective"],
        ["loss", "run_id"],
        window_columns,
    )
    return trials.join(
        windowed.groupBy("run_id").agg(F.round(F.sum(distance), 12).alias("crowding")),
        "run_id",
    )


def pareto_front(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-dominated (Pareto-optimal) trials of every multi-objective sweep."""
    trials = _read_points(spark, data_dir, "losses")
    front = pareto.first_front(_loss_points(trials), "sweep_id").withColumnRenamed(
        "point", "losses"
    )
    return hot_join(trials, front, ["sweep_id", "losses"], "left_semi").select(
        "run_id", "sweep_id", "point"
    )


def pareto_front_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the trials of every multi-objective sweep into successive non-dominated fronts."""
    return with_fronts(_read_points(spark, data_dir, "losses")).select(
        "run_id", "sweep_id", "front"
    )


def evolutionary_selection(
    spark: SparkSession, data_dir: str, population: int = POPULATION
) -> DataFrame:
    """Select parents for each multi-objective sweep's next generation by front, then descending crowding distance."""
    trials = with_crowding_distance(
        materialize_if_needed(with_fronts(_read_points(spark, data_dir, "losses")))
    )
    candidates = trials.select("run_id", "sweep_id", "front", "crowding")
    ranked = ordered.number_rows(
        candidates,
        ["sweep_id"],
        ["front", -col("crowding"), "run_id"],
        "place",
        start=1,
    )
    return ranked.withColumn("selected", col("place") <= population)


def study_summary_multi_objective(
    spark: SparkSession, data_dir: str, config: JobConfig = JobConfig()
) -> DataFrame:
    """Summarise the final objective values of the latest completed trials of every multi-objective sweep.

    Ended trials that logged some objectives, but never all at the same step, are published to a warning table.
    """
    trials = _read_points(spark, data_dir, "trial_no", "objectives", "step")
    partial_trials = trials.filter(isnull("point")).select(
        "run_id", "sweep_id", col("objectives.name").alias("wanted")
    )
    config.open_store(spark).publish("trials_with_partial_objectives", partial_trials)
    objective = col("objectives")[col("objective_no")]
    return (
        latest_trials(trials.filter(isnotnull("point")), SUMMARY_TRIALS)
        .select("*", posexplode("point").alias("objective_no", "value"))
        .select(
            "run_id",
            "objective_no",
            "sweep_id",
            objective["name"].alias("metric"),
            when(goal_sign(objective["goal"]) > 0, "Minimize")
            .otherwise("Maximize")
            .alias("direction"),
            "step",
            bround("value", SUMMARY_DECIMALS).alias("value"),
        )
    )

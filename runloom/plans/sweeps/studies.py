"""Single-objective sweep state: trial outcomes, summaries, best trials, checkpointing and resuming."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    concat,
    count,
    isnotnull,
    lit,
    max_by,
    struct,
)

from runloom.functions import names
from runloom.functions.common import is_finite, timestamp
from runloom.operators.frames import merge_frames
from runloom.operators.ordered import top_n_per_group
from runloom.plans.config import JobConfig
from runloom.plans.sweeps.trials import (
    is_active,
    objective_rows,
    read_study,
    trial_reports,
    trial_results,
)
from runloom.sources.store import Store
from runloom.sources.tables import read_table

SUMMARY_TRIALS = 10
SUMMARY_DECIMALS = 5


@dataclass(frozen=True, kw_only=True)
class ResumeConfig(JobConfig):
    """Resume settings. History logged at or after ``stop_at`` is ingested only after the restart."""

    stop_at: str = "2025-02-15 00:00:00"


def latest_trials(trials: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` trials with the highest ``trial_no`` in each sweep."""
    numbered = trials.filter(isnotnull("trial_no"))
    return top_n_per_group(
        numbered, ["sweep_id"], ["trial_no", "run_id"], n, "recency", descending=True
    )


def best_trials(completed: DataFrame) -> DataFrame:
    """Return the ``run_id`` and ``final_value`` of each sweep's best trial, along with ``n_completed``."""
    sort_key = struct(col("final_value") * col("sign"), "run_id", "final_value")
    best = completed.groupBy("sweep_id").agg(
        F.min(sort_key).alias("best"), count("*").alias("n_completed")
    )
    return best.select("sweep_id", "best.run_id", "best.final_value", "n_completed")


def sweep_trial_outcomes(
    spark: SparkSession, data_dir: str, config: JobConfig = JobConfig()
) -> DataFrame:
    """Poll the trials of single-objective sweeps and upsert each trial's outcome, best value and final value.

    An ended trial is complete if it has at least one report, even if its run crashed. Runs that finished successfully
    without reports are published to a warning table, as they most likely log the metric under a different name.
    """
    store = config.open_store(spark)
    results = trial_results(*read_study(spark, data_dir)).select(
        "run_id",
        "sweep_id",
        "trial_no",
        "outcome",
        "n_reports",
        "best_value",
        "final_value",
        "state",
        "metric",
    )
    store.upsert("trials", results, ["run_id"])
    stored = store.read("trials")
    trials_without_metric = stored.filter(
        (col("state") == "finished") & (col("n_reports") == 0)
    )
    store.publish(
        "trials_without_metric",
        trials_without_metric.select("run_id", "sweep_id", "metric"),
    )
    return stored.drop("state", "metric")


def study_summary(
    spark: SparkSession, data_dir: str, n_trials: int = SUMMARY_TRIALS
) -> DataFrame:
    """Summarise the latest completed trials of every single-objective sweep."""
    history, trials = read_study(spark, data_dir)
    completed = trial_results(history, trials.filter(~is_active())).filter(
        col("outcome") == "COMPLETE"
    )
    return latest_trials(completed, n_trials).select(
        "run_id",
        "sweep_id",
        concat(lit("trial-"), col("trial_no") + 1).alias("trial_label"),
        "n_reports",
        bround("best_value", SUMMARY_DECIMALS).alias("best"),
    )


def sweep_best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sweep's best trial, with its parameters and the latest model version it logged."""
    history, trials = read_study(spark, data_dir)
    final_values = (
        objective_rows(history.filter(is_finite("value")), trials.filter(~is_active()))
        .groupBy("sweep_id", "run_id", "sign")
        .agg(max_by("value", "step").alias("final_value"))
    )
    reference = concat(
        lit(names.ARTIFACT_SCHEME),
        names.format_versioned_reference("artifact", "version"),
    )
    models = (
        read_table(spark, data_dir, "artifact_events")
        .filter((col("action") == "log") & (col("artifact_type") == "model"))
        .groupBy("run_id")
        .agg(max_by(reference, struct("event_at", "event_id")).alias("model_ref"))
    )
    params = read_table(spark, data_dir, "runs").select("run_id", "params")
    best_models = merge_frames(
        [best_trials(final_values), params, models], ["run_id"], "left"
    )
    return best_models.select(
        "sweep_id", "run_id", "final_value", "params", "model_ref"
    )


def update_study_state(
    store: Store, history: DataFrame, trials: DataFrame
) -> DataFrame:
    """Append new reports from ``history`` to the latest saved state and return the new version.

    The state holds every ingested report, so late-arriving reports are always added and duplicates are skipped.
    Only new reports are written. If no saved state exists, the studies start from an empty state.
    """
    incoming = trial_reports(history, trials, "sweep_id")
    existing = store.read_or_empty("study_state", incoming.schema)
    store.append(
        "study_state", incoming.join(existing, ["run_id", "step"], "left_anti")
    )
    return store.read("study_state")


def sweep_study_resume(
    spark: SparkSession, data_dir: str, config: ResumeConfig = ResumeConfig()
) -> DataFrame:
    """Run all studies up to ``stop_at``, checkpoint their state, then resume and run them to completion.

    Each report is counted exactly once. ``n_restored`` is the number of reports restored from the checkpoint.
    """
    store = config.open_store(spark)
    history, trials = read_study(spark, data_dir)
    before_stop = col("logged_at") < timestamp(config.stop_at)
    checkpoint = update_study_state(store, history.filter(before_stop), trials)
    trial_stats = (
        update_study_state(store, history.filter(~before_stop), trials)
        .groupBy("sweep_id", "run_id", "sign")
        .agg(
            count("*").alias("n_reports"), max_by("value", "step").alias("final_value")
        )
    )
    completed = trial_stats.join(trials.filter(~is_active()), "run_id", "left_semi")
    summary_dfs = [
        read_table(spark, data_dir, "sweeps")
        .filter(isnotnull("metric"))
        .select("sweep_id"),
        trials.groupBy("sweep_id").agg(count("*").alias("n_trials")),
        trial_stats.groupBy("sweep_id").agg(F.sum("n_reports").alias("n_reports")),
        checkpoint.groupBy("sweep_id").agg(count("*").alias("n_restored")),
        best_trials(completed),
    ]
    count_columns = ["n_trials", "n_completed", "n_reports", "n_restored"]
    return (
        merge_frames(summary_dfs, ["sweep_id"], "left")
        .fillna(0, count_columns)
        .select(
            "sweep_id",
            *count_columns,
            col("run_id").alias("best_run_id"),
            col("final_value").alias("best_value")
        )
    )

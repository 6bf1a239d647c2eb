"""Detect per-sample fixes and regressions from a new prompt or model, relative to the previous run of the same eval."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    sqrt,
    try_divide,
    when,
)

from runloom.operators.joins import hot_join
from runloom.operators.ordered import lag_value, with_running_values
from runloom.plans.config import JobConfig, with_settings
from runloom.plans.evals import log
from runloom.plans.evals.log import SAMPLE_KEY
from runloom.sources.scratch import materialize, materialize_if_needed
from runloom.sources.tables import read_table


def graded_samples(lines: DataFrame) -> DataFrame:
    """Return each sample that has a ``verdict``, with its ``sampled`` completions, if any."""
    aggregates = log.first_payloads()
    samples = (
        lines.filter("is_event")
        .groupBy(*SAMPLE_KEY)
        .agg(aggregates["correct"], aggregates["choice"], aggregates["sampled"])
    )
    return samples.select(
        *SAMPLE_KEY, log.verdict().alias("verdict"), "sampled"
    ).filter(isnotnull("verdict"))


def find_baseline_runs(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Pair each evaluation run that has graded ``samples`` with the previous graded run of the same ``eval``."""
    eval_runs = (
        with_settings(runs, "eval string", "llm_eval")
        .select("run_id", "created_at", "eval")
        .dropna()
    )
    graded_runs = eval_runs.join(
        samples.select("run_id").distinct(), "run_id", "left_semi"
    )
    run_pairs = with_running_values(
        graded_runs,
        ["eval"],
        ["created_at", "run_id"],
        {"baseline_run_id": lag_value("run_id")},
    )
    return run_pairs.select("run_id", "eval", "baseline_run_id").dropna()


def shared_samples(samples: DataFrame, run_pairs: DataFrame) -> DataFrame:
    """Return the samples graded in both a run and its baseline, with the verdict and completions from each."""
    baseline_samples = samples.withColumnsRenamed(
        {name: f"baseline_{name}" for name in ("run_id", "verdict", "sampled")}
    )
    return hot_join(samples, run_pairs, "run_id").join(
        baseline_samples, ["baseline_run_id", "sample_id"]
    )


def eval_run_regressions(
    spark: SparkSession, data_dir: str, config: JobConfig = JobConfig()
) -> DataFrame:
    """Compare every evaluation run with the previous run of its eval, counting fixed and regressed samples.

    ``z_score`` is McNemar's statistic; an absolute value above about 2 indicates a statistically significant change.
    Fixed and regressed samples are saved with the completions from both runs.
    """
    samples = materialize(graded_samples(log.read_log(spark, data_dir)))
    run_pairs = materialize(
        find_baseline_runs(read_table(spark, data_dir, "runs"), samples)
    )
    paired_samples = materialize_if_needed(shared_samples(samples, run_pairs))
    verdict = col("verdict")
    baseline_verdict = col("baseline_verdict")
    changed = paired_samples.filter(verdict != baseline_verdict).withColumn(
        "change", when(verdict, "fixed").otherwise("broken")
    )
    config.open_store(spark).save(
        "changed_samples", changed.drop("verdict", "baseline_verdict")
    )

    counts = paired_samples.groupBy("run_id").agg(
        count("*").alias("n_shared"),
        count_if(verdict & ~baseline_verdict).alias("n_fixed"),
        count_if(~verdict & baseline_verdict).alias("n_broken"),
    )
    net_fixed = col("n_fixed") - col("n_broken")
    n_changed = col("n_fixed") + col("n_broken")
    scores = {
        "accuracy_change": try_divide(net_fixed, "n_shared"),
        "z_score": try_divide(net_fixed, sqrt(n_changed)),
    }
    return run_pairs.join(counts, "run_id", "left").fillna(0).withColumns(scores)

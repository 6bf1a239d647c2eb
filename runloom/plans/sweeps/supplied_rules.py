"""Pruning with user-defined rules, and a wrapper that adds patience to any rule."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from runloom.operators import ordered
from runloom.operators.frames import merge_frames
from runloom.operators.joins import hot_join
from runloom.operators.quantiles import exact_quantiles
from runloom.plans.sweeps import pruning
from runloom.plans.sweeps.settings import with_sweep_settings
from runloom.plans.sweeps.trials import is_active, loss, read_study, trial_reports
from runloom.sources.scratch import materialize
from runloom.sources.tables import read_optional_table

# A rule takes the reports of all running and ended trials, with the columns run_id, sweep_id, state, step, report_no,
# logged_at, value, sign, best_loss and patience. It returns the run_id and report_no of the reports that trigger it.
# The built-in ``ThresholdRule``, ``PercentileRule`` and ``RungSchedule`` implement this interface.
Rule = Callable[[DataFrame], DataFrame]

REPORT_KEY = ["run_id", "report_no"]


def worse_than_median(reports: DataFrame) -> DataFrame:
    """Return running trials' reports that are worse than the median of completed trials at the same report number."""
    keys = ["sweep_id", "report_no"]
    active = reports.filter(is_active())
    peers = hot_join(
        reports.filter(~is_active()), active.select(keys).distinct(), keys, "left_semi"
    )
    medians = exact_quantiles(peers, keys, "value", {"median": 0.5})
    return hot_join(active, medians, keys).filter(loss() > col("median") * col("sign"))


def with_patience(rule: Rule) -> Rule:
    """Wrap ``rule`` to trigger only when a running trial has not matched its best for over ``patience`` reports."""

    def apply_with_patience(reports: DataFrame) -> DataFrame:
        last_best_report_no = ordered.running_max(
            when(loss() <= col("best_loss"), col("report_no"))
        )
        progress = ordered.with_running_values(
            reports.filter(is_active()),
            ["run_id"],
            ["report_no"],
            {"best_no": last_best_report_no},
        )
        stalled = progress.filter(col("report_no") - col("best_no") > col("patience"))
        return stalled.join(
            rule(reports).select(REPORT_KEY), REPORT_KEY, "left_semi"
        ).drop("best_no")

    return apply_with_patience


def prune_supplied_rule(
    spark: SparkSession, data_dir: str, rule: Rule = worse_than_median
) -> DataFrame:
    """Return each running trial's first report number that triggers ``rule``, with and without its sweep's patience."""
    history, trials = read_study(spark, data_dir)
    settings = read_optional_table(spark, data_dir, "sweep_settings")
    started = with_sweep_settings(
        trials.filter(col("state") != "pending"), settings, "patience"
    )
    reports = materialize(
        pruning.with_trial_progress(
            trial_reports(
                history, started, "sweep_id", "state", "logged_at", "patience"
            )
        )
    )
    rule_matches = materialize(
        rule(reports).select("run_id", col("report_no").cast("bigint"))
    )
    first_matches = (
        matches.groupBy("run_id").agg(F.min("report_no").alias(name))
        for name, matches in (
            ("rule_at", rule_matches),
            ("pruned_at", with_patience(lambda _: rule_matches)(reports)),
        )
    )
    running = trials.filter(col("state") == "running").select("run_id", "sweep_id")
    return merge_frames([running, *first_matches], ["run_id"], "left")

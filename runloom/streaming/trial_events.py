"""A unified stream of trial events: metric reports and end events."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from runloom.operators.rows import union_all
from runloom.plans.sweeps.trials import objective_prefilter, read_study
from runloom.sources.store import Store
from runloom.sources.tables import read_table
from runloom.streaming.event_time import EVENT_TIME, with_watermark
from runloom.streaming.runner import DelayConfig, replay_by_event_time
from runloom.streaming.state import join_static


def build_run_events(metric_history: DataFrame, runs: DataFrame) -> DataFrame:
    """Union ``metric_history`` with the end events of ``runs``, timestamped by ``happened_at``. Both may be streams."""
    metric_events = metric_history.withColumnRenamed(
        "logged_at", "happened_at"
    ).withColumn("is_ending", lit(False))
    end_events = runs.select(
        "run_id", col("finished_at").alias("happened_at"), lit(True).alias("is_ending")
    )
    return union_all([metric_events, end_events.filter(isnotnull("happened_at"))])


def select_trial_events(
    events: DataFrame, trials: DataFrame, delay_seconds: float
) -> DataFrame:
    """Filter run events to the end events and objective metric reports of ``trials``, adding ``sweep_id`` and ``sign``.

    Events are deduplicated only within the watermark delay. End events have a step and value of 0.
    """
    watermarked = with_watermark(events, "happened_at", delay_seconds).filter(
        col("is_ending") | objective_prefilter(trials)
    )
    objectives = trials.select(
        "run_id", "sweep_id", "sign", col("metric").alias("objective")
    )
    # A trial's events end up in one partition anyway, so salting the join would only increase each batch's shuffle.
    return (
        join_static(watermarked, objectives, ["run_id"], n_copies=1)
        .filter(
            col("is_ending")
            | ((col("metric") == col("objective")) & isnotnull("value"))
        )
        .withColumns({name: zeroifnull(name) for name in ("step", "value")})
        .select("sweep_id", EVENT_TIME, "is_ending", "run_id", "step", "value", "sign")
        .dropDuplicatesWithinWatermark(["run_id", "is_ending", "step"])
    )


def replay_trials(
    spark: SparkSession,
    data_dir: str,
    store: Store,
    name: str,
    config: DelayConfig,
    build_writer: Callable[[DataFrame, DataFrame], DataStreamWriter],
    key: str,
) -> None:
    """Replay stored run events through the query from ``build_writer(stream, trials)``, with state keyed by ``key``."""
    history, trials = read_study(spark, data_dir)
    events = build_run_events(history, read_table(spark, data_dir, "runs"))
    keys = trials.select("run_id", "metric", col(key).alias("key"))
    replay_by_event_time(
        events,
        "happened_at",
        store,
        name,
        config,
        lambda stream: build_writer(stream, trials),
        keys=keys,
    )

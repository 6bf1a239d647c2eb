"""Streaming jobs that ingest metric history, record trial outcomes and prune underperforming trials."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    max_by,
    min_by,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState

from runloom.functions.common import is_finite, fill_null
from runloom.operators.joins import hot_join
from runloom.operators.quantiles import exact_quantiles
from runloom.operators.rows import union_all
from runloom.plans.sweeps.trials import is_active, loss, read_study, trial_reports
from runloom.sources.scratch import materialize, materialize_if_needed
from runloom.sources.store import Store
from runloom.sources.tables import read_table
from runloom.streaming.event_time import EVENT_TIME, with_watermark
from runloom.streaming.runner import (
    DelayConfig,
    ReplayConfig,
    build_batch_writer,
    replay,
    replay_by_event_time,
)
from runloom.streaming.state import (
    Journal,
    map_side_combine,
    join_static,
    multiplex_streams,
    apply_with_state,
    deduplicate_stream,
)

POINT_KEY = ["run_id", "step", "metric"]

RELEVANT_REPORTS_SCHEMA = (
    "steps array<bigint>, losses array<double>, limits array<double>"
)
VERDICT_SCHEMA = (
    "run_id string, sweep_id string, step bigint, best_value double, threshold double"
)


def follow_metric_history(points: DataFrame, store: Store) -> DataStreamWriter:
    """Append deduplicated points to ``metric_points``, no matter how late a point or its duplicates arrive."""
    deduplicated = deduplicate_stream(points, POINT_KEY)
    return build_batch_writer(
        deduplicated,
        store,
        "metric_history",
        partial(store.append, "metric_points", move=True),
    )


def stream_metric_history(
    spark: SparkSession, data_dir: str, config: ReplayConfig = ReplayConfig()
) -> DataFrame:
    """Store each logged value once, despite duplicate and late deliveries, and summarize the stored series."""
    store = config.open_store(spark)
    replay(
        spark,
        data_dir,
        "metric_history",
        store,
        config,
        lambda points: follow_metric_history(points, store),
    )
    return summarize_series(store.read("metric_points"))


def follow_recent_metrics(
    points: DataFrame, store: Store, delay_seconds: float
) -> DataStreamWriter:
    """Deduplicate the points that arrive within the watermark delay and append them to ``timely_points``.

    A point stays in state only for that delay, so state does not grow with the history. ``monitor_query`` reports the
    rows dropped as late.
    """
    deduplicated = with_watermark(
        points, "logged_at", delay_seconds
    ).dropDuplicatesWithinWatermark(POINT_KEY)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store.append("timely_points", batch.drop(EVENT_TIME), batch_id)

    return build_batch_writer(
        deduplicated, store, "recent_metrics", process_batch, "append"
    )


def stream_recent_metrics(
    spark: SparkSession, data_dir: str, config: DelayConfig = DelayConfig()
) -> DataFrame:
    """Store each logged value once using bounded state, count the rows dropped as late, and summarize the series."""
    store = config.open_store(spark)
    build_writer = partial(
        follow_recent_metrics, store=store, delay_seconds=config.delay_seconds
    )
    replay_by_event_time(
        read_table(spark, data_dir, "metric_history"),
        "logged_at",
        store,
        "recent_metrics",
        config,
        build_writer,
    )
    return summarize_series(store.read("timely_points"))


def summarize_series(points: DataFrame) -> DataFrame:
    return points.groupBy("run_id", "metric").agg(
        count("*").alias("n_points"),
        count_if(isnull("value")).alias("n_missing"),
        F.max("step").alias("last_step"),
        max_by("value", "step").alias("last_value"),
    )


def aggregate_lifecycle_states(values: DataFrame) -> DataFrame:
    """Find each trial's first non-finite step and summarize its finite values. ``is_exact`` means none follow that step."""
    finite_step = when(is_finite("value"), col("step"))
    states = values.groupBy("run_id", "state").agg(
        F.min(when(~is_finite("value"), col("step"))).alias("pruned_step"),
        count(finite_step).alias("n_values"),
        min_by("value", when(is_finite("value"), loss())).alias("best_value"),
        F.max(finite_step).alias("last_step"),
        max_by("value", finite_step).alias("last_value"),
    )
    return states.withColumn(
        "is_exact", fill_null(col("last_step") < col("pruned_step"), True)
    )


def _states_up_to_first_invalid(values: DataFrame) -> DataFrame:
    first_invalid_steps = (
        values.where(~is_finite("value"))
        .groupBy("run_id")
        .agg(F.min("step").alias("break"))
    )
    return aggregate_lifecycle_states(
        hot_join(values, first_invalid_steps, "run_id").where(
            col("step") <= col("break")
        )
    )


def closing_records(states: DataFrame) -> DataFrame:
    """Build an outcome record for each trial that was pruned by a non-finite value or whose run has ended."""
    outcome = (
        when(isnotnull("pruned_step"), "PRUNED")
        .when(~is_active() & (col("n_values") > 0), "COMPLETE")
        .when(~is_active(), "FAIL")
    )
    records = states.select(
        "run_id",
        outcome.alias("outcome"),
        fill_null("n_values", 0).alias("n_values"),
        "best_value",
        "last_value",
    )
    return records.where(isnotnull("outcome"))


def follow_run_lifecycle(
    points: DataFrame, trials: DataFrame, store: Store
) -> DataStreamWriter:
    """Upsert one record per pruned, completed or failed trial into ``closing_records``.

    Values merge into a streaming aggregate in any order. A trial is recomputed from the journal only when a non-finite
    value precedes values that were already aggregated, or when a late value precedes the non-finite one.
    """
    trials = materialize(trials.select("run_id", "metric", "sign", "state"))
    values = join_static(
        points.where(isnotnull("value")).select(*POINT_KEY, "value"),
        trials,
        ["run_id", "metric"],
    )
    values = values.drop("metric")
    journal = Journal(store, "trial_values", "run_id", _states_up_to_first_invalid)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        states = journal.settle(
            batch, batch_id, matters=col("step") <= col("pruned_step")
        )
        if not store.latest_version("closing_records"):
            # Trials that end without logging any value are recorded in the first batch.
            states = union_all([states, trials.join(states, "run_id", "left_anti")])
        store.upsert("closing_records", closing_records(states), ["run_id"], batch_id)

    stream = multiplex_streams(
        rows=values,
        states=aggregate_lifecycle_states(
            deduplicate_stream(values, ["run_id", "step"])
        ),
    )
    return build_batch_writer(stream, store, "run_lifecycle", process_batch)


def stream_run_lifecycle(
    spark: SparkSession, data_dir: str, config: ReplayConfig = ReplayConfig()
) -> DataFrame:
    """Track each trial through its live metrics and emit one record when it is pruned, completes or fails.

    A trial is pruned at its first NaN or infinite value. Late values update the record.
    """
    store = config.open_store(spark)
    _, trials = read_study(spark, data_dir)
    replay(
        spark,
        data_dir,
        "metric_history",
        store,
        config,
        lambda points: follow_run_lifecycle(points, trials, store),
    )
    return store.read("closing_records")


def compute_step_medians(
    history: DataFrame, trials: DataFrame, min_trials: int
) -> DataFrame:
    """Compute each step's ``threshold``: the median over completed trials, in sweeps with at least ``min_trials`` of them."""
    running_sweeps = (
        trials.where(col("state") == "running").select("sweep_id").distinct()
    )
    reports = materialize_if_needed(
        trial_reports(
            history,
            hot_join(trials.where(~is_active()), running_sweeps, "sweep_id"),
            "sweep_id",
        )
    )
    trial_counts = reports.groupBy("sweep_id").agg(
        count_distinct("run_id").alias("n_trials")
    )
    medians = exact_quantiles(
        reports, ["sweep_id", "step"], "value", {"threshold": 0.5}
    )
    return hot_join(
        medians, trial_counts.where(col("n_trials") >= min_trials), "sweep_id"
    ).select("sweep_id", "step", "threshold")


def advance_verdict(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[tuple]:
    """Update a trial's state and yield its pruning verdict as a ``VERDICT_SCHEMA`` row.

    The row holds the first step whose running best is worse than the threshold, or else the last step with a null
    threshold. New reports can only improve the running best, so a passing step never fails later. State keeps the
    failing steps, the last step, and steps up to ``horizon`` that set a new best. Duplicates do not affect the result.
    """
    run_id, sweep_id, sign, horizon = key
    retained = [
        np.array(field, dtype)
        for field, dtype in zip(
            state.get if state.exists else ([],) * 3, (np.int64, float, float)
        )
    ]
    for frame in frames:
        steps, losses, limits = (
            np.append(previous, frame[name])
            for previous, name in zip(retained, ("step", "loss", "limit"))
        )
        order = np.lexsort((losses, steps))
        order = order[np.unique(steps[order], return_index=True)[1]]
        steps, best_losses, limits = (
            steps[order],
            np.minimum.accumulate(losses[order]),
            limits[order],
        )
        keep_mask = (
            (best_losses > limits)
            | (steps == steps[-1])
            | ((np.diff(best_losses, prepend=np.inf) < 0) & (steps <= horizon))
        )
        retained = [steps[keep_mask], best_losses[keep_mask], limits[keep_mask]]
    steps, best_losses, limits = (array.tolist() for array in retained)
    state.update((steps, best_losses, limits))
    index = next((i for i, limit in enumerate(limits) if best_losses[i] > limit), -1)
    yield run_id, sweep_id, steps[index], best_losses[index] * sign, (
        limits[index] * sign if best_losses[index] > limits[index] else None
    )


def _best_report_per_slot(reports: pa.Table) -> pa.Table:
    group_cols = [name for name in reports.column_names if name not in ("step", "loss")]
    aggregated = reports.group_by(group_cols, use_threads=False).aggregate(
        [("step", "max"), ("loss", "min")]
    )
    return aggregated.rename_columns({"step_max": "step", "loss_min": "loss"}).select(
        reports.column_names
    )


def stream_pruning(
    points: DataFrame, trials: DataFrame, thresholds: DataFrame, store: Store
) -> DataStreamWriter:
    """Upsert one row per evaluated trial into ``pruning_verdicts``. A non-null ``threshold`` marks a trial to prune.

    A sweep's ``horizon`` is its last step with a threshold. A trial's later reports are combined before the shuffle.
    """
    thresholds = materialize(thresholds)
    horizons = thresholds.groupBy("sweep_id").agg(F.max("step").alias("horizon"))
    key = ["run_id", "sweep_id", "sign", "horizon"]
    eligible_trials = hot_join(
        trials.where(col("state") == "running"), horizons, "sweep_id"
    ).select(*key, "metric")
    reports = join_static(
        points.where(is_finite("value")).select(*POINT_KEY, "value"),
        eligible_trials,
        ["run_id", "metric"],
    )
    reports = reports.join(thresholds, ["sweep_id", "step"], "left").select(
        *key,
        when(col("step") <= col("horizon"), col("step")).alias("slot"),
        fill_null(col("threshold") * col("sign"), float("inf")).alias("limit"),
        "step",
        loss().alias("loss"),
    )
    verdicts = apply_with_state(
        map_side_combine(reports, _best_report_per_slot),
        key,
        advance_verdict,
        RELEVANT_REPORTS_SCHEMA,
        VERDICT_SCHEMA,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store.upsert("pruning_verdicts", batch, ["run_id"], batch_id)

    return build_batch_writer(verdicts, store, "pruning", process_batch)


def stream_prune(
    spark: SparkSession,
    data_dir: str,
    config: ReplayConfig = ReplayConfig(),
    min_trials: int = 5,
) -> DataFrame:
    """Compare running trials' live metrics with the median of their sweep's completed trials and return those to prune."""
    store = config.open_store(spark)
    history, trials = read_study(spark, data_dir)
    medians = compute_step_medians(history, trials, min_trials)
    replay(
        spark,
        data_dir,
        "metric_history",
        store,
        config,
        lambda points: stream_pruning(points, trials, medians, store),
    )
    return store.read("pruning_verdicts").where(isnotnull("threshold"))

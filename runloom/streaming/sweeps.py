"""Streaming sweep state: command processing and a circuit breaker for misconfigured sweeps."""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState

from runloom.functions.common import from_micros, fill_null, to_micros
from runloom.operators.rows import union_all
from runloom.plans.sweeps import commands, misconfiguration
from runloom.plans.sweeps.misconfiguration import FINISH_ORDER, MAX_STREAK
from runloom.sources.scratch import materialize
from runloom.sources.store import Store
from runloom.sources.tables import read_tables
from runloom.streaming.runner import ReplayConfig, build_batch_writer, replay
from runloom.streaming.state import (
    Journal,
    select_branch,
    join_static,
    multiplex_streams,
    iter_tuples,
    apply_with_state,
    deduplicate_stream,
)

# Number of recent end events buffered per sweep to reorder late arrivals. Older arrivals require the journal.
RECENT_ENDINGS = 4096

BREAKER_STATE_SCHEMA = """
    settled struct<finished_at: bigint, run_id: string, n_runs: bigint, streak: int>,
    recent array<struct<finished_at: bigint, run_id: string, is_good: boolean, strikes: int>>,
    was_stopped boolean, is_exact boolean"""
BREAKER_OUTPUT_SCHEMA = """
    sweep_id string, finished_at bigint, run_id string, n_runs bigint, streak int, was_stopped boolean,
    is_exact boolean"""


def aggregate_sweep_states(stream: DataFrame) -> DataFrame:
    """Aggregate the command stream into sweep states. ``is_exact`` is false if a command sorts after the closing one."""
    sort_key = commands.command_order()
    action = commands.closing_action()
    closing = col("closing")
    closing_candidate = when(
        action.isNotNull(), struct(sort_key.alias("place"), action.alias("action"))
    )
    deduplicated = deduplicate_stream(stream, ["command_id"]).select(
        "sweep_id", sort_key.alias("place"), closing_candidate.alias("closing")
    )
    started_runs = deduplicate_stream(
        stream.where(action.isNull()).select("sweep_id", "run_id"),
        ["sweep_id", "run_id"],
    )
    sweeps = (
        union_all([deduplicated, started_runs])
        .groupBy("sweep_id")
        .agg(
            F.min("closing").alias("closing"),
            F.max("place").alias("last"),
            (count("place") - count("closing")).alias("n_orders"),
            count("run_id").alias("n_started"),
        )
    )
    return sweeps.select(
        "sweep_id",
        when(closing.isNull(), "open")
        .when(closing.action == "stop", "stopped")
        .otherwise("failed")
        .alias("state"),
        closing.place.command_id.alias("closed_by"),
        "n_started",
        (col("n_orders") - col("n_started")).alias("n_duplicates"),
        lit(0).cast("bigint").alias("n_ignored"),
        fill_null(closing.place == col("last"), True).alias("is_exact"),
    )


def follow_sweep_commands(stream: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert ``live_sweep_states`` for sweeps with new commands, and record unrecognized ones in ``unknown_commands``."""
    stream = stream.drop("args", "logs")
    journal = Journal(
        store,
        "commands",
        "sweep_id",
        lambda rows: commands.sweep_states(commands.assign_actions(rows)),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        unknown_commands = select_branch(batch, "rows").where(
            commands.closing_action() == "fail_unknown_type"
        )
        store.upsert(
            "unknown_commands", unknown_commands.distinct(), ["command_id"], batch_id
        )
        store.upsert(
            "live_sweep_states", journal.settle(batch, batch_id), ["sweep_id"], batch_id
        )

    return build_batch_writer(
        multiplex_streams(rows=stream, states=aggregate_sweep_states(stream)),
        store,
        "sweep_commands",
        write_batch,
    )


def stream_sweep_commands(
    spark: SparkSession, data_dir: str, config: ReplayConfig = ReplayConfig()
) -> DataFrame:
    """Maintain each sweep's state from the command stream, deduplicating run starts."""
    store = config.open_store(spark)
    replay(
        spark,
        data_dir,
        "agent_commands",
        store,
        config,
        lambda stream: follow_sweep_commands(stream, store),
    )
    return store.read("live_sweep_states")


class Streak(NamedTuple):
    """A sweep's last counted end event, with the run count and failure streak as of that event."""

    finished_at: int = -(2**63)
    run_id: str = ""
    n_runs: int = 0
    streak: int = 0


def advance_breaker(
    limit: int,
    n_recent: int,
    key: tuple,
    frames: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[tuple]:
    """Update a sweep's circuit breaker state and yield a ``BREAKER_OUTPUT_SCHEMA`` row.

    The latest ``n_recent`` end events are buffered for reordering; older ones are compacted into a single ``Streak``.
    """

    def update_streak(acc: Streak, event: tuple) -> Streak:
        finished_at, run_id, is_good, strikes = event
        streak = 0 if is_good else acc.streak + strikes
        return (
            acc
            if acc.streak >= limit
            else Streak(finished_at, run_id, acc.n_runs + 1, streak)
        )

    compacted, recent, was_stopped, is_exact = (
        state.get if state.exists else (Streak(), [], False, True)
    )
    events = sorted(
        [
            *map(tuple, recent),
            *iter_tuples(frames, [*FINISH_ORDER, "is_good", "strikes"]),
        ]
    )
    is_exact &= events[0][:2] > compacted[:2]
    compacted = reduce(update_streak, events[:-n_recent], Streak(*compacted))
    recent = events[-n_recent:]
    latest = reduce(update_streak, recent, compacted)
    was_stopped |= latest.streak >= limit
    state.update((compacted, recent, was_stopped, is_exact))
    yield *key, *latest, was_stopped, is_exact


def breaker_states(endings: DataFrame, limit: int) -> DataFrame:
    """Recompute circuit breaker states from all end events. ``was_stopped`` cannot be recovered, so it is assumed true."""
    last_event = F.max(
        struct(*FINISH_ORDER, col("streak").cast("int").alias("streak"))
    ).alias("last")
    events_until_stop = misconfiguration.with_streaks(endings, limit).where(
        ~col("after_stop")
    )
    sweeps = events_until_stop.groupBy("sweep_id").agg(
        last_event, count("*").alias("n_runs")
    )
    return sweeps.select("sweep_id", "last.*", "n_runs", lit(True).alias("was_stopped"))


def stream_misconfigured_runs(
    runs: DataFrame,
    sweeps: DataFrame,
    history: DataFrame,
    store: Store,
    limit: int = MAX_STREAK,
) -> DataStreamWriter:
    """Maintain each sweep's failure streak in ``breaker_states`` and one record per stopped sweep in ``stopped_sweeps``.

    A late-arriving good trial can retract a stop. The record then remains, with ``stopped`` false and a null ``run_id``.
    """
    finished_runs = runs.where(isnotnull("sweep_id") & isnotnull("finished_at")).select(
        "sweep_id", *FINISH_ORDER, "state"
    )
    trials = join_static(
        finished_runs, sweeps.select("sweep_id", "metric").dropna(), ["sweep_id"]
    )
    end_events = misconfiguration.classify_ended_trials(
        trials, materialize(misconfiguration.logged_metrics(history))
    )
    deduplicated = end_events.dropDuplicates(["run_id"]).withColumn(
        "finished_at", to_micros("finished_at")
    )
    update_state = partial(advance_breaker, limit, RECENT_ENDINGS)
    states = apply_with_state(
        deduplicated,
        ["sweep_id"],
        update_state,
        BREAKER_STATE_SCHEMA,
        BREAKER_OUTPUT_SCHEMA,
    )
    journal = Journal(
        store, "trial_endings", "sweep_id", partial(breaker_states, limit=limit)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        updates = journal.settle(batch, batch_id).withColumn(
            "stopped", col("streak") >= limit
        )
        updates = updates.withColumns(
            {name: when(col("stopped"), col(name)) for name in FINISH_ORDER}
        )
        stop_records = updates.where("was_stopped").select(
            "sweep_id", "stopped", *FINISH_ORDER
        )
        store.concurrently(
            lambda: store.upsert(
                "breaker_states", updates.drop("was_stopped"), ["sweep_id"], batch_id
            ),
            lambda: store.upsert(
                "stopped_sweeps", stop_records, ["sweep_id"], batch_id
            ),
        )

    stream = multiplex_streams(
        rows=end_events,
        states=states.withColumn("finished_at", from_micros("finished_at")),
    )
    return build_batch_writer(stream, store, "misconfigured_runs", write_batch)


def stream_misconfigured_breaker(
    spark: SparkSession, data_dir: str, config: ReplayConfig = ReplayConfig()
) -> DataFrame:
    """Stop a sweep as soon as three consecutive trials finish without logging its metric."""
    store = config.open_store(spark)
    sweeps, history = read_tables(spark, data_dir, "sweeps", "metric_history")
    replay(
        spark,
        data_dir,
        "runs",
        store,
        config,
        lambda runs: stream_misconfigured_runs(runs, sweeps, history, store),
    )
    states = store.read("breaker_states")
    return states.select(
        "sweep_id", "stopped", col("run_id").alias("stopped_by"), "n_runs", "streak"
    )

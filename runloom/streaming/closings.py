"""Finalize each trial when its run ends, then evict its state."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from runloom.functions.common import MICROS_PER_SECOND, from_micros
from runloom.sources.store import Store
from runloom.streaming.event_time import (
    TIME_ORDER_SETTINGS,
    StateUpdate,
    process_in_time_order,
)
from runloom.streaming.runner import DelayConfig, build_batch_writer
from runloom.streaming.trial_events import replay_trials, select_trial_events

INACTIVITY_TIMEOUT_SECONDS = 7 * 24 * 3600

PROGRESS_SCHEMA = "heard_at: bigint, is_broken: boolean, n_values: bigint, best_value: double, last_value: double"
SHARD_STATE_SCHEMA = f"live: map<string, struct<{PROGRESS_SCHEMA}>>"
CLOSING_SCHEMA = "run_id string, outcome string, closed_at bigint, n_values bigint, best_value double, last_value double"


@dataclass(frozen=True, kw_only=True)
class ClosingConfig(DelayConfig):
    """Trial finalization settings. A trial times out after more than ``silence_seconds`` of inactivity.

    Replay batches contain many trials, so their state is sharded across ``n_shards`` state rows.
    """

    silence_seconds: float = INACTIVITY_TIMEOUT_SECONDS
    n_shards: int | None = 256


class Progress(NamedTuple):
    """State of an active trial: its last event time and a summary of its values before the first non-finite one."""

    heard_at: int = 0
    is_broken: bool = False
    n_values: int = 0
    best_value: float | None = None
    last_value: float | None = None

    def with_value(self, event_time: int, value: float, sign: int) -> "Progress":
        if self.is_broken or not math.isfinite(value):
            return self._replace(heard_at=event_time, is_broken=True)
        is_best = self.best_value is None or value * sign < self.best_value * sign
        return Progress(
            event_time,
            False,
            self.n_values + 1,
            value if is_best else self.best_value,
            value,
        )

    def outcome(self) -> str:
        return "PRUNED" if self.is_broken else "COMPLETE" if self.n_values else "FAIL"


def advance_trial(
    silence: int, run_id: str, memory: tuple | None, events: Iterable[tuple], now: int
) -> StateUpdate:
    """Apply new events to a trial, finalizing it on an end event or after over ``silence`` idle microseconds."""
    progress, records = memory and Progress(*memory), []

    def finalize_trial(outcome: str, closed_at: int) -> None:
        nonlocal progress
        records.append(
            (
                run_id,
                outcome,
                closed_at,
                progress.n_values,
                progress.best_value,
                progress.last_value,
            )
        )
        progress = None

    for event_time, is_end_event, _, value, sign in events:
        if progress and event_time > progress.heard_at + silence:
            finalize_trial("SILENT", progress.heard_at + silence)
        progress = progress or Progress()
        if is_end_event:
            finalize_trial(progress.outcome(), event_time)
        else:
            progress = progress.with_value(event_time, value, sign)
    if progress and now >= progress.heard_at + silence:
        finalize_trial("SILENT", progress.heard_at + silence)
    return StateUpdate(records, progress, progress and progress.heard_at + silence)


def advance_shard(
    silence: int, shard: int, memory: tuple | None, events: Iterable[tuple], now: int
) -> StateUpdate:
    """Apply ``advance_trial`` to every trial in a state shard. Each event includes its ``run_id``."""
    active = dict(memory[0]) if memory else {}
    records = []

    def update_trial(
        run_id: str, trial_events: Iterable[tuple], watermark: float
    ) -> int | None:
        update = advance_trial(
            silence, run_id, active.pop(run_id, None), trial_events, watermark
        )
        records.extend(update.rows)
        if update.memory:
            active[run_id] = update.memory
        return update.alarm

    for run_id, trial_events in groupby(events, itemgetter(2)):
        # More events for this trial may follow, so the watermark must not time it out yet.
        update_trial(
            run_id, (event[:2] + event[3:] for event in trial_events), -math.inf
        )
    timeouts = [
        timeout
        for run_id in list(active)
        if (timeout := update_trial(run_id, (), now)) is not None
    ]
    return StateUpdate(
        records, (active,) if active else None, min(timeouts, default=None)
    )


def follow_run_closings(
    events: DataFrame,
    trials: DataFrame,
    store: Store,
    delay_seconds: float,
    silence_seconds: float = INACTIVITY_TIMEOUT_SECONDS,
    n_shards: int | None = None,
) -> DataStreamWriter:
    """Consume a ``build_run_events`` stream and append a record to ``run_closings`` as each of ``trials`` ends.

    The state store holds only active trials. A trial that times out, e.g. after an unreported crash, is written to
    ``silent_runs`` with its values so far. Events after a timeout or an end event start from fresh state.

    By default each trial has its own state row, and each row that a batch touches costs a few milliseconds. For batches
    with many thousands of trials, shard the state across ``n_shards`` rows. That number must be fixed per checkpoint.
    """
    timeout = int(silence_seconds * MICROS_PER_SECOND)
    trial_events = select_trial_events(events, trials, delay_seconds).drop("sweep_id")
    if n_shards:
        sharded = trial_events.withColumn(
            "shard", pmod(xxhash64("run_id"), lit(n_shards))
        )
        records = process_in_time_order(
            sharded,
            "shard",
            partial(advance_shard, timeout),
            SHARD_STATE_SCHEMA,
            CLOSING_SCHEMA,
        )
    else:
        records = process_in_time_order(
            trial_events,
            "run_id",
            partial(advance_trial, timeout),
            PROGRESS_SCHEMA,
            CLOSING_SCHEMA,
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_timed_out = col("outcome") == "SILENT"
        store.concurrently(
            lambda: store.append("run_closings", batch.filter(~is_timed_out), batch_id),
            lambda: store.append(
                "silent_runs", batch.filter(is_timed_out).drop("outcome"), batch_id
            ),
        )

    closings = records.withColumn("closed_at", from_micros("closed_at"))
    return build_batch_writer(
        closings, store, "closings", process_batch, "append", TIME_ORDER_SETTINGS
    )


def stream_run_closings(
    spark: SparkSession, data_dir: str, config: ClosingConfig = ClosingConfig()
) -> DataFrame:
    """Emit one final record per trial when its run ends, keeping state only for active trials.

    Values are processed in event-time order. A NaN or infinite value prunes the trial; it and later values are ignored.
    """
    store = config.open_store(spark)
    timing_options = {
        "delay_seconds": config.delay_seconds,
        "silence_seconds": config.silence_seconds,
    }
    build_writer = partial(
        follow_run_closings, store=store, n_shards=config.n_shards, **timing_options
    )
    replay_trials(
        spark, data_dir, store, "closings", config, build_writer, key="run_id"
    )
    return store.read("run_closings")

"""Streaming sweep scheduler: evaluate each report against the current study state and close each trial once.

Each decision changes the peer set for later reports, so events are processed sequentially within a sweep and in
parallel across sweeps.
"""

import math
from array import array
from bisect import insort
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from runloom.functions.common import from_micros, is_finite
from runloom.sources.store import Store
from runloom.streaming.event_time import (
    TIME_ORDER_SETTINGS,
    StateUpdate,
    process_in_time_order,
)
from runloom.streaming.runner import DelayConfig, build_batch_writer
from runloom.streaming.trial_events import replay_trials, select_trial_events

# Losses are stored as packed doubles, so (de)serializing even a large study is a plain memory copy.
STUDY_STATE_SCHEMA = "live: map<string, binary>, closed: array<string>, n_complete: bigint, peers: array<binary>"
CLOSING_SCHEMA = """
    run_id string, sweep_id string, outcome string, closed_at bigint, n_reports bigint, last_value double,
    threshold double"""


@dataclass(frozen=True)
class PruningRule:
    """Criteria for pruning a trial: a reported value is out of bounds, or the trial underperforms its peers.

    Once ``startup_trials`` have completed, a trial underperforms if its best value so far is worse than the
    ``percentile`` (ranked best first) of completed trials' values at the same report index. If ``percentile`` is
    None, only the bounds apply.
    """

    percentile: float | None = 50
    startup_trials: int = 5
    lower_bound: float = -math.inf
    upper_bound: float = math.inf

    def __post_init__(self):
        if self.percentile is not None and not 0 <= self.percentile <= 100:
            raise ValueError("percentile must be between 0 and 100")

    def broken_bound(self, value: float) -> float | None:
        return (
            self.lower_bound
            if value < self.lower_bound
            else self.upper_bound if value > self.upper_bound else None
        )

    def worst_allowed(self, losses: Sequence[float]) -> float:
        """Return the interpolated percentile of ``losses``, which must be sorted in ascending order."""
        rank = self.percentile / 100 * (len(losses) - 1)
        low = losses[math.floor(rank)]
        high = losses[math.ceil(rank)]
        fraction = rank % 1
        return low / 2 + high / 2 if fraction == 0.5 else low + (high - low) * fraction


@dataclass(frozen=True, kw_only=True)
class SchedulerConfig(DelayConfig):
    rule: PruningRule = PruningRule()


class StudyState:
    """Per-sweep state: the losses of ``live`` trials, and the sorted losses of completed ``peers`` by report index.

    Closed trials are tracked by ID only, so that their later events can be ignored.
    """

    def __init__(self, rule: PruningRule, memory: tuple | None):
        live, closed, self.n_complete, peers = memory or ({}, [], 0, [])
        self.rule = rule
        self.closed = set(closed)
        self.peers = [array("d", packed) for packed in peers]
        self.live = {run_id: array("d", packed) for run_id, packed in live.items()}
        self.best = {run_id: min(losses) for run_id, losses in self.live.items()}

    def memory(self) -> tuple:
        live = {run_id: losses.tobytes() for run_id, losses in self.live.items()}
        return (
            live,
            list(self.closed),
            self.n_complete,
            [losses.tobytes() for losses in self.peers],
        )

    def report(self, run_id: str, value: float, sign: int) -> float | None:
        """Record a trial's next report and return the threshold it violates, if any."""
        losses = self.live.setdefault(run_id, array("d"))
        losses.append(value * sign)
        self.best[run_id] = min(self.best.get(run_id, math.inf), losses[-1])
        if self.n_complete >= self.rule.startup_trials and len(losses) <= len(
            self.peers
        ):
            loss_threshold = self.rule.worst_allowed(self.peers[len(losses) - 1])
            if self.best[run_id] > loss_threshold:
                return loss_threshold * sign
        return self.rule.broken_bound(value)

    def close(self, run_id: str) -> Sequence[float]:
        """Mark a trial as closed, then remove and return its losses."""
        self.closed.add(run_id)
        return self.live.pop(run_id, [])

    def add_peer(self, losses: Sequence[float]) -> None:
        self.n_complete += 1
        if self.rule.percentile is not None:
            self.peers.extend(array("d") for _ in range(len(losses) - len(self.peers)))
            for peer_losses, loss in zip(self.peers, losses):
                insort(peer_losses, loss)


def advance_study(
    rule: PruningRule,
    sweep_id: str,
    memory: tuple | None,
    events: Iterable[tuple],
    now: int,
) -> StateUpdate:
    """Apply new trial events to a sweep's state and emit a ``CLOSING_SCHEMA`` record for each trial they close."""
    study, records = StudyState(rule, memory), []
    for event_time, is_ending, run_id, _, value, sign in events:
        if run_id in study.closed:
            continue
        threshold = None if is_ending else study.report(run_id, value, sign)
        if is_ending or threshold is not None:
            losses = study.close(run_id)
            outcome = "PRUNED" if not is_ending else "COMPLETE" if losses else "FAIL"
            if outcome == "COMPLETE":
                study.add_peer(losses)
            last_value = losses[-1] * sign if losses else None
            records.append(
                (
                    run_id,
                    sweep_id,
                    outcome,
                    event_time,
                    len(losses),
                    last_value,
                    threshold,
                )
            )
    return StateUpdate(records, study.memory())


def follow_sweeps(
    events: DataFrame,
    trials: DataFrame,
    store: Store,
    delay_seconds: float,
    rule: PruningRule = PruningRule(),
) -> DataStreamWriter:
    """Apply the pruning rule to ``trials`` from a stream of run events, appending closed trials to ``closed_trials``.

    A decision is emitted once the watermark passes its event, and is final.
    """
    trial_events = select_trial_events(events, trials, delay_seconds).filter(
        is_finite("value")
    )
    closed_trials = process_in_time_order(
        trial_events,
        "sweep_id",
        partial(advance_study, rule),
        STUDY_STATE_SCHEMA,
        CLOSING_SCHEMA,
    )
    records = closed_trials.withColumn("closed_at", from_micros(col("closed_at")))
    write_batch = partial(store.append, "closed_trials")
    return build_batch_writer(
        records, store, "sweep_scheduler", write_batch, "append", TIME_ORDER_SETTINGS
    )


def stream_sweep_scheduler(
    spark: SparkSession, data_dir: str, config: SchedulerConfig = SchedulerConfig()
) -> DataFrame:
    """Prune each sweep's trials against those completed so far, closing each trial once."""
    store = config.open_store(spark)
    build_writer = partial(
        follow_sweeps, store=store, delay_seconds=config.delay_seconds, rule=config.rule
    )
    replay_trials(
        spark, data_dir, store, "sweep_scheduler", config, build_writer, key="sweep_id"
    )
    return store.read("closed_trials")

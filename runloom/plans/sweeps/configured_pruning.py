"""Replay each sweep in time order with its configured pruner and settings, so pruned trials stop counting as peers.

A *check* is a report evaluated by a peer-based pruner. Its peers are other trials' reports with the same report number
that became available strictly before it, excluding trials that were pruned strictly before it.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from runloom.functions.common import from_micros, fill_null, to_micros
from runloom.operators import ordered
from runloom.operators.joins import salted_join
from runloom.operators.rows import union_all
from runloom.plans.sweeps import pruning
from runloom.plans.sweeps.settings import with_sweep_settings
from runloom.plans.sweeps.trials import is_active, loss, read_study, trial_reports
from runloom.plans.sweeps.validation import DEFAULTS, PRUNERS
from runloom.sources.scratch import materialize
from runloom.sources.tables import read_optional_table

RUNG_PRUNERS = ("halving", "hyperband")
PEER_PRUNERS = ("median", "percentile", *RUNG_PRUNERS)
PEER_SETTINGS = (
    "percentile",
    "startup_trials",
    "warmup",
    "check_every",
    "min_resource",
    "reduction_factor",
)
HYPERBAND_BRACKETS = 4

PEER_GROUP_KEY = ["sweep_id", "bracket"]
DECISION_COLUMNS = ["run_id", "sweep_id", "report_no", "step", "seen_at", "sign"]

# Rule columns are constant within a peer group; event columns vary per event.
RULE_COLUMNS = [*PEER_GROUP_KEY, "sign", "quantile", "startup_trials", "uses_rungs"]
EVENT_COLUMNS = ["time", "is_arrival", "report_no", "run_id", "step", "loss"]

DECISION_BATCH_SIZE = 4096


def peer_checks(history: DataFrame, trials: DataFrame) -> DataFrame:
    """Return the reports used by peer-based pruners, with the pruner's ``quantile`` and a ``known_at`` timestamp.

    Median and percentile pruners compare a trial's best loss with completed trials, once at least ``startup_trials``
    have completed. Successive halving and Hyperband compare the loss at a rung with the trials that have reached it.
    """
    pruner = col("pruner")
    report_no = col("report_no")
    eta = col("reduction_factor")
    uses_rungs = pruner.isin(*RUNG_PRUNERS)
    trials = trials.withColumns(
        {
            "bracket": fill_null(
                when(
                    pruner == "hyperband",
                    pruning.hyperband_bracket(eta, HYPERBAND_BRACKETS),
                ),
                0,
            ),
            "ended_at": when(~is_active(), col("finished_at")),
        }
    )
    reports = trial_reports(
        history,
        trials,
        "sweep_id",
        "pruner",
        "bracket",
        "ended_at",
        "logged_at",
        *PEER_SETTINGS,
    )
    # A report is processed only after all earlier steps of its trial, and a trial completes only after its last report.
    max_logged_at = ordered.running_max("logged_at")
    progress = pruning.with_trial_progress(
        reports, seen_at=max_logged_at, last_seen_at=max_logged_at.over_group()
    )
    completed_at = when(isnotnull("ended_at"), greatest("ended_at", "last_seen_at"))

    rung = F.round(log(report_no / col("min_resource")) / log(eta))
    is_rung = fill_null(
        (rung >= col("bracket"))
        & (col("min_resource") * F.pow(eta, rung) == report_no),
        False,
    )
    since_warmup = report_no - col("warmup")
    is_due = when(uses_rungs, is_rung).otherwise(
        (since_warmup >= 0) & (since_warmup % col("check_every") == 0)
    )
    quantile = (
        when(uses_rungs, 1 / eta)
        .when(pruner == "median", 0.5)
        .otherwise(col("percentile") / 100)
    )
    # Keep first reports even when no check is due, because they are used to count completed trials.
    return progress.where(is_due | ((report_no == 0) & ~uses_rungs)).select(
        *DECISION_COLUMNS,
        "bracket",
        is_due.alias("is_due"),
        uses_rungs.alias("uses_rungs"),
        quantile.alias("quantile"),
        loss().alias("loss"),
        when(uses_rungs, loss()).otherwise(col("best_loss")).alias("judged_loss"),
        when(uses_rungs, 0).otherwise(col("startup_trials")).alias("startup_trials"),
        when(uses_rungs, col("seen_at")).otherwise(completed_at).alias("known_at"),
    )


def peer_decisions(checks: DataFrame) -> DataFrame:
    """Return the first check at which each trial's loss exceeds ``limit``, the quantile of its peers' losses.

    Each pruning decision changes the peers of later checks, so a *peer group* (a sweep or one of its brackets) is
    replayed in time order, while separate groups run in parallel. Spark sorts the events and each task streams
    through them, holding only the peer losses and pruned trial ids in memory.
    """

    def make_event(time: Column, is_arrival: bool, loss: str) -> Column:
        return struct(
            to_micros(time).alias("time"),
            lit(is_arrival).alias("is_arrival"),
            col(loss).alias("loss"),
        )

    check_event = make_event(when(col("is_due"), col("seen_at")), False, "judged_loss")
    exploded_events = inline(
        array(check_event, make_event(col("known_at"), True, "loss"))
    )
    events = (
        filter_comparable_checks(checks)
        .select(*RULE_COLUMNS, "report_no", "run_id", "step", exploded_events)
        .where(isnotnull("time"))
    )
    schema = (
        checks.withColumn("seen_at", to_micros("seen_at"))
        .select(*DECISION_COLUMNS, col("loss").alias("limit"))
        .schema
    )
    arrow_schema = to_arrow_schema(schema)

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(
                _iter_tuples(batch, RULE_COLUMNS), _iter_tuples(batch, EVENT_COLUMNS)
            )
        )
        decisions = (
            decision
            for rule, group in groupby(rows, itemgetter(0))
            for decision in _replay_peer_group(rule, map(itemgetter(1), group))
        )
        for decision_batch in batched(decisions, DECISION_BATCH_SIZE):
            yield pa.record_batch(list(zip(*decision_batch)), schema=arrow_schema)

    sorted_events = events.repartition(*PEER_GROUP_KEY).sortWithinPartitions(
        *PEER_GROUP_KEY, "time", "is_arrival", "report_no"
    )
    return sorted_events.mapInArrow(replay_partition, schema).withColumn(
        "seen_at", from_micros("seen_at")
    )


def filter_comparable_checks(checks: DataFrame) -> DataFrame:
    """Drop checks beyond each peer group's second-longest trial, since they can neither have peers nor act as peers."""
    trial_ends = checks.groupBy(*PEER_GROUP_KEY, "run_id").agg(
        F.max("report_no").alias("end")
    )
    second_longest = ordered.top_n_per_group(
        trial_ends, PEER_GROUP_KEY, ["end", "run_id"], 2, "place", descending=True
    ).where("place = 2")
    joined = salted_join(
        checks,
        second_longest.select(*PEER_GROUP_KEY, "end"),
        PEER_GROUP_KEY,
        ["run_id", "report_no"],
    )
    return joined.where(col("report_no") <= col("end")).drop("end")


def _iter_tuples(batch: pa.RecordBatch, columns: list[str]) -> Iterator[tuple]:
    return zip(
        *(batch[name].to_numpy(zero_copy_only=False).tolist() for name in columns)
    )


def _replay_peer_group(rule: tuple, events: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the pruning decisions for one peer group.

    Only rung-based pruners use a trial as a peer before it is pruned, so only they need to remove its losses.
    """
    sweep_id, _, sign, quantile, startup_trials, uses_rungs = rule
    peers_by_report = defaultdict(lambda: RunningQuantile(quantile))
    entries_by_run = defaultdict(list)
    pruned_ids = set()
    for time, simultaneous_events in groupby(events, itemgetter(0)):
        pending_removals = []
        for _, is_arrival, report_no, run_id, step, trial_loss in simultaneous_events:
            if run_id in pruned_ids:
                continue
            peers = peers_by_report[report_no]
            if is_arrival:
                peers.add(trial_loss)
                if uses_rungs:
                    entries_by_run[run_id].append((peers, trial_loss))
            elif (
                peers.size
                and peers_by_report[0].size >= startup_trials
                and trial_loss > (limit := peers.limit())
            ):
                pruned_ids.add(run_id)
                pending_removals += entries_by_run.pop(run_id, ())
                yield run_id, sweep_id, report_no, step, time, sign, limit
        for peers, trial_loss in pending_removals:
            peers.remove(trial_loss)


class RunningQuantile:
    """Track the exact quantile ``q`` of a collection of losses, with logarithmic-time inserts, removals and queries.

    One heap stores the ``n_low`` losses up to the quantile, negated to form a max-heap. A min-heap stores the rest.
    """

    def __init__(self, q: float):
        self.q = q
        self.size = 0
        self.n_low = 0
        self.low = _LazyDeletionHeap()
        self.high = _LazyDeletionHeap()

    def add(self, loss: float) -> None:
        self._change(loss, 1, self.low.added, self.high.added)

    def remove(self, loss: float) -> None:
        self._change(loss, -1, self.low.removed, self.high.removed)

    def limit(self) -> float:
        position = (self.size - 1) * self.q
        n_low = math.floor(position) + 1
        fraction = position % 1
        source, target = (
            (self.low, self.high) if self.n_low > n_low else (self.high, self.low)
        )
        for _ in range(abs(self.n_low - n_low)):
            heappush(target.added, -source.pop())
        self.n_low, low = n_low, -self.low.least()
        high = self.high.least() if fraction else low
        return low / 2 + high / 2 if fraction == 0.5 else low + (high - low) * fraction

    def _change(
        self,
        loss: float,
        size_delta: int,
        low_heap: list[float],
        high_heap: list[float],
    ) -> None:
        self.size += size_delta
        if self.n_low and loss <= -self.low.least():
            self.n_low += size_delta
            heappush(low_heap, -loss)
        else:
            heappush(high_heap, loss)


class _LazyDeletionHeap:
    """A min-heap that defers deleting a value until it reaches the top."""

    def __init__(self):
        self.added, self.removed = [], []

    def least(self) -> float:
        while self.removed and self.removed[0] == self.added[0]:
            heappop(self.removed)
            heappop(self.added)
        return self.added[0]

    def pop(self) -> float:
        self.least()
        return heappop(self.added)


def configured_decisions(
    history: DataFrame, trials: DataFrame, sweep_settings: DataFrame
) -> DataFrame:
    """Return each trial's ``pruned`` flag, pruning step and ``threshold``, for sweeps with a supported pruner."""
    trials = trials.fillna({"pruner": DEFAULTS["pruner"]}).where(
        col("pruner").isin(*PRUNERS)
    )

    def select_trials(pruners: tuple[str, ...], *settings: str) -> DataFrame:
        return with_sweep_settings(
            trials.where(col("pruner").isin(*pruners)), sweep_settings, *settings
        )

    def with_threshold(decisions: DataFrame, threshold: Column) -> DataFrame:
        return decisions.select(
            "run_id", "report_no", "step", threshold.alias("threshold")
        )

    threshold_settings = ("lower_bound", "upper_bound", "warmup")
    threshold_rule = pruning.ThresholdRule(*map(col, threshold_settings))
    threshold_pruned = pruning.threshold_decisions(
        history, select_trials(("threshold",), *threshold_settings), threshold_rule
    )
    patience_pruned = pruning.patience_decisions(
        history, select_trials(("patient",), "patience"), col("patience")
    )
    peer_pruned = peer_decisions(
        materialize(peer_checks(history, select_trials(PEER_PRUNERS, *PEER_SETTINGS)))
    )
    decisions = [
        with_threshold(threshold_pruned, col("bound")),
        with_threshold(patience_pruned, col("best_before")),
        with_threshold(peer_pruned, col("limit") * col("sign")),
    ]
    return trials.join(union_all(decisions), "run_id", "left").select(
        "run_id",
        "sweep_id",
        "pruner",
        isnotnull("report_no").alias("pruned"),
        "report_no",
        "step",
        "threshold",
    )


def sweep_configured_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each single-objective sweep's reports in time order, using its configured pruner and settings.

    Sweeps with an unknown pruner never start and produce no rows. Defaults apply if ``sweep_settings`` is missing.
    """
    return configured_decisions(
        *read_study(spark, data_dir),
        read_optional_table(spark, data_dir, "sweep_settings"),
    )

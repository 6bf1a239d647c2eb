"""Streaming health checks for model servers."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    lit,
    min_by,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from runloom.functions.common import (
    MICROS_PER_SECOND,
    fill_null,
    seconds_between,
    timestamp,
)
from runloom.operators.joins import hot_join
from runloom.operators.ordered import lag_value, with_running_values
from runloom.operators.rows import union_all
from runloom.plans.suites import servers
from runloom.sources.scratch import materialize
from runloom.sources.store import Store
from runloom.sources.tables import read_table, read_tables
from runloom.streaming.event_time import EVENT_TIME, with_watermark
from runloom.streaming.runner import (
    DelayConfig,
    ReplayConfig,
    build_batch_writer,
    replay,
    replay_by_event_time,
)
from runloom.streaming.state import join_static

MAX_GAP_SECONDS = 15

CLOCK_SCHEMA = "stream string, before timestamp_ntz, now timestamp_ntz"
STATUS_SCHEMA = "run_id string, status string, wait_seconds double, n_failed bigint, deadline timestamp_ntz"


@dataclass(frozen=True, kw_only=True)
class SessionConfig(DelayConfig):
    """Session window settings. A gap of more than ``max_gap_seconds`` between probes starts a new session."""

    max_gap_seconds: float = MAX_GAP_SECONDS


def aggregate_startup_progress(probes: DataFrame, windows: DataFrame) -> DataFrame:
    """Aggregate the probe stream per run: time to first success, failures before it, and latest probe time.

    Only failures within a run's startup window are kept in state. Probes outside it are grouped under a null ``run_id``.
    """
    probed_at = col("probed_at")
    in_window = servers.is_within_startup()
    group_cols = [when(in_window, col(name)).alias(name) for name in windows.columns]
    failure = when(
        in_window & ~fill_null(servers.is_success(), False),
        struct("probed_at", "probe_id"),
    )
    run_stats = (
        join_static(probes, windows, ["run_id"], "left")
        .groupBy(*group_cols)
        .agg(
            F.min(when(servers.is_success(), probed_at)).alias("healthy_at"),
            collect_set(failure).alias("failures"),
            F.max(probed_at).alias("probed_at"),
        )
    )
    prior_failures = F.filter(
        "failures",
        lambda failure: fill_null(failure["probed_at"] < col("healthy_at"), True),
    )
    wait_seconds = seconds_between("created_at", "healthy_at").alias("wait_seconds")
    return run_stats.select(
        "run_id",
        "deadline",
        wait_seconds,
        size(prior_failures).cast("bigint").alias("n_failed"),
        "probed_at",
    )


def server_statuses(progress: DataFrame, now: Column) -> DataFrame:
    """Return a ``STATUS_SCHEMA`` row for each server as of stream time ``now``."""
    status = when(isnotnull("wait_seconds"), "healthy").when(
        now >= col("deadline"), "timed_out"
    )
    n_failed = fill_null("n_failed", 0).alias("n_failed")
    return progress.select(
        "run_id",
        status.otherwise("waiting").alias("status"),
        "wait_seconds",
        n_failed,
        "deadline",
    )


def stream_health_checks(
    probes: DataFrame, runs: DataFrame, store: Store
) -> DataStreamWriter:
    """Maintain one row per checkpoint run in ``server_statuses``.

    Each micro-batch upserts only servers with new probes or a newly expired deadline; the first batch also inserts
    servers with no status yet. Stream time is the latest probe timestamp across the whole stream, so a replay
    produces the same statuses as live processing.
    """
    windows = materialize(servers.startup_windows(runs))
    initial_version = store.latest_version("server_statuses")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        before, now = _advance_clock(store, batch, batch_id)
        statuses = store.read_or_empty("server_statuses", STATUS_SCHEMA)
        probed = batch.filter(isnotnull("run_id"))
        to_refresh = statuses.filter(
            (before.isNull() | (col("deadline") > before)) & (col("deadline") <= now)
        )
        if store.latest_version("server_statuses") == initial_version:
            to_refresh = union_all(
                [to_refresh, windows.join(statuses, "run_id", "left_anti")]
            )
        updates = server_statuses(
            union_all([probed, to_refresh.join(probed, "run_id", "left_anti")]), now
        )
        # Including the deadline in the key lets the scan for expired deadlines skip files using their statistics.
        store.upsert(
            "server_statuses",
            updates.sortWithinPartitions("deadline"),
            ["run_id", "deadline"],
            batch_id,
        )

    return build_batch_writer(
        aggregate_startup_progress(probes.drop("models"), windows),
        store,
        "health_checks",
        write_batch,
    )


def _advance_clock(store: Store, probes: DataFrame, batch_id: int) -> list[Column]:
    """Advance stream time and return its values before and after the batch as literals. Idempotent on batch retry."""
    times = store.read_or_empty("probe_clock", CLOCK_SCHEMA).unionByName(
        probes.select("probed_at"), allowMissingColumns=True
    )
    now = F.max(coalesce("probed_at", "now")).alias("now")
    clock = times.agg(lit("probes").alias("stream"), F.max("now").alias("before"), now)
    store.upsert("probe_clock", clock, ["stream"], batch_id)
    return list(
        map(timestamp, store.last_change("probe_clock").select("before", "now").first())
    )


def stream_health_monitor(
    spark: SparkSession, data_dir: str, config: ReplayConfig = ReplayConfig()
) -> DataFrame:
    """Process the health check stream and classify each model server as healthy, timed out or waiting."""
    store = config.open_store(spark)
    runs = read_table(spark, data_dir, "runs")
    replay(
        spark,
        data_dir,
        "server_probes",
        store,
        config,
        lambda probes: stream_health_checks(probes, runs, store),
    )
    return store.read("server_statuses").drop("deadline")


def follow_probe_sessions(
    probes: DataFrame,
    runs: DataFrame,
    store: Store,
    delay_seconds: float,
    max_gap_seconds: float = MAX_GAP_SECONDS,
) -> DataStreamWriter:
    """Sessionize each checkpoint run's probes and append each session to ``probe_sessions`` once its window closes.

    The session and its probes are then evicted from the state store.
    """
    checkpoint_run_ids = materialize(servers.checkpoint_runs(runs).select("run_id"))
    session_window = F.session_window(
        EVENT_TIME, f"{round(max_gap_seconds * MICROS_PER_SECOND)} microseconds"
    )
    sessions = (
        with_watermark(probes.drop("models"), "probed_at", delay_seconds)
        .dropDuplicatesWithinWatermark(["probe_id"])
        .groupBy("run_id", session_window)
        .agg(
            min_by("probe_id", struct("probed_at", "probe_id")).alias("first_probe_id"),
            count("*").alias("n_probes"),
            count_if(servers.is_success()).alias("n_healthy"),
            F.min("probed_at").alias("started_at"),
            F.max("probed_at").alias("ended_at"),
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store.append(
            "probe_sessions",
            hot_join(batch, checkpoint_run_ids, "run_id", "left_semi"),
            batch_id,
        )

    return build_batch_writer(
        sessions.drop("session_window"), store, "probe_sessions", write_batch, "append"
    )


def summarize_sessions(sessions: DataFrame) -> DataFrame:
    """Return each stored session with its duration and the gap since the run's previous session."""
    return with_running_values(
        sessions, ["run_id"], ["started_at"], {"watched_until": lag_value("ended_at")}
    ).select(
        "first_probe_id",
        "run_id",
        "n_probes",
        "n_healthy",
        seconds_between("started_at", "ended_at").alias("duration_seconds"),
        seconds_between("watched_until", "started_at").alias("gap_seconds"),
    )


def stream_probe_sessions(
    spark: SparkSession, data_dir: str, config: SessionConfig = SessionConfig()
) -> DataFrame:
    """Sessionize the health check stream per server, reporting each session's health and preceding gap."""
    store = config.open_store(spark)
    gap = config.max_gap_seconds
    probes, runs = read_tables(spark, data_dir, "server_probes", "runs")
    timing_options = {"delay_seconds": config.delay_seconds, "max_gap_seconds": gap}
    build_writer = partial(
        follow_probe_sessions, runs=runs, store=store, **timing_options
    )
    replay_by_event_time(
        probes.drop("models"),
        "probed_at",
        store,
        "probe_sessions",
        config,
        build_writer,
        linger_seconds=gap,
    )
    return summarize_sessions(store.read("probe_sessions"))

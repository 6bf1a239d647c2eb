"""Monitor grading in live evaluations: which model calls get a verdict by the deadline, and what the others cost."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from runloom.functions.common import seconds_between
from runloom.functions.pricing import TOKEN_RATES, Rates, completion_cost
from runloom.operators.joins import hot_join
from runloom.plans.evals import log
from runloom.plans.evals.log import SAMPLE_KEY
from runloom.plans.evals.results import SCORING_TYPES
from runloom.sources.scratch import materialize
from runloom.sources.store import Store
from runloom.sources.tables import read_table
from runloom.streaming.event_time import EVENT_TIME, with_watermark
from runloom.streaming.runner import (
    DelayConfig,
    build_batch_writer,
    replay_by_event_time,
)

DEADLINE_SECONDS = 600


@dataclass(frozen=True, kw_only=True)
class GradingConfig(DelayConfig):
    """A verdict counts if it follows its call within ``deadline_seconds``. ``rates`` are prices per thousand tokens."""

    deadline_seconds: float = DEADLINE_SECONDS
    rates: Rates = TOKEN_RATES


def match_calls_to_verdicts(lines: DataFrame, deadline_seconds: float) -> DataFrame:
    """Left-join each sampling event in parsed ``lines`` to its sample's first verdict between the call and the deadline.

    Both bounds are inclusive, and verdicts are ordered by line number. The time-range join condition lets Spark evict
    calls and verdicts from state once they can no longer match. The aggregation removes duplicate lines.
    """
    if deadline_seconds < 0:
        raise ValueError("deadline_seconds must not be negative")
    calls = log.filter_events(lines, "sampling", EVENT_TIME).select(
        *SAMPLE_KEY, "line_no", "tokens", EVENT_TIME
    )
    verdicts = lines.filter(
        col("is_event") & col("event_type").isin(*SCORING_TYPES)
    ).select(
        *(col(name).alias(f"verdict_{name}") for name in SAMPLE_KEY),
        col(EVENT_TIME).alias("verdict_time"),
        col("line_no").alias("verdict_line"),
        log.verdict().alias("verdict"),
    )
    call_time = col(EVENT_TIME)
    verdict_time = col("verdict_time")
    same_sample = [col(name) == col(f"verdict_{name}") for name in SAMPLE_KEY]
    within_deadline = verdict_time.between(
        call_time, call_time + lit(timedelta(seconds=deadline_seconds))
    )
    outcome = struct(
        "verdict_line",
        "verdict",
        seconds_between(call_time, verdict_time).alias("wait_seconds"),
    )
    joined = calls.join(verdicts, [*same_sample, within_deadline], "left").select(
        *calls.columns, outcome.alias("outcome")
    )
    first_verdicts = joined.groupBy(*calls.columns).agg(
        F.min("outcome").alias("outcome")
    )
    return first_verdicts.select(*SAMPLE_KEY, "line_no", "outcome.*", "tokens")


def stream_grading(
    log_lines: DataFrame,
    runs: DataFrame,
    store: Store,
    delay_seconds: float,
    deadline_seconds: float = DEADLINE_SECONDS,
    rates: Rates = TOKEN_RATES,
) -> DataStreamWriter:
    """Append every model call to ``settled_calls`` with its model, its cost and its verdict, if one met the deadline.

    A row is written once the deadline and the watermark delay have passed, and is then final. State holds only the
    events in that interval, so it stays bounded however long the evaluations run.
    """
    lines = log.parse_log(with_watermark(log_lines, "logged_at", delay_seconds))
    models = materialize(log.eval_settings(runs).select("run_id", "model"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        cost = completion_cost("tokens", "model", rates).alias("completion_cost")
        store.append(
            "settled_calls",
            hot_join(batch, models, "run_id", "left").select("*", cost),
            batch_id,
        )

    return build_batch_writer(
        match_calls_to_verdicts(lines, deadline_seconds),
        store,
        "grading",
        process_batch,
        "append",
    )


def stream_grading_deadlines(
    spark: SparkSession, data_dir: str, config: GradingConfig = GradingConfig()
) -> DataFrame:
    """Record each model call of live evaluations once, with its cost and its first verdict within the deadline, if any."""
    store = config.open_store(spark)
    runs = read_table(spark, data_dir, "runs")

    def build_writer(log_lines: DataFrame) -> DataStreamWriter:
        return stream_grading(
            log_lines,
            runs,
            store,
            config.delay_seconds,
            config.deadline_seconds,
            config.rates,
        )

    log_lines = read_table(spark, data_dir, "eval_log")
    replay_by_event_time(
        log_lines,
        "logged_at",
        store,
        "grading",
        config,
        build_writer,
        linger_seconds=config.deadline_seconds,
    )
    return store.read("settled_calls")

"""Incrementally maintain a table of answers, verdicts and costs while evaluations are still writing their logs."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.streaming import DataStreamWriter

from runloom.functions import variant
from runloom.functions.common import seconds_between
from runloom.functions.pricing import TOKEN_RATES, Rates, completion_cost
from runloom.operators.joins import hot_join
from runloom.plans.evals import log
from runloom.plans.evals.log import LINE_KEY, SAMPLE_KEY
from runloom.plans.evals.results import SCORE_COLUMNS, SCORING_TYPES, with_transcripts
from runloom.plans.evals.transcripts import GRADING_LEVELS
from runloom.sources.scratch import materialize
from runloom.sources.store import Store
from runloom.sources.tables import read_table
from runloom.streaming.evals import broken_lines
from runloom.streaming.runner import ReplayConfig, build_batch_writer, replay
from runloom.streaming.state import select_branch, multiplex_streams


@dataclass(frozen=True, kw_only=True)
class LiveResultsConfig(ReplayConfig):
    """Settings for streaming eval results. ``rates`` maps each model family to its price per thousand tokens."""

    rates: Rates = TOKEN_RATES


def collect_sample_events(lines: DataFrame) -> DataFrame:
    """Collect each sample's deduplicated ``samplings`` and ``verdicts`` in log order, regardless of arrival order.

    Rows with a null ``sample_id`` hold run-level metadata: the ``eval_name`` and the verdict types the run uses.
    """
    event_type = col("event_type")
    has_sample = isnotnull("sample_id")
    is_supported_event = col("is_event") & event_type.isin(*log.PAYLOADS)
    sampling = struct("line_no", "logged_at", *log.PAYLOADS["sampling"])
    verdict = struct(
        "line_no",
        "logged_at",
        "event_type",
        *log.PAYLOADS["match"],
        *log.PAYLOADS["metrics"],
    )
    spec_line = when(isnotnull("spec"), col("line_no"))
    grouping_keys = array_distinct(
        array(when(is_supported_event, col("sample_id")), lit(None))
    )
    return (
        lines.withColumn("sample_id", explode(grouping_keys))
        .groupBy(*SAMPLE_KEY)
        .agg(
            _collect_in_log_order(
                when(has_sample & (event_type == "sampling"), sampling)
            ).alias("samplings"),
            _collect_in_log_order(
                when(has_sample & event_type.isin(*SCORING_TYPES), verdict)
            ).alias("verdicts"),
            min_by(variant.field("spec", "eval_name"), spec_line).alias("eval_name"),
            *(
                bool_or(col("is_event") & (event_type == kind)).alias(f"uses_{kind}")
                for kind in SCORING_TYPES
            ),
        )
    )


def _collect_in_log_order(event: Column) -> Column:
    """Aggregate events into a sorted array, deduplicating by line number and keeping the earliest timestamp."""
    events = sort_array(collect_set(event))
    prev_line_nos = array_prepend(events["line_no"], lit(None).cast("bigint"))
    deduplicated = zip_with(
        events,
        prev_line_nos,
        lambda x, prev_no: when(~x["line_no"].eqNullSafe(prev_no), x),
    )
    return array_compact(deduplicated)


def _extract_run_settings(runs: DataFrame) -> DataFrame:
    """Select the output settings. Omit runs whose only row has none, since a left join gives the same result."""
    columns = ["model", "override_prompt", "registry_version"]
    settings = log.eval_settings(runs).withColumn(
        "n_rows", count("*").over(Window.partitionBy("run_id"))
    )
    return settings.filter(coalesce(*columns).isNotNull() | (col("n_rows") > 1)).select(
        "run_id", *columns
    )


def join_verdicts(samples: DataFrame, settings: DataFrame, rates: Rates) -> DataFrame:
    """Return one row per answered sample and verdict, with columns for each grading level, run settings and cost.

    An unscored answer gets one row with a null verdict and ``verdict_no`` 0, so the first verdict replaces it.
    """
    level_columns = (
        get("samplings", level)[name].alias(prefix + name)
        for level, prefix in enumerate(GRADING_LEVELS)
        for name in log.PAYLOADS["sampling"]
    )
    answered = samples.filter(size("samplings") > 0)
    sample_verdicts = answered.select(
        "*", posexplode_outer("verdicts").alias("verdict_no", "verdict")
    ).select(
        *SAMPLE_KEY,
        zeroifnull("verdict_no").alias("verdict_no"),
        col("verdict.line_no").alias("verdict_line"),
        col("verdict.event_type").alias("verdict_type"),
        *(
            f"verdict.{name}"
            for event_type in SCORING_TYPES
            for name in log.PAYLOADS[event_type]
        ),
        seconds_between(col("samplings")[0]["logged_at"], "verdict.logged_at").alias(
            "wait_seconds"
        ),
        *level_columns,
    )
    results = with_transcripts(hot_join(sample_verdicts, settings, "run_id", "left"))
    return results.withColumn(
        "completion_cost", completion_cost("tokens", "model", rates)
    )


def follow_eval_results(
    log_lines: DataFrame, runs: DataFrame, store: Store, rates: Rates = TOKEN_RATES
) -> DataStreamWriter:
    """Upsert into ``live_results`` and ``live_runs``, and route malformed lines to ``quarantined_lines``.

    Each micro-batch rewrites the rows of samples with new events, using only their aggregation state.
    """
    lines = log.parse_log(log_lines)
    settings = materialize(_extract_run_settings(runs))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        updates = select_branch(batch, "gathered")
        results = join_verdicts(updates, settings, rates)
        run_metadata = updates.filter(isnull("sample_id")).drop(
            "sample_id", "samplings", "verdicts"
        )
        store.concurrently(
            lambda: store.upsert(
                "live_results", results, [*SAMPLE_KEY, "verdict_no"], batch_id
            ),
            lambda: store.upsert("live_runs", run_metadata, ["run_id"], batch_id),
            lambda: store.upsert(
                "quarantined_lines",
                select_branch(batch, "broken").distinct(),
                LINE_KEY,
                batch_id,
            ),
        )

    stream = multiplex_streams(
        gathered=collect_sample_events(lines), broken=broken_lines(lines)
    )
    return build_batch_writer(stream, store, "eval_results", process_batch)


def live_sample_table(store: Store) -> DataFrame:
    """Build the wide sample table from the logs so far, keeping samples that have every verdict type their run uses."""
    results = store.read("live_results")
    payload_cols = [
        name for event_type in SCORING_TYPES for name in log.PAYLOADS[event_type]
    ]
    answers = results.filter(col("verdict_no") == 0).drop(
        "verdict_no", "verdict_line", "verdict_type", *payload_cols
    )
    table = hot_join(answers, store.read("live_runs"), "run_id")
    for event_type in SCORING_TYPES:
        line_col = f"{event_type}_line"
        uses_type_col = f"uses_{event_type}"
        verdicts = results.filter(col("verdict_type") == event_type).withColumnRenamed(
            "verdict_line", line_col
        )
        table = table.join(
            verdicts.select(*SAMPLE_KEY, line_col, *log.PAYLOADS[event_type]),
            SAMPLE_KEY,
            "left",
        )
        table = table.filter(isnotnull(line_col) | ~col(uses_type_col)).drop(
            uses_type_col
        )
    return table


def _replay_logs(
    spark: SparkSession, data_dir: str, config: LiveResultsConfig
) -> Store:
    store = config.open_store(spark)
    writer_fn = partial(
        follow_eval_results,
        runs=read_table(spark, data_dir, "runs"),
        store=store,
        rates=config.rates,
    )
    replay(spark, data_dir, "eval_log", store, config, writer_fn, "jsonl")
    return store


def stream_eval_results(
    spark: SparkSession, data_dir: str, config: LiveResultsConfig = LiveResultsConfig()
) -> DataFrame:
    """Stream JSON Lines logs and join each answer to its verdicts, including answers that are still unscored."""
    results = _replay_logs(spark, data_dir, config).read("live_results")
    verdict_cols = ["correct", "choice", "score", "wait_seconds"]
    return results.select(
        *SAMPLE_KEY,
        "verdict_line",
        "model",
        "sampled",
        *verdict_cols,
        "tokens",
        "completion_cost",
    )


def stream_sample_table(
    spark: SparkSession, data_dir: str, config: LiveResultsConfig = LiveResultsConfig()
) -> DataFrame:
    """Compute the rows of ``eval_sample_table`` incrementally from log chunks, without rereading any lines."""
    return live_sample_table(_replay_logs(spark, data_dir, config)).select(
        *SCORE_COLUMNS
    )

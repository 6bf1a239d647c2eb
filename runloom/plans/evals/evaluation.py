"""Run evaluations end to end, from configuration to aggregate metrics."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    inline,
    lit,
    struct,
    to_variant_object,
    when,
)

from runloom import stand_ins
from runloom.functions import chat
from runloom.functions.common import fill_null, size_or_zero
from runloom.functions.pricing import completion_cost
from runloom.operators.rows import union_all
from runloom.plans.evals import log, registry
from runloom.plans.evals.completions import (
    ChatModel,
    generate_completions,
    sampling_payload,
)
from runloom.plans.evals.results import ResultsConfig, publish_sample_table
from runloom.plans.evals.samples import select_request_lines, with_messages
from runloom.sources.raw_files import (
    SEGMENT_KEY,
    to_log_bundles,
    to_log_segments,
    read_log_files,
)
from runloom.sources.scratch import materialize, materialize_if_needed
from runloom.sources.tables import read_tables


@dataclass(frozen=True, kw_only=True)
class EvaluationConfig(ResultsConfig):
    """Evaluation settings. ``model`` serves all runs; each request includes its run's model name and ``options``.

    Logs are partitioned by run for up to ``max_log_folders`` runs. Above that, they are bundled into a few large files.
    """

    model: ChatModel = ChatModel(stand_ins.first_choice_model)
    options: Mapping[str, Any] = field(default_factory=dict)
    max_log_folders: int = 1000


def build_prompts(requests: DataFrame, sample_lines: DataFrame) -> DataFrame:
    """Build each run's chat prompts from its samples, applying its system prompt override if set."""
    parsed = with_messages(sample_lines).select("path", "line_no", "ideal", "messages")
    samples = select_request_lines(requests, materialize_if_needed(parsed)).filter(
        size_or_zero("messages") > 0
    )
    overridden_messages = when(
        col("override_prompt").isNotNull(),
        chat.override_system_prompt("messages", "override_prompt"),
    )
    return samples.select(
        "run_id",
        "eval",
        "model",
        "position",
        "ideal",
        coalesce(overridden_messages, "messages").alias("messages"),
    )


def evaluation_log(completions: DataFrame) -> DataFrame:
    """Build each run's log records: a spec, a sampling and a match event per sample, and a final report."""

    def build_event(line_no: Column, event_type: str, data: Column) -> Column:
        return struct(
            line_no.alias("line_no"),
            (line_no - 1).alias("event_id"),
            concat_ws(".", "eval", col("position") - 1).alias("sample_id"),
            lit(event_type).alias("type"),
            to_variant_object(data).alias("data"),
        )

    is_correct = fill_null(get("completions", 0) == col("ideal"), False)
    events = array(
        build_event(2 * col("position") - 1, "sampling", sampling_payload()),
        build_event(
            2 * col("position"),
            "match",
            struct(is_correct.alias("correct"), col("ideal").alias("expected")),
        ),
    )
    runs = completions.groupBy("run_id", "eval", "model").agg(
        F.max("position").alias("last"),
        avg(is_correct.cast("double")).alias("accuracy"),
    )
    spec = struct(
        array("model").alias("completion_fns"), col("eval").alias("eval_name")
    )
    records = [
        runs.select("run_id", lit(0).alias("line_no"), spec.alias("spec")),
        completions.select("run_id", inline(events)),
        runs.select(
            "run_id",
            (2 * col("last") + 1).alias("line_no"),
            struct("accuracy").alias("final_report"),
        ),
    ]
    return union_all(records)


def eval_run_end_to_end(
    spark: SparkSession, data_dir: str, config: EvaluationConfig = EvaluationConfig()
) -> DataFrame:
    """Run every requested evaluation: load samples, override the prompt, call the model, log, score and compute cost.

    Logs are saved as a new version of the ``results`` dataset in plain JSON Lines, grouped by run and in line order.
    The sample table and the returned totals are built from those files, exactly as for external logs. Runs whose eval
    is not found are written to ``unknown_evals``.
    """
    runs, config_files, sample_lines = read_tables(
        spark, data_dir, "runs", "config_files", "sample_lines"
    )
    store = config.open_store(spark)
    settings = log.eval_settings(runs, "llm_eval")
    requests = materialize_if_needed(
        registry.with_sample_path(settings, registry.registry_entries(config_files))
    )
    store.save(
        "unknown_evals", requests.filter(col("path").isNull()).select("run_id", "eval")
    )

    prompts = build_prompts(
        requests.drop("requested_prompt", "registry_version"), sample_lines
    )
    completions = materialize(
        generate_completions(
            prompts, struct("model", "messages"), config.model, config.options
        )
    )
    if completions.select("run_id").distinct().count() <= config.max_log_folders:
        store.save(
            "results",
            to_log_segments(evaluation_log(completions)),
            "jsonl",
            SEGMENT_KEY,
        )
    else:
        store.save("results", to_log_bundles(evaluation_log(completions)), "jsonl")
    logs = read_log_files(spark, *store.locations("results")).drop("logged_at")
    sample_table = publish_sample_table(store, log.parse_log(logs), runs, config.rates)
    totals = sample_table.groupBy("run_id", "model").agg(
        count("*").alias("n_samples"),
        avg(col("correct").cast("double")).alias("accuracy"),
        F.sum("tokens").alias("tokens_generated"),
    )
    return totals.withColumn(
        "total_completion_cost",
        completion_cost("tokens_generated", "model", config.rates),
    )

"""Run batch inference with a chat model and parse its raw responses."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    struct,
    transform,
    when,
)

from runloom import stand_ins
from runloom.functions import variant
from runloom.functions.common import size_or_zero
from runloom.operators.external import RetryPolicy, map_batches
from runloom.operators.rows import ensure_parallelism, with_computed
from runloom.plans.config import JobConfig
from runloom.plans.evals.samples import with_messages
from runloom.session import parallelism
from runloom.sources.tables import read_table

# Maps each response type to the required key of a choice and the path to its text.
CHOICE_FIELDS = {"chat": ("message", "message.content"), "text": ("text", "text")}


@dataclass(frozen=True)
class ChatModel:
    """A caller-supplied model.

    ``call`` takes a batch of requests, each a dict of ``messages`` and options, and returns one raw JSON response per
    request. ``fixed_options`` are model-level options that override per-call options.
    """

    call: Callable[[list[dict]], list[str]]
    fixed_options: Mapping[str, Any] = field(default_factory=dict)
    batch_size: int = 256
    retry: RetryPolicy = RetryPolicy()


@dataclass(frozen=True, kw_only=True)
class CompletionConfig(JobConfig):
    """Batch completion settings. ``options`` are sent with every request; the model's ``fixed_options`` override them."""

    model: ChatModel = ChatModel(stand_ins.echo_model, {"max_tokens": 16})
    options: Mapping[str, Any] = field(default_factory=lambda: {"max_tokens": 64})


def extract_completions(responses: DataFrame) -> DataFrame:
    """Replace the raw ``response`` column with its parsed ``kind``, ``completions`` and ``total_tokens``."""
    parsed = with_computed(responses, "_reply", variant.parse_json_strict("response"))
    response_type = variant.field("_reply", "object")
    kind = when(~variant.is_object("_reply"), "invalid").when(
        response_type.isin(*CHOICE_FIELDS), response_type
    )

    def extract_texts(required_key: str, text_path: str) -> Column:
        choices = variant.field("_reply", "choices", "array<variant>")
        valid_choices = F.filter(
            choices,
            lambda choice: variant.field(choice, required_key, "variant").isNotNull(),
        )
        return transform(valid_choices, lambda choice: variant.field(choice, text_path))

    texts_by_kind = (
        when(response_type == name, extract_texts(*paths))
        for name, paths in CHOICE_FIELDS.items()
    )
    output_columns = {
        "kind": kind.otherwise("other"),
        "completions": coalesce(*texts_by_kind, array()),
        "total_tokens": variant.field("_reply", "usage.total_tokens", "bigint"),
    }
    return parsed.withColumns(output_columns).drop("response", "_reply")


def generate_completions(
    prompts: DataFrame, request: Column, model: ChatModel, options: Mapping[str, Any]
) -> DataFrame:
    """Add the model's ``completions`` and ``total_tokens``; ``request`` is a struct with each row's ``messages``.

    A model call costs far more than shuffling its prompt, so the prompts are repartitioned evenly first.
    """
    merged_options = {**options, **model.fixed_options}
    call_model = model.call
    responses = map_batches(
        prompts.repartition(parallelism(prompts.sparkSession)).withColumn(
            "_request", request
        ),
        "_request",
        "response",
        "string",
        lambda requests: call_model([{**row, **merged_options} for row in requests]),
        model.batch_size,
        model.retry,
    )
    return extract_completions(responses.drop("_request")).drop("kind")


def sampling_payload() -> Column:
    """Build the ``data`` struct of the sampling event for a completed prompt."""
    return struct(
        col("messages").alias("prompt"),
        col("completions").alias("sampled"),
        col("total_tokens").alias("usage_total_tokens"),
    )


def completion_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract completions and token usage from stored chat and text responses."""
    responses = read_table(spark, data_dir, "sample_lines").select(
        "path", "line_no", "response"
    )
    return extract_completions(responses.filter(col("response").isNotNull()))


def batch_completion(
    spark: SparkSession, data_dir: str, config: CompletionConfig = CompletionConfig()
) -> DataFrame:
    """Complete every chat sample with the configured model, recording each call as a sampling event.

    Non-chat inputs are written to ``skipped_inputs``.
    """
    samples = with_messages(
        ensure_parallelism(
            read_table(spark, data_dir, "sample_lines").select(
                "path", "line_no", "input"
            )
        )
    )
    is_chat = size_or_zero("messages") > 0
    completions = generate_completions(
        samples.filter(is_chat).drop("input"),
        struct("messages"),
        config.model,
        config.options,
    )
    events, _ = config.open_store(spark).publish_all(
        sampling_events=completions.select(
            "path",
            "line_no",
            lit("sampling").alias("type"),
            sampling_payload().alias("data"),
        ),
        skipped_inputs=samples.filter(~is_chat).drop("messages"),
    )
    return events.select(
        "path",
        "line_no",
        get("data.sampled", 0).alias("completion"),
        col("data.usage_total_tokens").alias("total_tokens"),
    )

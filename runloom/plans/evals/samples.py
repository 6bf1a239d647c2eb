"""Select, validate, rewrite and render the lines of eval sample files before inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    forall,
    isnotnull,
    isnull,
    least,
    length,
    parse_json,
    size,
    when,
)

from runloom.functions import chat, variant
from runloom.operators.joins import hot_join, many_to_many_join
from runloom.operators.ordered import number_rows
from runloom.operators.rows import (
    explode_range,
    ensure_parallelism,
    union_all,
    with_computed,
)
from runloom.plans.config import JobConfig
from runloom.plans.evals import log, registry
from runloom.sources.scratch import materialize, materialize_if_needed
from runloom.sources.tables import read_table, read_tables

RUN_LINE_KEY = ["run_id", "path", "line_no"]

# Matches only the characters that can appear in a JSON array of integers.
INTEGER_LIST = r"\A\s*\[[-0-9,\s]*\]\s*\z"


def with_messages(sample_lines: DataFrame) -> DataFrame:
    """Parse ``input`` into a ``messages`` column, which is null unless the input is a JSON array of objects."""
    parsed = with_computed(sample_lines, "_input", variant.parse_json_strict("input"))
    return with_computed(parsed, "messages", chat.parse_messages("_input")).drop(
        "_input"
    )


def select_request_lines(requests: DataFrame, sample_lines: DataFrame) -> DataFrame:
    """Select the first ``max_samples`` lines of each request's ``path``, numbered by ``position``.

    All lines are selected unless ``max_samples`` is positive. Requests are exploded to one row per position and then
    joined on path and position. This avoids joining a small request to every line of a large file, and spreads a file
    used by many runs across all tasks.
    """
    limit = when(col("max_samples") > 0, col("max_samples"))
    with_counts = hot_join(
        requests, sample_lines.groupBy("path").agg(count("*").alias("n_lines")), "path"
    )
    exploded = explode_range(with_counts, least("n_lines", limit), "position").drop(
        "n_lines", "max_samples"
    )
    numbered = number_rows(sample_lines, ["path"], ["line_no"], "position")
    # Spark cannot estimate the size of the exploded requests; the merge hint prevents it from broadcasting them.
    return hot_join(exploded, numbered.hint("merge"), ["path", "position"]).withColumn(
        "position", col("position") + 1
    )


def sample_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each evaluation run's sample lines up to its limit. A limit of zero selects all lines."""
    runs, config_files, sample_lines = read_tables(
        spark, data_dir, "runs", "config_files", "sample_lines"
    )
    requests = registry.with_sample_path(
        log.eval_settings(runs, "llm_eval"), registry.registry_entries(config_files)
    )
    selected = select_request_lines(
        requests.select("run_id", "path", "max_samples"),
        sample_lines.select("path", "line_no"),
    )
    return selected.select("run_id", "line_no", "path", "position")


def runs_with_prompt_override(runs: DataFrame, config_files: DataFrame) -> DataFrame:
    """Return evaluation runs with a ``requested_prompt``, joined to their resolved eval and excluding meta-evals."""
    requests = log.eval_settings(runs, "llm_eval").filter(isnotnull("requested_prompt"))
    resolved = hot_join(
        requests, registry.eval_names(registry.registry_entries(config_files)), "eval"
    )
    return resolved.filter(~log.is_meta_eval(col("eval_name")))


def rewrite_samples(requests: DataFrame, conversations: DataFrame) -> DataFrame:
    """Join ``requests`` to sample lines on ``path`` and put each run's system prompt at the start of ``input``."""
    new_input = chat.override_system_prompt_variant("parsed", "requested_prompt").alias(
        "input"
    )
    lines = many_to_many_join(requests, conversations.drop("messages"), "path")
    lines = with_computed(lines, "parsed", parse_json("input"))
    return lines.select(*RUN_LINE_KEY, new_input, "ideal", "response")


def eval_dataset_prompt_override(
    spark: SparkSession, data_dir: str, config: JobConfig = JobConfig()
) -> DataFrame:
    """Apply each run's system prompt override to its eval's sample files.

    The job reads a JSON Lines copy of the sample files and writes all rewritten lines, tagged with their run ID, to a
    new JSON Lines dataset. Source data is not modified. Lines that are not conversations are quarantined, and runs
    whose eval has no sample file are reported.
    """
    runs, config_files, sample_lines = read_tables(
        spark, data_dir, "runs", "config_files", "sample_lines"
    )
    store = config.open_store(spark)
    sources = store.publish("source_samples", ensure_parallelism(sample_lines), "jsonl")
    override_runs = runs_with_prompt_override(runs, config_files)
    requests = materialize(
        registry.sample_files(override_runs)
        .select("run_id", "path", "requested_prompt")
        .distinct()
    )
    samples = materialize(
        with_messages(
            hot_join(sources, requests.select("path").distinct(), "path", "left_semi")
        )
    )

    conversations = rewrite_samples(requests, samples.filter(isnotnull("messages")))
    non_chat_lines = many_to_many_join(
        requests.select("run_id", "path"), samples.filter(isnull("messages")), "path"
    )
    matched_requests = hot_join(
        requests, samples.select("path").distinct(), "path", "left_semi"
    )
    unmatched_runs = override_runs.join(matched_requests, "run_id", "left_anti")
    rewritten, rejected, _ = store.concurrently(
        lambda: store.publish(
            "rewritten_samples",
            conversations.sortWithinPartitions(*RUN_LINE_KEY),
            "jsonl",
        ),
        lambda: store.publish(
            "rejected_samples", non_chat_lines.select(*RUN_LINE_KEY, "input")
        ),
        lambda: store.publish(
            "runs_without_samples", unmatched_runs.select("run_id", "eval_name")
        ),
    )
    lines = union_all([rewritten, rejected.drop("input")])
    messages = col("input").try_cast(chat.MESSAGES_SCHEMA).alias("messages")
    return lines.select(*RUN_LINE_KEY, isnotnull("input").alias("ok"), messages)


def classify_prompts(sample_lines: DataFrame) -> DataFrame:
    """Classify ``input`` by prompt ``kind`` and add ``n_items``, its string length or array size."""
    parsed = with_computed(sample_lines, "_input", variant.parse_json_strict("input"))
    text = variant.as_text("_input")
    items = variant.as_array("_input")
    kind = (
        when(text.isNotNull(), "text")
        .when(items.isNotNull() & col("input").rlike(INTEGER_LIST), "tokens")
        .when(forall(items, variant.is_object), "messages")
        .when(
            forall(items, lambda item: variant.json_type_of(item) == "string"),
            "strings",
        )
        .otherwise("invalid")
    )
    n_items = when(col("kind") != "invalid", coalesce(length(text), array_size(items)))
    return parsed.withColumn("kind", kind).withColumn("n_items", n_items).drop("_input")


def prompt_kinds(
    spark: SparkSession, data_dir: str, config: JobConfig = JobConfig()
) -> DataFrame:
    """Classify each prompt as text, tokens, strings or messages, and quarantine invalid prompts."""
    prompts = classify_prompts(
        ensure_parallelism(
            read_table(spark, data_dir, "sample_lines").select(
                "path", "line_no", "input"
            )
        )
    )
    is_invalid = col("kind") == "invalid"
    prompts = materialize_if_needed(
        prompts.withColumn("input", when(is_invalid, col("input")))
    )
    config.open_store(spark).publish(
        "invalid_prompts", prompts.filter(is_invalid).select("path", "line_no", "input")
    )
    return prompts.drop("input")


def chat_template_prompts(
    spark: SparkSession,
    data_dir: str,
    template: chat.ChatTemplate = chat.INSTRUCT_TEMPLATE,
) -> DataFrame:
    """Apply ``template`` to each chat sample to produce the prompt string a served chat model expects."""
    samples = with_messages(
        ensure_parallelism(
            read_table(spark, data_dir, "sample_lines").select(
                "path", "line_no", "input"
            )
        )
    )
    n_skipped = size("messages") - size(
        chat.filter_supported_messages("messages", template)
    )
    return samples.filter(col("messages").isNotNull()).select(
        "path",
        "line_no",
        chat.apply_template("messages", template).alias("prompt"),
        n_skipped.alias("n_skipped"),
    )

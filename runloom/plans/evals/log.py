"""Parse and ingest evaluation logs: JSON Lines containing a spec, per-sample events and a final report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    create_map,
    isnull,
    lit,
    min_by,
    nullif,
    substring_index,
    to_json,
    when,
)

from runloom.functions import variant
from runloom.functions.chat import MESSAGES_SCHEMA
from runloom.functions.common import fill_null
from runloom.operators.rows import ensure_parallelism, with_computed
from runloom.plans.config import JobConfig, with_settings
from runloom.sources.scratch import materialize
from runloom.sources.tables import read_table

LINE_KEY = ["run_id", "line_no"]
SAMPLE_KEY = ["run_id", "sample_id"]
BROKEN_KINDS = ("corrupt", "incomplete")

RECORD = "struct<spec: variant, final_report: variant, type: string, sample_id: string, data: variant>"

# Payload schema for each event type: column name -> (key within ``data``, data type).
PAYLOADS = {
    "sampling": {
        "prompt": ("prompt", "string"),
        "messages": ("prompt", MESSAGES_SCHEMA),
        "sampled": ("sampled", "array<string>"),
        "tokens": ("usage_total_tokens", "bigint"),
    },
    "match": {"correct": ("correct", "boolean"), "expected": ("expected", "string")},
    "metrics": {"choice": ("choice", "string"), "score": ("score", "double")},
}

RUN_SETTINGS = "eval string, model struct<name: string, override_prompt: string>, registry string, max_samples bigint"


def parse_log(raw_log: DataFrame) -> DataFrame:
    """Add each line's ``kind``, its ``spec``, ``final_report`` and ``data`` as VARIANT, and typed payload columns.

    Each line is parsed once, and only the columns used downstream are extracted.
    """
    fields = {name: col("record")[name] for name in ("spec", "final_report", "data")}
    parsed = with_computed(
        raw_log, "record", variant.parse_json_strict("line", RECORD)
    ).withColumns(
        {
            **{
                name: when(variant.is_present(field), field)
                for name, field in fields.items()
            },
            "event_type": col("record.type"),
            "sample_id": col("record.sample_id"),
        }
    )
    is_event = (
        col("event_type").isNotNull()
        & col("sample_id").isNotNull()
        & col("data").isNotNull()
    )
    kind = (
        when(isnull("record"), "corrupt")
        .when(col("spec").isNotNull(), "spec")
        .when(col("final_report").isNotNull(), "final_report")
        .when(is_event, "event")
        .otherwise("incomplete")
    )
    payload_columns = {
        name: when(
            col("event_type") == event_type,
            variant.field(fields["data"], key, data_type),
        )
        for event_type, columns in PAYLOADS.items()
        for name, (key, data_type) in columns.items()
    }
    return parsed.withColumns(
        {"is_event": is_event, "kind": kind, **payload_columns}
    ).drop("record")


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse all log lines without deduplicating them."""
    return parse_log(
        ensure_parallelism(read_table(spark, data_dir, "eval_log").drop("logged_at"))
    )


def deduplicate_lines(raw_log: DataFrame) -> DataFrame:
    """Deduplicate and parse log lines. This shuffles the raw text, so it suits jobs that retain most of it."""
    return parse_log(raw_log.select(*LINE_KEY, "line").distinct())


def filter_events(lines: DataFrame, event_type: str, *extra_columns: str) -> DataFrame:
    """Return the events of one type declared in ``PAYLOADS``, with its payload columns and ``extra_columns``."""
    events = lines.filter(col("is_event") & (col("event_type") == event_type))
    return events.select(*SAMPLE_KEY, "line_no", *PAYLOADS[event_type], *extra_columns)


def first_payloads() -> dict[str, Column]:
    """Build aggregates for the line number (``<type>_line``) and payload of a sample's first event of each type."""
    aggregates = {}
    for event_type, columns in PAYLOADS.items():
        line_no = when(col("event_type") == event_type, col("line_no"))
        aggregates[f"{event_type}_line"] = F.min(line_no)
        aggregates.update({name: min_by(name, line_no) for name in columns})
    return {name: aggregate.alias(name) for name, aggregate in aggregates.items()}


def answered_samples(lines: DataFrame) -> DataFrame:
    """Return one row per sample that has a sampling event, with its first event of each type and its ``verdict``."""
    samples = (
        lines.filter("is_event").groupBy(*SAMPLE_KEY).agg(*first_payloads().values())
    )
    return samples.filter(col("sampling_line").isNotNull()).withColumn(
        "verdict", verdict()
    )


def verdict() -> Column:
    """Return whether a completion is correct: the exact-match result, falling back to whether the grader chose Y."""
    return coalesce("correct", col("choice") == "Y")


def first_non_null(column_name: str) -> Column:
    """Build an aggregate for a column's first non-null value in a run, ordered by line number."""
    return min_by(
        column_name, when(col(column_name).isNotNull(), col("line_no"))
    ).alias(column_name)


def report_values(final_report: Column) -> Column:
    """Convert a final report to a map, wrapping non-object JSON values under the key ``final_report``."""
    wrapped = when(
        final_report.isNotNull(), create_map(lit("final_report"), final_report)
    )
    return coalesce(variant.as_map(final_report), wrapped)


def is_meta_eval(eval_name: Column) -> Column:
    """Return whether an eval evaluates a grader. Its prompts belong to the grader and are never overridden."""
    return eval_name.endswith("-meta")


def eval_settings(runs: DataFrame, *jobs: str) -> DataFrame:
    """Extract each run's eval settings. ``override_prompt`` equals ``requested_prompt``, but is null for meta-evals."""
    requested_prompt = nullif(col("model.override_prompt"), lit(""))
    return with_settings(runs, RUN_SETTINGS, *jobs).select(
        "run_id",
        "eval",
        col("model.name").alias("model"),
        requested_prompt.alias("requested_prompt"),
        when(~is_meta_eval(fill_null("eval", "")), requested_prompt).alias(
            "override_prompt"
        ),
        substring_index("registry", ":", -1).alias("registry_version"),
        "max_samples",
    )


def eval_log_ingest(
    spark: SparkSession, data_dir: str, config: JobConfig = JobConfig()
) -> DataFrame:
    """Split raw logs into events, specs and final reports, and return each line's ingestion status.

    The logs are first archived as JSON Lines with line numbers, then read back from the archive. Only a run's first
    spec and first final report are kept. Malformed lines are quarantined, and runs without a spec are reported.
    """
    store = config.open_store(spark)
    raw_log = ensure_parallelism(
        read_table(spark, data_dir, "eval_log")
    ).sortWithinPartitions(*LINE_KEY)
    kind = col("kind")
    content = when(kind.isin(*BROKEN_KINDS), col("line")).otherwise(
        to_json(coalesce("spec", "final_report", "data"))
    )
    event_columns = [
        when(kind == "event", col(name)).alias(name)
        for name in ("event_type", "sample_id")
    ]
    archived = deduplicate_lines(store.publish("raw_logs", raw_log, "jsonl"))
    lines = materialize(
        archived.select(*LINE_KEY, "kind", *event_columns, content.alias("content")),
        partition_by=["kind"],
    )

    run_metadata = (
        lines.filter(kind.isin("spec", "final_report"))
        .groupBy("run_id", "kind")
        .agg(
            F.min("line_no").alias("line_no"),
            min_by("content", "line_no").alias("content"),
        )
    )
    spec_flags = lines.groupBy("run_id").agg(bool_or(kind == "spec").alias("has_spec"))
    store.publish_all(
        events=lines.filter(kind == "event")
        .drop("kind")
        .withColumnRenamed("content", "data"),
        specs=run_metadata.filter(kind == "spec").select(
            *LINE_KEY, col("content").alias("spec")
        ),
        final_reports=run_metadata.filter(kind == "final_report").select(
            *LINE_KEY, col("content").alias("final_report")
        ),
        broken_lines=lines.filter(kind.isin(*BROKEN_KINDS)).select(
            *LINE_KEY, "kind", col("content").alias("line")
        ),
        runs_without_spec=spec_flags.filter(~col("has_spec")).select("run_id"),
    )
    first_occurrences = run_metadata.select(*LINE_KEY, lit(True).alias("is_first"))
    is_kept = (kind == "event") | col("is_first").isNotNull()
    return lines.join(first_occurrences, LINE_KEY, "left").select(
        *LINE_KEY, "kind", is_kept.alias("kept"), "event_type", "sample_id"
    )

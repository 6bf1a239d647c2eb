"""Build and render human-readable transcripts from conversation turns or evaluation events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    lit,
    size,
    sort_array,
    struct,
    substr,
    transform,
)

from runloom.functions import chat
from runloom.operators.frames import pivot_by_position
from runloom.plans.config import JobConfig
from runloom.plans.evals import log
from runloom.plans.evals.log import SAMPLE_KEY
from runloom.sources.scratch import materialize_if_needed
from runloom.sources.tables import read_table

# Column prefixes for a sample's answer, its model grading and the meta-grading of that grade.
GRADING_LEVELS = ("", "modelgraded_", "meta_modelgraded_")


def assemble_conversations(turns: DataFrame) -> DataFrame:
    """Collect one ordered ``messages`` array per conversation, dropping duplicate and unnumbered turns."""
    distinct_turns = sort_array(
        collect_set(struct("turn", "role", col("text").alias("content")))
    )
    messages = transform(distinct_turns, lambda turn: turn.dropFields("turn"))
    return (
        turns.filter(col("turn").isNotNull())
        .groupBy("conv_id")
        .agg(messages.alias("messages"))
    )


def conversation_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble turn rows into one ordered message list per conversation."""
    conversations = assemble_conversations(read_table(spark, data_dir, "conversations"))
    return conversations.select(
        "conv_id", size("messages").alias("n_messages"), "messages"
    )


def conversation_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation as Markdown, with a heading per message."""
    conversations = assemble_conversations(read_table(spark, data_dir, "conversations"))
    return conversations.select(
        "conv_id", chat.to_markdown("messages").alias("markdown")
    )


def conversation_html(
    spark: SparkSession, data_dir: str, config: JobConfig = JobConfig()
) -> DataFrame:
    """Render every evaluated chat sample as HTML chat bubbles, marking the answer as correct or incorrect.

    The published pages start with the style block; the returned HTML omits it.
    """
    samples = log.answered_samples(log.read_log(spark, data_dir)).filter(
        col("messages").isNotNull()
    )
    body_html = chat.to_html(chat.append_answer("messages", "sampled", col("correct")))
    pages = samples.select(
        *SAMPLE_KEY, concat(lit(chat.HTML_STYLE), body_html).alias("page")
    )
    published = config.open_store(spark).publish("conversation_pages", pages)
    return published.select(
        *SAMPLE_KEY, substr("page", lit(len(chat.HTML_STYLE) + 1)).alias("html")
    )


def eval_graded_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's full graded transcript: the prompt, the model's answer and the verdict."""
    transcript = chat.append_answer("messages", "sampled", col("verdict"))
    samples = log.answered_samples(log.read_log(spark, data_dir))
    return samples.select(
        *SAMPLE_KEY, col("verdict").alias("correct"), transcript.alias("messages")
    )


def eval_grading_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each sample's answer, grading and meta-grading into a single row."""
    sampling_events = log.filter_events(log.read_log(spark, data_dir), "sampling")
    sampling_events = materialize_if_needed(
        sampling_events.drop("prompt", "messages").distinct()
    )
    counts = sampling_events.groupBy(*SAMPLE_KEY).agg(count("*").alias("n_samplings"))
    return counts.join(
        pivot_by_position(sampling_events, SAMPLE_KEY, "line_no", GRADING_LEVELS),
        SAMPLE_KEY,
    )

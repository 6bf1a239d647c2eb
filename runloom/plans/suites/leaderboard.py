"""Per-project leaderboard column definitions and model rankings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count_distinct,
    explode,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    try_parse_json,
)

from runloom.functions import variant
from runloom.functions.common import fill_null, timestamp
from runloom.operators.joins import hot_join
from runloom.operators.ordered import number_rows, rank_rows
from runloom.plans.config import JobConfig, with_settings
from runloom.sources.scratch import materialize, materialize_if_needed
from runloom.sources.store import Store
from runloom.sources.tables import read_tables

PROJECT = ["entity", "project"]
COLUMN_KEY = [*PROJECT, "evaluation_ref", "metric_path"]
SCORER = "output"

# Metrics whose name contains this substring, such as ``stderr``, measure the uncertainty of another metric.
ERROR_MARK = "err"


@dataclass(frozen=True, kw_only=True)
class LeaderboardConfig(JobConfig):
    """Leaderboard configuration. Results are merged in ``n_batches`` equal time intervals, one version per batch."""

    n_batches: int = 2


def leaderboard_entries(
    task_results: DataFrame, runs: DataFrame, section: str = SCORER
) -> DataFrame:
    """Return one row per successful result and metric in its summary ``section``. ``result`` sorts chronologically."""
    enabled_runs = with_settings(runs, "create_leaderboard boolean").filter(
        fill_null("create_leaderboard", True)
    )
    scorers = variant.field(
        try_parse_json("summary"), section, f"map<string,{variant.OBJECT_MAP_TYPE}>"
    )
    return (
        task_results.filter(col("success") & isnotnull("evaluation_ref"))
        .transform(hot_join, enabled_runs.select("run_id", *PROJECT), "run_id")
        .select("*", explode(scorers).alias("scorer", "values"))
        .select("*", explode("values").alias("name", "value"))
        .filter(~col("name").contains(ERROR_MARK))
        .select(
            *PROJECT,
            "evaluation_ref",
            concat_ws(".", "scorer", "name").alias("metric_path"),
            "model",
            struct("finished_at", "result_id").alias("result"),
            variant.as_number("value").alias("value"),
        )
    )


def merge_columns(store: Store, entries: DataFrame) -> DataFrame:
    """Upsert the column definitions for ``entries`` into the stored leaderboards and publish a new version.

    Each column tracks its earliest and latest result, so merging batches is idempotent and order-independent.
    """
    incoming = entries.select(
        *COLUMN_KEY, col("result").alias("first"), col("result").alias("last")
    )
    stored = store.read_or_empty("leaderboard", incoming.schema).select(
        incoming.columns
    )
    merged = (
        stored.union(incoming)
        .groupBy(*COLUMN_KEY)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    numbered = number_rows(
        merged, PROJECT, ["first", "metric_path"], "position", start=1
    )
    return store.publish(
        "leaderboard",
        numbered.withColumns(
            {"scorer_name": lit(SCORER), "should_minimize": lit(False)}
        ),
    )


def leaderboard_column_merge(
    spark: SparkSession, data_dir: str, config: LeaderboardConfig = LeaderboardConfig()
) -> DataFrame:
    """Incrementally update each project's leaderboard definition from chronological batches of results."""
    store = config.open_store(spark)
    entries = leaderboard_entries(*read_tables(spark, data_dir, "task_results", "runs"))
    remaining = materialize(entries.select(*COLUMN_KEY, "result"))
    finished_at = col("result.finished_at")
    start, end = remaining.agg(F.min(finished_at), F.max(finished_at)).first()
    for batch_no in range(1, config.n_batches if start else 0):
        in_batch = finished_at <= timestamp(
            start + (end - start) * batch_no / config.n_batches
        )
        merge_columns(store, remaining.filter(in_batch))
        remaining = remaining.filter(~in_batch)
    return merge_columns(store, remaining).select(
        *COLUMN_KEY,
        "scorer_name",
        "should_minimize",
        col("first.result_id").alias("first_result_id"),
        col("last.result_id").alias("last_result_id"),
        "position",
    )


def latest_values(entries: DataFrame) -> DataFrame:
    """Return the latest non-null ``value`` per model and leaderboard column."""
    latest = F.max(struct("result", "value"))["value"].alias("value")
    return entries.filter(isnotnull("value")).groupBy(*COLUMN_KEY, "model").agg(latest)


def rank_models(entries: DataFrame) -> DataFrame:
    """Return ``latest_values`` with a ``model_rank`` within each leaderboard column. Ties share a rank."""
    return rank_rows(
        latest_values(entries), COLUMN_KEY, -col("value"), ["model"], "model_rank"
    )


def leaderboard_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models on every evaluation and metric of their project's leaderboard."""
    return rank_models(
        leaderboard_entries(*read_tables(spark, data_dir, "task_results", "runs"))
    )


def leaderboard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each project's leaderboard for display: one row per evaluation and model, with one cell per metric.

    ``place`` ranks an evaluation's models by their mean rank across all its metrics. A model with a missing metric
    ranks last on that metric, with a rank equal to the number of models in the evaluation.
    """
    eval_key = [*PROJECT, "evaluation_ref"]
    cells = sort_array(collect_list(struct("metric_path", "value", "model_rank")))
    ranking = materialize_if_needed(leaderboard_ranking(spark, data_dir))
    eval_counts = ranking.groupBy(*eval_key).agg(
        count_distinct("model").alias("n_models"),
        count_distinct("metric_path").alias("n_metrics"),
    )
    models = ranking.groupBy(*eval_key, "model").agg(
        cells.alias("cells"), F.sum("model_rank").alias("rank_sum")
    )
    mean_rank = (
        col("rank_sum") + (col("n_metrics") - size("cells")) * col("n_models")
    ) / col("n_metrics")
    models = hot_join(models, eval_counts, eval_key).select(
        *eval_key, "model", "cells", mean_rank.alias("mean_rank")
    )
    return rank_rows(models, eval_key, col("mean_rank"), ["model"], "place")

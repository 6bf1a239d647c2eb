"""Wide-format leaderboards with one column per metric, each ranked in its configured direction."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct, when

from runloom.operators.joins import hot_join
from runloom.operators.ordered import rank_rows
from runloom.operators.rows import union_all
from runloom.plans.config import JobConfig
from runloom.plans.suites.leaderboard import (
    COLUMN_KEY,
    PROJECT,
    SCORER,
    latest_values,
    leaderboard_entries,
)
from runloom.sources.scratch import materialize
from runloom.sources.store import Store
from runloom.sources.tables import read_tables

ROW_KEY = [*PROJECT, "evaluation_ref", "model"]
DEFINITION = "entity string, project string, evaluation_ref string, metric_path string, should_minimize boolean"

MAX_METRICS = 1000


@dataclass(frozen=True, kw_only=True)
class StandingsConfig(JobConfig):
    """Leaderboard options: ``sections`` selects result summary sections and the ``shown`` regex filters metric paths.

    A new metric column is minimised if its path, such as ``timing.model.mean``, matches the ``minimized`` regex.
    """

    sections: Sequence[str] = (SCORER, "timing")
    shown: str = ""
    minimized: str = r"^timing\.|loss|latency|cost|perplexity"


def register_metric_columns(
    store: Store, metric_values: DataFrame, minimize_pattern: str
) -> DataFrame:
    """Insert new metric columns into ``column_directions`` and return the table. Existing directions are preserved."""
    existing_columns = store.read_or_empty("column_directions", DEFINITION)
    new_columns = (
        metric_values.select(*COLUMN_KEY)
        .distinct()
        .join(existing_columns, COLUMN_KEY, "left_anti")
    )
    new_directions = new_columns.withColumn(
        "should_minimize", col("metric_path").rlike(minimize_pattern)
    )
    store.upsert("column_directions", new_directions, COLUMN_KEY)
    return store.read("column_directions")


def set_direction(store: Store, condition: Column, should_minimize: bool) -> None:
    """Update the ranking direction of the stored metric columns matching ``condition``, such as a project filter."""
    updates = (
        store.read("column_directions")
        .filter(condition)
        .withColumn("should_minimize", lit(should_minimize))
    )
    store.upsert("column_directions", updates, COLUMN_KEY)


def pivot_standings(metric_values: DataFrame, directions: DataFrame) -> DataFrame:
    """Pivot to one row per evaluation and model, with a ``(value, rank)`` struct column per metric in ``directions``.

    Rank 1 is the highest value, or the lowest when ``should_minimize`` is true. Ties share a rank.
    """
    paths = sorted(
        path
        for (path,) in directions.select("metric_path")
        .distinct()
        .limit(MAX_METRICS + 1)
        .collect()
    )
    if len(paths) > MAX_METRICS:
        raise ValueError(
            f"more than {MAX_METRICS} metrics do not fit into one table; choose which are shown"
        )
    loss = when(col("should_minimize"), col("value")).otherwise(-col("value"))
    ranked = rank_rows(
        hot_join(metric_values, directions, COLUMN_KEY),
        COLUMN_KEY,
        loss,
        ["model"],
        "rank",
    )
    pivoted = (
        ranked.groupBy(*ROW_KEY)
        .pivot("metric_path", paths)
        .agg(F.max(struct("value", "rank")))
    )
    return pivoted.toDF(*_sanitize_column_names([*ROW_KEY, *paths]))


def _sanitize_column_names(names: Iterable[str]) -> list[str]:
    """Normalise column names so they need no quoting, appending underscores to resolve collisions."""
    sanitized = []
    for name in names:
        name = re.sub(r"\W", "_", name.lower())
        while name in sanitized:
            name += "_"
        sanitized.append(name)
    return sanitized


def leaderboard_standings(
    spark: SparkSession, data_dir: str, config: StandingsConfig = StandingsConfig()
) -> DataFrame:
    """Build all leaderboards with one column per metric, ranking each metric in its stored direction."""
    tables = read_tables(spark, data_dir, "task_results", "runs")
    entries = union_all(
        leaderboard_entries(*tables, section).withColumn(
            "metric_path", concat(lit(f"{section}."), "metric_path")
        )
        for section in config.sections
    )
    metric_values = materialize(latest_values(entries))
    directions = register_metric_columns(
        config.open_store(spark), metric_values, config.minimized
    )
    return pivot_standings(
        metric_values, directions.filter(col("metric_path").rlike(config.shown))
    )

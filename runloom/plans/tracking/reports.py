"""Datasets for project reports: line charts, bar charts and distributions of logged metrics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    percentile_approx,
    pmod,
    struct,
)

from runloom.functions.common import ColumnOrName, is_finite
from runloom.operators.joins import hot_join
from runloom.operators.ordered import number_rows
from runloom.plans.config import JobConfig
from runloom.sources.store import Store
from runloom.sources.tables import read_tables

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Series are hash-partitioned by project, which keeps directory names path-safe and bounds the partition count.
PROJECT_FOLDERS = 16


@dataclass(frozen=True, kw_only=True)
class SeriesConfig(JobConfig):
    """Line chart settings. ``metric`` is the metric to plot."""

    metric: str = "val_acc"


def _project_folder(entity: ColumnOrName, project: ColumnOrName) -> Column:
    return pmod(F.hash(entity, project), lit(PROJECT_FOLDERS))


def _distinct_points(history: DataFrame) -> DataFrame:
    return history.select("run_id", "metric", "step", "value").distinct()


def line_series(history: DataFrame, runs: DataFrame, metric: str) -> DataFrame:
    """Return the finite values of ``metric``, numbered in step order within each run."""
    points = _distinct_points(
        history.filter((col("metric") == metric) & is_finite("value"))
    ).drop("metric")
    return (
        number_rows(points, ["run_id"], ["step"], "point_no")
        .transform(hot_join, runs, "run_id")
        .select(
            "run_id",
            "step",
            "entity",
            "project",
            col("name").alias("run_name"),
            "point_no",
            "value",
        )
    )


def report_line_series(
    spark: SparkSession, data_dir: str, config: SeriesConfig = SeriesConfig()
) -> DataFrame:
    """Publish each run's metric series without downsampling, partitioned by project hash for ``read_line_series``."""
    series = line_series(
        *read_tables(spark, data_dir, "metric_history", "runs"), config.metric
    )
    output = series.withColumn("folder", _project_folder("entity", "project"))
    output = output.sortWithinPartitions(
        "folder", "entity", "project", "run_id", "step"
    )
    return (
        config.open_store(spark)
        .publish("line_series", output, partition_by=["folder"])
        .drop("folder")
    )


def read_line_series(store: Store, projects: Sequence[tuple[str, str]]) -> DataFrame:
    """Read the stored series for the given (entity, project) pairs, using partition pruning."""
    project_keys = [
        (lit(entity).alias("entity"), lit(project).alias("project"))
        for entity, project in projects
    ]
    return (
        store.read("line_series")
        .filter(col("folder").isin([_project_folder(*key) for key in project_keys]))
        .filter(col("project").isin([project for _, project in projects]))
        .filter(
            array_contains(
                array(*(struct(*key) for key in project_keys)),
                struct("entity", "project"),
            )
        )
        .drop("folder")
    )


def latest_values(history: DataFrame) -> DataFrame:
    """Return the last non-null value, its step and the count of non-null values for each run and metric."""
    return (
        _distinct_points(history.filter(isnotnull("value")))
        .groupBy("run_id", "metric")
        .agg(
            F.max("step").alias("last_step"),
            max_by("value", "step").alias("last_value"),
            count("*").alias("n_values"),
        )
    )


def report_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per run and metric, for the bar charts in project reports."""
    history, runs = read_tables(spark, data_dir, "metric_history", "runs")
    latest = hot_join(latest_values(history), runs, "run_id")
    return latest.select(
        "run_id", "metric", "entity", "project", "last_step", "last_value", "n_values"
    )


def approx_metric_percentiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median and tail percentiles of each metric per project, using mergeable sketches.

    Each estimate is a logged value whose rank is off by at most ``rank_error`` times the number of values.
    """
    history, runs = read_tables(spark, data_dir, "metric_history", "runs")
    estimates = percentile_approx(
        "value", list(PERCENTILES.values()), int(1 / rank_error)
    ).alias("estimates")
    return (
        _distinct_points(history.filter(is_finite("value")))
        .transform(hot_join, runs, "run_id")
        .groupBy("entity", "project", "metric")
        .agg(count("*").alias("n_values"), estimates)
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(PERCENTILES)}
        )
        .drop("estimates")
    )

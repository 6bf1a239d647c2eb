"""Metric logging for training jobs, using the schema of the ``metric_history`` input table."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, convert_timezone, isnotnull, lit, localtimestamp

from runloom.plans.config import JobConfig
from runloom.sources.store import Store


@dataclass(frozen=True, kw_only=True)
class TrainingConfig(JobConfig):
    """Training job config. Metrics are logged under ``run_id``, or under a generated ID if it is unset."""

    run_id: str | None = None


def log_metrics(store: Store, run_id: str | None, df: DataFrame) -> None:
    """Unpivot ``df`` (``step`` plus one column per metric) and append its non-null values to the metric history."""
    log_metrics_by_run(store, df.withColumn("run_id", lit(run_id or uuid4().hex)))


def log_metrics_by_run(store: Store, df: DataFrame) -> None:
    """Log metrics for multiple runs. Like ``log_metrics``, but ``df`` must have a ``run_id`` column."""
    keys = ["run_id", "step"]
    numeric_df = df.withColumns(
        {name: col(name).cast("double") for name in df.columns if name not in keys}
    )
    history = numeric_df.withColumn("step", col("step").cast("bigint")).unpivot(
        keys, None, "metric", "value"
    )
    logged_at = convert_timezone(None, lit("UTC"), localtimestamp())
    store.append(
        "metric_history",
        history.filter(isnotnull("value")).withColumn("logged_at", logged_at),
    )

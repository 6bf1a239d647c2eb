"""Convert logged dictionaries with varying keys into a long-format metric history and a per-run summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    isnotnull,
    map_entries,
    map_filter,
    max_by,
    transform_values,
)

from runloom.functions import variant
from runloom.operators.joins import hot_join
from runloom.operators.ordered import number_rows
from runloom.plans.config import JobConfig
from runloom.plans.evals import log
from runloom.sources.scratch import materialize
from runloom.sources.store import Store

SERIES_KEY = ["run_id", "metric"]


def extract_numeric_metrics(lines: DataFrame) -> DataFrame:
    """Return one row per top-level numeric value in each log call (a final report or a metrics event's data)."""
    is_log_call = isnotnull("final_report") | (
        (col("event_type") == "metrics") & isnotnull("data")
    )
    payload = coalesce(log.report_values(col("final_report")), variant.as_map("data"))
    values = transform_values(payload, lambda _, value: variant.as_number(value))
    numeric_entries = map_entries(
        map_filter(values, lambda _, value: value.isNotNull())
    )
    log_calls = (
        lines.filter(is_log_call)
        .select("run_id", "line_no", numeric_entries.alias("numbers"))
        .distinct()
    )
    steps = number_rows(log_calls, ["run_id"], ["line_no"], "step")
    return steps.select(
        "run_id", "line_no", "step", inline("numbers").alias("metric", "value")
    )


def append_history(store: Store, metrics: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert the ``metrics`` rows missing from the stored history, update the summary, and return both tables.

    If a late-arriving line shifts a row's step, the stored row is overwritten.
    """
    existing_history = store.read_or_empty("history", metrics.schema)
    new_rows = materialize(
        metrics.join(existing_history, [*SERIES_KEY, "line_no", "step"], "left_anti")
    )
    updates = new_rows.drop("line_no")
    existing_summary = store.read_or_empty("summary", updates.schema).join(
        updates.select(*SERIES_KEY).distinct(), SERIES_KEY, "left_semi"
    )
    last_values = (
        existing_summary.unionByName(updates)
        .groupBy(*SERIES_KEY)
        .agg(F.max("step").alias("step"), max_by("value", "step").alias("value"))
    )
    # Write the history last: if the job fails between the two upserts, a retry still sees the same rows as new.
    store.upsert("summary", last_values, SERIES_KEY)
    store.upsert("history", new_rows, [*SERIES_KEY, "line_no"])
    return store.read("history"), store.read("summary")


def metric_log_append(
    spark: SparkSession, data_dir: str, config: JobConfig = JobConfig()
) -> DataFrame:
    """Append numeric evaluation metrics to the history table and track the latest value per run and metric."""
    history, summary = append_history(
        config.open_store(spark), extract_numeric_metrics(log.read_log(spark, data_dir))
    )
    last_steps = summary.select(*SERIES_KEY, col("step").alias("last_step"))
    is_latest = (col("step") == col("last_step")).alias("is_latest")
    return hot_join(history, last_steps, SERIES_KEY).select(
        "run_id", "step", "metric", "value", is_latest
    )

"""Inference server reports: model readiness and latency benchmarks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    inline,
    isnotnull,
    max_by,
    struct,
    try_divide,
    when,
)

from runloom.functions.common import is_finite, fill_null
from runloom.functions.names import parse_prefixed_int
from runloom.operators.joins import hot_join
from runloom.operators.ordered import number_rows
from runloom.operators.quantiles import exact_quantiles
from runloom.plans.config import with_settings
from runloom.sources.tables import read_table, read_tables

# Maps each benchmark latency metric to the model variant it measures.
LATENCY_METRICS = {
    "before_opt_inference_time_ms": "before",
    "after_opt_inference_time_ms": "after",
}
LATENCY_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def models_in_state(server_probes: DataFrame, state: str) -> DataFrame:
    """Return the models in ``state`` in each run's latest index, with the count and maximum of their numeric versions."""
    latest_models = max_by("models", struct("probed_at", "probe_id")).alias("models")
    latest_indexes = (
        server_probes.filter(isnotnull("models")).groupBy("run_id").agg(latest_models)
    )
    version = parse_prefixed_int("version")
    return (
        latest_indexes.select("run_id", inline("models"))
        .filter(isnotnull("name") & (col("state") == state))
        .groupBy("run_id", "name")
        .agg(
            count_distinct(version).alias("n_versions"),
            F.max(version).alias("latest_version"),
        )
    )


def ready_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the models that each deployment's server reports as ready, with the latest ready version."""
    return models_in_state(read_table(spark, data_dir, "server_probes"), "READY")


def latency_summary(runs: DataFrame, metric_history: DataFrame) -> DataFrame:
    """Compute mean latency and exact percentiles per optimisation run and ``variant``, excluding warm-up rounds."""
    warmup_settings = with_settings(runs, "warmup_rounds bigint", "optimize").select(
        "run_id", "warmup_rounds"
    )
    timings = (
        metric_history.filter(col("metric").isin(*LATENCY_METRICS) & is_finite("value"))
        .replace(LATENCY_METRICS, subset="metric")
        .select("run_id", col("metric").alias("variant"), "step", "value")
        .distinct()
    )
    group_keys = ["run_id", "variant"]
    rounds = hot_join(
        number_rows(timings, group_keys, ["step"], "place"), warmup_settings, "run_id"
    )
    rounds = rounds.filter(col("place") >= fill_null("warmup_rounds", 0))
    mean_before, mean_after = (
        F.max(when(col("variant") == variant, col("mean"))).over(
            Window.partitionBy("run_id")
        )
        for variant in LATENCY_METRICS.values()
    )
    summary = exact_quantiles(
        rounds, group_keys, "value", LATENCY_PERCENTILES
    ).withColumn("speedup", try_divide(mean_before, mean_after))
    return summary.withColumnsRenamed({"n_values": "n_rounds", "mean": "mean_ms"})


def latency_benchmark_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise inference latency before and after model optimisation, and compute the speed-up."""
    return latency_summary(*read_tables(spark, data_dir, "runs", "metric_history"))

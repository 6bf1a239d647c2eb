"""Health checks for the model servers started by checkpoint evaluations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_dt_interval

from runloom.functions.common import seconds_between
from runloom.operators.joins import hot_join
from runloom.operators.ordered import lag_value, with_running_values
from runloom.sources.tables import read_tables

STARTUP_SECONDS = 900


def is_success(status_code: str = "status_code") -> Column:
    return col(status_code).between(200, 299)


def checkpoint_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(col("job") == "suite_checkpoint")


def startup_windows(
    runs: DataFrame, timeout_seconds: int = STARTUP_SECONDS
) -> DataFrame:
    """Return each checkpoint run's server startup window, from ``created_at`` to ``deadline`` (exclusive)."""
    deadline = col("created_at") + make_dt_interval(secs=lit(timeout_seconds))
    return checkpoint_runs(runs).select(
        "run_id", "created_at", deadline.alias("deadline")
    )


def is_within_startup() -> Column:
    return (col("probed_at") >= col("created_at")) & (
        col("probed_at") < col("deadline")
    )


def filter_startup_probes(probes: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the probes that fall within their run's startup window."""
    return (
        hot_join(probes, windows, "run_id")
        .filter(is_within_startup())
        .select(*probes.columns)
    )


def probe_gaps(probes: DataFrame, max_gap_seconds: float) -> DataFrame:
    """Return probes that occurred more than ``max_gap_seconds`` after the previous probe of the same run."""
    distinct_probes = probes.select(
        "probe_id", "run_id", "probed_at", "status_code"
    ).distinct()
    lag_cols = {
        "checked_at": lag_value("probed_at"),
        "status_before": lag_value("status_code"),
    }
    gaps = with_running_values(
        distinct_probes, ["run_id"], ["probed_at", "probe_id"], lag_cols
    ).select(
        "probe_id",
        "run_id",
        seconds_between("checked_at", "probed_at").alias("gap_seconds"),
        "status_before",
        col("status_code").alias("status_after"),
    )
    return gaps.filter(col("gap_seconds") > max_gap_seconds)


def health_check_gaps(
    spark: SparkSession, data_dir: str, max_gap_seconds: float = 15
) -> DataFrame:
    """Find gaps in model server health checks, which are expected every five seconds."""
    probes, runs = read_tables(spark, data_dir, "server_probes", "runs")
    return probe_gaps(
        hot_join(probes, checkpoint_runs(runs), "run_id", "left_semi"), max_gap_seconds
    )

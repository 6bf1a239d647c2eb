"""The platform's input tables: one Parquet dataset ``NAME.parquet`` per table, all in one folder.

Event tables have at-least-once delivery, so rows with the same key are duplicates.
Timestamps are timezone-naive and represent UTC.
"""

from pyspark.sql import DataFrame, SparkSession

from runloom.operators.rows import empty_frame
from runloom.sources.files import Folder

SCHEMAS = {
    "runs": """
        run_id string, name string, entity string, project string, job string, state string,
        created_at timestamp_ntz, finished_at timestamp_ntz, config string, parent_ref string,
        media array<string>, sweep_id string, trial_no bigint, worker_id int,
        params array<struct<name: string, value: string, dist: string>>""",
    "sweeps": """
        sweep_id string, entity string, project string, created_at timestamp_ntz, metric string, goal string,
        objectives array<struct<name: string, goal: string>>,
        parameters array<struct<param: string, values: array<string>, value: string, min: double, max: double,
                                is_int: boolean, log: boolean, step: double>>,
        pruner string, sampler string, run_cap int""",
    "sweep_settings": """
        sweep_id string, percentile double, startup_trials int, warmup int, check_every int, lower_bound double,
        upper_bound double, patience int, min_resource int, reduction_factor int, population_size int,
        crossover_prob double, seed bigint""",
    "metric_history": "run_id string, step bigint, metric string, value double, logged_at timestamp_ntz",
    "agent_commands": """
        command_id bigint, sweep_id string, worker_id int, issued_at timestamp_ntz, type string, run_id string,
        args string, logs array<string>""",
    "eval_log": "run_id string, line_no bigint, logged_at timestamp_ntz, line string",
    "sample_lines": "path string, line_no bigint, input string, ideal string, response string",
    "config_files": "path string, kind string, repo string, body string",
    "task_results": """
        result_id bigint, run_id string, model string, task string, finished_at timestamp_ntz, success boolean,
        error_type string, error string, evaluation_ref string, summary string""",
    "artifact_events": """
        event_id bigint, run_id string, action string, artifact string, version int, artifact_type string,
        event_at timestamp_ntz, aliases array<string>, description string, commit_hash string""",
    "artifact_files": "artifact string, version int, path string, size_bytes bigint, digest string, content string",
    "server_probes": """
        probe_id bigint, run_id string, probed_at timestamp_ntz, status_code int,
        models array<struct<name: string, version: string, state: string>>""",
    "images": "image_id bigint, split string, label int, pixels array<smallint>",
    "class_scores": "run_id string, epoch int, example_no bigint, scores array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an optional input table, returning an empty DataFrame if it does not exist."""
    exists = Folder(spark, data_dir).has(f"{name}.parquet")
    return (
        read_table(spark, data_dir, name)
        if exists
        else empty_frame(spark, SCHEMAS[name])
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]

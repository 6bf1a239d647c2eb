"""Helpers for building small tables and comparing results."""

import json
import math
import os
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runloom.sources.tables import SCHEMAS

START_TIME = datetime(2025, 1, 1)

# Defaults for non-nullable columns, used when a test does not set them.
REQUIRED_COLUMN_DEFAULTS = {
    "runs": {
        "entity": "team",
        "project": "lab",
        "job": "trial",
        "state": "finished",
        "created_at": START_TIME,
    },
    "sweeps": {"entity": "team", "project": "lab", "created_at": START_TIME},
    "metric_history": {"metric": "loss", "logged_at": START_TIME},
    "agent_commands": {"worker_id": 0, "issued_at": START_TIME},
    "eval_log": {"logged_at": START_TIME},
    "task_results": {"model": "model", "task": "task", "finished_at": START_TIME},
    "artifact_events": {
        "run_id": "maker",
        "action": "log",
        "artifact_type": "model",
        "event_at": START_TIME,
    },
    "artifact_files": {"artifact": "t/p/net", "version": 0},
    "server_probes": {"probed_at": START_TIME},
    "images": {"split": "train"},
}


def data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet, empty by default. JSON-encode dicts and lists in string columns."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        string_columns = {
            field.name for field in schema if pa.types.is_string(field.type)
        }
        rows = [
            {
                column: (
                    json.dumps(value)
                    if column in string_columns and isinstance(value, dict | list)
                    else value
                )
                for column, value in {
                    **REQUIRED_COLUMN_DEFAULTS.get(name, {}),
                    **row,
                }.items()
            }
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def run_sql(sql: str, input_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``input_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"create view {path.stem} as from read_parquet('{file_pattern}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def plain(value):
    """Recursively convert rows, structs and lists to tuples."""
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    return tuple(map(plain, value)) if isinstance(value, list | tuple) else value


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, optionally selecting only ``columns``."""
    return sorted(map(plain, df.select(*columns or ["*"]).collect()), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that two collections of rows match regardless of order, with a tolerance for floating-point sums."""
    actual, expected = (
        sorted(map(plain, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row!r:.600}, expected {expected_row!r:.600}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, input_dir: str) -> None:
    columns, expected = run_sql(sql, input_dir)
    assert df.columns == columns and expected
    assert_same_rows(df.collect(), expected)


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 7))
    return (0, 0) if value is None else (1, value)


def _is_close(got, wanted) -> bool:
    if got == wanted:
        return True
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return False

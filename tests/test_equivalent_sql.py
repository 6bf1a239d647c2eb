"""Tests that jobs match their equivalent SQL on edge-case data at any input size and plan no cross joins."""

import pytest
from pyspark.sql import DataFrameWriter

from runloom import session
from runloom.catalog import JOBS
from runloom.plans.equivalents import equivalent_sql, sql_files
from tests.support import assert_matches_sql


def record_calls(monkeypatch, target, name):
    """Spy on a function and return a list that collects the last argument of each call."""
    recorded_args = []
    original = getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *args: recorded_args.append(args[-1]) or original(*args)
    )
    return recorded_args


@pytest.mark.parametrize("name", [name for name in JOBS if name in sql_files()])
def test_job_matches_equivalent_sql(request, monkeypatch, spark, odd_folder, name):
    size_checks = record_calls(monkeypatch, session, "input_bytes")
    written_dfs = record_calls(monkeypatch, DataFrameWriter, "__init__")
    results = [JOBS[name](spark, odd_folder)]
    if size_checks:
        request.getfixturevalue("tiny_blocks")
        results.append(JOBS[name](spark, odd_folder))
    for result in results:
        assert_matches_sql(result, equivalent_sql(name), odd_folder)
    plans = "".join(
        df._jdf.queryExecution().sparkPlan().toString() for df in written_dfs + results
    )
    assert "CartesianProduct" not in plans and "NestedLoopJoin" not in plans

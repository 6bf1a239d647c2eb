import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from runloom.operators import ordered
from tests.support import assert_same_rows, at, collect_sorted


@pytest.fixture(scope="module")
def events():
    """Return skewed events (50% one hot key, 20% null keys) with tied timestamps and frequent null values."""
    rng = random.Random(1)
    keys = ["hot"] * 300 + [None] * 120 + [f"cold{i % 60}" for i in range(180)]
    return [
        (
            key,
            at(rng.randrange(40) / 1e6),
            i,
            rng.choice([None, rng.randrange(-50, 50)]),
        )
        for i, key in enumerate(keys)
    ]


@pytest.fixture
def df(spark, events):
    return spark.createDataFrame(
        events, "key string, time timestamp_ntz, id int, value int"
    )


def expected_running_aggregates(events):
    for _, group in groupby(
        sorted(events, key=lambda row: (str(row[0]), *row[1:3])), key=lambda row: row[0]
    ):
        group = list(group)
        values = [None, *(row[3] for row in group), None]
        max_total = None
        for row_number, row in enumerate(group, 1):
            window_values = [
                value for value in values[: row_number + 1] if value is not None
            ]
            max_total = (
                sum(window_values)
                if max_total is None
                else max(max_total, sum(window_values))
            )
            lag_and_lead = values[row_number - 1], values[row_number + 1]
            yield *row, row_number, sum(window_values), min(
                window_values, default=None
            ), *lag_and_lead, len(group), max_total


@pytest.mark.parametrize("split", [False, True])
def test_running_aggregates_match_sequential_reference(request, df, events, split):
    if split:
        request.getfixturevalue("tiny_blocks")
    first_pass = {
        "place": ordered.count(),
        "total": ordered.total("value"),
        "lowest": ordered.running_min("value"),
        "before": ordered.lag_value("value"),
        "after": ordered.lead_value("value"),
        "size": ordered.count().over_group(),
    }
    result = ordered.with_running_values(
        df, ["key"], ["time", "id"], first_pass, {"peak": ordered.running_max("total")}
    )
    assert (
        "_block" in result._jdf.queryExecution().optimizedPlan().toString()
    ) == split
    assert_same_rows(result.collect(), expected_running_aggregates(events))


def test_splits_large_groups_evenly_and_leaves_small_groups_intact(df, tiny_blocks):
    blocks = ordered.split_large_groups(df, ["key"], ["time", "id"])
    block_sizes = collect_sorted(
        blocks.groupBy("key", "_block").count(), "key", "count"
    )
    assert max(size for _, size in block_sizes) <= 80
    assert sum(key == "cold0" for key, _ in block_sizes) == 1


@pytest.mark.parametrize("n_groups", [1, 1000])
def test_large_sort_uses_more_partitions_than_session_default(
    spark, tiny_blocks, n_groups
):
    input_df = spark.range(8000).withColumn("key", col("id") % n_groups)
    numbered = (
        ordered.number_rows(input_df, ["key"], ["id"], "number")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted((row.id, row.number) for row in numbered) == [
        (i, i // n_groups) for i in range(8000)
    ]
    assert max(Counter(row.task for row in numbered).values()) < 1500


def test_number_rows_avoids_separate_count_scan(monkeypatch, df, events, tiny_blocks):
    monkeypatch.setattr(
        type(df),
        "count",
        lambda _: pytest.fail("the rows were counted in a scan of their own"),
    )
    assert len(ordered.number_rows(df, ["key"], ["id"], "number").collect()) == len(
        events
    )


@pytest.mark.parametrize(("n_groups", "n_written"), [(1, 1), (1000, 0)])
def test_input_with_size_bounds_is_materialized_only_to_split_groups(
    spark, tiny_blocks, frames_written, n_groups, n_written
):
    input_df = spark.range(8000).withColumn("key", col("id") % n_groups)
    size_bounds = ordered.SizeBounds(8000, 8000 // n_groups)
    numbered = ordered.with_running_values(
        input_df, ["key"], ["id"], {"place": ordered.count()}, extent=size_bounds
    )
    numbered = numbered.withColumn("task", spark_partition_id()).collect()
    assert len(frames_written) == n_written
    assert sorted((row.id, row.place) for row in numbered) == [
        (i, i // n_groups + 1) for i in range(8000)
    ]
    assert max(Counter(row.task for row in numbered).values()) < 1500


def test_ties_share_rank_across_blocks(spark, tiny_blocks):
    scores = [0] * 5 + [1] * 200 + [2] * 3
    df = spark.createDataFrame(
        [("key", i, score) for i, score in enumerate(scores)],
        "key string, id int, score int",
    )
    ranked = ordered.rank_rows(df, ["key"], -col("score"), ["id"], "rank")
    assert set(collect_sorted(ranked, "score", "rank")) == {(2, 1), (1, 4), (0, 204)}


def test_top_n_applies_partial_limit_before_shuffle(df):
    latest = ordered.top_n_per_group(
        df.filter("key = 'hot'"), ["key"], ["id"], 2, "place", descending=True
    )
    assert collect_sorted(latest, "id", "place") == [(298, 2), (299, 1)]
    assert "Partial" in latest._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("descending", [False, True])
def test_top_n_supports_large_n(spark, tiny_blocks, descending):
    input_df = spark.range(1500).withColumn("key", lit("hot"))
    top_rows = collect_sorted(
        ordered.top_n_per_group(input_df, ["key"], ["id"], 1001, "place", descending),
        "place",
        "id",
    )
    assert top_rows == list(
        enumerate(sorted(range(1500), reverse=descending)[:1001], 1)
    )


def test_empty_input_returns_no_rows(df, tiny_blocks):
    assert ordered.number_rows(df.limit(0), ["key"], ["id"], "number").isEmpty()

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from runloom.operators import quantiles
from runloom.operators.quantiles import exact_quantiles, peer_quantile_as_of
from runloom.session import SMALL_INPUT_BYTES
from tests.support import assert_same_rows, collect_sorted


def test_exact_quantiles_match_numpy(spark, tiny_blocks):
    rng = random.Random(2)
    groups = {
        "hot": [rng.randrange(300) / 7 for _ in range(600)],
        "tied": [1.0] * 90,
        "one": [-3.0],
        "two": [1.0, 2.0],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("empty", None)]
    probabilities = {"low": 0.0, "median": 0.5, "tail": 0.99, "high": 1.0}
    result = exact_quantiles(
        spark.createDataFrame(rows, "key string, value double"),
        ["key"],
        "value",
        probabilities,
    )
    expected = [
        (
            key,
            len(values),
            float(np.mean(values)),
            *np.quantile(values, list(probabilities.values())).tolist(),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize(("q", "split"), [(0.5, False), (0.25, True)])
def test_peer_quantiles_match_brute_force(request, spark, q, split):
    if split:
        request.getfixturevalue("tiny_blocks")
    rng = random.Random(3)

    def random_time():
        return None if rng.random() < 0.1 else rng.randrange(60)

    keys = ["hot"] * 1300 + ["alone"] + [f"cold{i % 9}" for i in range(60)]
    rows = [
        (key, member, rng.randrange(200) / 4, random_time(), random_time())
        for member, key in enumerate(keys)
    ]
    expected = []
    for row in rows:
        key, member, _, _, as_of = row
        peers = [
            value
            for peer_key, peer, value, known_at, _ in rows
            if peer_key == key
            and peer != member
            and None not in (known_at, as_of)
            and known_at < as_of
        ]
        if peers:
            expected.append((*row, float(np.quantile(peers, q))))
    df = spark.createDataFrame(
        rows, "key string, member int, value double, known int, asked int"
    )
    result = peer_quantile_as_of(
        df, ["key"], "member", "value", "known", "asked", q, "quantile"
    )
    assert_same_rows(result.collect(), expected)


def test_single_task_peer_groups_are_materialized_only_for_ranking(
    spark, settings, frames_written
):
    df = spark.range(100).selectExpr(
        "0 as key", "id", "double(id) as value", "id as known", "id as asked"
    )
    with settings({SMALL_INPUT_BYTES: "0"}):
        result = peer_quantile_as_of(
            df, ["key"], "id", "value", "known", "asked", 0.5, "median"
        )
    assert collect_sorted(result, "id", "median") == [
        (i, (i - 1) / 2) for i in range(1, 100)
    ]
    assert len(frames_written) == 2


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [("a", 0, 1.0, None, 5), ("a", 1, 2.0, None, 5)],
        [(None, 0, 1.0, 1, 5), (None, 1, 2.0, 1, 5)],
    ],
    ids=["no rows", "nothing known", "no key"],
)
def test_result_is_empty_without_peers(spark, tiny_blocks, rows):
    df = spark.createDataFrame(
        rows, "key string, member int, value double, known int, asked int"
    )
    assert peer_quantile_as_of(
        df, ["key"], "member", "value", "known", "asked", 0.5, "median"
    ).isEmpty()


def test_small_groups_skip_passes_needed_only_by_large_groups(
    spark, tiny_blocks, frames_written
):
    columns = (
        "if(id < 100, 0, id - id % 4) as key",
        "id",
        "double(id) as value",
        "id as known",
        "id as asked",
    )
    df = spark.range(500).selectExpr(*columns)
    result = peer_quantile_as_of(
        df, ["key"], "id", "value", "known", "asked", 0.5, "median"
    )
    expected = [
        (key, i, (key + i - 1) / 2)
        for key, i in collect_sorted(df, "key", "id")
        if i > key
    ]
    assert collect_sorted(result, "key", "id", "median") == expected
    passes = [frame for frame in frames_written if "_node" in frame.columns]
    assert [frame.select("key").distinct().count() for frame in passes] == [1, 101]


def test_expired_peers_are_excluded_across_group_sizes(monkeypatch, spark):
    monkeypatch.setattr(quantiles, "MAX_FAN_OUT", 3)
    rng = random.Random(4)

    def random_time(start, end):
        return None if rng.random() < 0.1 else rng.randrange(start, end)

    rows = [
        (
            size,
            member,
            rng.randrange(20) / 4,
            random_time(0, 10),
            random_time(0, 20),
            random_time(5, 40),
        )
        for size in range(1, 30)
        for member in range(size)
    ]
    expected = []
    for row in rows:
        key, member, _, _, as_of, _ = row
        peers = [
            value
            for peer_key, peer, value, known_at, _, valid_until in rows
            if peer_key == key
            and peer != member
            and None not in (known_at, as_of)
            and known_at < as_of
            if valid_until is None or valid_until >= as_of
        ]
        if peers:
            expected.append((*row, float(np.quantile(peers, key % 3 / 2))))
    df = spark.createDataFrame(
        rows, "key int, member int, value double, known int, asked int, left int"
    )
    result = peer_quantile_as_of(
        df,
        ["key"],
        "member",
        "value",
        "known",
        "asked",
        col("key") % 3 / 2,
        "q",
        "left",
    )
    assert_same_rows(result.collect(), expected)

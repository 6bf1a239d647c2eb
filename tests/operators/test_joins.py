import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from runloom.operators.joins import hot_join, many_to_many_join, salted_join
from tests.support import collect_sorted

# Disable broadcast joins and lower the AQE thresholds so that a few thousand rows trigger a skew join.
FORCE_SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def test_hot_join_splits_skewed_key_when_joined_to_own_aggregate(spark, settings):
    df = spark.range(0, 30_000, 1, 8).withColumn(
        "key", when(col("id") < 29_000, 0).otherwise(col("id"))
    )
    with settings(FORCE_SKEW_JOIN_SETTINGS):
        joined = hot_join(df, df.groupBy("key").count(), "key", "left")
        counts = [row["count"] for row in joined.collect()]
    assert (
        joined.columns == ["key", "id", "count"]
        and sorted(counts) == [1] * 1000 + [29_000] * 29_000
    )
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_hot_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        hot_join(spark.range(1), spark.range(1).select(col("id").cast("int")), "id")


def test_many_to_many_join_distributes_skewed_key_across_partitions(
    spark, tiny_blocks, eight_tasks
):
    row_counts = {
        "wide left": (90, 4),
        "wide right": (3, 70),
        "small": (2, 2),
        "unmatched": (60, 0),
        None: (9, 9),
    }
    left, right = (
        spark.createDataFrame(
            [(key, i) for key, n in row_counts.items() for i in range(n[side])],
            f"key string, {name} int",
        )
        for side, name in enumerate("ab")
    )
    joined = collect_sorted(
        many_to_many_join(left, right, "key").withColumn("task", spark_partition_id())
    )
    expected = [
        (key, a, b)
        for key, (n_left, n_right) in row_counts.items()
        if key
        for a in range(n_left)
        for b in range(n_right)
    ]
    assert [row[:3] for row in joined] == sorted(expected)
    assert (
        len({partition_id for key, *_, partition_id in joined if key == "wide left"})
        >= 4
    )


@pytest.mark.parametrize("n_rows", [0, 3000])
def test_salted_join_matches_unsalted_join(spark, tiny_blocks, n_rows):
    left = (
        spark.range(3000)
        .filter(col("id") < n_rows)
        .selectExpr("id", "if(id < 2000, 0, nullif(id % 9, 8)) as key")
    )
    right = spark.createDataFrame(
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (99, "e")], "key long, name string"
    )
    assert collect_sorted(salted_join(left, right, "key", ["id"])) == collect_sorted(
        left.join(right, "key")
    )

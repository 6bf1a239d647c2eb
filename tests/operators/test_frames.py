from pyspark.sql.functions import spark_partition_id

from runloom.operators import frames
from runloom.operators.rows import explode_range
from tests.support import collect_sorted


def test_flattens_structs_to_dotted_columns_and_stringifies_nested_values(spark):
    df = spark.createDataFrame(
        [(1, (2, (3, [4])))],
        "id int, data struct<a: int, b: struct<c: int, d: array<int>>>",
    )
    flattened = frames.expand_struct(df, "data")
    assert flattened.columns == ["id", "a", "b.c", "b.d"]
    assert collect_sorted(frames.stringify_nested(flattened)) == [(1, 2, 3, "[4]")]
    assert collect_sorted(frames.stringify_nested(flattened, keep=["b.d"])) == [
        (1, 2, 3, (4,))
    ]


def test_merge_keeps_leftmost_column_on_name_collision(spark):
    dfs = [
        spark.createDataFrame(
            [(1, name, name)], f"id int, shared string, {name} string"
        )
        for name in "abc"
    ]
    merged = frames.merge_frames(dfs, ["id"])
    assert merged.columns == ["id", "shared", "a", "b", "c"] and collect_sorted(
        merged
    ) == [(1, "a", "a", "b", "c")]


def test_pivot_by_position_uses_sort_column_not_input_order(spark):
    df = spark.createDataFrame(
        [(1, 9, "c"), (1, 2, None), (1, 5, "b"), (2, 0, "x")],
        "id int, line int, text string",
    )
    pivoted = frames.pivot_by_position(df, ["id"], "line", ["", "next_"])
    assert pivoted.columns == ["id", "text", "next_text"] and collect_sorted(
        pivoted
    ) == [(1, None, "b"), (2, "x", None)]


def test_explode_range_distributes_large_count_across_partitions(spark, eight_tasks):
    counts = spark.createDataFrame([(None,), (-1,), (0,), (1,), (5000,)], "n int")
    exploded = (
        explode_range(counts, "n", "i")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted((row.n, row.i) for row in exploded) == [
        (1, 0),
        *((5000, i) for i in range(5000)),
    ]
    assert len({row.task for row in exploded}) > 4

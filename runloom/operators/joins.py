"""Equi-joins for heavily skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from runloom.session import block_rows, is_small, parallelism
from runloom.sources.scratch import materialize

TILES_PER_TASK = 4
SAMPLES_PER_TILE = 16


def hot_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that hot keys in ``left`` can be split across tasks; ``right`` should have few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle. It cannot
    when one side was just grouped by the key, and it skips the split when the next step reuses the join's partitioning.
    Adding a hash of the keys to the join condition avoids both cases. Spark can still broadcast a small side.
    """
    keys = _as_list(keys)
    _check_key_types(left, right, keys)
    key_hash = {"_key_hash": xxhash64(*keys)}
    return (
        left.withColumns(key_hash)
        .join(right.withColumns(key_hash), [*keys, *key_hash], how)
        .drop(*key_hash)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    salt_cols: Sequence[str],
    keep_tile: bool = False,
) -> DataFrame:
    """Inner join with salting, limiting each task to a few blocks of ``left``; ``right`` should have few rows per key.

    AQE measures skew in compressed bytes, so it can leave millions of narrow rows in one task. This join samples
    ``left`` to estimate the task count and detect hot keys. Rows with a hot key are hashed into salt buckets (tiles)
    by ``salt_cols``, and matching ``right`` rows are replicated to each tile. Sampling affects only the partitioning.

    ``keep_tile`` retains the ``_tile`` column, which is derived from the keys and the salt. Grouping by columns that
    include ``_tile`` and the keys needs no additional shuffle.
    """
    keys, spark = _as_list(keys), left.sparkSession
    if is_small(left):
        joined = hot_join(left, right, keys)
        return joined.withColumn("_tile", lit(0)) if keep_tile else joined
    _check_key_types(left, right, keys)
    rows_per_tile = block_rows(spark)
    n_tiles = col("_n_tiles")
    fraction = min(1.0, SAMPLES_PER_TILE / rows_per_tile)
    sample = left.select(*keys).sample(fraction, seed=0)
    tile_counts = materialize(
        sample.groupBy(*keys).agg(
            (count("*") / (fraction * rows_per_tile)).alias("_n_tiles")
        )
    )
    hot_keys = broadcast(
        tile_counts.filter(n_tiles > 1).withColumn("_n_tiles", ceil(n_tiles))
    )
    n_tasks = math.ceil(
        tile_counts.agg(zeroifnull(F.sum(n_tiles))).first()[0] / TILES_PER_TASK
    )

    def partition_by_tile(df: DataFrame, tile: Column) -> DataFrame:
        salted = (
            df.join(hot_keys, keys, "left")
            .fillna(1, "_n_tiles")
            .select(*df.columns, tile.alias("_tile"))
        )
        return salted.repartition(
            max(n_tasks, spark.sparkContext.defaultParallelism), *keys, "_tile"
        ).hint("merge")

    hashed_tile = pmod(xxhash64(*salt_cols), n_tiles)
    all_tiles = explode(sequence(lit(0), n_tiles - 1))
    joined = partition_by_tile(left, hashed_tile).join(
        partition_by_tile(right, all_tiles), [*keys, "_tile"]
    )
    return joined if keep_tile else joined.drop("_tile")


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str]
) -> DataFrame:
    """Inner join on keys that may have many rows on both sides.

    Such a key can produce a huge output from a small input, which AQE does not anticipate. For each of these keys, the
    larger side is salted into tiles, the smaller side is replicated to each tile, and the tiles are spread over tasks.
    """
    keys = _as_list(keys)
    if is_small(left) and is_small(right):
        return left.join(right, keys)
    n_tasks = parallelism(left.sparkSession)
    n_left = col("_n_left")
    n_right = col("_n_right")
    n_tiles = col("_n_tiles")
    n_blocks = ceil(n_left / block_rows(left.sparkSession) * n_right)
    hot_keys = materialize(
        left.groupBy(*keys)
        .agg(count("*").alias("_n_left"))
        .join(right.groupBy(*keys).agg(count("*").alias("_n_right")), keys)
        .filter(n_blocks > 1)
        .withColumn("_n_tiles", least(n_blocks, lit(TILES_PER_TASK * n_tasks)))
    )
    if hot_keys.isEmpty():
        return left.join(right, keys)

    def add_tiles(df: DataFrame, is_salted: Column) -> DataFrame:
        tiles = (
            when(n_tiles.isNull(), array(lit(0)))
            .when(is_salted, array(pmod(xxhash64(*df.columns), n_tiles)))
            .otherwise(sequence(lit(0), n_tiles - 1))
        )
        salted = hot_join(df, hot_keys, keys, "left").select(
            *df.columns, explode(tiles).alias("_tile")
        )
        return salted.repartition(n_tasks, *keys, "_tile").hint("merge")

    return (
        add_tiles(left, n_left >= n_right)
        .join(add_tiles(right, n_left < n_right), [*keys, "_tile"])
        .drop("_tile")
    )


def _check_key_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"the join keys {mismatched_keys} have different types on the two sides"
        )


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)

"""Dataset splits: seeded samples, a validation holdout, and shards per epoch and worker."""

from collections.abc import Mapping
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
)

from runloom.functions.common import integer_divide
from runloom.functions.seeded import shuffle_key
from runloom.operators import ordered
from runloom.operators.rows import union_all
from runloom.plans.config import JobConfig
from runloom.sources.store import Store
from runloom.sources.tables import read_table

SEED = 42
SUBSET_SIZES = MappingProxyType({"train": 4000, "test": 1000})
VALIDATION_PERCENT = 33
QUICK_RUN_SIZE = 1200


@dataclass(frozen=True, kw_only=True)
class ShardConfig(JobConfig):
    n_workers: int = 7
    batch_size: int = 32
    n_epochs: int = 2
    seed: int = SEED


def training_images(images: DataFrame) -> DataFrame:
    return images.filter(col("split") == "train")


def take_shuffled(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Return the first ``n`` rows of a seeded shuffle, with sort key ``shuffled``. Each task keeps up to ``n`` rows."""
    return (
        df.withColumn("shuffled", shuffle_key(seed, key))
        .orderBy("shuffled", key)
        .limit(n)
    )


def seeded_subsets(
    spark: SparkSession,
    data_dir: str,
    sizes: Mapping[str, int] = SUBSET_SIZES,
    seed: int = SEED,
) -> DataFrame:
    """Sample a shuffled subset of exactly the given size from each split, reproducibly across runs and clusters."""
    images = read_table(spark, data_dir, "images").select("image_id", "split", "label")
    subsets = (
        take_shuffled(images.filter(col("split") == split), "image_id", n, seed)
        for split, n in sizes.items()
    )
    position = row_number().over(
        Window.partitionBy("split").orderBy("shuffled", "image_id")
    )
    return union_all(subsets).select(
        "image_id", "split", position.alias("position"), "label"
    )


def with_positions(df: DataFrame, group_col: str, *order_by: str | Column) -> DataFrame:
    """Add each row's zero-based ``position`` within its group and the group's row count, ``n_rows``."""
    indexed_df = ordered.with_running_values(
        df,
        [group_col],
        order_by,
        {"position": ordered.count(), "n_rows": ordered.count().over_group()},
    )
    return indexed_df.withColumn("position", col("position") - 1)


def assign_subset(n_used: Column, validation_percent: int) -> Column:
    """Split the first ``n_used`` rows by ``position`` into ``train`` then ``validation``; mark the rest ``unused``."""
    position = col("position")
    n_train = integer_divide(n_used * (100 - validation_percent), 100)
    return (
        when(position < n_train, "train")
        .when(position < n_used, "validation")
        .otherwise("unused")
    )


def validation_tail_split(
    spark: SparkSession,
    data_dir: str,
    validation_percent: int = VALIDATION_PERCENT,
    quick_size: int = QUICK_RUN_SIZE,
) -> DataFrame:
    """Hold out the last training examples for validation, without shuffling.

    ``subset`` splits the full training set, and ``quick_subset`` splits only its first ``quick_size`` rows.
    """
    examples = training_images(read_table(spark, data_dir, "images")).select(
        "image_id", "split"
    )
    return with_positions(examples, "split", "image_id").select(
        "image_id",
        "position",
        assign_subset(col("n_rows"), validation_percent).alias("subset"),
        assign_subset(least("n_rows", lit(quick_size)), validation_percent).alias(
            "quick_subset"
        ),
    )


def build_shard_manifest(
    examples: DataFrame, key: str, config: ShardConfig
) -> DataFrame:
    """Assign each epoch's shuffled rows to workers round-robin, repeating the first rows to equalize shard sizes."""
    epochs = examples.select(
        key,
        explode(lit(list(range(config.n_epochs))).cast("array<int>")).alias("epoch"),
    )
    shuffled_df = with_positions(
        epochs, "epoch", shuffle_key(config.seed, "epoch", key), key
    )
    position = col("position")
    n_rows = col("n_rows")
    n_padded = (integer_divide(n_rows - 1, config.n_workers) + 1) * config.n_workers
    return shuffled_df.withColumn(
        "position", explode(sequence(position, n_padded - 1, n_rows))
    ).select(
        "epoch",
        "position",
        key,
        pmod(position, lit(config.n_workers)).cast("int").alias("worker"),
        integer_divide(position, config.n_workers * config.batch_size).alias("batch"),
        (position >= n_rows).alias("is_padding"),
    )


def epoch_shard_manifest(
    spark: SparkSession, data_dir: str, config: ShardConfig = ShardConfig()
) -> DataFrame:
    """Publish each training image's worker and batch assignment per epoch, partitioned by epoch and worker."""
    manifest = build_shard_manifest(
        training_images(read_table(spark, data_dir, "images")), "image_id", config
    )
    published_df = config.open_store(spark).publish(
        "shard_manifest", manifest, partition_by=["epoch", "worker"]
    )
    return published_df.select(manifest.columns)


def read_shard(store: Store, epoch: int, worker: int) -> DataFrame:
    """Read the manifest rows for one epoch and worker, scanning only that partition."""
    return store.read("shard_manifest").filter(
        (col("epoch") == epoch) & (col("worker") == worker)
    )

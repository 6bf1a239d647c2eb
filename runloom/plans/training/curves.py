"""Mini-batch training of a linear classifier, with training and validation metrics for each epoch."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from runloom.plans.training import splits
from runloom.plans.training.data_parallel import (
    N_CLASSES,
    Sums,
    labelled_images,
    softmax_sums,
)
from runloom.plans.training.features import MAX_PIXEL
from runloom.plans.training.training_log import TrainingConfig, log_metrics
from runloom.sources.scratch import materialize
from runloom.sources.tables import read_table

# Adam's decay rates for the first and second moments, and the epsilon that prevents division by zero.
DECAYS = (0.9, 0.999)
EPSILON = 1e-7

# Each training step is a short Spark job, so cap its task count by batch size to limit scheduling overhead.
EXAMPLES_PER_TASK = 4096

VALIDATION_BATCH = -1
CURVES = """
    epoch int, n_train bigint, n_validation bigint,
    loss double, accuracy double, val_loss double, val_accuracy double"""

# Maps curve columns to the names that the pruners and reports expect.
LOGGED_NAMES = {"epoch": "step", "accuracy": "acc", "val_accuracy": "val_acc"}


@dataclass(frozen=True, kw_only=True)
class CurveConfig(TrainingConfig):
    epochs: int = 10
    steps_per_epoch: int = 10
    learning_rate: float = 0.001
    validation_percent: int = splits.VALIDATION_PERCENT


class Subsets(NamedTuple):
    train: Sums
    validation: Sums


@dataclass(frozen=True)
class Batches:
    """Materialized ``features`` and ``label`` rows, partitioned by ``batch``. ``scale`` is the feature divisor."""

    examples: DataFrame
    sizes: dict[int, int]
    n_features: int
    scale: float

    @classmethod
    def deal(
        cls, indexed_df: DataFrame, steps_per_epoch: int, scale: float = 1.0
    ) -> "Batches":
        """Assign ``train`` rows to batches round-robin by ``position``, and all other rows to the validation batch."""
        batch_id = when(
            col("subset") == "train", col("position") % steps_per_epoch
        ).otherwise(VALIDATION_BATCH)
        batched_df = indexed_df.select(
            "features", "label", batch_id.cast("int").alias("batch")
        )
        examples = materialize(batched_df, partition_by=["batch"])
        stats = (
            examples.groupBy("batch")
            .agg(F.count("*"), F.max(F.size("features")))
            .collect()
        )
        return cls(
            examples,
            {batch: n for batch, n, _ in sorted(stats)},
            stats[0][2] if stats else 0,
            scale,
        )

    def steps(self) -> list[int]:
        return [batch for batch in self.sizes if batch != VALIDATION_BATCH]

    def size(self, batch_ids: list[int]) -> int:
        return sum(self.sizes.get(batch, 0) for batch in batch_ids)

    def sums(self, batch_ids: list[int], weights: np.ndarray) -> Subsets:
        """Compute ``softmax_sums`` per subset in one pass, reading only the partitions for ``batch_ids``."""
        n_tasks = max(1, math.ceil(self.size(batch_ids) / EXAMPLES_PER_TASK))
        group = (col("batch") == VALIDATION_BATCH).cast("int").alias("group")
        shards = self.examples.filter(col("batch").isin(batch_ids)).select(
            "features", "label", group
        )
        return Subsets(
            *softmax_sums(shards, weights, self.scale, len(Subsets._fields), n_tasks)
        )


def numbered_examples(images: DataFrame, validation_percent: int) -> DataFrame:
    """Return labelled training images with ``position`` (by ID) and ``subset``, using the last rows for validation."""
    labelled_df = labelled_images(images)
    positions = splits.with_positions(
        labelled_df.select("split", "image_id"), "split", "image_id"
    ).select(
        "image_id",
        "position",
        splits.assign_subset(col("n_rows"), validation_percent).alias("subset"),
    )
    return labelled_df.join(positions, "image_id")


def adam_epochs(batches: Batches, learning_rate: float) -> Iterator[np.ndarray]:
    """Lazily yield the weights after each epoch of Adam (Kingma and Ba, 2015), starting from zero weights."""
    weights, first_moment, second_moment = np.zeros(
        (3, batches.n_features + 1, N_CLASSES)
    )
    step_counter = count(1)
    while True:
        for batch, step in zip(batches.steps(), step_counter):
            sums = batches.sums([batch], weights).train
            gradient = sums.gradient / sums.n_examples
            first_moment = DECAYS[0] * first_moment + (1 - DECAYS[0]) * gradient
            second_moment = DECAYS[1] * second_moment + (1 - DECAYS[1]) * gradient**2
            denominator = np.sqrt(second_moment / (1 - DECAYS[1] ** step)) + EPSILON
            weights = (
                weights
                - learning_rate * first_moment / (1 - DECAYS[0] ** step) / denominator
            )
        yield weights


def image_training_curves(
    spark: SparkSession, data_dir: str, config: CurveConfig = CurveConfig()
) -> DataFrame:
    """Train an image classifier on mini-batches, logging training and validation loss and accuracy after each epoch.

    If there are fewer training images than steps per epoch, skip training and return an empty DataFrame.
    """
    examples = numbered_examples(
        read_table(spark, data_dir, "images"), config.validation_percent
    )
    batches = Batches.deal(
        examples.withColumnRenamed("pixels", "features"),
        config.steps_per_epoch,
        MAX_PIXEL,
    )
    n_epochs = config.epochs if len(batches.steps()) == config.steps_per_epoch else 0
    rows = []
    for epoch, weights in enumerate(
        islice(adam_epochs(batches, config.learning_rate), n_epochs)
    ):
        train, validation = batches.sums(list(batches.sizes), weights)
        rows.append(
            (
                epoch,
                train.n_examples,
                validation.n_examples,
                *train.means(),
                *validation.means(),
            )
        )
    curves = spark.createDataFrame(rows, CURVES)
    metrics_df = curves.drop("n_train", "n_validation").withColumnsRenamed(LOGGED_NAMES)
    log_metrics(config.open_store(spark), config.run_id, metrics_df)
    return curves

"""Synchronous data-parallel training: compute gradients per shard, then update the shared weights with the average."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from runloom.functions.scores import GARMENT_CLASSES
from runloom.operators.rows import ensure_parallelism
from runloom.plans.training.features import MAX_PIXEL, N_PIXELS, is_complete_image
from runloom.plans.training.splits import training_images
from runloom.plans.training.training_log import TrainingConfig, log_metrics
from runloom.sources.tables import read_table

N_CLASSES = len(GARMENT_CLASSES)
PROGRESS = pa.schema(
    {
        "epoch": pa.int32(),
        "n_examples": pa.int64(),
        "loss": pa.float64(),
        "weight_norm": pa.float64(),
    }
)

# Up to this many tasks, collect partial sums directly to the driver so that short steps avoid a shuffle.
MIN_TASKS = 16


@dataclass(frozen=True, kw_only=True)
class DataParallelConfig(TrainingConfig):
    epochs: int = 10
    learning_rate: float = 0.001


class Sums(NamedTuple):
    """Counts, loss and gradient of a linear softmax classifier, summed over a set of examples."""

    n_examples: int
    n_correct: int
    loss: float
    gradient: np.ndarray

    def means(self) -> tuple[float | None, float | None]:
        """Return the mean loss and accuracy, or ``(None, None)`` if there are no examples."""
        return (
            (self.loss / self.n_examples, self.n_correct / self.n_examples)
            if self.n_examples
            else (None, None)
        )


def labelled_images(images: DataFrame) -> DataFrame:
    """Return the well-formed training images that have a valid class label."""
    return training_images(images).filter(
        col("label").between(0, N_CLASSES - 1) & is_complete_image()
    )


def softmax_sums(
    shards: DataFrame,
    weights: np.ndarray,
    scale: float,
    n_groups: int = 1,
    n_tasks: int | None = None,
) -> list[Sums]:
    """Compute ``Sums`` for each zero-based ``group`` from ``features`` (divided by ``scale``) and ``label``.

    The last row of ``weights`` holds the intercepts. Each task emits one model-sized vector per group. Unless
    ``n_tasks`` is set and at most ``MIN_TASKS``, the vectors are summed element-wise in a shuffle, so the data
    collected to the driver does not grow with the number of shards.
    """
    shape = n_groups, 3 + weights.size

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            features = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
            labels = batch["label"].to_numpy()
            groups = batch["group"].to_numpy()
            for group in np.unique(groups):
                sums[group] += _flat_sums(
                    features[groups == group] / scale, labels[groups == group], weights
                )
        yield pa.record_batch({"entry": np.arange(sums.size), "amount": sums.ravel()})

    partial_sums = (shards.coalesce(n_tasks) if n_tasks else shards).mapInArrow(
        aggregate_partition, "entry bigint, amount double"
    )
    totals = (
        partial_sums
        if n_tasks and n_tasks <= MIN_TASKS
        else partial_sums.groupBy("entry").sum("amount")
    ).toArrow()
    sums = np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), math.prod(shape)
    ).reshape(shape)
    return [
        Sums(int(row[0]), int(row[1]), float(row[2]), row[3:].reshape(weights.shape))
        for row in sums
    ]


def _flat_sums(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the fields of ``Sums`` as one flat vector."""
    label_indices = np.arange(len(labels)), labels
    logits = features @ weights[:-1] + weights[-1]
    log_probabilities = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    errors = np.exp(log_probabilities)
    errors[label_indices] -= 1
    totals = (
        len(labels),
        np.count_nonzero(logits.argmax(axis=1) == labels),
        -log_probabilities[label_indices].sum(),
    )
    return np.concatenate([totals, (features.T @ errors).ravel(), errors.sum(axis=0)])


def train_softmax(
    examples: DataFrame, epochs: int, learning_rate: float
) -> tuple[np.ndarray, pa.Table]:
    """Run full-batch gradient descent from zero weights; return the weights and a table with schema ``PROGRESS``."""
    weights = np.zeros((N_PIXELS + 1, N_CLASSES))
    progress = []
    shards = ensure_parallelism(
        examples.select(col("pixels").alias("features"), "label", lit(0).alias("group"))
    ).persist()
    try:
        for epoch in range(epochs + 1):
            n_examples, _, loss, gradient = softmax_sums(shards, weights, MAX_PIXEL)[0]
            if not n_examples:
                break
            progress.append(
                dict(
                    zip(
                        PROGRESS.names,
                        (epoch, n_examples, loss / n_examples, np.linalg.norm(weights)),
                    )
                )
            )
            if epoch < epochs:
                weights = weights - learning_rate * gradient / n_examples
    finally:
        shards.unpersist()
    return weights, pa.Table.from_pylist(progress, PROGRESS)


def data_parallel_training(
    spark: SparkSession,
    data_dir: str,
    config: DataParallelConfig = DataParallelConfig(),
) -> DataFrame:
    """Train a linear classifier on the sharded training images, publish the model, and log the loss for each epoch."""
    examples = labelled_images(read_table(spark, data_dir, "images"))
    weights, progress = train_softmax(examples, config.epochs, config.learning_rate)
    model = pa.table(
        {
            "label": range(N_CLASSES),
            "coefficients": list(weights[:-1].T),
            "intercept": weights[-1],
        }
    )
    progress_df = spark.createDataFrame(progress)
    store = config.open_store(spark)
    store.publish("linear_model", spark.createDataFrame(model))
    log_metrics(
        store, config.run_id, progress_df.select(col("epoch").alias("step"), "loss")
    )
    return progress_df

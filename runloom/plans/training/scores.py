"""Evaluate the class scores that training runs logged on their validation sets."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    forall,
    isnotnull,
    isnull,
    map_keys,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, MapType, StringType

from runloom.functions.common import is_finite
from runloom.functions.scores import (
    GARMENT_CLASSES,
    are_valid_scores,
    argmax,
    class_name,
    is_valid_class_index,
)
from runloom.operators.external import RetryPolicy, map_batches
from runloom.sources.scratch import materialize
from runloom.sources.tables import read_table

EPOCH_KEY = ["run_id", "epoch"]

# Takes a score matrix (one row per example) and a label vector. Short rows are padded with -inf.
ScoreFunction = Callable[[np.ndarray, np.ndarray], Mapping[str, float]]


@dataclass(frozen=True)
class Metric:
    """A metric that supports partial aggregation, so one group can be evaluated across many tasks.

    ``measure`` returns additive statistics for any subset of a group, and ``finish`` converts their sums into
    the output values listed in ``names``.
    """

    names: Sequence[str]
    measure: ScoreFunction
    finish: Callable[[Mapping[str, float]], Mapping[str, float]]


def classification_statistics(
    scores: np.ndarray, labels: np.ndarray
) -> dict[str, float]:
    """Return the example count, total log loss and per-class counts.

    ``hits`` counts true positives, and ``mentions`` counts occurrences as a label plus occurrences as a prediction.
    """
    predicted = scores.argmax(axis=1)
    losses = np.logaddexp.reduce(
        scores - scores[np.arange(len(labels)), labels, None], axis=1
    )
    class_counts = np.bincount(np.concatenate([labels, predicted]))
    true_positives = np.bincount(
        labels[labels == predicted], minlength=len(class_counts)
    )
    statistics = {"examples": len(labels), "loss": losses.sum()}
    for label in np.flatnonzero(class_counts):
        statistics |= {
            f"hits {label}": true_positives[label],
            f"mentions {label}": class_counts[label],
        }
    return statistics


def macro_f1_and_log_loss(sums: Mapping[str, float]) -> dict[str, float]:
    """Compute macro F1 (over observed classes) and mean log loss from summed ``classification_statistics``."""
    labels = sorted(
        name.removeprefix("hits ") for name in sums if name.startswith("hits ")
    )
    f1_scores = [
        2 * sums[f"hits {label}"] / sums[f"mentions {label}"] for label in labels
    ]
    return {
        "macro_f1": sum(f1_scores) / len(f1_scores),
        "log_loss": sums["loss"] / sums["examples"],
    }


F1_AND_LOG_LOSS = Metric(
    ("macro_f1", "log_loss"), classification_statistics, macro_f1_and_log_loss
)


def _score_matrix(scores: pd.Series) -> np.ndarray:
    lengths = scores.map(len).to_numpy()
    matrix = np.full((len(scores), lengths.max()), -np.inf)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = np.concatenate(
        scores.to_numpy()
    )
    return matrix


def evaluate_metric(
    examples: DataFrame, keys: Sequence[str], metric: Metric | ScoreFunction
) -> DataFrame:
    """Group by ``keys`` and return ``n_examples`` and the metric values computed from ``scores`` and ``label``.

    A plain function is called once per group, with all of the group's rows in one task. Every name it returns for any
    group becomes a column. Use a ``Metric`` for groups that do not fit in a task's memory.
    """
    examples = examples.select(*keys, "scores", "label")
    if isinstance(metric, Metric):
        metrics_df = _evaluate_with_partial_aggregates(examples, list(keys), metric)
        value_keys = {name: index for index, name in enumerate(metric.names)}
    else:
        metrics_df = materialize(_evaluate_per_group(examples, list(keys), metric))
        names_df = metrics_df.select(posexplode(map_keys("values"))).distinct()
        value_keys = {name: name for _, name in sorted(names_df.collect())}
    return metrics_df.select(
        *keys,
        "n_examples",
        *(col("values")[key].alias(name) for name, key in value_keys.items()),
    )


def _evaluate_with_partial_aggregates(
    examples: DataFrame, keys: list[str], metric: Metric
) -> DataFrame:
    schema = (
        examples.select(*keys)
        .schema.add("n_examples", "long")
        .add("statistic", "string")
        .add("amount", "double")
    )

    def compute_partial_aggregates(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = _score_matrix(batch["scores"])
            labels = batch["label"].to_numpy()
            group_keys = batch[keys].to_numpy()
            partials = []
            for indices in batch.groupby(keys, dropna=False).indices.values():
                key, statistics = group_keys[indices[0]], metric.measure(
                    scores[indices], labels[indices]
                )
                partials.append((*key, len(indices), None, 0.0))
                partials.extend(
                    (*key, 0, name, float(value)) for name, value in statistics.items()
                )
            yield pd.DataFrame(partials, columns=schema.names)

    def finalize_metrics(groups: list[list[dict]]) -> list[list[float]]:
        results = (
            metric.finish({entry["statistic"]: entry["amount"] for entry in sums})
            for sums in groups
        )
        return [[float(result[name]) for name in metric.names] for result in results]

    entry = when(isnotnull("statistic"), struct("statistic", "amount"))
    sums = (
        examples.mapInPandas(compute_partial_aggregates, schema)
        .groupBy(*keys, "statistic")
        .agg(F.sum("n_examples").alias("n_examples"), F.sum("amount").alias("amount"))
        .groupBy(*keys)
        .agg(F.sum("n_examples").alias("n_examples"), collect_list(entry).alias("sums"))
    )
    return map_batches(
        sums,
        "sums",
        "values",
        "array<double>",
        finalize_metrics,
        10_000,
        RetryPolicy(attempts=1),
    )


def _evaluate_per_group(
    examples: DataFrame, keys: list[str], score_fn: ScoreFunction
) -> DataFrame:
    def evaluate_group(group: pd.DataFrame) -> pd.DataFrame:
        result = score_fn(_score_matrix(group["scores"]), group["label"].to_numpy())
        values = {name: float(value) for name, value in result.items()}
        return group[keys].head(1).assign(n_examples=len(group), values=[values])

    schema = (
        examples.select(*keys)
        .schema.add("n_examples", "long")
        .add("values", MapType(StringType(), DoubleType()))
    )
    return examples.groupBy(*keys).applyInPandas(evaluate_group, schema)


def custom_metric_by_run(
    spark: SparkSession, data_dir: str, metric: Metric | ScoreFunction = F1_AND_LOG_LOSS
) -> DataFrame:
    """Evaluate a custom metric (default: macro F1 and log loss) on finite scores, per run and epoch."""
    is_valid = forall("scores", is_finite) & is_valid_class_index("label", "scores")
    return evaluate_metric(
        read_table(spark, data_dir, "class_scores").where(is_valid).distinct(),
        EPOCH_KEY,
        metric,
    )


def accuracy(examples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute top-1 accuracy per group, skipping rows with invalid ``scores`` or an invalid ``label``."""
    is_valid = are_valid_scores("scores") & is_valid_class_index("label", "scores")
    evaluated_df = examples.withColumn(
        "is_correct", when(is_valid, argmax("scores") == col("label"))
    )
    return evaluated_df.groupBy(*keys).agg(
        count("is_correct").alias("n_usable"),
        count_if(isnull("is_correct")).alias("n_skipped"),
        count_if("is_correct").alias("n_correct"),
        avg(col("is_correct").cast("double")).alias("accuracy"),
    )


def classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training run's accuracy per epoch from its class scores."""
    return accuracy(read_table(spark, data_dir, "class_scores").distinct(), EPOCH_KEY)


def predicted_class_names(
    spark: SparkSession, data_dir: str, names: Sequence[str] = GARMENT_CLASSES
) -> DataFrame:
    """Return the predicted and true class names for each example with one valid score per class in ``names``."""
    examples = read_table(spark, data_dir, "class_scores").where(
        (size("scores") == len(names)) & are_valid_scores("scores")
    )
    predictions = examples.select(
        *EPOCH_KEY, "example_no", argmax("scores").alias("predicted"), "label"
    ).distinct()
    name_cols = {
        "class_name": class_name("predicted", names),
        "label_name": class_name("label", names),
    }
    return predictions.withColumns(name_cols).drop("label")

"""End-to-end hyperparameter sweep: sample trials, train them sequentially with pruning, and select the best.

Spark distributes each epoch across the examples. The driver keeps only the per-epoch metrics needed for pruning.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import islice
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    from_json,
    inline,
    lit,
    posexplode,
    zip_with,
)

from runloom.plans.config import JobConfig
from runloom.plans.sweeps import spaces
from runloom.plans.sweeps.pruning import PercentileRule
from runloom.plans.sweeps.search import SEED, random_trials
from runloom.plans.training import curves, splits
from runloom.plans.training.curves import Batches
from runloom.plans.training.features import edge_maps
from runloom.plans.training.training_log import log_metrics_by_run
from runloom.sources.scratch import materialize
from runloom.sources.tables import SCHEMAS, read_table

# A training job takes the batches and a trial's parameters as strings, and yields the validation loss and accuracy
# after each epoch. It should train lazily, so that pruning skips the remaining epochs.
TrainingJob = Callable[[Batches, Mapping[str, str]], Iterator[tuple[float, float]]]

SEARCH_SPACE = (
    {"param": "epochs", "values": ["5", "10", "15"]},
    {"param": "learning_rate", "min": 0.00001, "max": 1.0, "log": True},
)
STUDY = """
    trial_no bigint, params map<string, string>, state string, final_value double, is_best boolean,
    curve array<struct<val_loss: double, val_accuracy: double>>"""


def linear_classifier(
    batches: Batches, params: Mapping[str, str]
) -> Iterator[tuple[float, float]]:
    """Train a new linear classifier with Adam at the trial's learning rate. This is the default training job."""
    for weights in curves.adam_epochs(batches, float(params["learning_rate"])):
        yield batches.sums([curves.VALIDATION_BATCH], weights).validation.means()


@dataclass(frozen=True, kw_only=True)
class SweepConfig(JobConfig):
    """Sweep settings.

    ``parameters`` is a search space in the ``sweeps`` table's format. It must include ``epochs`` and ``learning_rate``.
    """

    sweep_id: str = "image-sweep"
    parameters: Sequence[Mapping[str, Any]] = SEARCH_SPACE
    run_cap: int = 5
    seed: int = SEED
    pruner: PercentileRule = PercentileRule()
    job: TrainingJob = linear_classifier
    steps_per_epoch: int = 1
    validation_percent: int = splits.VALIDATION_PERCENT


@dataclass
class Trial:
    number: int
    params: dict[str, str]
    state: str = "COMPLETE"
    curve: list[tuple[float, float]] = field(default_factory=list)

    def losses(self) -> list[float]:
        return [loss for loss, _ in self.curve]


def propose_random_trials(spark: SparkSession, config: SweepConfig) -> list[Trial]:
    """Sample ``run_cap`` trials with the same random sampler used for stored sweeps."""
    sweep_json = json.dumps(
        {
            "sweep_id": config.sweep_id,
            "run_cap": config.run_cap,
            "parameters": list(config.parameters),
        }
    )
    sweep = spark.range(1).select(
        inline(array(from_json(lit(sweep_json), SCHEMAS["sweeps"])))
    )
    return [
        Trial(
            row.trial_no,
            {
                name: repr(number) if text is None else text
                for name, text, number in row.params
            },
        )
        for row in sorted(
            random_trials(spaces.with_space(sweep), config.seed).collect()
        )
    ]


def image_batches(images: DataFrame, config: SweepConfig) -> Batches:
    """Build batches of edge-map features, centred on the mean of the training subset."""
    numbered = curves.numbered_examples(images, config.validation_percent)
    examples = materialize(
        numbered.select(
            "position", "subset", "label", edge_maps(col("pixels")).alias("features")
        )
    )
    train_features = examples.filter(col("subset") == "train").select(
        posexplode("features")
    )
    means = lit(
        [mean for _, mean in sorted(train_features.groupBy("pos").avg("col").collect())]
    ).cast("array<double>")
    centred = examples.withColumn(
        "features", zip_with("features", means, lambda value, mean: value - mean)
    )
    return Batches.deal(centred, config.steps_per_epoch)


def run_trials(trials: Sequence[Trial], batches: Batches, config: SweepConfig) -> None:
    """Train the trials in order, updating each one's curve and state in place.

    A trial is pruned if it underperforms the previously completed trials.
    """
    completed_curves = []
    for trial in trials:
        for loss, accuracy in islice(
            config.job(batches, trial.params), int(trial.params["epochs"])
        ):
            trial.curve.append((float(loss), float(accuracy)))
            if _should_prune(trial.losses(), completed_curves, config.pruner):
                trial.state = "PRUNED"
                break
        else:
            completed_curves.append(trial.losses())


def _should_prune(
    losses: list[float], completed_curves: list[list[float]], rule: PercentileRule
) -> bool:
    epoch = len(losses) - 1
    peer_losses = [curve[epoch] for curve in completed_curves if epoch < len(curve)]
    is_pruning_epoch = (
        epoch >= rule.warm_up and (epoch - rule.warm_up) % rule.interval == 0
    )
    has_enough_peers = len(completed_curves) >= rule.min_trials and len(
        peer_losses
    ) >= max(1, rule.min_peers)
    return (
        is_pruning_epoch
        and has_enough_peers
        and min(losses) > np.percentile(peer_losses, rule.percent)
    )


def sweep_training_end_to_end(
    spark: SparkSession, data_dir: str, config: SweepConfig = SweepConfig()
) -> DataFrame:
    """Run a sweep over the image training job, pruning on validation loss, and flag the best completed trial.

    Saves the study with each trial's parameters, state and final value, and logs the curves to the metric history.
    No trials run if there are no training images.
    """
    batches = image_batches(read_table(spark, data_dir, "images"), config)
    trials = propose_random_trials(spark, config) if batches.steps() else []
    run_trials(trials, batches, config)
    final_losses = {trial.number: trial.losses()[-1] for trial in trials if trial.curve}
    best_trial_no = min(
        (t.number for t in trials if t.state == "COMPLETE" and t.curve),
        key=final_losses.get,
        default=None,
    )
    rows = [
        (
            t.number,
            t.params,
            t.state,
            final_losses.get(t.number),
            t.number == best_trial_no,
            t.curve,
        )
        for t in trials
    ]
    store = config.open_store(spark)
    epochs = store.publish("study", spark.createDataFrame(rows, STUDY)).select(
        "*", posexplode("curve")
    )
    run_id = concat_ws("-", lit(config.sweep_id), "trial_no").alias("run_id")
    metrics = epochs.select(
        run_id, col("pos").alias("epoch"), "col.*"
    ).withColumnsRenamed(curves.LOGGED_NAMES)
    log_metrics_by_run(store, metrics)
    return epochs.select(
        "trial_no",
        col("pos").alias("epoch"),
        col("params.epochs").cast("double").cast("int").alias("epochs"),
        col("params.learning_rate").cast("double").alias("learning_rate"),
        "col.*",
        "state",
        "is_best",
    )

"""Surrogate model that predicts a trial's final loss from its hyperparameters without running it."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    floor,
    isnotnull,
    lit,
    log10,
    max_by,
    md5,
    signum,
    substring,
    transform,
    when,
)

from runloom.functions.common import is_finite
from runloom.operators.rows import ensure_parallelism
from runloom.sources.scratch import materialize
from runloom.sources.tables import read_tables

# Hold out 25% of runs: those where the MD5 hash of the run ID starts with one of these hex digits.
HELD_OUT_DIGITS = ("0", "1", "2", "3")

# Number of offset tilings used to tile-code numeric values on a log scale. Each tile spans one order of magnitude.
TILINGS = 4
N_FEATURES = 1 << 14


def trial_features() -> Column:
    """Encode a trial as tokens for its sweep ID, categorical values and tile-coded numeric values.

    Nearby numbers share most tiles, so a linear model over the tokens learns a smooth curve per parameter.
    """

    def tokenize(param: Column) -> Column:
        number = param["value"].try_cast("double")
        magnitude = log10(F.abs(number))
        tiles = (
            concat_ws(
                "|",
                param["name"],
                signum(number),
                lit(i),
                floor(magnitude + i / TILINGS),
            )
            for i in range(TILINGS)
        )
        categorical_token = concat_ws("=", param["name"], param["value"])
        return when(is_finite(magnitude), array(*tiles)).otherwise(
            array(categorical_token)
        )

    param_tokens = coalesce(flatten(transform("params", tokenize)), array())
    return array_union(param_tokens, array(concat(lit("sweep:"), "sweep_id")))


def predict_values(
    trials: DataFrame, is_holdout: Column, reg_param: float = 0.005, max_iter: int = 15
) -> DataFrame:
    """Fit a ridge regression of ``actual`` on ``params`` and ``sweep_id``, and predict on the holdout trials."""
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=N_FEATURES
    )
    tokenized = ensure_parallelism(trials).withColumn("tokens", trial_features())
    examples = materialize(hashing_tf.transform(tokenized).drop("tokens", "params"))
    training = examples.filter(~is_holdout)
    holdout = examples.filter(is_holdout)
    if training.isEmpty():
        return holdout.withColumn("predicted", lit(0.0)).drop("features")
    regression = LinearRegression(
        labelCol="actual",
        predictionCol="predicted",
        regParam=reg_param,
        maxIter=max_iter,
        standardization=False,
        solver="l-bfgs",
    )
    return regression.fit(training).transform(holdout).drop("features")


def trial_value_surrogate(
    spark: SparkSession, data_dir: str, metric: str = "val_loss"
) -> DataFrame:
    """Train the surrogate on 75% of the finished trials and predict final values for the rest."""
    runs, history = read_tables(spark, data_dir, "runs", "metric_history")
    values = history.filter((col("metric") == metric) & is_finite("value"))
    final_values = values.groupBy("run_id").agg(max_by("value", "step").alias("actual"))
    finished = runs.filter((col("state") == "finished") & isnotnull("sweep_id"))
    trials = finished.select("run_id", "sweep_id", "params").join(
        final_values, "run_id"
    )
    return predict_values(trials, substring(md5("run_id"), 1, 1).isin(*HELD_OUT_DIGITS))

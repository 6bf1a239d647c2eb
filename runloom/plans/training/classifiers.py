"""Train image and text classifiers with MLlib, and score held-out data."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    get,
    greatest,
    isnotnull,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    when,
)

from runloom.functions.scores import GARMENT_CLASSES, argmax, class_name
from runloom.operators.rows import ensure_parallelism
from runloom.plans.training import splits
from runloom.plans.training.features import edge_maps, is_complete_image
from runloom.plans.training.training_log import TrainingConfig, log_metrics
from runloom.sources.scratch import materialize
from runloom.sources.store import Store
from runloom.sources.tables import read_table, read_tables

# Keeps the log loss finite when the model assigns zero probability to the true class.
MIN_PROBABILITY = 1e-15

# Matches a word or any other single non-whitespace character.
TOKEN_PATTERN = r"\p{L}+|\S"


@dataclass(frozen=True, kw_only=True)
class ImageTrainingConfig(TrainingConfig):
    """The last ``validation_percent`` of the labelled training images, ordered by id, are held out for validation."""

    epochs: int = 20
    weight_decay: float = 0.02
    validation_percent: int = splits.VALIDATION_PERCENT


@dataclass(frozen=True, kw_only=True)
class TextTrainingConfig(TrainingConfig):
    """Documents whose id is divisible by ``held_out_every`` are held out from training.

    ``l1_share`` is the fraction of the weight decay applied as an L1 penalty, which keeps rare words out of the model.
    """

    epochs: int = 15
    weight_decay: float = 0.02
    l1_share: float = 0.5
    n_features: int = 1 << 12
    held_out_every: int = 5


def fit_and_score(
    store: Store,
    estimator: LogisticRegression,
    train_df: DataFrame,
    scoring_df: DataFrame,
    n_classes: int,
) -> DataFrame:
    """Fit, save and reload a model, then score ``scoring_df``, replacing ``features`` with ``probabilities``.

    The ``model`` column holds the saved model's path. If ``train_df`` is empty, the probabilities are uniform.
    """
    passthrough_cols = [name for name in scoring_df.columns if name != "features"]
    if train_df.isEmpty():
        model_path = None
        probabilities = lit([1 / n_classes] * n_classes)
    else:
        model_path = f"{store.root}/_models/{uuid4().hex}"
        probabilities = vector_to_array("probability")
        estimator.fit(train_df).save(model_path)
        scoring_df = LogisticRegressionModel.load(model_path).transform(scoring_df)
    return scoring_df.select(
        *passthrough_cols,
        probabilities.alias("probabilities"),
        lit(model_path).cast("string").alias("model"),
    )


def image_subsets(images: DataFrame, validation_percent: int) -> DataFrame:
    """Return the test and labelled training images with a ``subset``; the highest training ids go to validation.

    Only the ids are sorted to find the split boundary, which avoids shuffling the pixel data.
    """
    is_labelled = (col("split") == "train") & isnotnull("label")
    positions = splits.with_positions(
        images.filter(is_labelled).select("split", "image_id"), "split", "image_id"
    )
    validation_ids = positions.filter(
        splits.assign_subset(col("n_rows"), validation_percent) == "validation"
    )
    min_validation_id = lit(validation_ids.agg(F.min("image_id")).first()[0])
    subset = when(
        is_labelled & (col("image_id") >= min_validation_id), "validation"
    ).otherwise(col("split"))
    return images.filter(is_labelled | (col("split") == "test")).withColumn(
        "subset", subset
    )


def image_classifier_training(
    spark: SparkSession,
    data_dir: str,
    config: ImageTrainingConfig = ImageTrainingConfig(),
) -> DataFrame:
    """Train a ten-class image classifier and return the predicted class of every validation and test image.

    The model is a multinomial logistic regression on pooled edge maps. Malformed images are quarantined. Loss and
    accuracy are logged for the training and validation subsets.
    """
    store = config.open_store(spark)
    n_classes = len(GARMENT_CLASSES)
    images = read_table(spark, data_dir, "images")
    subsets = ensure_parallelism(
        image_subsets(images.filter(is_complete_image()), config.validation_percent)
    )
    examples = materialize(
        subsets.select(
            "image_id", "subset", "label", edge_maps(col("pixels")).alias("features")
        )
    )
    examples = examples.withColumn("features", array_to_vector("features"))
    train_df = examples.filter(
        (col("subset") == "train") & col("label").between(0, n_classes - 1)
    )
    estimator = LogisticRegression(
        family="multinomial", maxIter=config.epochs, regParam=config.weight_decay
    )
    scored = fit_and_score(store, estimator, train_df, examples, n_classes)
    predictions, _ = store.publish_all(
        image_predictions=scored.withColumn("predicted", argmax("probabilities")),
        malformed_images=images.filter(~is_complete_image()),
    )

    loss = -log(greatest(get("probabilities", "label"), lit(MIN_PROBABILITY)))
    avg_metrics = [
        avg(when(col("subset") == subset, metric)).alias(prefix + name)
        for subset, prefix in (("train", ""), ("validation", "val_"))
        for name, metric in (("loss", loss), ("acc", _is_correct()))
    ]
    log_metrics(
        store,
        config.run_id,
        predictions.agg(lit(config.epochs).alias("step"), *avg_metrics),
    )
    return predictions.filter(col("subset") != "train").select(
        "image_id",
        "subset",
        "label",
        "predicted",
        class_name("predicted", GARMENT_CLASSES).alias("class_name"),
    )


def text_features(documents: DataFrame, n_features: int) -> DataFrame:
    """Replace ``text`` with ``features``: L2-normalised hashed term frequencies of all its words and symbols."""
    tokens = documents.withColumn(
        "tokens", regexp_extract_all(lower("text"), lit(TOKEN_PATTERN), 0)
    )
    counts = HashingTF(
        inputCol="tokens", outputCol="counts", numFeatures=n_features
    ).transform(tokens)
    return (
        Normalizer(inputCol="counts", outputCol="features")
        .transform(counts)
        .drop("text", "tokens", "counts")
    )


def text_classifier_training(
    spark: SparkSession,
    data_dir: str,
    config: TextTrainingConfig = TextTrainingConfig(),
) -> DataFrame:
    """Train and save a quality classifier on labelled documents, then score the held-out set with the saved model."""
    store = config.open_store(spark)
    documents, labels = read_tables(spark, data_dir, "documents", "labels")
    labelled = documents.filter(isnotnull("text")).join(
        labels.filter(col("quality").isin(0, 1)), "doc_id"
    )
    labelled = ensure_parallelism(
        labelled.select("doc_id", "text", col("quality").alias("label"))
    )
    examples = materialize(text_features(labelled, config.n_features))
    is_held_out = pmod("doc_id", lit(config.held_out_every)) == 0
    estimator = LogisticRegression(
        family="binomial",
        maxIter=config.epochs,
        regParam=config.weight_decay,
        elasticNetParam=config.l1_share,
    )
    scored = fit_and_score(
        store,
        estimator,
        examples.filter(~is_held_out),
        examples.filter(is_held_out),
        n_classes=2,
    )
    score = col("probabilities")[1]
    prediction_cols = {"score": score, "predicted": (score > 0.5).cast("int")}
    predictions = store.publish(
        "text_predictions", scored.withColumns(prediction_cols).drop("probabilities")
    )
    accuracy = predictions.agg(
        lit(config.epochs).alias("step"), avg(_is_correct()).alias("val_acc")
    )
    log_metrics(store, config.run_id, accuracy)
    return predictions.drop("model")


def _is_correct() -> Column:
    return (col("predicted") == col("label")).cast("double")

"""Score toxicity with a convolutional network, and flag documents at thresholds calibrated by language."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    max_by,
    octet_length,
    sequence,
    struct,
)

from runloom.llm.batches import map_texts, lengths_to_offsets
from runloom.llm.common import (
    binary_labels,
    pack_passthrough_columns,
    document_key,
    hash_sample,
    sanitize_utf8,
    stored,
    text_or_empty,
    unpack_passthrough_columns,
)
from runloom.llm.convolution import (
    BUCKETS_PER_WORD,
    NetworkConfig,
    Network,
    hash_words,
    train_network,
)
from runloom.operators.joins import hot_join
from runloom.operators.rows import ensure_parallelism

THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on the training sample: number of documents and total bytes of untruncated text."""

    documents: int = 4000
    text_bytes: int = 16 << 20


def fit_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    limits: SampleLimits = SampleLimits(),
    shape: NetworkConfig = NetworkConfig(),
) -> Network:
    """Train on a hash sample of the documents whose ``doc_id`` has a ``label_col`` of 0 or 1 in ``labels``.

    Sampling is stratified so that the minority class is well represented, and the output bias is corrected for the
    sampling rates. Null ids and labels are ignored, and duplicate rows count once. Unless both classes are present,
    every text is scored with the smoothed positive rate, which is 0.5 for empty input.
    """
    key = document_key()
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).withColumns(key)
    sizes = texts.select("doc_id", *key, octet_length("text").alias("size"))
    candidates = stored(
        sizes.distinct().join(binary_labels(labels, label_col), "doc_id")
    )
    label_counts = dict(candidates.groupBy("label").count().collect())

    sampled_keys, sampling_rates = [], {}
    for label in label_counts:
        eligible = candidates.filter(
            (col("label") == label) & (col("size") <= limits.text_bytes)
        )
        sampled_rows = _take_within_budget(
            hash_sample(eligible, limits.documents, *key).collect(), limits.text_bytes
        )
        sampled_keys += [(row["_id"], row["_variant"], label) for row in sampled_rows]
        sampling_rates[label] = (len(sampled_rows) + 1) / (label_counts[label] + 1)

    def hash_to_buckets(batch: pa.Array) -> pa.Array:
        buckets, codes, counts = hash_words(batch, shape.bucket_bits)
        return pa.array(
            [
                doc_buckets.tobytes()
                for doc_buckets in np.split(
                    buckets[codes], lengths_to_offsets(counts)[1:-1]
                )
            ]
        )

    sampled_keys_df = docs.sparkSession.createDataFrame(
        sampled_keys, "_id long, _variant int, label int"
    )
    sample = texts.join(broadcast(sampled_keys_df), list(key)).dropDuplicates(list(key))
    hashed = sample.select(
        *key,
        "label",
        map_texts(sanitize_utf8(col("text")), hash_to_buckets, "binary").alias(
            "buckets"
        ),
    )
    examples = sorted(stored(hashed).toLocalIterator())
    network = train_network(
        [
            np.frombuffer(row["buckets"], np.int32).reshape(-1, BUCKETS_PER_WORD)
            for row in examples
        ],
        np.array([row["label"] for row in examples], int),
        shape,
    )
    network.output_bias += np.log(sampling_rates.get(0, 1) / sampling_rates.get(1, 1))
    return network


def _take_within_budget(rows: Sequence[Row], byte_budget: int) -> list[Row]:
    """Greedily select rows in order, skipping any that exceed the remaining ``byte_budget``."""
    selected = []
    for row in rows:
        if row["size"] <= byte_budget:
            selected.append(row)
            byte_budget -= row["size"]
    return selected


def score_toxicity(text: Column, network: Network) -> Column:
    """Return the probability that a text is toxic, using all its words as the only input. Null is scored as empty."""
    return map_texts(sanitize_utf8(text), network.probabilities, "double")


def flag_toxic(
    docs: DataFrame,
    labels: DataFrame,
    network: Network,
    label_col: str = "toxic",
    default_threshold: float = 0.7,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score every document and flag those at or above the threshold for their ``lang``.

    Returns one row per input row with ``passthrough_cols``, ``score``, ``threshold`` and ``flagged``. Thresholds are
    calibrated on all labelled documents, and a null language uses the default. Null, empty and long texts are all
    scored, duplicate rows get the same result, and empty input gives empty output. Result columns overwrite
    passthrough columns of the same name.
    """
    score = score_toxicity(col("text"), network).alias("score")
    join_keys = col("doc_id").cast("long"), col("lang").cast("string")
    scored = stored(
        ensure_parallelism(docs).select(
            pack_passthrough_columns(passthrough_cols), *join_keys, score
        )
    )
    labelled = hot_join(scored, binary_labels(labels, label_col), "doc_id")
    classified = (
        hot_join(
            scored,
            stored(tune_language_thresholds(labelled, default_threshold)),
            "lang",
            "left",
        )
        .withColumn("threshold", coalesce("threshold", lit(default_threshold)))
        .withColumn("flagged", col("score") >= col("threshold"))
    )
    return unpack_passthrough_columns(classified, ["score", "threshold", "flagged"])


def tune_language_thresholds(
    labelled: DataFrame, default: float, min_examples: int = 10
) -> DataFrame:
    """Find the ``score`` threshold for each ``lang``, in steps of 0.01, that maximizes F1 against ``label``.

    Ties are broken by proximity to ``default``. Languages with fewer than ``min_examples`` of either class are omitted.
    """
    step = col("step")
    is_toxic = col("label") == 1
    histogram = labelled.groupBy(
        "lang", floor(col("score") * THRESHOLD_STEPS).alias("bin")
    ).agg(count_if(is_toxic).alias("toxic"), count_if(~is_toxic).alias("clean"))
    flagged_counts = (
        histogram.withColumn("step", explode(sequence(lit(0), "bin")))
        .groupBy("lang", "step")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumns(
            {
                f"all_{label}": F.max(label).over(Window.partitionBy("lang"))
                for label in ("toxic", "clean")
            }
        )
        .filter((least("all_toxic", "all_clean") >= min_examples) & (step > 0))
    )
    f1 = 2 * col("toxic") / (col("toxic") + col("clean") + col("all_toxic"))
    threshold = step / THRESHOLD_STEPS
    best_threshold = max_by(threshold, struct(f1, -F.abs(threshold - default), step))
    return flagged_counts.groupBy("lang").agg(best_threshold.alias("threshold"))

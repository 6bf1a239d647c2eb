import math
import struct
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from runloom import stand_ins
from runloom.plans import training
from runloom.plans.config import JobConfig
from runloom.plans.training.classifiers import ImageTrainingConfig, TextTrainingConfig
from runloom.plans.training.curves import CurveConfig
from runloom.plans.training.data_parallel import DataParallelConfig
from runloom.plans.training.features import edge_maps, generate_synthetic_examples
from runloom.plans.training.image_prompts import GenerationConfig
from runloom.plans.training.splits import ShardConfig, read_shard
from tests.support import assert_same_rows, data_dir, collect_sorted


def generate_images(n):
    """Return n noisy images labelled by the index of their bright band, followed by four malformed images."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(n):
        pixels = rng.integers(0, 90, 784)
        pixels[i % 10 * 78 : i % 10 * 78 + 78] += 160
        rows.append(
            {
                "image_id": 3 * i,
                "split": "test" if i % 7 == 0 else "train",
                "label": i % 10,
                "pixels": pixels.tolist(),
            }
        )
    malformed = [None, [], [1] * 783, [None] + [1] * 783]
    return rows + [
        {"image_id": -i, "label": 1, "pixels": pixels}
        for i, pixels in enumerate(malformed, 1)
    ]


def test_sharded_gradient_descent_matches_single_node(spark, tables, store):
    rows = generate_images(60)
    invalid_label_rows = [
        {**rows[1], "image_id": 1000 + i, "label": label}
        for i, label in enumerate((None, -1, 10))
    ]
    train_rows = [row for row in rows[:60] if row["split"] == "train"]
    features = np.array([[*row["pixels"], 255] for row in train_rows]) / 255
    targets = np.eye(10)[[row["label"] for row in train_rows]]
    weights, expected = np.zeros((785, 10)), []
    for epoch in range(4):
        probabilities = np.exp(features @ weights)
        probabilities /= probabilities.sum(axis=1, keepdims=True)
        loss = -np.log((probabilities * targets).sum(axis=1)).mean()
        expected.append(
            (epoch, len(train_rows), float(loss), float(np.linalg.norm(weights)))
        )
        weights -= 0.05 * features.T @ (probabilities - targets) / len(train_rows)

    config = DataParallelConfig(
        epochs=3, learning_rate=0.05, output_dir=store.root, run_id="run"
    )
    assert_same_rows(
        training.data_parallel_training(
            spark, tables(images=rows + invalid_label_rows), config
        ).collect(),
        expected,
    )
    assert expected[0][2] == pytest.approx(math.log(10))
    logged_metrics = collect_sorted(
        store.read("metric_history"), "run_id", "step", "metric", "value"
    )
    assert_same_rows(
        logged_metrics, [("run", epoch, "loss", loss) for epoch, _, loss, _ in expected]
    )


def test_training_curves_match_single_node_adam(spark, tables, store):
    rows = generate_images(60)
    train_val_rows = [row for row in rows[:60] if row["split"] == "train"]
    features = np.array([[*row["pixels"], 255] for row in train_val_rows]) / 255
    labels = np.array([row["label"] for row in train_val_rows])
    n_train = 67 * len(train_val_rows) // 100
    (weights, first_moment, second_moment), expected = np.zeros((3, 785, 10)), []

    def predict_proba(row_slice):
        exp_logits = np.exp(features[row_slice] @ weights)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def evaluate(row_slice):
        true_class_probs = predict_proba(row_slice)[
            np.eye(10, dtype=bool)[labels[row_slice]]
        ]
        return float(-np.log(true_class_probs).mean()), float(
            (predict_proba(row_slice).argmax(axis=1) == labels[row_slice]).mean()
        )

    for step in range(1, 7):
        batch = slice((step - 1) % 3, n_train, 3)
        gradient = (
            features[batch].T
            @ (predict_proba(batch) - np.eye(10)[labels[batch]])
            / len(labels[batch])
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        weights = weights - 0.002 * first_moment / (1 - 0.9**step) / (
            np.sqrt(second_moment / (1 - 0.999**step)) + 1e-7
        )
        if step % 3 == 0:
            split_sizes = n_train, len(train_val_rows) - n_train
            expected.append(
                (
                    step // 3 - 1,
                    *split_sizes,
                    *evaluate(slice(n_train)),
                    *evaluate(slice(n_train, None)),
                )
            )

    config = CurveConfig(
        epochs=2, steps_per_epoch=3, learning_rate=0.002, output_dir=store.root
    )
    assert_same_rows(
        training.image_training_curves(spark, tables(images=rows), config).collect(),
        expected,
    )
    expected_metrics = [
        (row[0], *pair)
        for row in expected
        for pair in zip(("loss", "acc", "val_loss", "val_acc"), row[3:])
    ]
    assert_same_rows(
        collect_sorted(store.read("metric_history"), "step", "metric", "value"),
        expected_metrics,
    )
    assert training.image_training_curves(spark, tables(images=rows[:16])).count() == 0


def test_image_classifier_generalises(spark):
    predictions = (
        training.image_classifier_training(spark, data_dir("sf0.01"))
        .toPandas()
        .dropna()
    )
    assert (predictions.predicted == predictions.label).mean() >= 0.8


def test_image_classifier_does_not_train_on_validation_split(spark, tables, store):
    rows = generate_images(70)
    train_val_rows = [row for row in rows[:70] if row["split"] == "train"]
    val_rows = train_val_rows[67 * len(train_val_rows) // 100 :]
    for row in val_rows:
        row["label"] = (row["label"] + 1) % 10
    result_df = training.image_classifier_training(
        spark, tables(images=rows), ImageTrainingConfig(output_dir=store.root)
    )
    val_predictions = collect_sorted(
        result_df.where("subset = 'validation'"), "image_id", "predicted"
    )
    assert val_predictions == [
        (row["image_id"], (row["label"] - 1) % 10) for row in val_rows
    ]
    logged_metrics = dict(
        collect_sorted(store.read("metric_history"), "metric", "value")
    )
    assert (logged_metrics["acc"], logged_metrics["val_acc"]) == (
        1,
        0,
    ) and logged_metrics["loss"] < logged_metrics["val_loss"]
    assert collect_sorted(store.read("malformed_images"), "image_id") == [
        (-4,),
        (-3,),
        (-2,),
        (-1,),
    ]


def test_text_classifier_separates_held_out_documents(spark, store):
    config = TextTrainingConfig(output_dir=store.root)
    predictions = training.text_classifier_training(
        spark, data_dir("sf0.01"), config
    ).toPandas()
    positive_scores, negative_scores = (
        predictions.score[predictions.label == label].to_numpy() for label in (1, 0)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.9
    assert (predictions.doc_id % 5 == 0).all() and (
        predictions.predicted == (predictions.score > 0.5)
    ).all()
    accuracy = float((predictions.predicted == predictions.label).mean())
    assert accuracy > predictions.label.mean() + 0.05
    assert_same_rows(
        collect_sorted(store.read("metric_history"), "metric", "value"),
        [("val_acc", accuracy)],
    )


def test_identical_texts_get_same_score_regardless_of_held_out_labels(spark, tables):
    # These texts are synthetic test data.
    texts = {1: "a clear sentence.", 0: "buy buy $$$"}
    examples = [(i, texts[i % 2], i % 2) for i in range(1, 30) if i % 5]
    examples += [
        (5, texts[1], 1),
        (10, texts[1], 0),
        (15, "", 0),
        (20, None, 1),
        (25, "x", None),
        (30, "x", 2),
    ]
    input_dir = tables(
        documents=[{"doc_id": i, "text": text} for i, text, _ in examples],
        labels=[{"doc_id": i, "quality": quality} for i, _, quality in examples],
    )
    scores = dict(
        collect_sorted(
            training.text_classifier_training(spark, input_dir), "doc_id", "score"
        )
    )
    assert list(scores) == [5, 10, 15] and scores[5] == scores[10] > 0.5


def test_synthetic_examples_are_uniform_distinct_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        generate_synthetic_examples(
            spark.range(0, 5000, 1, n), "id", 20, 196, 42
        ).toPandas()
        for n in (1, 7)
    )
    single_partition, multi_partition = (
        pdf.sort_values("id", ignore_index=True)
        for pdf in (single_partition, multi_partition)
    )
    pd.testing.assert_frame_equal(single_partition, multi_partition)
    features = np.stack(single_partition.features)
    assert (
        0 <= features.min() and features.max() < 1 and abs(features.mean() - 0.5) < 0.01
    )
    assert len(np.unique(features, axis=0)) == 5000 and set(
        single_partition.label
    ) == set(range(196))
    correlations = np.corrcoef(
        np.column_stack([features, single_partition.label]).T
    ) - np.eye(21)
    assert np.abs(correlations).max() < 0.06


def test_padding_wraps_around_when_there_are_fewer_images_than_workers(
    spark, tables, store
):
    input_dir = tables(
        images=[{"image_id": 1}, {"image_id": 2}, {"image_id": 3, "split": "test"}]
    )
    manifest_df = training.epoch_shard_manifest(
        spark, input_dir, ShardConfig(n_workers=5, n_epochs=1, output_dir=store.root)
    )
    _, image_ids, padding_flags = zip(
        *collect_sorted(manifest_df, "position", "image_id", "is_padding")
    )
    assert image_ids in ((1, 2, 1, 2, 1), (2, 1, 2, 1, 2)) and padding_flags == (
        False,
        False,
        True,
        True,
        True,
    )
    assert collect_sorted(read_shard(store, 0, 3), "position") == [(3,)]


def test_custom_batch_tokenizer_overrides_default(spark, tables):
    input_dir = tables(
        documents=[
            {"doc_id": 1, "text": "abcd"},
            {"doc_id": 2, "text": "é"},
            {"doc_id": 3},
        ]
    )
    padded_df = training.tokenize_pad(
        spark, input_dir, 2, lambda texts: [list(text) for text in texts]
    )
    assert collect_sorted(padded_df) == [
        (1, ("a", "b"), (1, 1), 4, True),
        (2, ("é", "[PAD]"), (1, 0), 1, False),
        (3, ("[PAD]", "[PAD]"), (0, 0), 0, False),
    ]


@pytest.fixture
def ragged_scores(tables):
    examples = [
        ([1.0, 2.0], 1),
        ([1.0, 2.0], 1),
        ([3.0, 0.0, 900.0], 0),
        ([1.0, None], 0),
        ([1.0], 1),
        ([], 0),
        (None, 0),
    ]
    example_numbers = [0, 0, 1, 2, 3, 4, 5]
    return tables(
        class_scores=[
            {
                "run_id": "run",
                "epoch": 0,
                "example_no": example_no,
                "scores": scores,
                "label": label,
            }
            for example_no, (scores, label) in zip(example_numbers, examples)
        ]
    )


def test_mergeable_metric_is_independent_of_batch_size(spark, settings, ragged_scores):
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        result = training.custom_metric_by_run(spark, ragged_scores).collect()
    assert_same_rows(
        result, [("run", 0, 2, 1 / 3, (math.log(1 + math.exp(-1)) + 897) / 2)]
    )


def test_custom_metric_accepts_plain_function(spark, ragged_scores):
    def compute_metrics(scores, labels):
        return {"top": np.median(scores.max(axis=1)), "ones": labels.sum()}

    [row] = training.custom_metric_by_run(
        spark, ragged_scores, compute_metrics
    ).collect()
    assert row.asDict() == {
        "run_id": "run",
        "epoch": 0,
        "n_examples": 2,
        "top": 451.0,
        "ones": 1.0,
    }


@pytest.fixture
def image_requests(tables):
    valid_config = {
        "fp_bits": 16,
        "scheduler": "ddim",
        "prompts": ["cat", None, "cat", ""],
        "random_seed": 7,
        "width": 64,
    }
    configs = {
        "good": valid_config,
        "bad": {**valid_config, "fp_bits": 8, "scheduler": "DDIM"},
        "empty": None,
    }
    return tables(
        runs=[
            {
                "run_id": name,
                "job": "image_prompts",
                "config": config,
                "media": ["a", "b"],
            }
            for name, config in configs.items()
        ]
    )


def test_batched_image_generation_matches_individual_model_calls(
    spark, store, image_requests
):
    request = {
        "model_id": None,
        "fp_bits": 16,
        "scheduler": "ddim",
        "width": 64,
        "height": 512,
    }
    request |= {"num_inference_steps": 25, "guidance_scale": 7.5}
    expected = [
        (
            position,
            *stand_ins.plaid_painter(
                [{**request, "prompt": prompt, "seed": 7 + position}]
            ),
        )
        for position, prompt in ((0, "cat"), (2, "cat"), (3, ""))
    ]
    config = GenerationConfig(batch_size=2, output_dir=store.root)
    images_df = training.prompt_image_generation(spark, image_requests, config)
    assert (
        collect_sorted(images_df, "position", "image") == expected
        and expected[0][1] != expected[1][1]
    )
    assert collect_sorted(store.read("missing_prompts")) == [("good", 1)]
    png = expected[0][1]
    assert struct.unpack(">2I", png[16:24]) == (64, 512)
    assert len(zlib.decompress(png[png.index(b"IDAT") + 4 :])) == 512 * (1 + 64)


def test_unsupported_image_requests_are_quarantined(spark, store, image_requests):
    prompt_images_df = training.prompt_image_table(
        spark, image_requests, JobConfig(output_dir=store.root)
    )
    assert collect_sorted(prompt_images_df, "position", "prompt", "image") == [
        (0, "cat", "a"),
        (1, None, "b"),
    ]
    invalid_fields = ("fp_bits", "scheduler")
    assert collect_sorted(store.read("rejected_requests"), "run_id", "problems") == [
        ("bad", invalid_fields),
        ("empty", invalid_fields),
    ]


def test_edge_maps_peak_memory_is_bounded_relative_to_input_size(monkeypatch):
    monkeypatch.setattr(F, "pandas_udf", lambda data_type: lambda func: func)
    images = np.random.default_rng(3).integers(0, 256, (5000, 784), np.int16)
    tracemalloc.start()
    try:
        maps = edge_maps(pd.Series(list(images)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(maps) == len(images) and peak_bytes < 3 * images.nbytes
    assert all(
        np.array_equal(maps[i], edge_maps(pd.Series([images[i]]))[0])
        for i in (0, 127, 128, 4999)
    )

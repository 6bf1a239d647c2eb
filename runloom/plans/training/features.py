"""Model inputs: padded token sequences, normalized image arrays and seeded synthetic vectors."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_repeat,
    concat,
    floor,
    isnotnull,
    least,
    lit,
    pandas_udf,
    sequence,
    size,
    transform,
)

from runloom.functions import seeded
from runloom.functions.common import size_or_zero, words
from runloom.operators.external import RetryPolicy, map_batches
from runloom.operators.rows import ensure_parallelism
from runloom.sources.tables import read_table

MAX_TOKENS = 512
PAD_TOKEN = "[PAD]"
TOKENIZER_BATCH = 1000

IMAGE_SIDE = 28
N_PIXELS = IMAGE_SIDE**2
MAX_PIXEL = 255
POOL_SIDE = 4

# Filtering an image uses about 30 times its size in memory, so each task processes its batch in small chunks.
IMAGE_BATCH_SIZE = 128

# A float32 represents this many bits exactly, so a random value below 1 never rounds up to 1.
FLOAT_BITS = 24

# Takes a batch of non-null texts and returns a token list for each.
Tokenizer = Callable[[list[str]], list[list[str]]]


def pad_tokens(
    documents: DataFrame, max_tokens: int, tokenizer: Tokenizer | None = None
) -> DataFrame:
    """Replace ``text`` with tokens padded or truncated to ``max_tokens``, plus an attention mask.

    ``n_tokens`` is the token count before padding or truncation.
    """
    if tokenizer:
        texts = documents.fillna("", "text")
        tokenized_df = map_batches(
            texts,
            "text",
            "tokens",
            "array<string>",
            tokenizer,
            TOKENIZER_BATCH,
            RetryPolicy(attempts=1),
        )
    else:
        tokenized_df = documents.withColumn("tokens", words("text"))
    n_tokens = size("tokens")
    seq_length = least(n_tokens, lit(max_tokens))
    output_cols = {
        "tokens": concat(
            F.slice("tokens", 1, max_tokens),
            array_repeat(lit(PAD_TOKEN), max_tokens - seq_length),
        ),
        "attention_mask": concat(
            array_repeat(lit(1), seq_length),
            array_repeat(lit(0), max_tokens - seq_length),
        ),
        "n_tokens": n_tokens,
        "truncated": n_tokens > max_tokens,
    }
    return tokenized_df.withColumns(output_cols).drop("text")


def tokenize_pad(
    spark: SparkSession,
    data_dir: str,
    max_tokens: int = MAX_TOKENS,
    tokenizer: Tokenizer | None = None,
) -> DataFrame:
    """Tokenize documents into fixed-length sequences with attention masks, splitting into words by default."""
    return pad_tokens(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        max_tokens,
        tokenizer,
    )


def is_complete_image() -> Column:
    """Check that ``pixels`` has exactly ``N_PIXELS`` elements and no nulls."""
    # For a value outside the smallint range, array_contains returns null if any pixel is null and false otherwise.
    return (size_or_zero("pixels") == N_PIXELS) & isnotnull(
        array_contains("pixels", 1 << 16)
    )


def normalize_pixels(pixels: Column) -> Column:
    """Scale pixel values to floats in [0, 1]."""
    return transform(pixels, lambda pixel: (pixel / MAX_PIXEL).cast("float"))


def image_feature_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each well-formed image to a 2D array of floats in [0, 1]."""
    in_range = (array_min("pixels") >= 0) & (array_max("pixels") <= MAX_PIXEL)
    row_starts = sequence(lit(1), lit(N_PIXELS), lit(IMAGE_SIDE))
    pixel_rows = transform(
        row_starts, lambda start: normalize_pixels(F.slice("pixels", start, IMAGE_SIDE))
    )
    images = ensure_parallelism(
        read_table(spark, data_dir, "images").where(is_complete_image() & in_range)
    )
    return images.select("image_id", "split", "label", pixel_rows.alias("features"))


def edge_maps(pixels: Column) -> Column:
    """Apply a fixed convolution and pooling layer so that a linear model can recognize slightly shifted shapes.

    Each image is denoised with a 3 x 3 median filter and its brightness is normalized. The image and its edge maps
    in four directions are then max-pooled over ``POOL_SIDE`` x ``POOL_SIDE`` patches.
    """

    @pandas_udf("array<float>")
    def convolve(batch: pd.Series) -> pd.Series:
        images = batch.to_numpy()
        chunks = (
            images[start : start + IMAGE_BATCH_SIZE]
            for start in range(0, len(images), IMAGE_BATCH_SIZE)
        )
        return pd.Series(
            [
                features
                for chunk in chunks
                for features in _pooled_edges(np.stack(chunk))
            ]
        )

    return convolve(pixels)


def _pooled_edges(pixels: np.ndarray) -> np.ndarray:
    images = pixels.reshape(-1, IMAGE_SIDE, IMAGE_SIDE)
    windows = sliding_window_view(
        np.pad(images, ((0, 0), (1, 1), (1, 1))), (3, 3), axis=(1, 2)
    )
    denoised = np.sort(windows.reshape(*images.shape, 9))[..., 4].astype(np.float32)
    denoised /= np.maximum(denoised.max(axis=(1, 2), keepdims=True), 1)
    grad_y, grad_x = np.gradient(denoised, axis=(1, 2))
    n_patches = IMAGE_SIDE // POOL_SIDE
    feature_maps = np.stack([denoised, grad_y, -grad_y, grad_x, -grad_x], axis=1)
    pooled = feature_maps.reshape(len(images), -1, POOL_SIDE, n_patches, POOL_SIDE).max(
        axis=(2, 4), initial=0
    )
    return pooled.reshape(len(images), -1)


def generate_synthetic_examples(
    keys_df: DataFrame, key: str, n_features: int, n_classes: int, seed: int
) -> DataFrame:
    """Generate a uniform random ``label`` and ``features`` for each ``key``, determined only by the seed and key."""
    features = transform(
        sequence(lit(1), lit(n_features)),
        lambda i: seeded.uniform(seed, key, i, bits=FLOAT_BITS).cast("float"),
    )
    label = floor(seeded.uniform(seed, key, lit("label")) * n_classes).cast("int")
    return ensure_parallelism(keys_df.select(key)).withColumns(
        {"label": label, "n_features": lit(n_features), "features": features}
    )


def synthetic_labeled_vectors(
    spark: SparkSession,
    data_dir: str,
    n_features: int = N_PIXELS,
    n_classes: int = 196,
    seed: int = 42,
) -> DataFrame:
    """Generate a reproducible synthetic dataset with one row per image, for testing distributed training."""
    return generate_synthetic_examples(
        read_table(spark, data_dir, "images"), "image_id", n_features, n_classes, seed
    )

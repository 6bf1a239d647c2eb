"""A convolutional text classifier: hashed word embeddings, filters of several widths, and max pooling.

Kim, "Convolutional neural networks for sentence classification", EMNLP 2014.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from runloom.llm.batches import (
    to_flat_bytes,
    from_flat_bytes,
    logistic,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

STEM_LENGTHS = (3, 5)
BUCKETS_PER_WORD = 2 + len(STEM_LENGTHS)
WINDOWS_AT_ONCE = 1 << 13
EMBEDDING_INIT_SCALE = 0.05

# Initial AdaGrad accumulator value. Gradients far below its square root, such as a rare word's, cause small updates.
OPTIMIZER_EPSILON = 1e-7


@dataclass(frozen=True)
class NetworkConfig:
    """Network architecture and training hyperparameters.

    ``n_filters`` is per filter width. Training runs for ``epochs`` epochs, or longer if needed to reach
    ``min_steps``. Buckets that occur in fewer than ``min_documents`` examples keep a zero embedding.
    """

    bucket_bits: int = 19
    dimensions: int = 12
    widths: Sequence[int] = (1, 2, 3)
    n_filters: int = 8
    epochs: int = 2
    min_steps: int = 400
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.1
    weight_decay: float = 0.003
    word_dropout: float = 0.15
    min_documents: int = 2
    seed: int = 0


def hash_words(
    texts: pa.Array, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash buckets per distinct word, the vocabulary index per token, and the word count per text.

    Each lowercased word is hashed into two buckets, so a single collision cannot make two words indistinguishable.
    The remaining buckets hash its prefixes, so inflections unseen in training share features with their stem. Stems
    use the upper half of the bucket range. Punctuation is treated as a word separator.
    """
    data, offsets = to_flat_bytes(texts)
    punct_to_space = np.frombuffer(
        bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation)),
        np.uint8,
    )
    words = split_words(from_flat_bytes(punct_to_space[data], offsets, pa.string()))
    lowercased = pc.utf8_lower(words.vocabulary)
    forms = [
        lowercased,
        *(pc.utf8_slice_codeunits(lowercased, 0, length) for length in STEM_LENGTHS),
    ]
    word_hash, *stem_hashes = (
        np.fromiter(
            map(xxhash.xxh64_intdigest, form.cast(pa.binary()).to_numpy(False)),
            np.uint64,
        )
        for form in forms
    )
    half = 1 << bucket_bits - 1
    buckets = np.column_stack(
        [
            word_hash % half,
            (word_hash >> 32) % half,
            *(half + h % half for h in stem_hashes),
        ]
    )
    return buckets.astype(np.int32), words.codes, words.counts


def embed(table: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Compute each word's embedding by summing the ``table`` rows of its buckets."""
    return sum(table.take(column, axis=0) for column in buckets.T)


@dataclass
class Network:
    """CNN weights. Each column of ``filters`` is one filter, zero-padded to the maximum filter width."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        buckets, codes, counts = hash_words(
            texts, len(self.embeddings).bit_length() - 1
        )
        windows, starts = self.windows(
            embed(self.embeddings, buckets).take(codes, axis=0), counts
        )
        pooled = np.full((len(texts), len(self.output)), -np.inf)
        for offset in range(0, len(windows), WINDOWS_AT_ONCE):
            responses = (
                self.filters.T @ windows[offset : offset + WINDOWS_AT_ONCE].copy().T
            )
            rows = slice(
                starts.searchsorted(offset, side="right") - 1,
                starts.searchsorted(offset + WINDOWS_AT_ONCE),
            )
            batch_max = np.maximum.reduceat(
                responses, (starts[rows] - offset).clip(0), axis=1
            )
            pooled[rows] = np.maximum(pooled[rows], batch_max.T)
        return pa.array(
            logistic(
                np.maximum(pooled + self.filter_bias, 0) @ self.output
                + self.output_bias
            )
        )

    def windows(
        self, vectors: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a view of all sliding windows and the index of each text's first window.

        Texts are separated by zero padding. Each text gets every window that overlaps it, then one all-zero window.
        """
        dimensions = self.embeddings.shape[1]
        width = len(self.filters) // dimensions
        offsets = lengths_to_offsets(counts + width)
        padded = np.zeros((offsets[-1] + width - 1, dimensions), np.float32)
        padded[concat_ranges(offsets[:-1] + width - 1, counts)] = vectors
        return (
            np.lib.stride_tricks.sliding_window_view(padded.ravel(), len(self.filters))[
                ::dimensions
            ],
            offsets[:-1],
        )


def train_network(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    shape: NetworkConfig = NetworkConfig(),
) -> Network:
    """Minimise log loss on texts encoded as word hash buckets, using Adam for layers and AdaGrad for embeddings.

    Weights are randomly initialised. Max pooling backpropagates to only a few words per text, so finding the
    informative ones would take many epochs. Pooling is therefore annealed from a soft to a hard maximum over the first
    half of training.
    """
    rng = np.random.default_rng(shape.seed)
    widths = np.repeat(shape.widths, shape.n_filters)
    filter_mask = (
        np.arange(max(shape.widths) * shape.dimensions)[:, None]
        < widths * shape.dimensions
    )
    doc_freq = np.zeros(1 << shape.bucket_bits, np.int32)
    for buckets in examples:
        doc_freq[buckets.ravel()] += 1
    is_trainable = doc_freq >= shape.min_documents
    network = Network(
        np.zeros((len(is_trainable), shape.dimensions), np.float32),
        (
            rng.normal(0, (widths * shape.dimensions) ** -0.5, filter_mask.shape)
            * filter_mask
        ).astype(np.float32),
        *(np.zeros(size, np.float32) for size in (len(widths), len(widths), 1)),
    )
    network.output_bias += np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    if len(set(labels)) < 2:
        return network
    network.embeddings[is_trainable] = rng.normal(
        0, EMBEDDING_INIT_SCALE, (is_trainable.sum(), shape.dimensions)
    )
    network.output += 0.1

    params = (network.filters, network.filter_bias, network.output, network.output_bias)
    moments = [np.zeros((2, *param.shape)) for param in params]
    grad_sq_sums = np.where(is_trainable, OPTIMIZER_EPSILON, np.inf)
    n_steps = max(
        shape.min_steps, math.ceil(shape.epochs * len(examples) / shape.batch_size)
    )
    for step in range(1, n_steps + 1):
        batch = rng.choice(
            len(examples), min(shape.batch_size, len(examples)), replace=False
        )
        texts = [
            examples[i][rng.random(len(examples[i])) >= shape.word_dropout]
            for i in batch
        ]
        grads, bucket_ids, bucket_grads = loss_gradients(
            network, texts, labels[batch], max(0.0, 1 - 2 * step / n_steps)
        )
        grads[0] *= filter_mask
        grad_sq_sums[bucket_ids] += np.square(bucket_grads).mean(axis=1)
        network.embeddings[bucket_ids] -= (
            shape.embedding_rate
            * bucket_grads
            / np.sqrt(grad_sq_sums[bucket_ids, None])
        )
        learning_rate = shape.learning_rate * min(1.0, 2 * (1 - (step - 1) / n_steps))
        for param, grad, (exp_avg, exp_avg_sq) in zip(params, grads, moments):
            grad += shape.weight_decay * param
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            param -= (
                learning_rate
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
    return network


def loss_gradients(
    network: Network,
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    temperature: float = 0.0,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the mean log loss gradients for the four dense parameters, the active bucket ids, and their gradients.

    With a ``temperature`` t above 0, a text's filter responses r are pooled as ``t * log(mean(exp(r / t)))``.
    """
    buckets = np.concatenate(texts)
    counts = np.array(list(map(len, texts)))
    windows, starts = network.windows(embed(network.embeddings, buckets), counts)
    windows, sizes = windows.copy(), np.diff(starts, append=len(windows))
    responses = network.filters.T @ windows.T
    pooled = np.maximum.reduceat(responses, starts, axis=1)
    responses -= pooled.repeat(sizes, axis=1)
    pool_weights = (
        np.exp((responses / temperature).clip(-30))
        if temperature
        else (responses == 0).astype(np.float32)
    )
    weight_sums = np.add.reduceat(pool_weights, starts, axis=1)
    hidden = np.maximum(
        (pooled + temperature * np.log(weight_sums / sizes)).T + network.filter_bias, 0
    )
    logit_grads = (
        logistic(hidden @ network.output + network.output_bias) - labels
    ) / len(labels)
    pooled_grads = logit_grads[:, None] * network.output * (hidden > 0)
    pool_weights *= (
        (pooled_grads.T / weight_sums).astype(np.float32).repeat(sizes, axis=1)
    )
    grads = [
        (pool_weights @ windows).T,
        pooled_grads.sum(axis=0),
        logit_grads @ hidden,
        logit_grads.sum()[None],
    ]

    window_grads = (network.filters @ pool_weights).reshape(
        -1, network.embeddings.shape[1], len(windows)
    )
    position_grads = sum(
        np.roll(grad, -shift, axis=1) for shift, grad in enumerate(window_grads[::-1])
    )
    word_grads = position_grads.take(concat_ranges(starts, counts), axis=1)
    has_grad = word_grads.any(axis=0)
    encoded_buckets = pa.array(buckets[has_grad].T.ravel()).dictionary_encode()
    bucket_idx = encoded_buckets.indices.to_numpy().astype(np.intp)
    bucket_grads = [
        np.bincount(bucket_idx, np.tile(grad[has_grad], BUCKETS_PER_WORD))
        for grad in word_grads
    ]
    return grads, encoded_buckets.dictionary.to_numpy(), np.column_stack(bucket_grads)

"""Helpers for the work that tasks do on Arrow batches of texts."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20


class TokenizedTexts(NamedTuple):
    """The words of some texts, in order: ``codes`` index ``vocabulary``, and ``counts`` has each text's share."""

    codes: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts, none of them null, at ASCII white space."""
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    is_word = byte_lengths(flat) > 0
    counts = np.diff(lengths_to_offsets(is_word)[parts.offsets.to_numpy()])
    encoded = flat.filter(is_word).dictionary_encode()
    return TokenizedTexts(encoded.indices.to_numpy(), encoded.dictionary, counts)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def to_flat_bytes(texts: pa.Array, padding: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, followed by ``padding`` zeros, and the offsets of the texts in it."""
    joined = b"".join(
        [*texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False), bytes(padding)]
    )
    return np.frombuffer(joined, np.uint8), lengths_to_offsets(byte_lengths(texts))


def from_flat_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The inverse of ``flat_bytes``, giving an array of strings or of binary values."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``start, ..., start + length - 1``, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before; the first does."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def slice_by_size(sizes: np.ndarray, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut rows into consecutive slices. A slice holds whole rows, and exceeds ``size`` by its last row at most."""
    cuts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // size)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*cuts, len(sizes)]))


def map_texts(
    texts: Column,
    function: Callable[[pa.Array], pa.Array],
    returns: str,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``function`` to whole texts in slices of about ``size`` bytes, which bounds its working memory."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in slice_by_size(byte_lengths(batch), size):
                yield function(batch[rows])

    return arrow_udf(apply, returns)(texts)


def logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -values))

"""Inverted index of a corpus, stored as a table with one row per segment and term.

A segment is a few megabytes of documents read by a single task, so building the index shuffles no text, and the
posting list of even the most frequent term fits in one row.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from runloom.llm.batches import (
    TokenizedTexts,
    byte_lengths,
    to_flat_bytes,
    from_flat_bytes,
    map_texts,
    lengths_to_offsets,
    slice_by_size,
    split_words,
)
from runloom.llm.common import sanitize_utf8, stored
from runloom.operators.rows import ensure_parallelism

INDEX_SCHEMA = (
    "segment long, term string, n_documents long, n_occurrences long, postings binary"
)
SEGMENT_BYTES = 8 << 20

# A posting references a document by its segment-local number.
POSTING_DTYPE = np.dtype([("number", "<i4"), ("count", "<i4")])

# Sentinel term that cannot occur in any text. Its row lists a segment's documents, ordered by document number.
DIRECTORY_TERM = ""
DIRECTORY_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("length", "<i8")])

# Byte translation table: lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
TERM_BYTE_MAP = np.arange(256, dtype=np.uint8)
TERM_BYTE_MAP[:128] = [
    ord(char.lower() if char.isalnum() else " ") for char in map(chr, range(128))
]


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build and materialise a full-text index with ``INDEX_SCHEMA`` that can be reused across searches.

    A term is a maximal run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Rows with a null id
    or no terms, such as null or empty text, are skipped. Duplicate rows are indexed as separate documents.
    Other columns are ignored, and empty input returns an empty index.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in slice_by_size(byte_lengths(batch["text"]), segment_bytes)
        )
        for segment_id, chunk in enumerate(
            chunks, TaskContext.get().partitionId() << 32
        ):
            yield from _build_segment(
                segment_id, chunk["doc_id"].to_numpy(), _split_terms(chunk["text"])
            )

    texts_df = docs.select(
        col("doc_id").cast("long"), sanitize_utf8(col("text")).alias("text")
    )
    return stored(
        ensure_parallelism(texts_df.filter(isnotnull("doc_id"))).mapInArrow(
            index_partition, INDEX_SCHEMA
        )
    )


def extract_terms(text: Column) -> Column:
    """Tokenize text into index terms, preserving order and duplicates."""

    def tokenize(texts: pa.Array) -> pa.Array:
        terms = _split_terms(texts)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(terms.counts), terms.vocabulary.take(terms.codes)
        )

    return map_texts(sanitize_utf8(text), tokenize, "array<string>")


def _split_terms(texts: pa.Array) -> TokenizedTexts:
    data, offsets = to_flat_bytes(texts)
    return split_words(from_flat_bytes(TERM_BYTE_MAP[data], offsets, pa.string()))


def _build_segment(
    segment_id: int, doc_ids: np.ndarray, terms: TokenizedTexts
) -> Iterator[pa.RecordBatch]:
    """Yield a segment's document directory, followed by its posting lists."""

    def build_batch(
        vocabulary: pa.Array,
        doc_counts: np.ndarray,
        occurrences: np.ndarray,
        records: np.ndarray,
    ) -> pa.RecordBatch:
        packed = from_flat_bytes(
            records.view(np.uint8),
            lengths_to_offsets(doc_counts) * records.itemsize,
            pa.binary(),
        )
        columns = {
            "term": vocabulary,
            "n_documents": doc_counts,
            "n_occurrences": occurrences,
            "postings": packed,
        }
        return pa.record_batch(
            {"segment": np.full(len(vocabulary), segment_id), **columns}
        )

    if not len(terms.codes):
        return
    entries = np.rec.fromarrays([doc_ids, terms.counts], dtype=DIRECTORY_ENTRY_DTYPE)[
        terms.counts > 0
    ]
    yield build_batch(
        pa.array([DIRECTORY_TERM]),
        np.array([len(entries)]),
        np.array([len(terms.codes)]),
        entries,
    )
    doc_numbers = np.repeat(np.arange(len(entries)), entries["length"])
    term_doc_keys, term_freqs = np.unique(
        terms.codes.astype(np.int64) << 32 | doc_numbers, return_counts=True
    )
    postings = np.rec.fromarrays(
        [term_doc_keys & 0xFFFFFFFF, term_freqs], dtype=POSTING_DTYPE
    )
    yield build_batch(
        terms.vocabulary,
        np.bincount(term_doc_keys >> 32),
        np.bincount(terms.codes),
        postings,
    )

"""Byte-pair encoding (BPE) and decoding of a corpus, using a precomputed lexicon of frequent words.

Frequent words are encoded once and compiled into a transducer that every executor memory-maps. All other words are
encoded on the fly with the merge rules. The lexicon affects only encoding speed, never the output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, octet_length, zeroifnull

from runloom.llm.batches import (
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
    split_words,
)
from runloom.llm.common import sanitize_utf8, stored
from runloom.llm.merges import MergeRules
from runloom.llm.transducer import Transducer, compile_transducer
from runloom.operators.rows import ensure_parallelism
from runloom.sources.scratch import distribute_file

MAX_WORD_BYTES = 48

# Sets a minimum corpus frequency for lexicon candidates, so there are at most this many per lexicon slot.
CANDIDATES_PER_SLOT = 50

# Larger batches mean fewer repeated lookups of the same word.
ENCODE_BATCH_BYTES = 4 << 20
DECODE_BATCH_IDS = 1 << 18
LEXICON_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class Encoder:
    """BPE encoder holding the merge rules and the ``SparkFiles`` name of the lexicon."""

    rules: MergeRules
    lexicon_file: str

    def encode(self, text: Column) -> Column:
        """Encode ``text`` as token ids, matching the ``tokenizers`` library without added tokens or truncation.

        Null, empty or blank text produces no ids. A special token's string is encoded as its id.
        """
        return map_texts(
            sanitize_utf8(text), self._encode, "array<int>", ENCODE_BATCH_BYTES
        )

    def round_trip(self, text: Column) -> Column:
        """Return the encoded ``ids`` and their ``decoded`` text, using one Python worker per task instead of two."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts)
            decoded = pa.concat_arrays(list(_decode(ids, self.rules.tokens)))
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return map_texts(
            sanitize_utf8(text),
            encode_and_decode,
            "struct<ids: array<int>, decoded: string>",
            ENCODE_BATCH_BYTES,
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        in_lexicon, lengths, lexicon_ids = Transducer(
            SparkFiles.get(self.lexicon_file)
        ).look_up(words.vocabulary)
        starts = lengths_to_offsets(lengths)[:-1]
        lengths[~in_lexicon], merged_ids = self.rules.encode_words(
            words.vocabulary.filter(~in_lexicon).to_numpy(False)
        )
        starts[~in_lexicon] = (
            len(lexicon_ids) + lengths_to_offsets(lengths[~in_lexicon])[:-1]
        )
        starts = starts[words.codes]
        lengths = lengths[words.codes]
        ids = np.concatenate([lexicon_ids, merged_ids], dtype=np.int32)[
            concat_ranges(starts, lengths)
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths)[lengths_to_offsets(words.counts)], ids
        )


def build_encoder(
    docs: DataFrame, rules: MergeRules, lexicon_words: int = 200_000, min_count: int = 4
) -> Encoder:
    """Build an encoder whose lexicon holds the ``lexicon_words`` most frequent words in ``docs``.

    Ties are broken lexicographically, and duplicate rows are all counted. Null texts contribute no words. Empty input
    produces an empty lexicon, so every word falls back to the merge rules. Only the ``text`` column is read.
    """
    counts = (
        ensure_parallelism(docs)
        .select(sanitize_utf8(col("text")).alias("text"))
        .mapInArrow(_count_words, "word string, n long")
    )
    totals = (
        counts.filter(octet_length("word") <= MAX_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    eligible = stored(totals.filter(col("n") >= min_count))
    n_occurrences = eligible.agg(zeroifnull(F.sum("n"))).first()[0]
    candidates = eligible.filter(
        col("n") >= n_occurrences / max(1, CANDIDATES_PER_SLOT * lexicon_words)
    )
    top_words = stored(candidates.orderBy(desc("n"), "word").limit(lexicon_words))
    lexicon = compile_transducer(
        _build_lexicon_entries(top_words.toArrow()["word"].to_pylist(), rules)
    )
    return Encoder(rules, distribute_file(docs.sparkSession, lexicon, ".npy"))


def decode(ids: Column, rules: MergeRules) -> Column:
    """Decode ids to space-separated tokens, matching the ``tokenizers`` library when no decoder is configured.

    Special tokens are preserved. Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    tokens = rules.tokens

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from _decode(batch, tokens)

    return arrow_udf(apply, "string")(ids)


def _decode(ids: pa.Array, tokens: pa.Array) -> Iterator[pa.Array]:
    lengths = ids.value_lengths().fill_null(0).to_numpy()
    for rows in slice_by_size(lengths, DECODE_BATCH_IDS):
        flat_ids = ids[rows].flatten().fill_null(-1).to_numpy()
        flat_tokens = tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens)))
        )
        offsets = lengths_to_offsets(flat_tokens.is_valid().to_numpy(False))[
            lengths_to_offsets(lengths[rows])
        ]
        yield pc.binary_join(
            pa.ListArray.from_arrays(offsets, flat_tokens.drop_null()), " "
        )


def _build_lexicon_entries(
    words: list[str], rules: MergeRules
) -> dict[bytes, tuple[int, ...]]:
    entries = {}
    for batch in batched(words, LEXICON_BATCH_SIZE):
        lengths, ids = rules.encode_words(batch)
        encoded = pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids).to_pylist()
        entries |= {
            word.encode(): tuple(token_ids) for word, token_ids in zip(batch, encoded)
        }
    return entries


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = split_words(batch["text"])
        yield pa.record_batch({"word": words.vocabulary, "n": np.bincount(words.codes)})

"""Score texts with an n-gram model trained on the same corpus, evaluated as a weighted backoff automaton.

N-grams are not pruned, so the full automaton is as large as the corpus and is never materialised. Instead:

1. The documents are split into *blocks* of bounded size.
2. Each block sends its distinct n-grams and their local training counts to the shards that own them, so a frequent
   n-gram is sent only once per block. The shards aggregate the counts and respond with corpus-wide totals. If there
   are too many blocks for each to query every shard, requests are pre-aggregated in a tree of *relays*.
3. Each block uses the responses to build and traverse the part of the automaton reachable from its texts.

The model uses MacKay-Peto smoothing: given a history ``h``, a word has probability
``(c(h w) + a P(w | shorter h)) / (c(h) + a)``. The weight ``a`` represents the number of distinct words that follow
``h``, as in Witten-Bell smoothing, and is estimated from ``c(h)`` by Heaps' law. Unigrams use additive smoothing of
0.5, with one extra entry for all out-of-vocabulary words. Words and n-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from runloom.llm.backoff import (
    END,
    BackoffAutomaton,
    Ngrams,
    Smoothing,
    UnigramStats,
    find_ngrams,
)
from runloom.llm.batches import (
    byte_lengths,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
    split_words,
    run_start_mask,
)
from runloom.llm.common import (
    pack_passthrough_columns,
    passing_tables,
    stored,
    text_or_empty,
    unpack_passthrough_columns,
)
from runloom.operators.rows import ensure_parallelism, union_all

BLOCK_SCHEMA = (
    "is_training array<boolean>, tokens binary, hashes binary, n_training long"
)
REQUEST_SCHEMA = "shard int, block long, hashes binary, counts binary"
RESPONSE_SCHEMA = "shard int, block long, counts binary, n_seen long"
SCORES_SCHEMA = (
    "held_out boolean, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class Block:
    """A batch of tokenised documents, each terminated by ``END``, with the hash of every token code."""

    tokens: np.ndarray
    hashes: np.ndarray
    is_training: np.ndarray

    @classmethod
    def unpack(cls, table: pa.Table | pa.RecordBatch, row: int) -> "Block":
        tokens = _unpack(table["tokens"][row], np.int32)
        hashes = _unpack(table["hashes"][row], np.uint64)
        return cls(
            tokens,
            hashes,
            table["is_training"][row].values.to_numpy(zero_copy_only=False),
        )

    def lengths(self) -> np.ndarray:
        return np.diff(np.flatnonzero(self.tokens == END), prepend=-1)


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = 4 << 20,
    fan_in: int = 512,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Train on the documents where ``is_training`` is true, then score every document.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Returns, per input row,
    the ``keep`` columns, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (unigram log10 probability) and ``score`` (log10 probability under the automaton).

    A null or empty text consists of the end token only. Long texts are not truncated and get their own block if
    needed. A null ``is_training`` means held out. Duplicate rows are each counted and scored. Without training
    documents every token is out of vocabulary and both scores are 0. Empty input returns an empty result. Output
    columns overwrite ``keep`` columns of the same name.
    """
    if order < 2 or fan_in < 2:
        raise ValueError("the order and the fan-in must be 2 at least")
    training_flag = is_training.eqNullSafe(True).alias("is_training")
    texts_df = ensure_parallelism(docs).select(
        pack_passthrough_columns(keep), training_flag, text_or_empty().alias("text")
    )
    row_type = texts_df.schema["row"].dataType
    packed_df = texts_df.mapInArrow(
        partial(_pack_blocks, size=block_bytes),
        _prepend_field("rows", ArrayType(row_type), BLOCK_SCHEMA),
    )
    blocks_df = stored(packed_df.withColumn("block", monotonically_increasing_id()))
    n_blocks, n_training = blocks_df.agg(
        count("*"), zeroifnull(F.sum("n_training"))
    ).first()

    response_dfs, n_seen = zip(
        *(
            _count_corpus_ngrams(blocks_df, length, n_blocks, fan_in)
            for length in range(1, order + 1)
        )
    )
    unigram_stats = UnigramStats(n_training, n_seen[0])

    counts_df = union_all(
        df.withColumn("length", lit(length))
        for length, df in enumerate(response_dfs, 1)
    )
    scored_df = (
        blocks_df.groupBy("block")
        .cogroup(counts_df.groupBy("block"))
        .applyInArrow(
            lambda block, responses: _score_block(
                block, responses, order, unigram_stats, smoothing
            ),
            _prepend_field("row", row_type, SCORES_SCHEMA),
        )
        .withColumn("train_tokens", lit(n_training).cast("long"))
    )
    return unpack_passthrough_columns(
        scored_df,
        ["held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
    )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Tokenise documents and pack them into blocks of up to roughly ``size`` bytes of text, one row per block."""
    for batch in batches:
        doc_sizes = byte_lengths(batch["text"]) + 1
        target_size = math.ceil(doc_sizes.sum() / max(1, round(doc_sizes.sum() / size)))
        for row_slice in slice_by_size(doc_sizes, target_size):
            chunk = batch[row_slice]
            words = split_words(pc.ascii_lower(chunk["text"]))
            tokens = np.full(len(words.codes) + len(chunk), END, np.int32)
            tokens[
                concat_ranges(lengths_to_offsets(words.counts + 1)[:-1], words.counts)
            ] = (words.codes + 1)
            vocab_bytes = [
                b"",
                *words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False),
            ]
            is_training = chunk["is_training"].to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "rows": pa.ListArray.from_arrays([0, len(chunk)], chunk["row"]),
                    "is_training": [is_training],
                    "tokens": [_pack(tokens)],
                    "hashes": [
                        _pack(
                            np.fromiter(
                                map(xxhash.xxh64_intdigest, vocab_bytes), np.uint64
                            )
                        )
                    ],
                    "n_training": [(words.counts + 1)[is_training].sum()],
                }
            )


def _count_corpus_ngrams(
    blocks_df: DataFrame, length: int, n_blocks: int, fan_in: int
) -> tuple[DataFrame, int]:
    """Return corpus-wide counts for each block's n-grams of ``length``, and the distinct count seen in training."""
    n_shards = max(1, min(n_blocks, fan_in))
    requests = blocks_df.drop("rows").mapInArrow(
        partial(_build_block_requests, length=length, n_shards=n_shards), REQUEST_SCHEMA
    )
    return _resolve_count_requests(requests, n_shards, n_blocks, fan_in)


def _resolve_count_requests(
    requests: DataFrame, n_shards: int, n_senders: int, fan_in: int
) -> tuple[DataFrame, int]:
    """Return the total counts for each request's hashes, and the number of distinct hashes with a non-zero total.

    Each shard receives requests from ``n_senders`` senders. If that exceeds ``fan_in``, relays each merge about
    ``fan_in`` requests and forward them to finer-grained shards. This limits every task to about one block's worth of
    n-grams, regardless of corpus size.
    """
    if n_senders <= fan_in:
        shard_groups = requests.repartitionById(n_shards, "shard").groupBy("shard")
        responses_df = stored(
            shard_groups.applyInArrow(
                lambda group: _build_responses(group), RESPONSE_SCHEMA
            )
        )
        shard_counts_df = responses_df.groupBy("shard").agg(
            F.max("n_seen").alias("n_seen")
        )
        return responses_df, shard_counts_df.agg(zeroifnull(F.sum("n_seen"))).first()[0]

    n_relays = math.ceil(n_senders / fan_in)
    n_finer_shards = n_shards * min(n_relays, fan_in)

    def forward_requests(group: pa.Table) -> pa.Table:
        hashes, counts, _ = _merge(group)
        return pa.table(
            _build_shard_requests(group["relay"][0], hashes, counts, n_finer_shards)
        )

    with passing_tables(requests.sparkSession) as persist_result:
        relay_id = col("shard").cast("long") * n_relays + pmod(
            xxhash64("block"), lit(n_relays)
        )
        relay_groups = stored(requests.withColumn("relay", relay_id)).groupBy("relay")
        totals_df, n_seen = _resolve_count_requests(
            relay_groups.applyInArrow(forward_requests, REQUEST_SCHEMA),
            n_finer_shards,
            n_relays,
            fan_in,
        )
        return (
            persist_result(
                relay_groups.cogroup(totals_df.groupBy("block")).applyInArrow(
                    _build_responses, RESPONSE_SCHEMA
                )
            ),
            n_seen,
        )


def _build_block_requests(
    batches: Iterator[pa.RecordBatch], length: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield shard requests containing each block's distinct n-grams and local training counts."""
    for batch in batches:
        for row in range(len(batch)):
            block = Block.unpack(batch, row)
            ngrams = find_ngrams(block.tokens, block.hashes, length)
            training_mask = ngrams.in_document & np.repeat(
                block.is_training, block.lengths()
            )
            counts = np.bincount(
                ngrams.ending_at[training_mask], minlength=len(ngrams.hashes)
            )
            yield _build_shard_requests(
                batch["block"][row], ngrams.hashes, counts, n_shards
            )


def _build_shard_requests(
    sender: pa.Scalar, hashes: np.ndarray, counts: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Range-partition sorted hashes and their counts into one request per shard."""
    shard_ids = ((hashes >> 32) * np.uint64(n_shards) >> 32).astype(np.int32)
    shard_starts = np.flatnonzero(run_start_mask(shard_ids))
    return pa.record_batch(
        {
            "shard": shard_ids[shard_starts],
            "block": pa.repeat(sender, len(shard_starts)),
            "hashes": list(map(_pack, np.split(hashes, shard_starts[1:]))),
            "counts": list(map(_pack, np.split(counts, shard_starts[1:]))),
        }
    )


def _merge(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct hashes across requests, their summed counts, and each request's indices into them."""
    request_hashes = [_unpack(blob, np.uint64) for blob in requests["hashes"]]
    hashes = np.concatenate(request_hashes)
    sort_order = np.argsort(hashes)
    is_first = run_start_mask(hashes[sort_order])
    inverse_indices = np.empty(len(sort_order), np.int64)
    inverse_indices[sort_order] = np.cumsum(is_first) - 1
    counts = np.add.reduceat(
        _concat_counts(requests)[sort_order], np.flatnonzero(is_first)
    )
    return (
        hashes[sort_order[is_first]],
        counts,
        np.split(inverse_indices, np.cumsum(list(map(len, request_hashes)))[:-1]),
    )


def _build_responses(
    requests: pa.Table, from_finer_shards: pa.Table | None = None
) -> pa.Table:
    """Build one response per request from the summed counts or, at a relay, from the finer shards' totals."""
    _, local_sums, request_indices = _merge(requests)
    totals = (
        local_sums
        if from_finer_shards is None
        else _concat_counts(from_finer_shards.sort_by("shard"))
    )
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            "counts": [_pack(totals[indices]) for indices in request_indices],
            "n_seen": np.full(len(request_indices), np.count_nonzero(totals)),
        }
    )


def _concat_counts(messages: pa.Table) -> np.ndarray:
    return np.concatenate([_unpack(blob, np.int64) for blob in messages["counts"]])


def _score_block(
    packed_block: pa.Table,
    responses: pa.Table,
    order: int,
    unigram_stats: UnigramStats,
    smoothing: Smoothing,
) -> pa.Table:
    block = Block.unpack(packed_block, 0)

    def build_level(length: int) -> tuple[Ngrams, np.ndarray]:
        counts = _concat_counts(
            responses.filter(pc.field("length") == length).sort_by("shard")
        )
        return find_ngrams(block.tokens, block.hashes, length), counts

    levels = [build_level(length) for length in range(1, order + 1)]
    unigrams, unigram_counts = levels[0]
    log_probs = BackoffAutomaton.build(
        block.tokens, levels, unigram_stats, smoothing
    ).walk(block.tokens)
    lengths = block.lengths()
    sum_per_document = partial(
        np.add.reduceat, indices=lengths_to_offsets(lengths)[:-1]
    )
    return pa.table(
        {
            "row": packed_block["rows"][0].values,
            "held_out": ~block.is_training,
            "n_tokens": lengths,
            "n_known": sum_per_document(
                (unigram_counts > 0)[unigrams.ending_at], dtype=np.int64
            ),
            "base_score": sum_per_document(
                np.log10(unigram_stats.probability(unigram_counts))[unigrams.ending_at]
            ),
            "score": sum_per_document(log_probs),
        }
    )


def _prepend_field(name: str, data_type: DataType, schema_ddl: str) -> StructType:
    return StructType([StructField(name, data_type), *StructType.fromDDL(schema_ddl)])


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress a numeric array. Grouping bytes by significance helps compress small or sorted values."""
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def _unpack(blob: pa.BinaryScalar, dtype: type) -> np.ndarray:
    byte_planes = np.frombuffer(
        zstandard.decompress(blob.as_buffer()), np.uint8
    ).reshape(np.dtype(dtype).itemsize, -1)
    return np.stack(byte_planes, axis=1).view(dtype).ravel()

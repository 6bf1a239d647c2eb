"""Exact substring deduplication across the corpus, using a suffix array built block by block.

A *window* is ``min_bytes`` consecutive bytes of a text, i.e. the prefix of a suffix. Its *anchor* (minimizer) is the
smallest hash of its fixed-length substrings. Equal windows have equal anchors, so partitioning suffixes by anchor puts
all equal windows in one block. Consecutive windows usually share an anchor; such a *run* is shuffled as one *chunk* of
text (the ``piece`` column).

1. Find the runs of windows by anchor. A window whose anchor occurs once in the corpus cannot have a duplicate.
2. Extract the chunks of the remaining *candidate* runs and deduplicate them, keeping the earliest.
3. Sort the suffixes of each block. Equal windows become adjacent, and the earliest is the first occurrence.
4. Remove the bytes of all candidate windows that are not first occurrences.

Hashes are only used for partitioning. Windows are compared byte for byte.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    inline,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from runloom.llm.batches import (
    byte_lengths,
    to_flat_bytes,
    from_flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
    run_start_mask,
)
from runloom.llm.common import (
    pack_passthrough_columns,
    document_key,
    evaluate_once,
    passing_tables,
    stored,
    text_or_empty,
    unpack_passthrough_columns,
)
from runloom.llm.suffix_array import SuffixSorter
from runloom.operators.joins import hot_join
from runloom.operators.rows import ensure_parallelism
from runloom.session import changed_settings, parallelism

DOCUMENT_KEY_COLUMNS = ["_id", "_variant"]
RUN_SCHEMA = "_id long, _variant int, start int, n_windows int"
RESULT_SCHEMA = (
    "struct<kept: binary, removed_spans: array<struct<start: int, end: int>>>"
)

# Number of windows per anchor scan. A substring's position within the scan is packed into the low bits of its hash.
SCAN_WINDOWS = 1 << 15
POSITION_BITS = 20

# In periodic text an anchor recurs every few bytes. Its adjacent runs are merged within intervals of this many windows.
MERGED_WINDOWS = 256

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    block_pieces: int = 20_000,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Remove every ``min_bytes``-byte window that also occurs at a smaller document id or earlier in the same text.

    Returns one row per input row with the ``keep`` columns, ``n_bytes``, ``kept`` (the remaining UTF-8 bytes, possibly
    split mid-character) and ``removed_spans`` (maximal removed ranges, end exclusive). Matches may overlap, never cross
    documents, and are evaluated against the original input. A task sorts about ``block_pieces`` chunks at a time.

    Null or empty texts yield no bytes and no spans; long texts are not truncated. Duplicate rows count as one document,
    and each receives its result. Different texts with the same id are ordered by hash, and null ids sort last. Empty
    input yields an empty result. Other columns are ignored; result columns overwrite ``keep`` columns of the same name.
    """
    if not 8 <= min_bytes <= (1 << POSITION_BITS) - SCAN_WINDOWS:
        raise ValueError(
            f"min_bytes must be between 8 and {(1 << POSITION_BITS) - SCAN_WINDOWS}"
        )
    key_cols = [expr.alias(name) for name, expr in document_key().items()]
    texts = docs.select(
        pack_passthrough_columns(keep),
        *key_cols,
        text_or_empty().cast("binary").alias("text"),
    )
    with changed_settings(
        docs.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        with passing_tables(docs.sparkSession) as persist_result:
            runs = persist_result(
                _group_runs_by_document(
                    _find_shared_runs(texts.drop("row"), min_bytes), "dealt", "anchor"
                )
            )
        with passing_tables(docs.sparkSession) as persist_result:
            chunks = persist_result(
                _extract_chunks(
                    stored(hot_join(texts.drop("row"), runs, DOCUMENT_KEY_COLUMNS)),
                    min_bytes,
                )
            )
        blocks = _assign_blocks(chunks, min_bytes, block_pieces)
        first_occurrences = stored(
            blocks.groupBy("block").applyInArrow(
                lambda block: _find_first_occurrences(block, min_bytes), RUN_SCHEMA
            )
        )

    texts_with_runs = hot_join(texts, runs, DOCUMENT_KEY_COLUMNS, "left")
    texts_with_runs = hot_join(
        texts_with_runs,
        _group_runs_by_document(first_occurrences, "originals"),
        DOCUMENT_KEY_COLUMNS,
        "left",
    )

    def remove_spans(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for text, candidate_runs, first_occurrence_runs in batches:
            for rows in slice_by_size(byte_lengths(text)):
                yield _remove_duplicate_spans(
                    text[rows],
                    candidate_runs[rows],
                    first_occurrence_runs[rows],
                    min_bytes,
                )

    result = texts_with_runs.select(
        "row",
        length("text").cast("long").alias("n_bytes"),
        arrow_udf(remove_spans, RESULT_SCHEMA)("text", "dealt", "originals").alias(
            "cut"
        ),
    )
    return unpack_passthrough_columns(
        result.select("row", "n_bytes", "cut.*"), ["n_bytes", "kept", "removed_spans"]
    )


def _find_shared_runs(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the runs of windows whose anchor occurs more than once.

    An anchor that repeats within a batch is already known to be shared. One of its runs stays unsalted so that runs
    from other batches can match it; the rest are salted to avoid skew from very common passages. Downstream, the anchor
    is only used to assign blocks, so it is rehashed to 32 bits.

    Which runs are salted depends on row order, which may change when a task is retried. The runs are therefore
    materialized before the shuffle; otherwise a run could move to an already completed partition and be lost.
    """
    extract_runs = partial(_extract_anchored_runs, min_bytes=min_bytes)
    runs = stored(
        ensure_parallelism(texts).mapInArrow(
            extract_runs, f"{RUN_SCHEMA}, anchor long, copy int"
        )
    )
    salt = when(col("copy") > 1, F.hash(*DOCUMENT_KEY_COLUMNS, "start")).otherwise(0)
    window_spec = Window.partitionBy("anchor", "salt")
    runs_with_counts = runs.withColumn("salt", salt).withColumn(
        "n_peers", count("*").over(window_spec)
    )
    return runs_with_counts.filter((col("copy") > 0) | (col("n_peers") > 1)).withColumn(
        "anchor", F.hash("anchor")
    )


def _extract_anchored_runs(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield all runs. ``copy`` is 0 if the anchor is unique in its batch, else 1 for one run and 2 for the rest."""
    for batch in batches:
        data, offsets = to_flat_bytes(batch["text"])
        scan_results = [
            _scan(data, offsets, start, min_bytes)
            for start in range(0, len(data) - min_bytes + 1, SCAN_WINDOWS)
        ]
        if not scan_results:
            continue
        row, start, n_windows, anchor, is_merged = map(
            np.concatenate, zip(*scan_results)
        )
        order = np.argsort(anchor)
        group_starts = np.flatnonzero(run_start_mask(anchor[order]))
        group_sizes = np.diff(group_starts, append=len(order))
        copy_rank = np.empty(len(order), np.int32)
        copy_rank[order] = np.minimum(
            concat_ranges(
                ((group_sizes > 1) | is_merged[order[group_starts]]).astype(np.int64),
                group_sizes,
            ),
            2,
        )
        columns = {
            "start": start.astype(np.int32),
            "n_windows": n_windows.astype(np.int32),
            "anchor": anchor,
        }
        yield pa.record_batch(
            {
                **{name: batch[name].take(row) for name in DOCUMENT_KEY_COLUMNS},
                **columns,
                "copy": copy_rank,
            }
        )


def _scan(
    data: np.ndarray, offsets: np.ndarray, scan_start: int, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Scan ``SCAN_WINDOWS`` windows of concatenated texts; return each run's row, start, length, anchor and merged flag."""
    buffer = data[scan_start : scan_start + SCAN_WINDOWS + min_bytes - 1]
    hashes = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,)) * HASH_MULTIPLIER
    width = 8
    while 6 * width <= min_bytes:
        hashes ^= hashes >> 29
        hashes = (hashes[:-width] * HASH_MULTIPLIER + hashes[width:]) * HASH_MULTIPLIER
        width = 2 * width
    minimizers = hashes >> POSITION_BITS << POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    n_substrings, span = min_bytes - width + 1, 1
    while span < n_substrings:
        step = min(span, n_substrings - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step

    is_run_start = run_start_mask(minimizers)
    is_run_start[
        offsets[
            slice(*np.searchsorted(offsets, [scan_start, scan_start + len(minimizers)]))
        ]
        - scan_start
    ] = True
    starts = np.flatnonzero(is_run_start)
    row = np.searchsorted(offsets, scan_start + starts, side="right") - 1
    anchor = hashes[minimizers[starts] & (1 << POSITION_BITS) - 1].view(np.int64)
    group_starts = np.flatnonzero(
        run_start_mask(anchor)
        | run_start_mask(row)
        | run_start_mask(starts // MERGED_WINDOWS)
    )
    is_merged = np.diff(group_starts, append=len(starts)) > 1
    starts, row, anchor = starts[group_starts], row[group_starts], anchor[group_starts]
    n_windows = np.minimum(
        np.diff(starts, append=len(minimizers)),
        offsets[row + 1] - min_bytes + 1 - scan_start - starts,
    )
    return tuple(
        column[n_windows > 0]
        for column in (
            row,
            scan_start + starts - offsets[row],
            n_windows,
            anchor,
            is_merged,
        )
    )


def _group_runs_by_document(
    runs: DataFrame, output_col: str, *extra_cols: str
) -> DataFrame:
    """Collect each document's runs into one array, whose size is bounded by the text length."""
    return runs.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        collect_set(struct("start", "n_windows", *extra_cols)).alias(output_col)
    )


def _extract_chunks(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Extract and deduplicate the bytes of each run.

    Referencing the ``text`` column directly in the lambda would copy the whole text for every run.
    """

    def extract_chunk(text: Column, run: Column) -> Column:
        chunk = substring(text, run.start + 1, run.n_windows + min_bytes - 1)
        return struct(
            run.anchor.alias("anchor"), chunk.alias("piece"), run.start.alias("start")
        )

    chunks = evaluate_once(
        col("text"),
        lambda text: transform("dealt", lambda run: extract_chunk(text, run)),
    )
    return _deduplicate_chunks(texts.select(*DOCUMENT_KEY_COLUMNS, inline(chunks)))


def _deduplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Keep the earliest occurrence of each chunk. Partial aggregation merges any number of copies before the shuffle."""
    deduplicated = chunks.groupBy("anchor", "piece").agg(
        F.min(struct(*DOCUMENT_KEY_COLUMNS, "start")).alias("place")
    )
    return deduplicated.select("anchor", "piece", "place.*")


def _assign_blocks(chunks: DataFrame, min_bytes: int, block_pieces: int) -> DataFrame:
    """Assign each chunk a ``block``. Chunks of skewed anchors are split into windows, each keyed by its own hash."""
    skewed_anchors = stored(
        chunks.groupBy("anchor").count().filter(col("count") > block_pieces)
    )
    if not skewed_anchors.isEmpty():
        chunks_with_counts = hot_join(chunks, skewed_anchors, "anchor", "left")
        windows = (
            chunks_with_counts.filter(col("count").isNotNull())
            .withColumn("skip", explode(sequence(lit(0), length("piece") - min_bytes)))
            .withColumn("piece", substring("piece", col("skip") + 1, min_bytes))
            .withColumns(
                {"anchor": xxhash64("piece"), "start": col("start") + col("skip")}
            )
        )
        chunks = stored(
            chunks_with_counts.filter(col("count").isNull())
            .drop("count")
            .unionByName(_deduplicate_chunks(windows))
        )
    n_tasks = parallelism(chunks.sparkSession)
    n_blocks = max(n_tasks, math.ceil(chunks.count() / block_pieces))
    assigned = chunks.withColumn(
        "block", pmod(xxhash64("anchor"), lit(n_blocks)).cast("int")
    )
    return assigned.repartitionById(n_tasks, "block")


def _find_first_occurrences(block: pa.Table, min_bytes: int) -> pa.Table:
    """Return the first occurrence of each distinct window in a block, grouped into runs."""
    block = block.sort_by(
        [(name, "ascending") for name in (*DOCUMENT_KEY_COLUMNS, "start")]
    )
    data, offsets = to_flat_bytes(block["piece"].combine_chunks())
    sorter = SuffixSorter(data)
    is_first_occurrence = np.zeros(len(data), bool)
    for bucket in sorter.sorted_buckets(
        concat_ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)
    ):
        is_group_start = np.append(
            True, ~sorter.agree(bucket[:-1], bucket[1:], min_bytes)
        )
        is_first_occurrence[
            np.minimum.reduceat(bucket, np.flatnonzero(is_group_start))
        ] = True
    starts, ends = _find_true_runs(is_first_occurrence)
    row = np.searchsorted(offsets, starts, side="right") - 1
    starts_in_doc = block["start"].to_numpy()[row] + starts - offsets[row]
    columns = {
        "start": starts_in_doc.astype(np.int32),
        "n_windows": (ends - starts).astype(np.int32),
    }
    return pa.table(
        {**{name: block[name].take(row) for name in DOCUMENT_KEY_COLUMNS}, **columns}
    )


def _remove_duplicate_spans(
    texts: pa.Array,
    candidate_runs: pa.Array,
    first_occurrence_runs: pa.Array,
    min_bytes: int,
) -> pa.Array:
    """Remove candidate windows that are not first occurrences; return each text's remaining bytes and removed spans."""
    data, offsets = to_flat_bytes(texts)
    is_duplicate = np.zeros(len(data), bool)
    for run_lists, value in ((candidate_runs, True), (first_occurrence_runs, False)):
        runs = run_lists.flatten()
        text_start = np.repeat(offsets[:-1], run_lists.value_lengths().fill_null(0))
        is_duplicate[
            concat_ranges(
                text_start + runs.field("start").to_numpy(),
                runs.field("n_windows").to_numpy(),
            )
        ] = value
    starts, ends = _find_true_runs(is_duplicate)
    ends += min_bytes - 1
    row = np.searchsorted(offsets, starts, side="right") - 1
    is_span_start = run_start_mask(row) | (starts > np.roll(ends, 1))
    starts, ends, row = (
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
        row[is_span_start],
    )

    span_offsets = np.searchsorted(row, np.arange(len(offsets)))
    bounds = [
        (positions - offsets[row]).astype(np.int32) for positions in (starts, ends)
    ]
    spans = pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
    )
    remaining_offsets = offsets - lengths_to_offsets(ends - starts)[span_offsets]
    remaining_bytes = from_flat_bytes(
        np.delete(data, concat_ranges(starts, ends - starts)),
        remaining_offsets,
        pa.binary(),
    )
    return pa.StructArray.from_arrays(
        [remaining_bytes, spans], ["kept", "removed_spans"]
    )


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]

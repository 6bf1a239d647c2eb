"""Batch BM25 search over an inverted index, using integer arithmetic.

Queries are hash-partitioned into blocks and index segments into shards. Each task takes one shard's postings for one
block's terms, converts them to impact lists using corpus-wide statistics, and runs the best position algorithm for
each query. Per-shard top-k lists are combined with a tree merge. Neither side has to fit on one machine.

Robertson and Zaragoza, "The probabilistic relevance framework: BM25 and beyond", 2009.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    explode,
    floor,
    lit,
    log,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from runloom.llm.batches import to_flat_bytes, lengths_to_offsets, run_start_mask
from runloom.llm.best_position import ImpactLists
from runloom.llm.common import stored
from runloom.llm.lexical_index import (
    DIRECTORY_TERM,
    DIRECTORY_ENTRY_DTYPE,
    POSTING_DTYPE,
    extract_terms,
)
from runloom.llm.top_lists import HIT_TYPE, TOP_LISTS_SCHEMA, merge_top_lists
from runloom.operators.joins import hot_join
from runloom.session import parallelism


@dataclass(frozen=True)
class Bm25Params:
    """BM25 term frequency saturation (k1, in tenths) and document length normalisation (b, in percent)."""

    k1_tenths: int = 20
    b_percent: int = 50

    def saturated(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths of the term weight."""
        return 10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)

    def norms(
        self, doc_lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return each document's length norm in percent. The product can overflow 64 bits on a large corpus."""
        relative_lengths = (
            doc_lengths.astype(object) * (self.b_percent * n_documents) // n_terms
        )
        return 100 - self.b_percent + relative_lengths.astype(np.int64)


@dataclass(frozen=True)
class ShardingConfig:
    """Approximate number of ``postings`` and ``query_terms`` per task, and the fan-in of the tree merge."""

    postings: int = 1 << 21
    query_terms: int = 1 << 17
    fan_in: int = 64


def rank_documents(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    bm25: Bm25Params = Bm25Params(),
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return the top ``k`` documents with a positive score for each of the ``queries`` (``item_id``, ``text``).

    The output has ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``; ties are broken by ascending id. Each
    distinct query term counts once, with the IDF weight ``floor(1000 * ln((2N + 2) / (2 * df + 1)))``.

    Queries with a null id, null or empty text, or no matches produce no rows; long text is never truncated. Rows that
    share an id form one query with the union of their terms. Other columns are ignored. The result is empty if either
    the index or the query table is empty.
    """
    totals = (zeroifnull(F.sum(name)) for name in ("n_documents", "n_occurrences"))
    n_documents, n_terms = (
        index.filter(col("term") == DIRECTORY_TERM).agg(*totals).first()
    )

    terms = explode(array_append(extract_terms(col("text")), DIRECTORY_TERM)).alias(
        "term"
    )
    query_terms_df = stored(
        queries.select(col("item_id").cast("long").alias("query_id"), terms)
        .dropna()
        .distinct()
    )
    n_blocks = max(1, math.ceil(query_terms_df.count() / sharding.query_terms))
    query_terms_df = query_terms_df.withColumn(
        "block", pmod(xxhash64("query_id"), lit(n_blocks)).cast("int")
    )

    matched_terms_df = hot_join(
        index.select("term", "n_documents"),
        query_terms_df.select("term").distinct(),
        "term",
    )
    doc_freqs_df = stored(
        matched_terms_df.groupBy("term").agg(F.sum("n_documents").alias("df"))
    )
    idf = floor(1000 * log((2.0 * n_documents + 2) / (2.0 * col("df") + 1))).alias(
        "weight"
    )
    block_terms_df = stored(
        hot_join(
            query_terms_df.select("block", "term").distinct(),
            doc_freqs_df.select("*", idf),
            "term",
        )
    )
    max_block_postings = (
        block_terms_df.groupBy("block")
        .agg(F.sum("df").alias("df"))
        .agg(zeroifnull(F.max("df")))
        .first()[0]
    )
    cores_per_block = index.sparkSession.sparkContext.defaultParallelism / n_blocks
    n_shards = math.ceil(max(max_block_postings / sharding.postings, cores_per_block))
    n_tasks = min(n_blocks * n_shards, parallelism(index.sparkSession))

    def group_by_task(df: DataFrame):
        task_id = (col("block").cast("long") * n_shards + col("shard")) % n_tasks
        # Re-alias the columns to avoid ambiguous references, since both cogroup inputs derive from the queries.
        aliased_df = df.select(
            task_id.cast("int").alias("task"),
            *(col(name).alias(name) for name in df.columns)
        )
        return aliased_df.repartitionById(n_tasks, "task").groupBy(
            "task", "block", "shard"
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, bm25, n_documents, n_terms)

    blocks_df = query_terms_df.withColumn(
        "shard", explode(sequence(lit(0), lit(n_shards - 1)))
    )
    shards_df = hot_join(index.drop("n_occurrences"), block_terms_df.drop("df"), "term")
    shards_df = shards_df.withColumn(
        "shard", pmod(xxhash64("segment"), lit(n_shards)).cast("int")
    )
    shard_hits_df = (
        group_by_task(blocks_df)
        .cogroup(group_by_task(shards_df))
        .applyInArrow(search, TOP_LISTS_SCHEMA)
    )
    ranked_df = merge_top_lists(shard_hits_df, n_shards, k, sharding.fan_in)
    return ranked_df.withColumnsRenamed({"query_id": "item_id", "id": "doc_id"})


def _search_shard(
    block: pa.Table,
    shard: pa.Table,
    k: int,
    bm25: Bm25Params,
    n_documents: int,
    n_terms: int,
) -> pa.Table:
    """Return the top ``k`` hits within one shard for each query in a block."""
    is_directory = pc.field("term") == DIRECTORY_TERM
    directories = shard.filter(is_directory).sort_by("segment")
    shard = shard.filter(~is_directory)
    terms = shard["term"].combine_chunks().dictionary_encode()
    block = (
        block.append_column("list", pc.index_in(block["term"], terms.dictionary))
        .drop_null()
        .sort_by("query_id")
    )
    query_starts = np.flatnonzero(run_start_mask(block["query_id"].to_numpy()))
    queries = block.select(["query_id", "shard"]).take(query_starts)
    if not len(queries):
        return queries.append_column("hits", pa.array([], pa.list_(HIT_TYPE)))

    entries = _unpack_postings(directories, DIRECTORY_ENTRY_DTYPE)
    postings = _unpack_postings(shard, POSTING_DTYPE)
    # Number documents in id order so that ties are broken by ascending id.
    doc_id_order = np.argsort(entries["doc_id"])
    posting_counts = shard["n_documents"].to_numpy()
    segment_ids = directories["segment"].to_numpy()
    segment_offsets = lengths_to_offsets(directories["n_documents"].to_numpy())[
        segment_ids.searchsorted(shard["segment"].to_numpy())
    ]
    doc_indices = np.repeat(segment_offsets, posting_counts) + postings["number"]
    norms = bm25.norms(entries["length"], n_documents, n_terms)
    impacts = bm25.saturated(postings["count"].astype(np.int64), norms[doc_indices])
    impacts *= np.repeat(shard["weight"].to_numpy(), posting_counts)
    impact_lists = ImpactLists(
        np.repeat(terms.indices.to_numpy(), posting_counts),
        np.argsort(doc_id_order)[doc_indices],
        impacts,
    )

    top_docs, scores, _ = zip(
        *(
            impact_lists.top(term_ids, k)
            for term_ids in np.split(block["list"].to_numpy(), query_starts[1:])
        )
    )
    doc_ids = entries["doc_id"][doc_id_order[np.concatenate(top_docs)]]
    hits = pa.StructArray.from_arrays(
        [-np.concatenate(scores), doc_ids], fields=list(HIT_TYPE)
    )
    return queries.append_column(
        "hits", pa.ListArray.from_arrays(lengths_to_offsets([*map(len, scores)]), hits)
    )


def _unpack_postings(table: pa.Table, dtype: np.dtype) -> np.ndarray:
    return to_flat_bytes(table["postings"].combine_chunks())[0].view(dtype)

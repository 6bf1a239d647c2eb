"""Exact top-k search by inner product.

Queries are partitioned into blocks and candidates into shards. Every block is paired with every shard, so both are as
large as a task can hold, to minimize replication. A task multiplies one block by one shard, tile by tile, and keeps
each query's top k hits. The per-shard lists are then merged by tree reduction with a bounded fan-in. Neither side is
broadcast, so both may be of any size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    forall,
    lit,
    pmod,
    raise_error,
    sequence,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from runloom.llm.batches import lengths_to_offsets, concat_ranges
from runloom.llm.common import stored
from runloom.llm.top_lists import HIT_TYPE, TOP_LISTS_SCHEMA, merge_top_lists
from runloom.session import parallelism

MAX_SCORE = 2**63 - 2


@dataclass(frozen=True)
class TilingConfig:
    """Size limits for the tiled search.

    ``queries`` and ``candidates`` are the maximum vectors per tile on each side, ``numbers`` is the target number of
    scalar values per block or shard, and ``fan_in`` is the number of top-k lists merged at once.
    """

    queries: int = 256
    candidates: int = 2048
    numbers: int = 1 << 22
    fan_in: int = 16

    def grid(self, queries: DataFrame, candidates: DataFrame) -> tuple[int, int]:
        """Return the smallest block and shard counts for which each fits in a task.

        If that would leave cores idle, use more shards, down to one tile per shard.
        """
        size_aggs = count("*"), zeroifnull(F.sum(F.size("vector") + 1))
        (_, n_query_values), (n_candidates, n_candidate_values) = (
            queries.agg(*size_aggs).first(),
            candidates.agg(*size_aggs).first(),
        )
        n_blocks = max(1, math.ceil(n_query_values / self.numbers))
        shards_for_parallelism = min(
            queries.sparkSession.sparkContext.defaultParallelism / n_blocks,
            n_candidates / self.candidates,
        )
        return n_blocks, math.ceil(
            max(1, n_candidate_values / self.numbers, shards_for_parallelism)
        )


class Tile(NamedTuple):
    """A batch of vectors stored as matrix rows, sorted by id."""

    ids: np.ndarray
    matrix: np.ndarray


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each component ``x`` of ``embedding`` to ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Rows with a null id, a null vector, or a null, NaN or infinite component are dropped. Rows are deduplicated by id,
    keeping the greatest vector. A component that overflows 64 bits fails the job.
    """
    values = col("embedding").cast("array<double>")
    valid_embeddings = embeddings.filter(
        col("vec_id").isNotNull() & forall(values, lambda x: F.abs(x) < math.inf)
    )
    overflow_error = raise_error(
        "a scaled component does not fit into 64 bits; choose a smaller scale"
    )
    vector = transform(
        values,
        lambda x: when(F.abs(scale * x) < 2.0**63, floor(scale * x)).otherwise(
            overflow_error
        ),
    )
    return stored(
        valid_embeddings.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
            F.max(vector).alias("vector")
        )
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, excluding the candidate with the same id.

    Both inputs must have the output schema of ``quantize``; other columns are ignored. Returns ``query_id``, a
    one-based ``rank``, ``vec_id`` and ``score``, with ties broken by the smaller id. A query with fewer than ``k``
    candidates gets all of them, so the result is empty if either input is empty. Shorter vectors are treated as
    zero-padded. Scores are exact; a score that overflows 64 bits fails the job.
    """
    n_blocks, n_shards = tiling.grid(queries, candidates)
    n_tasks = min(n_blocks * n_shards, parallelism(queries.sparkSession))

    def replicate_and_group(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ):
        partition_id = (
            pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int").alias(partition_col)
        )
        replica_id = explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col)
        # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
        replicated = df.select(
            *(col(name).alias(name) for name in ("vec_id", "vector")),
            partition_id,
            replica_id,
        )
        return replicated.repartition(n_tasks, "block", "shard").groupBy(
            "block", "shard"
        )

    blocks = replicate_and_group(queries, "block", n_blocks, "shard", n_shards)
    shards = replicate_and_group(candidates, "shard", n_shards, "block", n_blocks)
    top_lists = blocks.cogroup(shards).applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, tiling), TOP_LISTS_SCHEMA
    )
    return merge_top_lists(top_lists, n_shards, k, tiling.fan_in).withColumnRenamed(
        "id", "vec_id"
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, tiling: TilingConfig
) -> pa.Table:
    """Return the top ``k`` hits in a shard for each query in a block."""
    candidate_tiles = list(_iter_tiles(shard, tiling.candidates))
    query_tiles = list(_iter_tiles(block, tiling.queries))
    query_ids = pa.chunked_array([tile.ids for tile in query_tiles], pa.int64())
    hits = pa.chunked_array(
        [_compute_top_k_lists(tile, candidate_tiles, k) for tile in query_tiles],
        pa.list_(HIT_TYPE),
    )
    return pa.table(
        {"query_id": query_ids, "shard": block["shard"], "hits": hits}
    ).combine_chunks()


def _iter_tiles(vectors: pa.Table, size: int) -> Iterator[Tile]:
    """Yield tiles of at most ``size`` vectors, bucketed by length so that one long vector does not inflate padding."""
    vectors = vectors.sort_by("vec_id")
    length_buckets = np.frexp(
        vectors["vector"].combine_chunks().value_lengths().to_numpy()
    )[1]
    for bucket in np.unique(length_buckets):
        rows = np.flatnonzero(length_buckets == bucket)
        for start in range(0, len(rows), size):
            batch = vectors.take(rows[start : start + size])
            yield Tile(batch["vec_id"].to_numpy(), _to_padded_matrix(batch["vector"]))


def _compute_top_k_lists(queries: Tile, candidates: Sequence[Tile], k: int) -> pa.Array:
    """Return each query's top ``k`` hits in rank order. Once a list is full, its worst cost prunes later hits."""
    rows = costs = ids = np.empty(0, np.int64)
    max_costs = np.full(len(queries.ids), MAX_SCORE)
    for tile in candidates:
        rows, costs, ids = map(
            np.concatenate,
            zip((rows, costs, ids), _select_tile_hits(queries, tile, max_costs, k)),
        )
        order = np.lexsort((ids, costs, rows))
        counts = np.bincount(rows, minlength=len(max_costs))
        starts = lengths_to_offsets(counts)[:-1]
        is_full = counts >= k
        max_costs[is_full] = costs[order[starts[is_full] + k - 1]]
        top_indices = order[concat_ranges(starts, np.minimum(counts, k))]
        rows = rows[top_indices]
        costs = costs[top_indices]
        ids = ids[top_indices]
    hits = pa.StructArray.from_arrays([costs, ids], fields=list(HIT_TYPE))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(rows, minlength=len(max_costs))), hits
    )


def _select_tile_hits(
    queries: Tile, candidates: Tile, max_costs: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query row, cost and candidate id of each query's top ``k`` hits in a tile, within ``max_costs``."""
    costs = -_inner_products(queries.matrix, candidates.matrix)
    costs[np.intersect1d(queries.ids, candidates.ids, return_indices=True)[1:]] = (
        MAX_SCORE + 1
    )
    is_selected = costs <= max_costs[:, None]
    if len(rows_to_trim := np.flatnonzero(np.count_nonzero(is_selected, axis=1) > k)):
        row_costs = costs[rows_to_trim]
        kth_cost = np.partition(row_costs, k - 1, axis=1)[:, [k - 1]]
        is_better = row_costs < kth_cost
        is_tied = row_costs == kth_cost
        is_selected[rows_to_trim] = is_better | is_tied & (
            is_tied.cumsum(axis=1, dtype=np.int32)
            <= k - is_better.sum(axis=1, keepdims=True)
        )
    rows, columns = np.divmod(np.flatnonzero(is_selected), len(candidates.ids))
    return rows, costs[rows, columns], candidates.ids[columns]


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the longest vector."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using doubles for speed when no sum can exceed 2**53, else Python integers."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    left_doubles = left.astype(float)
    right_doubles = right.astype(float)
    if (
        np.abs(left_doubles).max(initial=0)
        * np.abs(right_doubles).max(initial=0)
        * width
        < 2**53
    ):
        return (left_doubles @ right_doubles.T).astype(np.int64)
    products = left.astype(object) @ right.astype(object).T
    if np.abs(products).max() > MAX_SCORE:
        raise OverflowError(
            "an inner product does not fit into 64 bits; choose a smaller scale"
        )
    return products.astype(np.int64)

"""Link all 64-bit fingerprints within a Hamming distance, using an exact search over vantage-point trees.

Each tree node partitions its own points (marked ``resident``) at their median distance from one of them, the vantage
point. By the triangle inequality, a fingerprint can have a neighbor on the other side only if its own distance is near
that median, in which case it is replicated there as a query-only point. The upper levels are built from a bounded
sample, and a single pass routes all fingerprints through them to shards. Each task then builds the subtree for its
shard. The sample affects only shard balance.

Replication grows with tree depth. To keep the work linear, a corpus too large for one tree is partitioned into a
forest: neighbors differ in at most ``d`` bits, so they match in one of ``d + 1`` bit bands, and each tree indexes the
fingerprints that share the leading bits of one band.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from runloom.llm.common import hash_sample, stored
from runloom.operators.joins import hot_join
from runloom.session import parallelism

COMPARISON_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class VpTreeConfig:
    """Sizes, in fingerprints, of a single tree, a shard, one side of a tile, a leaf, the sample and a forest tree."""

    tree: int = 1 << 18
    shard: int = 1 << 16
    tile: int = 1 << 17
    leaf: int = 64
    sample: int = 4096
    forest_tree: int = 1 << 14

    def shape(self, n_fingerprints: int, band_bits: int) -> tuple[int, int]:
        """Return the number of band bits in the tree key (0 for a single tree) and the tree depth above the shards."""
        if n_fingerprints <= self.tree:
            return 0, _required_depth(n_fingerprints, self.shard)
        key_bits = min(
            band_bits, _required_depth(n_fingerprints, min(self.tree, self.forest_tree))
        )
        return key_bits, max(1, _required_depth(n_fingerprints >> key_bits, self.shard))


class Split(NamedTuple):
    """A tree node whose inner child holds the points closer than ``median`` to ``vantage``."""

    vantage: np.uint64
    median: int

    @classmethod
    def of(cls, hashes: np.ndarray, rng: np.random.Generator) -> "Split":
        vantage = hashes[rng.integers(len(hashes))]
        return cls(
            vantage,
            int(
                np.partition(np.bitwise_count(hashes ^ vantage), len(hashes) // 2)[
                    len(hashes) // 2
                ]
            ),
        )

    def margins(self, hashes: np.ndarray) -> np.ndarray:
        """Return each fingerprint's distance to the vantage point minus the median; negative on the inner side."""
        return np.bitwise_count(hashes ^ self.vantage).view(np.int8) - self.median


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, config: VpTreeConfig = VpTreeConfig()
) -> DataFrame:
    """Return edges that form the same connected components as the pairs within ``max_distance``.

    Each edge goes from a ``node`` to a smaller ``root``. ``fingerprints`` must have a ``fingerprint`` column of
    distinct values. All pairs are found, but each shard emits only a local spanning forest, so a dense cluster
    produces about as many edges as it has members.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63")
    band_bits = 64 // (max_distance + 1)
    key_bits, depth = config.shape(fingerprints.count(), band_bits)
    tree_keys = [
        xxhash64(
            lit(band),
            shiftrightunsigned("fingerprint", band * band_bits).bitwiseAND(
                (1 << key_bits) - 1
            ),
        )
        for band in range(max_distance + 1 if key_bits else 1)
    ]
    splits = _build_shard_splits(fingerprints, depth, config.sample)
    tree_assignments = fingerprints.select(
        explode(array(*tree_keys)).alias("tree"), "fingerprint"
    )
    route = partial(_route_to_shards, splits=splits, max_distance=max_distance)
    members = stored(
        tree_assignments.mapInArrow(
            route, "tree long, fingerprint long, shard long, resident boolean"
        )
    )
    partition_keys = ["tree", "shard", "resident_tile", "query_tile"]
    return (
        _assign_tiles(members, config.tile)
        .repartition(parallelism(fingerprints.sparkSession), *partition_keys)
        .groupBy(partition_keys)
        .applyInArrow(
            lambda tile: _link_tile(tile, max_distance, config.leaf),
            "node long, root long",
        )
    )


def _required_depth(count: int, size: int) -> int:
    return math.ceil(math.log2(max(1, count / size)))


def _build_shard_splits(
    fingerprints: DataFrame, depth: int, sample_size: int
) -> dict[int, Split]:
    """Build the splits above the shards, keyed by node id. The root is 1, and node k has children 2k and 2k + 1."""
    if not depth:
        return {}
    sample = hash_sample(
        fingerprints.select("fingerprint"), sample_size, "fingerprint"
    ).collect()
    rng = np.random.default_rng(0)
    splits = {}
    stack = [(1, np.array(sample, np.int64).ravel().view(np.uint64))]
    while stack:
        node, hashes = stack.pop()
        if len(hashes) > 1 and node < 2**depth:
            splits[node] = Split.of(hashes, rng)
            is_inner = splits[node].margins(hashes) < 0
            stack += [(2 * node, hashes[is_inner]), (2 * node + 1, hashes[~is_inner])]
    return splits


def _route_to_shards(
    batches: Iterator[pa.RecordBatch], splits: dict[int, Split], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Route each fingerprint to its primary shard and replicate it to the other shards it must query.

    A pair that straddles a median is compared on the outer side.
    """
    for batch in batches:
        hashes = batch["fingerprint"].to_numpy().view(np.uint64)
        stack = [(1, np.arange(len(hashes)), np.ones(len(hashes), bool))]
        while stack:
            node, rows, is_primary = stack.pop()
            if node in splits:
                margins = splits[node].margins(hashes[rows])
                inner = margins < np.where(is_primary, 0, max_distance)
                outer = margins >= -max_distance
                stack.append((2 * node, rows[inner], is_primary[inner]))
                stack.append(
                    (2 * node + 1, rows[outer], (is_primary & (margins >= 0))[outer])
                )
            else:
                shard_columns = {
                    name: batch[name].take(rows) for name in ("tree", "fingerprint")
                }
                yield pa.record_batch(
                    {
                        **shard_columns,
                        "shard": np.full(len(rows), node),
                        "resident": is_primary,
                    }
                )


def _assign_tiles(members: DataFrame, size: int) -> DataFrame:
    """Assign shard members, all of which are queries, to tiles. Oversized shards are tiled by points and by queries."""

    def count_tiles(count: Column) -> Column:
        return greatest(lit(1), ceil(count / size))

    def explode_tile_ids(n_tiles_col: str, is_hashed_side: Column) -> Column:
        hashed_tile = array(pmod(xxhash64("fingerprint"), n_tiles_col))
        return explode(
            when(is_hashed_side, hashed_tile).otherwise(
                sequence(lit(0), col(n_tiles_col) - 1)
            )
        )

    shards = members.groupBy("tree", "shard").agg(
        count_tiles(count_if("resident")).alias("n_resident_tiles"),
        count_tiles(F.count("*")).alias("n_query_tiles"),
    )
    oversized = stored(shards.filter(col("n_query_tiles") > 1))
    single_tile_cols = {
        "is_query": lit(True),
        "resident_tile": lit(0),
        "query_tile": lit(0),
    }
    if oversized.isEmpty():
        return members.withColumns(single_tile_cols)
    tiled = (
        hot_join(members, oversized, ["tree", "shard"])
        .withColumn(
            "is_query", explode(array_distinct(array(lit(True), ~col("resident"))))
        )
        .withColumn(
            "resident_tile", explode_tile_ids("n_resident_tiles", ~col("is_query"))
        )
        .withColumn("query_tile", explode_tile_ids("n_query_tiles", col("is_query")))
        .withColumn("resident", ~col("is_query"))
        .drop("n_resident_tiles", "n_query_tiles")
    )
    return (
        hot_join(members, oversized, ["tree", "shard"], "left_anti")
        .withColumns(single_tile_cols)
        .unionByName(tiled)
    )


def _link_tile(tile: pa.Table, max_distance: int, leaf_size: int) -> pa.Table:
    """Match the tile's queries against its points, and link each fingerprint to the smallest in its component."""
    fingerprints, inverse = np.unique(
        tile["fingerprint"].to_numpy(), return_inverse=True
    )
    points = inverse[tile["resident"].to_numpy()]
    queries = inverse[tile["is_query"].to_numpy()]
    roots = np.arange(len(fingerprints))
    for pairs in _find_close_pairs(
        fingerprints.view(np.uint64), points, queries, max_distance, leaf_size
    ):
        _union(roots, *pairs)
    roots = _find_roots(roots, np.arange(len(roots)))
    linked = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table({"node": fingerprints[linked], "root": fingerprints[roots[linked]]})


def _find_close_pairs(
    hashes: np.ndarray,
    points: np.ndarray,
    queries: np.ndarray,
    max_distance: int,
    leaf_size: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Build a tree over ``points``, traverse it with all queries at once, and yield the close pairs in each leaf."""
    rng = np.random.default_rng(0)
    stack = [(points, queries)]
    while stack:
        points, queries = stack.pop()
        if len(points) > leaf_size and len(queries):
            split = Split.of(hashes[points], rng)
            is_inner = split.margins(hashes[points]) < 0
            margins = split.margins(hashes[queries])
            stack.append((points[is_inner], queries[margins < max_distance]))
            stack.append((points[~is_inner], queries[margins >= -max_distance]))
            continue
        batch_size = COMPARISON_BATCH_SIZE // leaf_size + 1
        for start in range(0, len(queries), batch_size):
            query_batch = queries[start : start + batch_size]
            matches = np.flatnonzero(
                np.bitwise_count(hashes[points, None] ^ hashes[query_batch])
                <= max_distance
            )
            yield points[matches // len(query_batch)], query_batch[
                matches % len(query_batch)
            ]


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Find the union-find roots of ``nodes``, applying path compression in place."""
    while not np.array_equal(grandparents := parents[parents[nodes]], parents[nodes]):
        parents[nodes] = grandparents
    return grandparents


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))

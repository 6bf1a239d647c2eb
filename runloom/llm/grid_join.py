"""Epsilon grid order similarity join: find all pairs of vectors whose cosine similarity meets a threshold.

After L2 normalization, matching vectors are within a distance epsilon of each other, as are their projections onto any
orthonormal axes. Vectors are sorted by their cell in a grid of width epsilon over the leading principal axes. The
sorted sequence is then self-joined recursively: interval pairs whose bounding boxes are more than epsilon apart are
pruned, and the rest are split. Spark runs this recursion down to blocks, and each task continues it within its block
pair, down to pruning individual vectors that are too far from the other interval's bounding box. Pruning improves with
the number of vectors and with the variance explained by the leading axes; it never affects the result.
Dense clusters are also cheap: leaves of near-duplicates that provably all match are counted without computing cosines.

Böhm, Braunmüller, Krebs and Kriegel, "Epsilon grid order", SIGMOD 2001.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    explode,
    floor,
    greatest,
    length,
    lit,
    struct,
    transform,
    zeroifnull,
)

from runloom.functions.common import integer_divide
from runloom.llm.batches import byte_lengths, to_flat_bytes
from runloom.llm.common import stored
from runloom.operators.joins import hot_join
from runloom.operators.ordered import number_rows
from runloom.operators.rows import union_all
from runloom.session import parallelism

LINKS_SCHEMA = "node long, n_links long, root long"

# Upper bound on the rounding error of a squared distance between projections.
DISTANCE_TOLERANCE = 1e-9

SINGLE = np.dtype(np.float32)
DOUBLE = np.dtype(np.float64)


@dataclass(frozen=True)
class GridJoinConfig:
    """Tuning parameters for the join; none of them affects the result.

    The ``n_axes`` principal axes are computed from the first ``max_components`` dimensions. A block holds at most
    ``block_numbers`` values in total. Spark splits an interval into ``fan_out`` parts, and a task bisects it down to
    ``leaf_vectors``. Block pairs are joined in batches, each shuffling about ``wave_copies`` replicas of a block.
    """

    n_axes: int = 24
    max_components: int = 1024
    block_numbers: int = 1 << 21
    fan_out: int = 32
    leaf_vectors: int = 512
    wave_copies: int = 2


class Interval(NamedTuple):
    """A contiguous range of vectors in a block, with its bounding box and, unless it is a leaf, its two children."""

    rows: slice
    low: np.ndarray
    high: np.ndarray
    halves: tuple["Interval", ...]

    @classmethod
    def of(
        cls,
        points: np.ndarray,
        boundary_axes: np.ndarray,
        start: int,
        end: int,
        leaf_size: int,
    ) -> "Interval":
        """Build the tree, splitting near the middle at a cell boundary on the earliest axis to separate the children.

        ``boundary_axes`` holds, for each vector, the first axis on which its cell differs from the previous vector's.
        """
        children = ()
        if (size := end - start) > leaf_size:
            splits = np.arange(start + 1 + size // 4, end - size // 4)
            split = splits[
                np.argmin(
                    boundary_axes[splits] * size + np.abs(2 * splits - start - end)
                )
            ]
            children = tuple(
                cls.of(points, boundary_axes, *span, leaf_size)
                for span in ((start, split), (split, end))
            )
        return cls(
            slice(start, end),
            points[start:end].min(axis=0),
            points[start:end].max(axis=0),
            children,
        )

    def rows_near(
        self, other: "Interval", points: np.ndarray, reach: float
    ) -> np.ndarray:
        """Return the indices of the rows within squared distance ``reach`` of the bounding box of ``other``."""
        gaps = points[self.rows] - points[self.rows].clip(other.low, other.high)
        return self.rows.start + np.flatnonzero(
            np.einsum("ij,ij->i", gaps, gaps) <= reach
        )


def cosine_self_join(
    vectors: DataFrame,
    min_cosine: float,
    config: GridJoinConfig = GridJoinConfig(),
    dtype: np.dtype = DOUBLE,
) -> DataFrame:
    """Self-join ``vectors`` (``node``, ``n_copies``, and ``vector`` as packed ``dtype`` values) on cosine similarity.

    Matching pairs are never materialized. Each block pair emits one ``LINKS_SCHEMA`` row per matched vector: the total
    ``n_copies`` of its matches and the smallest node connected to it, both within that block pair. The result is
    checkpointed.
    """
    n_vectors, max_bytes = vectors.agg(
        F.count("*"), zeroifnull(F.max(length("vector")))
    ).first()
    n_dims = max_bytes // dtype.itemsize
    axes = compute_principal_axes(
        vectors, max(1, min(n_dims, config.max_components)), config.n_axes, dtype
    )
    reach = 2 * (1 - min_cosine) + DISTANCE_TOLERANCE
    # Use the largest blocks that fit in a task to limit replication, unless that would leave cores idle.
    parallel_block_size = math.ceil(
        n_vectors / math.isqrt(4 * vectors.sparkSession.sparkContext.defaultParallelism)
    )
    block_size = max(
        config.leaf_vectors,
        min(config.block_numbers // max(n_dims, 1), parallel_block_size),
    )

    def project(packed: pa.Array) -> pa.Array:
        points = _normalize_vectors(packed, dtype, len(axes)) @ axes
        return pa.FixedSizeListArray.from_arrays(points.ravel(), axes.shape[1]).cast(
            pa.list_(pa.float64())
        )

    point = arrow_udf(project, "array<double>")("vector")
    with_cells = vectors.withColumn(
        "cell", transform(point, lambda x: floor(x / math.sqrt(reach)).cast("smallint"))
    )
    ordered = number_rows(
        with_cells.withColumn("whole", lit(True)), ["whole"], ["cell", "node"], "place"
    )
    with_blocks = stored(
        ordered.drop("whole", "cell").withColumn(
            "block", integer_divide("place", block_size)
        )
    )

    n_blocks = math.ceil(n_vectors / block_size)
    pairs = find_candidate_block_pairs(
        with_blocks.withColumn("point", point),
        n_blocks,
        axes.shape[1],
        reach,
        config.fan_out,
    )
    pair_blocks = pairs.withColumn(
        "block", explode(array_distinct(array("left", "right")))
    )
    n_batches = max(
        1, math.ceil(pair_blocks.count() / max(n_blocks, 1) / config.wave_copies)
    )

    def join_block_pair(pair: pa.Table) -> pa.Table:
        return _join_blocks(pair, dtype, axes, min_cosine, reach, config.leaf_vectors)

    def join_batch(batch_id: int) -> DataFrame:
        replicated = hot_join(
            with_blocks,
            pair_blocks.filter((col("left") + col("right")) % n_batches == batch_id),
            "block",
        )
        grouped = replicated.repartition(
            parallelism(vectors.sparkSession), "left", "right"
        ).groupBy("left", "right")
        return stored(grouped.applyInArrow(join_block_pair, LINKS_SCHEMA))

    return union_all(map(join_batch, range(n_batches)))


def compute_principal_axes(
    vectors: DataFrame, n_dims: int, n_axes: int, dtype: np.dtype = DOUBLE
) -> np.ndarray:
    """Run PCA on the first ``n_dims`` dimensions of the normalized vectors and return the leading axes as columns."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_dims + 1, n_dims + 1))
        for batch in batches:
            augmented = np.pad(
                _normalize_vectors(batch["vector"], dtype, n_dims),
                [(0, 0), (0, 1)],
                constant_values=1,
            )
            gram += augmented.T @ augmented
        entries = np.flatnonzero(np.tril(gram))
        yield pa.record_batch({"entry": entries, "total": gram.flat[entries]})

    partial_sums = vectors.select("vector").mapInArrow(
        compute_moments, "entry long, total double"
    )
    sums = partial_sums.groupBy("entry").agg(F.sum("total").alias("total")).toArrow()
    gram = np.zeros((n_dims + 1, n_dims + 1))
    gram.flat[sums["entry"].to_numpy()] = sums["total"].to_numpy()
    totals = gram[n_dims, :n_dims]
    count = max(gram[n_dims, n_dims], 1)
    return np.linalg.eigh(gram[:n_dims, :n_dims] - np.outer(totals, totals) / count)[1][
        :, ::-1
    ][:, :n_axes]


def find_candidate_block_pairs(
    points: DataFrame, n_blocks: int, n_axes: int, reach: float, fan_out: int
) -> DataFrame:
    """Return the block pairs (``left`` <= ``right``) whose bounding boxes are within squared distance ``reach``."""

    def merge_boxes(boxes: DataFrame, group_size: int) -> DataFrame:
        bounds = (
            array(*(agg_func(col(name)[axis]) for axis in range(n_axes))).alias(name)
            for name, agg_func in (("low", F.min), ("high", F.max))
        )
        return stored(
            boxes.groupBy(integer_divide("block", group_size).alias("block")).agg(
                *bounds
            )
        )

    def key_by_parent(boxes: DataFrame, side: str) -> DataFrame:
        return boxes.select(
            integer_divide("block", fan_out).alias(side),
            struct("*").alias(f"{side}_part"),
        )

    levels = [
        merge_boxes(
            points.select(
                "block", col("point").alias("low"), col("point").alias("high")
            ),
            1,
        )
    ]
    while n_blocks > fan_out ** len(levels):
        levels.append(merge_boxes(levels[-1], fan_out))
    left = col("left_part")
    right = col("right_part")
    gaps = (
        greatest(left.low[i] - right.high[i], right.low[i] - left.high[i], lit(0.0))
        for i in range(n_axes)
    )
    is_candidate = (left.block <= right.block) & (sum(gap**2 for gap in gaps) <= reach)
    pairs = points.sparkSession.range(1).select(
        col("id").alias("left"), col("id").alias("right")
    )
    for boxes in reversed(levels):
        child_pairs = hot_join(
            hot_join(pairs, key_by_parent(boxes, "left"), "left"),
            key_by_parent(boxes, "right"),
            "right",
        )
        pairs = stored(
            child_pairs.filter(is_candidate).select(
                left.block.alias("left"), right.block.alias("right")
            )
        )
    return pairs


def find_candidate_leaf_pairs(
    left: Interval, right: Interval, reach: float
) -> Iterator[tuple[Interval, Interval]]:
    """Yield each pair of leaves whose bounding boxes are within squared distance ``reach``, exactly once."""
    if (
        np.maximum(left.low - right.high, right.low - left.high).clip(0) ** 2
    ).sum() > reach:
        return
    if not left.halves and not right.halves:
        yield left, right
        return
    for left_child in left.halves or [left]:
        for right_child in right.halves or [right]:
            if left_child.rows.start <= right_child.rows.start:
                yield from find_candidate_leaf_pairs(left_child, right_child, reach)


def find_candidate_rows(
    points: np.ndarray, n_left: int, n_right: int, reach: float, leaf_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join the first ``n_left`` rows with the last ``n_right`` rows of ``points``, which are sorted in grid order.

    For each leaf pair, yield the rows on each side that are within squared distance ``reach`` of a point on the other
    side. Single precision is sufficient because its rounding error is added to ``reach``.
    """
    cells = np.floor(points / math.sqrt(reach))
    boundary_axes = np.cumprod(cells == np.roll(cells, 1, axis=0), axis=1).sum(axis=1)
    points, reach = points.astype(np.float32), reach + (points.shape[1] + 8) * 2.0**-20
    squared_norms = np.square(points).sum(axis=1, keepdims=True)
    # Augment the points so that the dot product of a left row and a right row is their squared distance.
    left_augmented = np.hstack([points, squared_norms, np.ones_like(squared_norms)])
    right_augmented = np.hstack(
        [-2 * points, np.ones_like(squared_norms), squared_norms]
    )
    left = Interval.of(points, boundary_axes, 0, n_left, leaf_size)
    right = Interval.of(
        points, boundary_axes, len(points) - n_right, len(points), leaf_size
    )
    for left_leaf, right_leaf in find_candidate_leaf_pairs(left, right, reach):
        left_idx = left_leaf.rows_near(right_leaf, points, reach)
        right_idx = right_leaf.rows_near(left_leaf, points, reach)
        is_candidate = left_augmented[left_idx] @ right_augmented[right_idx].T <= reach
        if left_leaf.rows == right_leaf.rows:
            is_candidate &= left_idx[:, None] < right_idx
        if is_candidate.any():
            yield left_idx[is_candidate.any(axis=1)], right_idx[
                is_candidate.any(axis=0)
            ]


def group_by_dimension(
    packed: pa.Array, dtype: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group packed vectors by dimension, yielding each group's row indices and its vectors as a float64 matrix."""
    sizes = byte_lengths(packed)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, to_flat_bytes(packed.take(rows))[0].view(dtype).astype(
            DOUBLE, copy=False
        ).reshape(len(rows), -1)


def _normalize_vectors(packed: pa.Array, dtype: np.dtype, n_dims: int) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to ``n_dims`` dimensions."""
    normalized = np.zeros((len(packed), n_dims))
    for rows, matrix in group_by_dimension(packed, dtype):
        normalized[rows, : matrix.shape[1]] = matrix[:, :n_dims] / np.linalg.norm(
            matrix, axis=1, keepdims=True
        )
    return normalized


def all_pairs_within_distance(
    left: np.ndarray, right: np.ndarray, reach: float
) -> bool:
    """Check whether the triangle inequality bounds every squared distance by ``reach``, as with near-duplicates."""
    centroid = left.mean(axis=0)
    return (
        sum(np.linalg.norm(side - centroid, axis=1).max() for side in (left, right))
        ** 2
        <= reach
    )


def _join_blocks(
    pair: pa.Table,
    dtype: np.dtype,
    axes: np.ndarray,
    min_cosine: float,
    reach: float,
    leaf_size: int,
) -> pa.Table:
    pair = pair.sort_by("place")
    nodes = pair["node"].to_numpy()
    n_copies = pair["n_copies"].to_numpy()
    is_left, is_right = (
        pair["block"].to_numpy() == pair[side].to_numpy() for side in ("left", "right")
    )
    sorted_nodes = np.sort(nodes)
    ranks = sorted_nodes.searchsorted(nodes)
    roots = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for rows, matrix in group_by_dimension(pair["vector"].combine_chunks(), dtype):
        if not is_left[rows].any() or not is_right[rows].any():
            continue
        norms = np.linalg.norm(matrix, axis=1)
        normalized = matrix / norms[:, None]
        points = normalized[:, : len(axes)] @ axes[: matrix.shape[1]]
        for left_idx, right_idx in find_candidate_rows(
            points, is_left[rows].sum(), is_right[rows].sum(), reach, leaf_size
        ):
            left_rows, right_rows = rows[left_idx], rows[right_idx]
            if left_idx[-1] < right_idx[0] and all_pairs_within_distance(
                normalized[left_idx],
                normalized[right_idx],
                reach - 2 * DISTANCE_TOLERANCE,
            ):
                n_links[left_rows] += n_copies[right_rows].sum()
                n_links[right_rows] += n_copies[left_rows].sum()
                roots = _union_components(
                    roots,
                    *np.broadcast_arrays(
                        ranks[left_rows[0]], ranks[np.append(left_rows, right_rows)]
                    ),
                )
                continue
            is_match = (
                matrix[left_idx]
                @ matrix[right_idx].T
                / np.outer(norms[left_idx], norms[right_idx])
                >= min_cosine
            )
            is_match &= left_idx[:, None] < right_idx
            n_links[left_rows] += np.einsum("ij,j->i", is_match, n_copies[right_rows])
            n_links[right_rows] += np.einsum("ij,i->j", is_match, n_copies[left_rows])
            needs_union = is_match & (
                roots[ranks[left_rows], None] != roots[ranks[right_rows]]
            )
            roots = _union_components(
                roots,
                *(
                    ranks[side[idx]]
                    for side, idx in zip((left_rows, right_rows), needs_union.nonzero())
                ),
            )
    return pa.table(
        {"node": nodes, "n_links": n_links, "root": sorted_nodes[roots[ranks]]}
    ).filter(n_links > 0)


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Add edges using union-find with path compression, and return the smallest member of each element's component."""
    while (needs_union := roots[src] != roots[dst]).any():
        src = roots[src[needs_union]]
        dst = roots[dst[needs_union]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots

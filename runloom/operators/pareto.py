"""Non-dominated (Pareto) sorting for groups of any size.

Points are arrays of finite doubles in which lower is better; all points in a group have the same dimension. A point
dominates another in its group if it is less than or equal in every coordinate and strictly less in at least one.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from runloom.functions.common import fill_null, integer_divide
from runloom.operators import ordered
from runloom.operators.joins import hot_join, many_to_many_join
from runloom.operators.rows import union_all
from runloom.session import block_rows, parallelism
from runloom.sources.scratch import materialize

# Up to this many points, pairwise comparison is faster than further recursion.
DIRECT_POINTS = 128


def first_front(points: DataFrame, key: str) -> DataFrame:
    """Return the Pareto front for each ``key``: its distinct, non-dominated ``point`` values.

    In two dimensions this is a running minimum. Otherwise, each task first drops the points that are
    dominated within their batch, and only the remaining candidates are sorted into fronts.
    """
    points = points.select(key, "point")
    is_2d = F.size("point") == 2
    x, y = col("point")[0], col("point")[1]
    swapped = array(y, x)
    points_2d = ordered.with_running_values(
        points.where(is_2d).distinct(),
        [key],
        [x, y],
        {"_best": ordered.running_min(swapped)},
    )

    def drop_dominated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            groups = batch.groupby(key).indices.values()
            yield batch.iloc[
                np.concatenate(
                    [
                        idx[_non_dominated_indices(_point_matrix(batch.iloc[idx]))]
                        for idx in groups
                    ]
                )
            ]

    candidates = points.where(~is_2d).mapInPandas(drop_dominated, points.schema)
    front_nd = front_ranks(candidates, key).where(col("front") == 1)
    return union_all([points_2d.where(col("_best") == swapped), front_nd]).select(
        key, "point"
    )


def front_ranks(points: DataFrame, key: str) -> DataFrame:
    """Compute the ``front`` of each distinct ``point`` in a group: 1 plus the highest front that dominates it.

    Large groups are partitioned into a grid by the quantiles of each coordinate. A cell can be dominated only by cells
    with no greater coordinate, so all cells with the same coordinate sum are ranked in parallel in one pass. For n
    points in d dimensions, the number of passes grows with the d-th root of n; only cells larger than one block need
    multiple passes. A block's initial ranks come from the *witnesses* of lower blocks: the points whose effect on later
    ranks is not covered by another point in their block. Most groups fit in a single block.
    """
    size = block_rows(points.sparkSession)
    window_specs = {"place": ordered.count(), "n_points": ordered.count().over_group()}
    numbered = materialize(
        ordered.with_running_values(
            points.select(key, "point").distinct(), [key], ["point"], window_specs
        )
    )
    numbered = numbered.withColumn("front", lit(1))
    is_large = col("n_points") > size
    ranked = [
        materialize(
            _rank_blocks(numbered.where(~is_large), [key], find_witnesses=False)
        )
    ]
    if not numbered.where(is_large).isEmpty():
        blocks = materialize(
            _grid_blocks(numbered.where(is_large), key, size), partition_by=["turn"]
        )
        witnesses = []
        for pass_number in range(1, blocks.agg(F.max("turn")).first()[0] + 1):
            pass_blocks = blocks.where(col("turn") == pass_number).drop("turn")
            pass_blocks = (
                _update_front_ranks(pass_blocks, union_all(witnesses), key, size)
                if witnesses
                else pass_blocks
            )
            pass_blocks = pass_blocks.repartition(
                parallelism(points.sparkSession), key, "cell"
            )
            ranked.append(
                materialize(
                    _rank_blocks(pass_blocks, [key, "cell"]),
                    partition_by=["is_witness"],
                )
            )
            witnesses.append(ranked[-1].where("is_witness"))
    return union_all(ranked).select(key, "point", "front")


def _grid_blocks(points: DataFrame, key: str, size: int) -> DataFrame:
    """Assign each point a grid ``cell`` and the 1-based pass number (``turn``) in which its block is ranked.

    Ties in a coordinate are broken lexicographically, so a dominating point never falls in a higher cell.
    """
    n_bins = ceil(F.pow(2 * col("n_points") / size, 1 / F.size("point")))
    coordinates = points.select("*", posexplode("point").alias("axis", "value"))
    axis_ranks = ordered.number_rows(
        coordinates, [key, "axis"], ["value", "place"], "rank"
    )
    axis_bin = struct(
        "axis", integer_divide(col("rank") * n_bins, col("n_points")).alias("slice")
    )
    cell = sort_array(collect_list(axis_bin))["slice"]
    cells = axis_ranks.groupBy(key, "point", "place", "front").agg(cell.alias("cell"))
    blocks = materialize(
        ordered.number_rows(cells, [key, "cell"], ["place"], "block").withColumns(
            {
                "block": integer_divide("block", size),
                "wave": aggregate("cell", lit(0).cast("long"), lambda acc, x: acc + x),
            }
        )
    )
    pass_keys = [key, "wave", "block"]
    pass_numbers = ordered.number_rows(
        blocks.select(pass_keys).distinct(), [key], pass_keys[1:], "turn", start=1
    )
    return hot_join(blocks, pass_numbers, pass_keys).drop("wave", "block")


def _rank_blocks(
    blocks: DataFrame, block_keys: list[str], find_witnesses: bool = True
) -> DataFrame:
    def rank_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        points = _point_matrix(block)
        fronts = _compute_fronts(points[:, 1:], block["front"].to_numpy())
        is_witness = np.zeros(len(block), bool)
        # A later block follows this one along some axis, so that axis is excluded from the dominance check.
        for axis in range(points.shape[1] if find_witnesses else 0):
            is_witness[
                _non_dominated_indices(
                    np.column_stack([-fronts, np.delete(points, axis, 1)])
                )
            ] = True
        return block.assign(front=fronts, is_witness=is_witness)

    return blocks.groupBy(block_keys).applyInPandas(
        rank_block, blocks.withColumn("is_witness", lit(True)).schema
    )


def _update_front_ranks(
    blocks: DataFrame, witnesses: DataFrame, key: str, size: int
) -> DataFrame:
    """Rank each point in ``blocks`` after the witnesses that dominate it, sharding the witnesses to bound task size."""
    can_dominate = forall(
        zip_with("own_cell", "cell", lambda source, target: source <= target),
        lambda x: x,
    )
    cells = blocks.select(key, "cell").distinct()
    witnesses = many_to_many_join(
        witnesses.withColumnRenamed("cell", "own_cell"), cells, key
    ).where(can_dominate)
    max_witnesses = (
        witnesses.groupBy(key, "cell")
        .count()
        .agg(fill_null(F.max("count"), 1))
        .first()[0]
    )
    n_shards = math.ceil(max_witnesses / size)
    witness_shards = witnesses.drop("own_cell").withColumn(
        "share", pmod(xxhash64("place"), lit(n_shards))
    )
    replicated_blocks = blocks.withColumn(
        "share", explode(sequence(lit(0), lit(n_shards - 1)))
    )
    columns = blocks.columns

    def update_shard_fronts(shard: pd.DataFrame) -> pd.DataFrame:
        sources = shard[shard["is_witness"]]
        targets = shard[~shard["is_witness"]]
        max_fronts = (
            _max_dominating_front(
                _point_matrix(sources),
                sources["front"].to_numpy(),
                _point_matrix(targets),
            )
            if len(sources)
            else 0
        )
        return targets.assign(front=max_fronts + 1)[columns]

    combined = witness_shards.unionByName(
        replicated_blocks.withColumn("is_witness", lit(False))
    )
    grouped = combined.repartition(
        parallelism(blocks.sparkSession), key, "cell", "share"
    ).groupBy(key, "cell", "share")
    updated = grouped.applyInPandas(update_shard_fronts, blocks.schema)
    return updated.groupBy(key, "cell", "point", "place").agg(
        F.max("front").alias("front")
    )


def _point_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return np.stack(pdf["point"].to_numpy())


def _non_dominated_indices(points: np.ndarray) -> np.ndarray:
    """Return the indices of the non-dominated rows, keeping one per set of duplicates."""

    def filter_non_dominated(indices: np.ndarray) -> np.ndarray:
        if len(indices) <= DIRECT_POINTS:
            dominates = (points[indices, None, 1:] <= points[None, indices, 1:]).all(
                axis=2
            )
            return indices[~np.triu(dominates, 1).any(axis=0)]
        left = filter_non_dominated(indices[: len(indices) // 2])
        right = filter_non_dominated(indices[len(indices) // 2 :])
        max_fronts = _max_dominating_front(
            points[left, 1:], np.ones(len(left), int), points[right, 1:]
        )
        return np.concatenate([left, right[max_fronts == 0]])

    return filter_non_dominated(np.lexsort(points.T[::-1]))


def _compute_fronts(coords: np.ndarray, min_fronts: np.ndarray) -> np.ndarray:
    """Compute the fronts of distinct, lexicographically sorted points; ``coords`` omits their first coordinate."""
    if len(coords) <= DIRECT_POINTS:
        dominated_by = (coords[None] <= coords[:, None]).all(axis=2)
        fronts = min_fronts.copy()
        for i in range(1, len(coords)):
            fronts[i] = max(
                fronts[i], fronts[:i][dominated_by[i, :i]].max(initial=0) + 1
            )
        return fronts
    mid = len(coords) // 2
    left_fronts = _compute_fronts(coords[:mid], min_fronts[:mid])
    right_min_fronts = (
        _max_dominating_front(coords[:mid], left_fronts, coords[mid:]) + 1
    )
    return np.concatenate(
        [
            left_fronts,
            _compute_fronts(
                coords[mid:], np.maximum(min_fronts[mid:], right_min_fronts)
            ),
        ]
    )


def _max_dominating_front(
    sources: np.ndarray, fronts: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """For each target, return the highest front among the sources that weakly dominate it, or 0 if there are none.

    Splits at the median of one coordinate, which can then be ignored when comparing across halves (Jensen, 2003).
    """
    if sources.shape[1] == 0 or len(sources) == 0:
        return np.full(len(targets), fronts.max(initial=0))
    if sources.shape[1] == 1:
        order = np.argsort(sources[:, 0])
        prefix_max = np.concatenate([[0], np.maximum.accumulate(fronts[order])])
        return prefix_max[
            np.searchsorted(sources[order, 0], targets[:, 0], side="right")
        ]
    if len(sources) * len(targets) <= DIRECT_POINTS**2:
        return ((sources[None] <= targets[:, None]).all(axis=2) * fronts).max(
            axis=1, initial=0
        )
    # The stable sort puts a source before a target with the same coordinate.
    order = np.argsort(np.concatenate([sources[:, 0], targets[:, 0]]), kind="stable")
    is_lower_half = np.zeros(len(order), bool)
    is_lower_half[order[: len(order) // 2]] = True
    is_low_source = is_lower_half[: len(sources)]
    is_low_target = is_lower_half[len(sources) :]
    max_fronts = np.empty(len(targets), int)
    max_fronts[is_low_target] = _max_dominating_front(
        sources[is_low_source], fronts[is_low_source], targets[is_low_target]
    )
    max_fronts[~is_low_target] = np.maximum(
        _max_dominating_front(
            sources[~is_low_source], fronts[~is_low_source], targets[~is_low_target]
        ),
        _max_dominating_front(
            sources[is_low_source, 1:],
            fronts[is_low_source],
            targets[~is_low_target, 1:],
        ),
    )
    return max_fronts

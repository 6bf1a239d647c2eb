"""Running aggregates and other window functions for heavily skewed groups.

A standard window sorts each group in a single task. This module samples the rows to detect large groups and
range-partition them into blocks of roughly equal size, then runs the window per block. Each block of a split
group is also aggregated to one summary row, and the summaries of preceding blocks provide a block's initial
values. Sampling affects only the partitioning: the result always matches that of a standard window.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    get,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from runloom.functions.common import ColumnOrName, fill_null, to_column
from runloom.functions.variant import TIMESTAMP_FORMAT_OPTIONS
from runloom.session import block_rows, is_small, parallelism
from runloom.sources.scratch import materialize_with_metrics

# Limits the size of the boundary list and the block summaries, which are sent to every task.
MAX_BOUNDARIES = 16_384
BLOCKS_PER_TASK = 4
SAMPLES_PER_BLOCK = 16

# Increase the task count if each task would otherwise sort more than this multiple of ``block_rows`` rows.
MAX_TASK_LOAD = 10


@dataclass(frozen=True)
class Running:
    """A running aggregate within a group. ``combine`` merges two partial results of ``aggregate``."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    whole_group: bool = False

    def over_group(self) -> "Running":
        """Return the same aggregate with a window frame that covers the entire group."""
        return Running(self.value, self.aggregate, self.combine, whole_group=True)


@dataclass(frozen=True)
class OffsetValue:
    """The value from the previous (``lag`` 1) or next (``lag`` -1) row in the group; null if there is none."""

    value: Column
    lag: int


@dataclass(frozen=True)
class SizeBounds:
    """Upper bounds on the row counts of a table and its largest group."""

    n_rows: int
    group_rows: int


def total(value: ColumnOrName) -> Running:
    """Define a running sum that treats nulls as 0."""
    return Running(
        fill_null(value, 0), F.sum, lambda acc, block_sum: fill_null(acc, 0) + block_sum
    )


def count(condition: Column | None = None) -> Running:
    """Define a running count of all rows, or of those that match ``condition``."""
    return total(lit(1) if condition is None else condition.cast("int"))


def running_min(value: ColumnOrName) -> Running:
    """Define a running minimum that ignores nulls."""
    return Running(to_column(value), F.min, least)


def running_max(value: ColumnOrName) -> Running:
    """Define a running maximum that ignores nulls."""
    return Running(to_column(value), F.max, greatest)


def lag_value(value: ColumnOrName) -> OffsetValue:
    return OffsetValue(to_column(value), 1)


def lead_value(value: ColumnOrName) -> OffsetValue:
    return OffsetValue(to_column(value), -1)


def with_running_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *passes: Mapping[str, Running | OffsetValue],
    extent: SizeBounds | None = None,
) -> DataFrame:
    """Add window columns, partitioned by ``keys`` and sorted ascending by ``order_by``.

    ``order_by`` must be unique within a group. Each mapping in ``passes`` defines new columns and may reference
    columns from earlier passes. If the size bounds in ``extent`` rule out large groups, materialization and
    sampling are skipped.
    """
    if extent and extent.group_rows <= block_rows(df.sparkSession):
        df = _repartition_for_window(df, keys, extent.n_rows)
    elif not is_small(df):
        df, metrics = materialize_with_metrics(df, n_rows=F.count("*"))
        n_rows = metrics["n_rows"]
        blocks = split_large_groups(df, keys, order_by, n_rows)
        if blocks is not None:
            for specs in passes:
                blocks = _compute_running_by_block(
                    blocks, keys, order_by, specs, n_rows
                )
            return blocks.drop("_block", "_is_cut")
        df = _repartition_for_window(df, keys, n_rows)
    for specs in passes:
        df = df.withColumns(
            {
                name: _window_expression(spec, keys, order_by)
                for name, spec in specs.items()
            }
        )
    return df


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    name: str,
    start: int = 0,
) -> DataFrame:
    """Add a row number within each group, beginning at ``start``."""
    return with_running_values(df, keys, order_by, {name: count()}).withColumn(
        name, col(name) + (start - 1)
    )


def rank_rows(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    tiebreakers: Sequence[str],
    name: str,
) -> DataFrame:
    """Rank rows within each group by ascending ``value``, with gaps after ties as in SQL ``RANK``.

    ``tiebreakers`` uniquely orders rows of equal value, so a large tie can span tasks. Tied rows still share a rank.
    """
    is_new_value = ~col("_before").eqNullSafe(value)
    ranked = with_running_values(
        df,
        keys,
        [value, *tiebreakers],
        {"_place": count(), "_before": lag_value(value)},
        {name: running_max(when(is_new_value, col("_place")).otherwise(1))},
    )
    return ranked.drop("_place", "_before")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    name: str,
    descending: bool = False,
) -> DataFrame:
    """Keep the first ``n`` rows of each group, numbered from 1.

    For a small ``n``, Spark applies the limit in every task before the shuffle, so a large group shuffles only ``n``
    rows per task. For a larger ``n``, large groups are numbered in blocks.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*keys).orderBy(
            *(desc(column) if descending else column for column in order_by)
        )
        return df.withColumn(name, F.row_number().over(window)).filter(col(name) <= n)
    numbered = with_running_values(
        df, keys, order_by, {name: count(), "_n_rows": count().over_group()}
    )
    row_number = col("_n_rows") + 1 - col(name) if descending else col(name)
    return (
        numbered.filter(row_number <= n)
        .withColumn(name, row_number.cast("int"))
        .drop("_n_rows")
    )


def split_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n_rows: int | None = None,
) -> DataFrame | None:
    """Flag large groups with ``_is_cut`` and add ``_block`` IDs in sort order; return None if no group is large."""
    range_key = struct(
        xxhash64(*keys).alias("group"), _sort_key(order_by).alias("position")
    )
    boundaries = _sample_boundaries(
        df, range_key, df.count() if n_rows is None else n_rows
    )
    return _assign_blocks(df, range_key, boundaries) if boundaries else None


def _task_count(spark: SparkSession, n_rows: int) -> int:
    return max(
        parallelism(spark), math.ceil(n_rows / (MAX_TASK_LOAD * block_rows(spark)))
    )


def _repartition_for_window(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by the window's ``keys`` if the session's partition count is too low for ``n_rows``."""
    n_tasks = _task_count(df.sparkSession, n_rows)
    return (
        df.repartition(n_tasks, *keys) if n_tasks > parallelism(df.sparkSession) else df
    )


def _sort_key(order_by: Sequence[ColumnOrName]) -> Column:
    return struct(
        *(to_column(column).alias(f"_{i}") for i, column in enumerate(order_by))
    )


def _window_expression(
    spec: Running | OffsetValue, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> Column:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    if isinstance(spec, OffsetValue):
        return F.lag(spec.value, spec.lag).over(window)
    frame_end = Window.unboundedFollowing if spec.whole_group else Window.currentRow
    return spec.aggregate(spec.value).over(
        window.rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _sample_boundaries(df: DataFrame, range_key: Column, n_rows: int) -> list[Row]:
    """Sample up to ``MAX_BOUNDARIES`` sorted block boundaries, each with a ``group`` and a JSON-encoded ``place``."""
    spark = df.sparkSession
    block_size = max(
        block_rows(spark),
        n_rows
        // min(BLOCKS_PER_TASK * _task_count(spark, n_rows), MAX_BOUNDARIES // 2),
    )
    if n_rows <= block_size:
        return []
    stride = min(SAMPLES_PER_BLOCK, block_size)
    sample = df.select(range_key.alias("place")).sample(stride / block_size, seed=0)
    row_number = F.row_number().over(Window.partitionBy("place.group").orderBy("place"))
    boundaries = sample.withColumn(
        "ends_block", pmod(row_number, lit(stride)) == 0
    ).filter("ends_block")
    return (
        boundaries.orderBy("place")
        .select(
            "place.group", to_json("place", TIMESTAMP_FORMAT_OPTIONS).alias("place")
        )
        .take(MAX_BOUNDARIES)
    )


def _assign_blocks(
    df: DataFrame, range_key: Column, boundaries: Sequence[Row]
) -> DataFrame:
    """Flag rows in split groups and set their ``_block`` to the number of boundaries at or before the row.

    The binary search is unrolled into one projection per bit, each using the boundaries that determine that bit.
    Unlike a loop over an array, this stays within Spark's code generation.
    """
    key_type = df.select(range_key).schema[0].dataType.simpleString()
    df = df.withColumn("_at", range_key.cast(key_type))
    df = df.withColumns(
        {
            "_is_cut": col("_at.group").isin({row.group for row in boundaries}),
            "_block": lit(0),
        }
    )
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots_json = ",".join(
            row.place for row in boundaries[2**bit - 1 :: 2 ** (bit + 1)]
        )
        pivot = get(from_json(lit(f"[{pivots_json}]"), f"array<{key_type}>"), "_block")
        is_upper_half = col("_is_cut") & (pivot <= col("_at"))
        df = df.withColumn(
            "_block", col("_block") * 2 + when(is_upper_half, 1).otherwise(0)
        )
    return df.drop("_at")


def _compute_running_by_block(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    specs: Mapping[str, Running | OffsetValue],
    n_rows: int,
) -> DataFrame:
    block_keys = [*keys, "_block"]
    window = Window.partitionBy(*keys).orderBy("_block")
    block_aggs, carry_cols, output_cols = [], [], {}
    for name, spec in specs.items():
        local_value = _window_expression(spec, block_keys, order_by)
        carry = col("_carry")[name]
        if isinstance(spec, OffsetValue):
            boundary_agg = max_by if spec.lag > 0 else min_by
            block_aggs.append(boundary_agg(spec.value, _sort_key(order_by)).alias(name))
            carry_cols.append(F.lag(name, spec.lag).over(window).alias(name))
            is_boundary_row = _window_expression(
                OffsetValue(lit(True), spec.lag), block_keys, order_by
            ).isNull()
            output_cols[name] = when(is_boundary_row, carry).otherwise(local_value)
        else:
            end = Window.unboundedFollowing if spec.whole_group else -1
            block_aggs.append(spec.aggregate(spec.value).alias(name))
            carry_cols.append(
                spec.aggregate(name)
                .over(window.rowsBetween(Window.unboundedPreceding, end))
                .alias(name)
            )
            output_cols[name] = (
                coalesce(carry, local_value)
                if spec.whole_group
                else spec.combine(carry, local_value)
            )
    carry_df = (
        df.filter("_is_cut")
        .groupBy(*block_keys)
        .agg(*block_aggs)
        .select(struct(*block_keys).alias("_for"), struct(*carry_cols).alias("_carry"))
    )
    repartitioned = _repartition_for_window(df, block_keys, n_rows)
    joined = repartitioned.withColumn("_for", struct(*block_keys)).join(
        broadcast(carry_df), "_for", "left"
    )
    return joined.withColumns(output_cols).drop("_for", "_carry")

"""Exact whole-group and point-in-time quantiles for groups of any size.

Spark's built-in exact ``percentile`` holds all of a group's values in one task's memory, so it is not used here.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    when,
    zeroifnull,
)

from runloom.functions.common import fill_null, integer_divide
from runloom.operators import ordered
from runloom.operators.joins import hot_join
from runloom.operators.rows import union_all
from runloom.sources.scratch import materialize_with_metrics

MAX_FAN_OUT = 32


def interpolate(low: Column, high: Column, fraction: Column) -> Column:
    """Linearly interpolate between ``low`` and ``high``; a ``fraction`` of 0.5 returns exactly their mean."""
    return when(fraction == 0.5, low / 2 + high / 2).otherwise(
        low + (high - low) * fraction
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float | Column],
) -> DataFrame:
    """Return ``n_values``, ``mean`` and the named ``quantiles`` of ``value`` for each group, ignoring nulls.

    Quantile q is linearly interpolated at position q * (n - 1) of the values in ascending order. q may be an
    expression over ``keys``.
    """
    value_counts = (
        df.filter(col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(count("*").alias("_copies"))
    )
    cum_count = ordered.total("_copies")
    cumulative = ordered.with_running_values(
        value_counts, keys, [value], {"_up_to": cum_count, "_n": cum_count.over_group()}
    )

    def build_quantile_expr(q: float | Column) -> Column:
        position = (col("_n") - 1) * q
        low, high = (
            F.min(when(col("_up_to") > round_fn(position), col(value)))
            for round_fn in (floor, ceil)
        )
        return interpolate(low, high, F.max(position - floor(position)))

    return cumulative.groupBy(*keys).agg(
        F.sum("_copies").alias("n_values"),
        (F.sum(col(value) * col("_copies")) / F.sum("_copies")).alias("mean"),
        *(build_quantile_expr(q).alias(name) for name, q in quantiles.items()),
    )


def peer_quantile_as_of(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    value: str,
    valid_from_col: str,
    as_of_col: str,
    q: float | Column,
    name: str,
    valid_to_col: str | None = None,
    extent: ordered.SizeBounds | None = None,
) -> DataFrame:
    """Add the exact point-in-time quantile of each row's peer values, as of the row's ``as_of_col``.

    ``df`` must be unique on ``keys`` and ``id_col``. A row's peers are the other rows in its group whose
    ``valid_from_col`` is strictly before its ``as_of_col``, excluding those whose ``valid_to_col`` is too. Rows without
    peers are dropped, as are rows with a null ``as_of_col``, which serve only as peers. ``q`` may be an expression over
    ``keys``. If the size bounds in ``extent`` rule out large groups, ``df`` is ranked without first being materialized
    and sampled.

    To avoid a self-join, each group's values are ranked once, and every row then finds its target rank digit by
    digit (radix selection): running counts in time order give the number of peers under each candidate digit.
    A group of a million rows takes four such passes; smaller groups skip their leading zeros.
    """
    valid_from = col("_known_at")
    valid_to = col(valid_to_col) if valid_to_col else lit(None)
    as_of = col(as_of_col)
    intervals = df.withColumn(
        "_known_at",
        when(fill_null(valid_to > col(valid_from_col), True), col(valid_from_col)),
    )
    window_specs = {
        "_place": ordered.count(),
        "_group_rows": ordered.count().over_group(),
        "_opened_at": ordered.running_min(valid_from).over_group(),
    }
    ranked, metrics = materialize_with_metrics(
        ordered.with_running_values(
            intervals,
            keys,
            [valid_from.isNull(), value, id_col],
            window_specs,
            extent=extent,
        )
        .filter(col("_opened_at").isNotNull())
        .withColumn("_rank", when(valid_from.isNotNull(), col("_place") - 1)),
        n_rows=count("*"),
        group_rows=zeroifnull(F.max("_place")),
        n_ranks=zeroifnull(F.max("_rank")) + 1,
    )
    # Each row emits up to three events: peer insertion (1), peer removal (-1) and quantile query (0).
    deltas = [1, -1, 0] if valid_to_col else [1, 0]
    delta, rank = col("_change"), col("_rank")
    event_time = (
        when(delta == 1, valid_from)
        .when((delta == -1) & valid_from.isNotNull(), valid_to)
        .when((delta == 0) & (col("_opened_at") < as_of), as_of)
    )
    includes_self = (
        (delta == 0) & (valid_from < as_of) & fill_null(valid_to >= as_of, True)
    )
    events = (
        ranked.withColumn("_change", explode(lit(deltas)))
        .withColumns(
            {
                "_time": event_time,
                "_own_rank": when(includes_self, rank),
                "_rank": when(delta != 0, rank),
            }
        )
        .filter(isnotnull("_time"))
        .select(*keys, id_col, "_group_rows", "_time", "_change", "_rank", "_own_rank")
    )
    # A query becomes two events if its quantile falls between two ranks.
    events_per_row = len(deltas) + 1
    event_bounds = ordered.SizeBounds(
        events_per_row * metrics["n_rows"], events_per_row * metrics["group_rows"]
    )
    selected_ranks = _select_ranks(
        events, keys, id_col, q, metrics["n_ranks"], event_bounds
    )
    quantiles = (
        hot_join(
            selected_ranks,
            ranked.filter(rank.isNotNull()).select(*keys, "_rank", value),
            [*keys, "_rank"],
        )
        .groupBy(*keys, id_col)
        .agg(interpolate(F.min(value), F.max(value), F.max("_fraction")).alias(name))
    )
    return ranked.join(quantiles, [*keys, id_col]).select(*df.columns, name)


def _select_ranks(
    events: DataFrame,
    keys: Sequence[str],
    id_col: str,
    q: float | Column,
    n_ranks: int,
    extent: ordered.SizeBounds,
) -> DataFrame:
    """For each query, select the one or two ranks needed to interpolate quantile ``q`` of its active peers.

    Each event inserts or removes a ``_rank``, according to ``_change``; events without a rank are queries. A query
    tracks its current ``_node`` (a range of ranks) and the index of its target peer within that node (``_wanted``).
    """
    n_levels = max(1, math.ceil(math.log(n_ranks, MAX_FAN_OUT)))
    fan_out = next(
        radix for radix in range(2, MAX_FAN_OUT + 2) if radix**n_levels >= n_ranks
    )
    events = events.withColumns(
        {"_wanted": lit(None).cast("bigint"), "_fraction": lit(None).cast("double")}
    )
    group_rows, prefix_counts, digit, target_idx = map(
        col, ("_group_rows", "_below", "_digit", "_wanted")
    )
    # A query's first pass counts all its peers, which determines its target indices.
    position = (prefix_counts[fan_out - 1] - 1) * q
    indices = when(
        target_idx.isNull(), sequence(floor(position), ceil(position))
    ).otherwise(array(target_idx))
    child_cols = {
        "_node": col("_node") * fan_out + digit,
        "_wanted": target_idx - fill_null(get(prefix_counts, digit - 1), 0),
    }
    queries = None
    for level in range(n_levels):
        width = fan_out ** (n_levels - level - 1)
        # A group of up to ``width`` rows has all its ranks in the first child, so it starts at a later level.
        level_events = events.filter(group_rows > width) if width > 1 else events
        level_events = level_events.withColumn(
            "_node", zeroifnull(integer_divide("_rank", width * fan_out))
        )
        if queries is not None:
            level_events = union_all(
                [
                    queries,
                    level_events.filter(
                        isnotnull("_rank") | (group_rows <= width * fan_out)
                    ),
                ]
            )
        queries = (
            _count_child_prefixes(
                level_events.drop("_group_rows"), keys, id_col, width, fan_out, extent
            )
            .filter(prefix_counts[fan_out - 1] > 0)
            .withColumn("_fraction", coalesce("_fraction", position - floor(position)))
            .withColumn("_wanted", explode(indices))
            .withColumn(
                "_digit", size(F.filter(prefix_counts, lambda n: n <= target_idx))
            )
            .withColumns(child_cols)
            .drop("_below", "_digit")
        )
    return queries.select(*keys, id_col, "_fraction", col("_node").alias("_rank"))


def _count_child_prefixes(
    events: DataFrame,
    keys: Sequence[str],
    id_col: str,
    width: int,
    fan_out: int,
    extent: ordered.SizeBounds,
) -> DataFrame:
    """Return the queries with ``_below``: cumulative peer counts over the node's children, excluding the row itself."""
    offset = pmod("_rank", lit(width * fan_out))
    ends = {f"_below_{child}": width * (child + 1) for child in range(fan_out)}
    count_specs = {
        name: ordered.total(when(offset < end, col("_change")))
        for name, end in ends.items()
    }
    # A query has a null rank, so it sorts before insertions and removals with the same timestamp.
    order_by = ["_time", "_rank", id_col, "_wanted"]
    counted = ordered.with_running_values(
        events, [*keys, "_node"], order_by, count_specs, extent=extent
    )
    self_offset = col("_own_rank") - col("_node") * (width * fan_out)
    peer_counts = [
        col(name) - fill_null(self_offset.between(0, end - 1).cast("int"), 0)
        for name, end in ends.items()
    ]
    return (
        counted.filter(col("_rank").isNull())
        .withColumn("_below", array(*peer_counts))
        .drop("_rank", "_change", *ends)
    )

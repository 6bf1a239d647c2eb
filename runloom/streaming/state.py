"""Utilities for streaming queries that keep keyed state in Spark's state store."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from runloom.operators.joins import hot_join
from runloom.operators.rows import union_all
from runloom.session import is_small
from runloom.sources.scratch import materialize
from runloom.sources.store import Store

STATIC_COPIES = 16


def join_static(
    stream: DataFrame,
    static_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    n_copies: int = STATIC_COPIES,
) -> DataFrame:
    """Join a stream with a snapshot of a static table.

    Stateful queries run without adaptive query execution, so Spark does not split skewed keys. A small table is
    therefore broadcast; a large one is replicated ``n_copies`` times and joined on a salted key.
    """
    static_df = materialize(static_df)
    if is_small(static_df):
        return stream.join(broadcast(static_df), list(keys), how)
    replicated = static_df.withColumn(
        "_copy", explode(sequence(lit(0), lit(n_copies - 1)))
    )
    salted = stream.withColumn("_copy", pmod(F.hash(*stream.columns), lit(n_copies)))
    return salted.join(replicated.hint("merge"), [*keys, "_copy"], how).drop("_copy")


def map_side_combine(
    stream: DataFrame, combine: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Reduce each Arrow batch with ``combine`` before a shuffle. Spark only does this automatically for aggregations."""

    def combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from combine(pa.table(batch)).to_batches()

    return stream.mapInArrow(combine_batches, stream.schema)


def first_row_per_key(table: pa.Table, key_cols: Sequence[str]) -> pa.Table:
    """Return the first row for each key."""
    indexed_keys = table.select(key_cols).append_column(
        "row", pa.array(np.arange(len(table)))
    )
    return table.take(
        indexed_keys.group_by(key_cols, use_threads=False).aggregate([("row", "min")])[
            "row_min"
        ]
    )


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``key_cols``, regardless of how late or how often duplicates arrive."""
    return map_side_combine(
        stream, lambda table: first_row_per_key(table, key_cols)
    ).dropDuplicates(list(key_cols))


def apply_with_state(
    stream: DataFrame,
    key_cols: Sequence[str],
    update_state: Callable[
        [tuple, Iterator[pd.DataFrame], GroupState], Iterable[tuple]
    ],
    state_schema: str,
    output_schema: str,
    output_mode: str = "update",
    timeout: str = GroupStateTimeout.NoTimeout,
) -> DataFrame:
    """Call ``update_state`` with each group's key, new rows and state. It must yield tuples matching ``output_schema``."""
    columns = pd.Index(StructType.fromDDL(output_schema).names)

    def process_group(
        key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if rows := list(update_state(key, frames, state)):
            yield pd.DataFrame(np.array(rows, object), columns=columns, dtype=object)

    return stream.groupBy(*key_cols).applyInPandasWithState(
        process_group, output_schema, state_schema, output_mode, timeout
    )


def iter_tuples(
    frames: Iterable[pd.DataFrame], columns: Sequence[str]
) -> Iterator[tuple]:
    """Yield the given columns of each row as a tuple of native Python values."""
    for frame in frames:
        yield from zip(*(frame[name].tolist() for name in columns))


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union named streams so they share micro-batches and a checkpoint. Use ``select_branch`` to demultiplex a batch."""
    return union_all(
        stream.select(struct("*").alias(name)) for name, stream in streams.items()
    )


def select_branch(batch: DataFrame, name: str) -> DataFrame:
    return batch.where(isnotnull(name)).select(f"{name}.*")


@dataclass(frozen=True)
class Journal:
    """Append-only log of a stream's raw rows, used in the rare case that late data invalidates a key's bounded state.

    ``recompute`` rebuilds the states of the affected keys from their full deduplicated history.
    """

    store: Store
    name: str
    key: str
    recompute: Callable[[DataFrame], DataFrame]

    def settle(
        self, batch: DataFrame, batch_id: int, matters: Column | None = None
    ) -> DataFrame:
        """Append the batch's ``rows`` branch and return its ``states`` branch, recomputing where ``is_exact`` is false.

        If ``matters`` is given, an inexact state with no new rows matching it is treated as unchanged and omitted.
        Most batches only append to the journal and never read it.
        """
        rows = select_branch(batch, "rows")
        states = select_branch(batch, "states")
        self.store.append(self.name, rows, batch_id)
        exact = states.where("is_exact").drop("is_exact")
        invalidated = states.where(~col("is_exact"))
        if matters is not None:
            invalidated = hot_join(rows, invalidated, self.key).where(matters)
        if invalidated.isEmpty():
            return exact
        history = hot_join(
            self.store.read(self.name),
            invalidated.select(self.key).distinct(),
            self.key,
            "left_semi",
        )
        return materialize(
            exact.unionByName(self.recompute(history.distinct()).select(exact.columns))
        )

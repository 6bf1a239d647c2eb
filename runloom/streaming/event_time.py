"""Watermarks and event-time ordering. Events behind the watermark are final, so they can be sorted and then evicted.

The latest row determines a stream's event time. A row with a timestamp but no ``run_id`` is a *heartbeat*: it advances
the watermark while the stream is idle, and is otherwise ignored.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnotnull, timestamp_micros, unix_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from runloom.functions.common import to_micros
from runloom.streaming.state import apply_with_state

EVENT_TIME = "event_time"
ARRIVALS_OBSERVATION = "arrivals"

UNPACK_BATCH_SIZE = 4096

# For queries that use ``process_in_time_order``. A key's full state is sent to Python with each Arrow batch of its
# rows, so small batches would transfer a hot key's buffered events repeatedly.
TIME_ORDER_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "250000"}


class StateUpdate(NamedTuple):
    """Result of processing a key's events: output ``rows``, optional state (``memory``) and timeout (``alarm``)."""

    rows: list[tuple]
    memory: tuple | None
    alarm: int | None = None


StateUpdateFn = Callable[[str, tuple | None, Iterable[tuple], int], StateUpdate]


def with_watermark(stream: DataFrame, time_col: str, delay_seconds: float) -> DataFrame:
    """Add a watermarked ``EVENT_TIME``. The next stateful operator drops and counts rows later than the delay allows."""
    # Spark drops rows that fall exactly on the watermark, hence the extra millisecond.
    delay = f"{math.ceil(delay_seconds * 1000) + 1} milliseconds"
    watermarked = stream.withColumn(
        EVENT_TIME, timestamp_micros(to_micros(time_col))
    ).withWatermark(EVENT_TIME, delay)
    # An observation blocks predicate pushdown, so even rows that the job filters out advance the watermark.
    return watermarked.observe(
        ARRIVALS_OBSERVATION, count("run_id").alias("n_received")
    ).where(isnotnull("run_id"))


def process_in_time_order(
    events: DataFrame,
    key: str,
    update_fn: StateUpdateFn,
    user_state_schema: str,
    output_schema: str,
) -> DataFrame:
    """Pass the events of each ``key`` to ``update_fn`` in event-time order, regardless of arrival order.

    An event is a tuple of its timestamp in microseconds and its other columns, which break ties and must not be null.
    It is buffered in state until the watermark passes it; a timeout flushes it if the key receives no more rows.
    ``update_fn`` receives the key, its user state, the events up to the watermark, and the watermark in microseconds.
    A key with no user state and no buffered events is evicted from the state store.

    Events are sorted and stored as Arrow columns, so loading and saving a hot key's state is a plain copy, and only a
    few thousand of its events exist as Python objects at a time.
    """
    value_cols = [name for name in events.columns if name not in (key, EVENT_TIME)]
    events = events.select(
        key, EVENT_TIME, unix_micros(EVENT_TIME).alias("micros"), *value_cols
    )
    arrow_schema = to_arrow_schema(events.drop(key, EVENT_TIME).schema)
    columns = arrow_schema.names
    sort_keys = [(name, "ascending") for name in arrow_schema.names]

    def process_group(
        group_key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> list[tuple]:
        serialized_events, user_state = state.get if state.exists else (None, None)
        batches = (
            [pa.ipc.read_record_batch(pa.py_buffer(serialized_events), arrow_schema)]
            if serialized_events
            else []
        )
        if not state.hasTimedOut:
            batches += (
                pa.record_batch(
                    [frame[name].to_numpy() for name in columns], schema=arrow_schema
                )
                for frame in frames
            )
            batches = [pa.concat_batches(batches).sort_by(sort_keys)]
        buffered = (
            batches[0] if batches else pa.RecordBatch.from_pylist([], arrow_schema)
        )
        watermark = state.getCurrentWatermarkMs() * 1000
        n_ready = int(buffered["micros"].to_numpy().searchsorted(watermark, "right"))
        result = update_fn(
            group_key[0], user_state, _iter_event_tuples(buffered[:n_ready]), watermark
        )
        pending = buffered[n_ready:]
        if len(pending) or result.memory:
            state.update(
                (
                    pending.serialize().to_pybytes() if len(pending) else None,
                    result.memory,
                )
            )
        else:
            state.remove()
        if timeouts := [
            micros
            for micros in (result.alarm, *pending["micros"][:1].to_pylist())
            if micros is not None
        ]:
            state.setTimeoutTimestamp(max(min(timeouts) // 1000, 1))
        return result.rows

    state_schema = f"waiting binary, memory struct<{user_state_schema}>"
    return apply_with_state(
        events,
        [key],
        process_group,
        state_schema,
        output_schema,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def _iter_event_tuples(events: pa.RecordBatch) -> Iterator[tuple]:
    for start in range(0, len(events), UNPACK_BATCH_SIZE):
        columns = events.slice(start, UNPACK_BATCH_SIZE).columns
        yield from zip(
            *(column.to_numpy(zero_copy_only=False).tolist() for column in columns)
        )

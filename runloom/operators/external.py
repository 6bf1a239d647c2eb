"""Call user-supplied models and senders from Spark tasks, with bounded retries.

Calls have at-least-once semantics because a re-executed task repeats them. Write the resulting DataFrame to storage
before reading it more than once.
"""

import random
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct
from pyspark.sql.pandas.types import to_arrow_type

from runloom.operators.rows import ensure_parallelism


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff with full jitter: wait up to ``min(multiplier * 2^(k-1), max_wait)`` after failure k."""

    attempts: int = 3
    multiplier: float = 1
    max_wait: float = 60


@dataclass(frozen=True)
class CallResult:
    """The return value of a call, or the error from its last attempt."""

    value: Any
    error: Exception | None
    n_attempts: int


@dataclass(frozen=True)
class Request:
    """One attempt to deliver a JSON payload. Receivers deduplicate by ``idempotency_key``."""

    idempotency_key: str
    address: str
    payload: str
    attempt: int


# A sender returns if the request was accepted and raises otherwise.
Sender = Callable[[Request], None]


def call_with_retries(
    func: Callable[[int], Any],
    retry: RetryPolicy,
    sleep: Callable[[float], None] = time.sleep,
) -> CallResult:
    """Call ``func`` with the 1-based attempt number until it succeeds or attempts run out. Always tries at least once."""
    attempt, backoff = 1, retry.multiplier
    while True:
        try:
            return CallResult(func(attempt), None, attempt)
        except Exception as error:
            if attempt >= retry.attempts:
                return CallResult(None, error, attempt)
        backoff = max(0, min(backoff, retry.max_wait))
        sleep(random.uniform(0, backoff))
        attempt, backoff = attempt + 1, backoff * 2


def map_batches(
    df: DataFrame,
    input_col: str,
    output_col: str,
    data_type: str,
    func: Callable[[list], Sequence],
    batch_size: int,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Add ``output_col`` by applying ``func`` to lists of up to ``batch_size`` values from ``input_col``.

    A batch that exhausts its retries fails the task, so no row is silently left without a result.
    Each task gets its own copy of ``func``; a callable object can load a model on its first call.
    """
    schema = df.withColumn(output_col, lit(None).cast(data_type)).schema
    arrow_type = to_arrow_type(schema[output_col].dataType)

    def process_batch(values: list) -> Sequence:
        result = call_with_retries(lambda _: func(values), retry)
        if result.error:
            raise result.error
        if len(result.value) != len(values):
            raise ValueError(
                f"got {len(result.value)} results for a batch of {len(values)}"
            )
        return result.value

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                rows = batch.slice(start, batch_size)
                yield rows.append_column(
                    output_col,
                    pa.array(process_batch(rows[input_col].to_pylist()), arrow_type),
                )

    return df.mapInArrow(process_partition, schema)


def deliver(
    requests: DataFrame, sender: Sender, sleep: Callable[[float], None] = time.sleep
) -> DataFrame:
    """Send every request and add its ``status`` (``delivered`` or ``gave_up``), ``n_attempts`` and ``error_type``.

    ``requests`` has ``idempotency_key``, ``address``, ``payload`` and ``retry``, a struct with the fields of
    ``RetryPolicy``. Only the exception type is recorded, because the message may contain credentials.
    """
    result_type = "struct<status: string, n_attempts: int, error_type: string>"

    def send(row: dict) -> dict:
        result = call_with_retries(
            lambda attempt: sender(
                Request(row["idempotency_key"], row["address"], row["payload"], attempt)
            ),
            RetryPolicy(**row["retry"]),
            sleep,
        )
        return {
            "status": "gave_up" if result.error else "delivered",
            "n_attempts": result.n_attempts,
            "error_type": type(result.error).__name__ if result.error else None,
        }

    packed = ensure_parallelism(requests).withColumn(
        "_request", struct("idempotency_key", "address", "payload", "retry")
    )
    sent = map_batches(
        packed,
        "_request",
        "_result",
        result_type,
        lambda rows: list(map(send, rows)),
        1000,
        RetryPolicy(1),
    )
    return sent.select(*requests.columns, "_result.*")

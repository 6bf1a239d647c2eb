"""Utilities for running streaming jobs: checkpointed writers, progress monitoring and replays of stored tables."""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    col,
    count,
    flatten,
    floor,
    isnotnull,
    lit,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from runloom.functions import seeded
from runloom.functions.common import (
    MICROS_PER_SECOND,
    from_micros,
    integer_divide,
    to_micros,
)
from runloom.operators.joins import hot_join
from runloom.operators.rows import union_all
from runloom.plans.config import JobConfig
from runloom.session import changed_settings, get_missing_defaults, parallelism
from runloom.sources.files import Folder, TemporaryFolder
from runloom.sources.scratch import materialize, scratch_scope
from runloom.sources.store import SPARK_FORMATS, Store
from runloom.sources.tables import read_table
from runloom.streaming.event_time import ARRIVALS_OBSERVATION

WriterFactory = Callable[[DataFrame], DataStreamWriter]

# Maximum number of intervals (ticks) that a delivery's time range can be split into.
TICKS_PER_DELIVERY = 1 << 14

# Rows sampled per ``max_key_rows`` input rows. The sample is only used to plan deliveries; all rows are delivered.
SAMPLES_PER_LOAD = 10_000

# Every state store partition is opened and committed in each batch, so replays scale the partition count to the data.
ROWS_PER_PARTITION = 500_000

# Maximum number of delivery files that a task writes concurrently before it falls back to sorting its rows.
OPEN_DELIVERIES = 64

logger = logging.getLogger(__name__)


@dataclass(frozen=True, kw_only=True)
class ReplayConfig(JobConfig):
    """A replay runs ``n_deliveries`` micro-batches and restarts the query after each."""

    n_deliveries: int = 3


@dataclass(frozen=True, kw_only=True)
class DelayConfig(ReplayConfig):
    """Replay settings for watermarked jobs. A row may arrive up to ``delay_seconds`` behind the latest event time.

    If one task processes all rows of a key, the replay adds deliveries to limit a key to about ``max_key_rows`` in each.
    """

    delay_seconds: float = 3600
    max_key_rows: int = 1_000_000


class ConfiguredWriter(DataStreamWriter):
    """A writer that starts its query with the library defaults plus ``settings``, leaving the session config unchanged."""

    def __init__(self, stream: DataFrame, settings: Mapping[str, str]):
        super().__init__(stream)
        self.session = stream.sparkSession
        self.settings = settings

    def start(self, *args, **options) -> StreamingQuery:
        with changed_settings(
            self.session, {**get_missing_defaults(self.session), **self.settings}
        ):
            return super().start(*args, **options)


def follow_files(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_type: str = "parquet",
) -> DataFrame:
    """Read the files that arrive in a folder as a streaming DataFrame."""
    spark_format, options = SPARK_FORMATS[file_type]
    return (
        spark.readStream.format(spark_format)
        .options(**options)
        .schema(schema)
        .load(folder)
    )


def build_batch_writer(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "update",
    settings: Mapping[str, str] | None = None,
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` on each micro-batch and checkpoints alongside its output tables.

    The batch is materialized first. This commits the streaming state even if ``process_batch`` has nothing left to do
    after a restart, and lets ``process_batch`` run in the main session with adaptive query execution.
    """

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            process_batch(materialize(batch, store.spark), batch_id)

    writer = (
        ConfiguredWriter(stream, settings or {})
        .outputMode(output_mode)
        .foreachBatch(process_with_cleanup)
    )
    return writer.option("checkpointLocation", f"{store.root}/_checkpoints/{name}")


def monitor_query(query: StreamingQuery, store: Store, poll_seconds: int = 10) -> None:
    """Wait for a watermarked query to terminate, upserting one row per micro-batch into ``stream_progress``.

    Each row records how many rows were received and how many of those the job needed were dropped as late. Dropped
    rows also trigger a warning in the log.
    """
    last_batch_id = -1

    def record_progress() -> None:
        nonlocal last_batch_id
        batches = [
            progress
            for progress in query.recentProgress
            if progress.batchId > last_batch_id and "addBatch" in progress.durationMs
        ]
        if rows := list(map(_progress_row, batches)):
            progress_df = store.spark.createDataFrame(
                pa.Table.from_pylist(rows)
            ).coalesce(1)
            store.upsert("stream_progress", progress_df, ["query_id", "batch_id"])
            last_batch_id = batches[-1].batchId
        if n_late := sum(row["n_late"] for row in rows):
            logger.warning(
                "stream %s dropped %d rows that came later than its allowed delay",
                query.id,
                n_late,
            )

    try:
        while not query.awaitTermination(poll_seconds):
            record_progress()
    finally:
        record_progress()


def _progress_row(progress: StreamingQueryProgress) -> dict:
    arrivals = progress.observedMetrics.get(ARRIVALS_OBSERVATION)
    return {
        "query_id": str(progress.id),
        "batch_id": progress.batchId,
        "watermark": progress.eventTime.get("watermark", ""),
        "n_received": arrivals["n_received"] if arrivals else 0,
        "n_late": sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ),
        "n_states_freed": sum(
            operator.numRowsRemoved for operator in progress.stateOperators
        ),
    }


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    store: Store,
    config: ReplayConfig,
    build_writer: WriterFactory,
    file_type: str = "parquet",
) -> None:
    """Backfill a streaming job from a stored table. The job must accept arbitrarily late rows.

    The rows are split randomly into deliveries and written unchanged to an inbox folder. After each delivery the job
    resumes from its checkpoint, processes the new files and stops, as a scheduled run would.
    """
    df = read_table(spark, data_dir, table)
    delivery_index = floor(
        seeded.uniform(0, "_metadata.file_path", "_metadata.row_index")
        * config.n_deliveries
    )
    inbox, (spark_format, options) = (
        f"{store.root}/_inbox/{table}.{file_type}",
        SPARK_FORMATS[file_type],
    )

    def write_delivery(index: int) -> None:
        df.filter(delivery_index == index).write.mode("append").format(
            spark_format
        ).options(**options).save(inbox)

    deliveries = [
        partial(write_delivery, index) for index in range(config.n_deliveries)
    ]
    read_stream = partial(follow_files, spark, inbox, df.schema, file_type)
    _run_deliveries(
        spark,
        deliveries,
        lambda: build_writer(read_stream()),
        StreamingQuery.awaitTermination,
        {},
    )


def replay_by_event_time(
    df: DataFrame,
    time_col: str,
    store: Store,
    name: str,
    config: DelayConfig,
    build_writer: WriterFactory,
    linger_seconds: float = 0,
    keys: DataFrame | None = None,
) -> None:
    """Backfill a watermarked streaming job and track its progress with ``monitor_query``.

    Each delivery covers a time range, and each row arrives late by a random fraction of the watermark delay. The last
    delivery ends with a heartbeat that flushes everything due up to ``linger_seconds`` after the latest row. If the
    job processes all rows of a key in one task, pass ``keys``, a lookup table that maps its other columns to ``key``;
    time ranges are then shortened around hot keys. Rows are written once, regardless of the number of deliveries.
    """
    spark = df.sparkSession
    micros = to_micros(time_col)
    delay = int(config.delay_seconds * MICROS_PER_SECOND)
    n_rows, min_time, max_time = df.agg(
        count("*"), zeroifnull(F.min(micros)), zeroifnull(F.max(micros))
    ).first()
    arrival_offset = micros - min_time + floor(seeded.uniform(0, *df.columns) * delay)
    n_ticks = config.n_deliveries * TICKS_PER_DELIVERY
    with_ticks = df.filter(isnotnull(time_col)).withColumn(
        "_tick",
        integer_divide(arrival_offset, (max_time - min_time + delay) // n_ticks + 1),
    )
    loads = (
        estimate_hot_key_loads(with_ticks, keys, config.max_key_rows)
        if keys is not None and n_rows > config.max_key_rows
        else {}
    )
    tick_ranges = list(
        pairwise(
            compute_delivery_boundaries(loads, config.n_deliveries, config.max_key_rows)
        )
    )
    delivery_by_tick = flatten(
        array(
            *(
                array_repeat(lit(index), end - start)
                for index, (start, end) in enumerate(tick_ranges)
            )
        )
    )
    heartbeat_time = from_micros(
        lit(max_time + delay + int((linger_seconds + 1) * MICROS_PER_SECOND))
    )
    heartbeat = spark.range(0, 1, 1, 1).select(
        heartbeat_time.alias(time_col), lit(len(tick_ranges) - 1).alias("_delivery")
    )
    deliveries_df = union_all(
        [
            with_ticks.withColumn("_delivery", delivery_by_tick[col("_tick")]).drop(
                "_tick"
            ),
            heartbeat,
        ]
    )

    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / len(tick_ranges) / ROWS_PER_PARTITION),
    )
    settings = {
        "spark.sql.shuffle.partitions": str(min(parallelism(spark), n_partitions))
    }
    if len(tick_ranges) > config.n_deliveries:
        # Without a snapshot, each of the many restarts would replay the changelogs of earlier batches.
        settings[
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
        ] = "false"
    inbox = Folder(spark, f"{store.root}/_inbox/{name}")
    staging_dir = TemporaryFolder(spark, f"{store.root}/_inbox")
    try:
        with changed_settings(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_DELIVERIES)}
        ):
            deliveries_df.write.mode("append").partitionBy("_delivery").parquet(
                staging_dir.path
            )
        partitions = filter(
            staging_dir.has, (f"_delivery={index}" for index in range(len(tick_ranges)))
        )
        deliveries = [
            partial(staging_dir.hand_over, partition, inbox) for partition in partitions
        ]
        read_stream = partial(follow_files, spark, f"{inbox.path}/*", df.schema)
        _run_deliveries(
            spark,
            deliveries,
            lambda: build_writer(read_stream()),
            lambda query: monitor_query(query, store),
            settings,
        )
    finally:
        staging_dir.remove()


def estimate_hot_key_loads(
    df: DataFrame, keys: DataFrame, max_key_rows: int
) -> dict[int, int]:
    """Estimate the largest per-key row count in each ``_tick``, among keys with more than ``max_key_rows`` in total."""
    fraction = min(1.0, SAMPLES_PER_LOAD / max(max_key_rows, 1))
    sample = hot_join(df.sample(fraction, seed=0), keys, keys.drop("key").columns)
    counts = materialize(
        sample.groupBy("key", "_tick").agg((count("*") / fraction).alias("load"))
    )
    hot_keys = (
        counts.groupBy("key")
        .agg(F.sum("load").alias("total"))
        .filter(col("total") > max_key_rows)
    )
    return dict(
        hot_join(counts, hot_keys, "key", "left_semi")
        .groupBy("_tick")
        .agg(ceil(F.max("load")))
        .collect()
    )


def compute_delivery_boundaries(
    loads: Mapping[int, int], n_deliveries: int, max_key_rows: int
) -> list[int]:
    """Return the boundary ticks of equal time ranges, split further where their ``loads`` would exceed ``max_key_rows``.

    A range exceeds the limit only if a single tick does, and that tick is then the only one in the range with any load.
    """
    boundaries, range_load = [], 0
    for tick in range(n_deliveries * TICKS_PER_DELIVERY + 1):
        tick_load = loads.get(tick, 0)
        if tick % TICKS_PER_DELIVERY == 0 or (
            range_load and tick_load and range_load + tick_load > max_key_rows
        ):
            boundaries.append(tick)
            range_load = 0
        range_load += tick_load
    return boundaries


def _run_deliveries(
    spark: SparkSession,
    deliveries: Sequence[Callable[[], None]],
    build_writer: Callable[[], DataStreamWriter],
    await_query: Callable,
    settings: dict[str, str],
) -> None:
    writer = None
    for deliver in deliveries:
        deliver()
        writer = writer or build_writer().trigger(availableNow=True)
        # Pending output is flushed by the next delivery, so only the last one needs an extra no-data micro-batch.
        flush_settings = {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                deliver is deliveries[-1]
            )
        }
        with changed_settings(
            spark, get_missing_defaults(spark) | settings | flush_settings
        ):
            await_query(writer.start())

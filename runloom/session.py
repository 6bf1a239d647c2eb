"""Spark session setup and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

BLOCK_ROWS = "spark.runloom.blockRows"
SMALL_INPUT_BYTES = "spark.runloom.smallInputBytes"

# Settings that jobs rely on at scale. Each is applied only if the session does not already set it.
SQL_DEFAULTS = {
    # Split skewed join partitions even if the next operator could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Metric rows are narrow and compress well, so a skewed run causes stragglers well below Spark's default thresholds.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # Streams accept arbitrarily late data, so their state must not be limited by JVM heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each partition of each stateful operator preallocates megabytes of local disk, regardless of state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Merge a hot key's session windows locally before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and cluster size come from ``spark-submit`` or ``settings``."""
    base_settings = {
        "spark.app.name": "runloom",
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    spark = SparkSession.builder.config(
        map={**base_settings, **(settings or {})}
    ).getOrCreate()
    for key, value in get_missing_defaults(spark).items():
        spark.conf.set(key, value)
    return spark


def get_missing_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the defaults that are not yet set: ``SQL_DEFAULTS`` and, in local mode, one shuffle partition per core."""
    defaults = dict(SQL_DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session's SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def parallelism(spark: SparkSession) -> int:
    """Return the target task count, taken from ``spark.sql.shuffle.partitions``."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def block_rows(spark: SparkSession) -> int:
    """Return the row count threshold for splitting a group across multiple tasks."""
    return int(spark.conf.get(BLOCK_ROWS, "50000"))


def estimate_source_sizes(df: DataFrame) -> list[int]:
    """Estimate the size in bytes of each source of ``df`` from plan statistics. Unknown sizes count as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return [sources.apply(i).stats().sizeInBytes() for i in range(sources.size())]


def input_bytes(df: DataFrame) -> int:
    """Return the estimated size in bytes of the largest source that ``df`` reads."""
    return max(estimate_source_sizes(df))


def is_small(df: DataFrame) -> bool:
    """Check whether the inputs of ``df`` are small enough for any group to fit in one task. Triggers no Spark job."""
    return input_bytes(df) <= int(
        df.sparkSession.conf.get(SMALL_INPUT_BYTES, str(8 << 20))
    )

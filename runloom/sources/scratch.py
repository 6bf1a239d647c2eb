"""Intermediate tables stored in the cluster's shared checkpoint folder, so they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from runloom.session import is_small
from runloom.sources.files import Folder, TemporaryFolder

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may leave that unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="runloom-"))
    return sc.getCheckpointDir()


@cache
def _session_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(spark, get_checkpoint_root(spark))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate tables created in this context on exit, rather than when the application ends."""
    folder = TemporaryFolder(spark, get_checkpoint_root(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(
    df: DataFrame, spark: SparkSession | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. The result is bound to ``spark`` (default: ``df``'s session).

    Unlike an RDD checkpoint, a Parquet table gives downstream queries column pruning and accurate size statistics.
    ``partition_by`` enables partition pruning for filters on those columns.
    """
    spark = spark or df.sparkSession
    path = f"{(_scope.get() or _session_folder(spark)).path}/{uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    return table.select(df.columns) if partition_by else table


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and compute the named ``aggregates`` during the write to avoid an extra scan."""
    observation = Observation()
    table = materialize(
        df.observe(
            observation,
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )
    return table, observation.get


def move_table(table: DataFrame, target: Folder) -> bool:
    """Move a table materialized in the current ``scratch_scope`` to a new folder, leaving ``table`` unreadable.

    Return False and leave the files in place for any other DataFrame, or if the rename to ``target`` fails.
    """
    scope, files = _scope.get(), table.inputFiles()
    if not scope or not files:
        return False
    name = files[0].split("/")[-2]
    reader = table.sparkSession.read.schema(table.schema)
    is_scratch_table = scope.has(name) and table.sameSemantics(
        reader.parquet(f"{scope.path}/{name}")
    )
    return is_scratch_table and scope.try_rename(name, target)


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, unless it is small enough that recomputing it is cheaper."""
    return df if is_small(df) else materialize(df)


def distribute_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Distribute a file to all current and future executors, and return its name for ``SparkFiles.get``."""
    folder = _session_folder(spark)
    name = f"{uuid4().hex}{suffix}"
    folder.create_file(name, content)
    spark.sparkContext.addFile(f"{folder.uri()}/{name}")
    return name

"""Named, versioned datasets for storing job results.

Spark writes every change to a new folder, ``NAME/data/...``. The write is then committed by adding a manifest,
``NAME/versions/vN.json``, which lists the folders in version N. Readers never see partial writes, failed jobs
change nothing, and versions are immutable and never deleted. Each dataset supports one writer at a time.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from runloom.functions.variant import TIMESTAMP_FORMAT_OPTIONS
from runloom.operators.rows import empty_frame
from runloom.sources.arrow_ipc import read_ipc, write_ipc
from runloom.sources.files import Folder
from runloom.sources.scratch import move_table

# Maps each file type to its Spark format and the options needed for a lossless round trip.
SPARK_FORMATS = {
    "parquet": ("parquet", {}),
    "orc": ("orc", {}),
    "jsonl": ("json", {**TIMESTAMP_FORMAT_OPTIONS, "mode": "FAILFAST"}),
}
FILE_TYPES = (*SPARK_FORMATS, "ipc")

# Tiered compaction: this many parts in one tier are merged into one part in the next. This keeps the folder count
# low however often a dataset changes, while rewriting each row only a few times.
FOLD_PARTS = 16

CONCURRENT_WRITES = 8


class UnknownVersion(LookupError):
    """Raised when the requested dataset or version does not exist."""


@dataclass(frozen=True)
class Manifest:
    """Metadata for one dataset version. With a ``key``, rows in later parts replace matching rows in earlier ones."""

    version: int
    parts: list[str]
    file_type: str
    schema: dict
    key: Sequence[str] = ()
    batch_id: int | None = None
    n_writes: int = 1


class Store:
    """Read and write versioned datasets under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def latest_version(self, name: str) -> int:
        """Return the latest committed version, or 0 if the dataset does not exist.

        Versions are consecutive from 1, so a binary search keeps the lookup fast even after years of micro-batches.
        """
        manifests, upper = self._manifests(name), 1
        while manifests.has(f"v{upper}.json"):
            upper *= 2
        return (
            bisect_left(
                range(upper),
                True,
                upper // 2 + 1,
                key=lambda n: not manifests.has(f"v{n}.json"),
            )
            - 1
        )

    def resolve(self, name: str, label: str = "latest") -> int:
        """Resolve ``label`` (``latest`` or ``vN``) to a version number."""
        latest = self.latest_version(name)
        if label == "latest" and latest:
            return latest
        if re.fullmatch(r"v[0-9]+", label) and 1 <= int(label[1:]) <= latest:
            return int(label[1:])
        raise UnknownVersion(f"dataset {name!r} has no version {label!r}")

    def read(self, name: str, label: str = "latest") -> DataFrame:
        return self._load(name, self._manifest(name, self.resolve(name, label)))

    def locations(self, name: str, label: str = "latest") -> list[str]:
        """Return the folders containing a version's data files, for external readers."""
        return self._paths(name, self._manifest(name, self.resolve(name, label)))

    def read_or_empty(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the latest version or, if there is none, return a DataFrame that the optimizer knows is empty."""
        return (
            self.read(name)
            if self.latest_version(name)
            else empty_frame(self.spark, schema)
        )

    def last_change(self, name: str) -> DataFrame:
        """Return the rows written by the latest publish, append or upsert."""
        latest = self._manifest(name, self.resolve(name))
        return self._load(name, replace(latest, parts=latest.parts[-1:]))

    def save(
        self,
        name: str,
        df: DataFrame,
        file_type: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> Manifest:
        """Write ``df`` as a full snapshot and commit it as the dataset's next version."""
        version = self.latest_version(name) + 1
        manifest = Manifest(
            version,
            [self._write(name, df, file_type, partition_by)],
            file_type,
            df.schema.jsonValue(),
        )
        self._commit(name, manifest)
        return manifest

    def publish(
        self,
        name: str,
        df: DataFrame,
        file_type: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Save a new version and return a DataFrame backed by its files."""
        return self._load(name, self.save(name, df, file_type, partition_by))

    def publish_all(self, **datasets: DataFrame) -> list[DataFrame]:
        """Publish several independent datasets concurrently as Parquet."""
        return self.concurrently(
            *(partial(self.publish, name, df) for name, df in datasets.items())
        )

    def concurrently(self, *writes: Callable[[], Any]) -> list:
        """Run writes to different datasets concurrently, so that a small write does not leave the cluster idle."""
        with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(write))
                for write in writes
            ]
            return [future.result() for future in futures]

    def append(
        self, name: str, df: DataFrame, batch_id: int | None = None, move: bool = False
    ) -> None:
        """Append rows to the dataset; see ``upsert`` for ``batch_id`` and ``move``."""
        self.upsert(name, df, (), batch_id, move)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        batch_id: int | None = None,
        move: bool = False,
    ) -> None:
        """Insert rows, replacing existing rows with the same ``key``.

        Only ``df`` is written. The last committed ``batch_id`` is skipped, so retrying that batch after a stream
        failure is idempotent. Set ``move`` only if ``df`` is no longer needed: if it is an intermediate table, its
        files are moved where possible instead of being rewritten.
        """
        version = self.latest_version(name)
        latest = (
            self._manifest(name, version)
            if version
            else Manifest(0, [], "parquet", {}, n_writes=0)
        )
        if batch_id is not None and latest.batch_id is not None:
            if batch_id == latest.batch_id:
                return
            if batch_id < latest.batch_id:
                raise ValueError(
                    f"dataset {name!r} is ahead of batch {batch_id}; the stream has lost its checkpoint"
                )
        compacted = self._folded(name, latest)
        parts = [*compacted.parts, self._write(name, df, latest.file_type, move=move)]
        updated = replace(
            compacted,
            parts=parts,
            schema=df.schema.jsonValue(),
            key=key,
            batch_id=batch_id,
        )
        self._commit(
            name, replace(updated, version=version + 1, n_writes=latest.n_writes + 1)
        )

    def _folded(self, name: str, manifest: Manifest) -> Manifest:
        """Compact the newest parts once per full tier, based on the write count, and return the updated manifest."""
        tier_writes = manifest.n_writes
        while tier_writes and tier_writes % FOLD_PARTS == 0:
            tier_rows = self._load(
                name, replace(manifest, parts=manifest.parts[-FOLD_PARTS:])
            )
            compacted_part = self._write(name, tier_rows, manifest.file_type)
            manifest = replace(
                manifest, parts=[*manifest.parts[:-FOLD_PARTS], compacted_part]
            )
            tier_writes //= FOLD_PARTS
        return manifest

    def _manifests(self, name: str) -> Folder:
        return Folder(self.spark, f"{self._folder(name)}/versions")

    def _manifest(self, name: str, version: int) -> Manifest:
        return Manifest(
            **json.loads(self._manifests(name).read_text(f"v{version}.json"))
        )

    def _folder(self, name: str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
            raise ValueError(f"not a valid dataset name: {name!r}")
        return f"{self.root}/{name}"

    def _paths(self, name: str, manifest: Manifest) -> list[str]:
        return [f"{self._folder(name)}/{part}" for part in manifest.parts]

    def _write(
        self,
        name: str,
        df: DataFrame,
        file_type: str = "parquet",
        partition_by: Sequence[str] = (),
        move: bool = False,
    ) -> str:
        if file_type not in FILE_TYPES:
            raise ValueError(
                f"unknown file type {file_type!r}; choose from {FILE_TYPES}"
            )
        part = f"data/{uuid4().hex}/{name}.{file_type}"
        path = f"{self._folder(name)}/{part}"
        if move and file_type == "parquet" and move_table(df, Folder(self.spark, path)):
            return part
        if file_type == "ipc":
            write_ipc(df, path)
        else:
            spark_format, options = SPARK_FORMATS[file_type]
            df.write.format(spark_format).options(**options).partitionBy(
                *partition_by
            ).save(path)
        return part

    def _commit(self, name: str, manifest: Manifest) -> None:
        self._manifests(name).create_text(
            f"v{manifest.version}.json", json.dumps(asdict(manifest))
        )

    def _load(self, name: str, manifest: Manifest) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        paths = self._paths(name, manifest)
        if not manifest.key or len(paths) == 1:
            return self._scan(paths, manifest.file_type, schema)
        parts = (
            self._scan([path], manifest.file_type, schema).withColumn(
                "_part", lit(part_index)
            )
            for part_index, path in enumerate(paths)
        )
        latest = [
            max_by(column, "_part").alias(column)
            for column in schema.names
            if column not in manifest.key
        ]
        return (
            reduce(DataFrame.union, parts)
            .groupBy(*manifest.key)
            .agg(F.max("_part"), *latest)
            .select(schema.names)
        )

    def _scan(self, paths: list[str], file_type: str, schema: StructType) -> DataFrame:
        if file_type == "ipc":
            return reduce(
                DataFrame.union, (read_ipc(self.spark, path, schema) for path in paths)
            )
        spark_format, options = SPARK_FORMATS[file_type]
        return (
            self.spark.read.format(spark_format)
            .options(**options)
            .schema(schema)
            .load(paths)
        )

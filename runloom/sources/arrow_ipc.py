"""Read and write directories of Arrow IPC files, for which Spark has no built-in data source.

Each task writes its own file and returns the file name. Spark commits those names as the directory's index, so
orphaned files from failed or duplicate task attempts are never read.
"""

from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runloom.session import parallelism
from runloom.sources.files import Folder

INDEX_SCHEMA = "file string"


def write_ipc(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new directory, with one file per non-empty partition."""
    uri = to_arrow_uri(df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        (fs, path), name = FileSystem.from_uri(uri), f"part-{uuid4().hex}.arrow"
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{name}") as sink, pa.ipc.new_file(
            sink, first_batch.schema
        ) as writer:
            for batch in chain([first_batch], batches):
                writer.write_batch(batch)
        yield pa.record_batch({"file": [name]})

    df.mapInArrow(write_partition, INDEX_SCHEMA).write.text(f"{folder}/index")


def read_ipc(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the files listed in the directory's index in parallel."""
    uri = to_arrow_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for name in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{name}") as source:
                reader = pa.ipc.open_file(source)
                yield from map(reader.get_batch, range(reader.num_record_batches))

    index_df = spark.read.schema(INDEX_SCHEMA).text(f"{folder}/index")
    # Spark would estimate the data size from the small index; the merge hint prevents joins from broadcasting the data.
    return (
        index_df.repartition(parallelism(spark))
        .mapInArrow(read_partition, schema)
        .hint("merge")
    )


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Hadoop path to an Arrow URI or local path. Paths without a scheme use Spark's default file system."""
    folder = Folder(spark, path)
    return (
        folder.absolute_path()
        if folder.uri().startswith("file:")
        else folder.uri().replace("s3a://", "s3://", 1)
    )

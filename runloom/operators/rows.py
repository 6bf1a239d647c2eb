"""Operators for generating rows and distributing them across partitions."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
)
from pyspark.sql.types import StructType

from runloom.functions.common import ColumnOrName, to_column
from runloom.session import input_bytes, parallelism

# Spark's minimum input split size.
MIN_SPLIT_BYTES = 4 << 20

MIN_RANGE_SIZE = 256


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    Spark would inline a plain ``withColumn`` expression into every downstream filter on it, but it does not
    inline the output of a generator such as ``explode``.
    """
    return df.withColumn(name, explode(array(expr)))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition inputs too small to have one split per core, so expensive per-row work uses all cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores) if input_bytes(df) < n_cores * MIN_SPLIT_BYTES else df
    )


def explode_range(df: DataFrame, count: ColumnOrName, name: str) -> DataFrame:
    """Repeat each row ``count`` times with a 0-based index in ``name``; a null count or one below 1 yields no rows.

    The index range is split into chunks and repartitioned, so a row with a huge count is expanded by many tasks.
    """
    end, start = col("_end"), col("_start")
    chunk_size = greatest(lit(MIN_RANGE_SIZE), ceil(sqrt(end)))
    return (
        df.withColumn("_end", to_column(count).cast("bigint"))
        .filter(end > 0)
        .withColumn("_start", explode(sequence(lit(0), end - 1, chunk_size)))
        .repartition(parallelism(df.sparkSession))
        .withColumn(name, explode(sequence(start, least(start + chunk_size, end) - 1)))
        .drop("_start", "_end")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .limit(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in fields))
    )

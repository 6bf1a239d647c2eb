"""Column expressions and checkpointing helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    crc32,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from runloom.session import changed_settings
from runloom.sources.scratch import materialize, scratch_scope

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_DOC_ID = 2**63 - 1

# A corpus step shuffles about as much data as it reads, so clean up shuffle files once its result is checkpointed.
# Texts are long, so send them to Python in smaller Arrow batches than the default.
STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory so that it survives executor loss."""
    with changed_settings(df.sparkSession, STEP_SPARK_CONF):
        return materialize(df)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete tables ``stored`` in this context on exit. Yield a function to checkpoint tables that must outlive it."""
    outer_context = copy_context()
    with scratch_scope(spark):
        yield partial(outer_context.run, stored)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def sanitize_utf8(text: Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def split_on_whitespace(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def document_key() -> dict[str, Column]:
    """Return the key columns that identify and order documents: the id (nulls last), then a hash of the text."""
    return {
        "_id": coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID)),
        "_variant": F.hash(text_or_empty()),
    }


def deduplicate_with_counts(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, adding each row's count as ``n_copies``. Only rows with a duplicate id are compared."""
    key = document_key()["_id"]
    duplicate_ids = stored(
        docs.groupBy(key.alias("_repeated"))
        .count()
        .filter(col("count") > 1)
        .drop("count")
    )
    unique, candidates = (
        docs.join(duplicate_ids, key == col("_repeated"), how)
        for how in ("left_anti", "left_semi")
    )
    deduplicated = candidates.groupBy(*docs.columns).agg(count("*").alias("n_copies"))
    return unique.withColumn("n_copies", lit(1)).unionByName(deduplicated)


def pack_passthrough_columns(columns: Sequence[str]) -> Column:
    """Pack ``columns`` into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return struct(*map(_quoted_col, columns)).alias("row")


def unpack_passthrough_columns(df: DataFrame, results: Iterable[str]) -> DataFrame:
    """Undo ``pack_passthrough_columns`` and append the ``results`` columns, replacing any with the same name."""
    results = list(results)
    passthrough_columns = [
        name for name in df.schema["row"].dataType.names if name.lower() not in results
    ]
    return df.select(
        *(col("row").getField(name).alias(name) for name in passthrough_columns),
        *results
    )


def hash_sample(df: DataFrame, size: int, *key: Column | str) -> DataFrame:
    """Sample up to ``size`` rows by taking those with the smallest ``key`` hashes.

    A plain top-k would send ``size`` rows from every partition to a single task. Prefiltering on a hash threshold
    reduces that to about ``2 * size`` rows in total.
    """
    key_hash = shiftrightunsigned(xxhash64(*key), 1)
    return (
        df.filter(key_hash <= 2.0**63 * (2 * size + 50) / max(df.count(), 1))
        .orderBy(key_hash)
        .limit(size)
    )


def in_fold(modulus: int, remainder: int) -> Column:
    """Check whether ``crc32(doc_id) % modulus == remainder``, hashing the id as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % modulus).eqNullSafe(
        remainder
    )


def binary_labels(labels: DataFrame, name: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``. Values other than 0 and 1 are ignored; conflicting labels resolve to 1."""
    typed_labels = labels.select(
        col("doc_id").cast("long"), col(name).cast("int").alias("label")
    )
    return (
        typed_labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")

"""Cluster near-duplicate embeddings by cosine similarity and keep one representative per cluster."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    forall,
    isnotnull,
    length,
    sha2,
    unhex,
    when,
    zeroifnull,
)

from runloom.llm.batches import from_flat_bytes, lengths_to_offsets
from runloom.llm.common import passing_tables, stored
from runloom.llm.components import connected_components
from runloom.llm.grid_join import DOUBLE, SINGLE, GridJoinConfig, cosine_self_join
from runloom.operators.joins import hot_join


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    grid: GridJoinConfig = GridJoinConfig(),
) -> DataFrame:
    """Link all ``embeddings`` (``vec_id``, ``embedding``) with double-precision cosine similarity >= ``min_cosine``.

    Returns one row per ``vec_id`` with ``n_links`` (the number of other vectors linked to it), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether it has that id). The search is exact. Identical
    vectors are deduplicated before the similarity join, so extra copies add no cost to it.

    Null, empty and zero vectors, and those with a null, NaN or infinite element, have no links. Vectors of different
    dimensions are never linked. Rows that share an id are deduplicated, keeping the valid vector with the largest
    digest. Rows with a null id are dropped and other columns are ignored. Empty input returns an empty result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be between -1 and 1")
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    embedding = (
        col("embedding") if is_float32 else col("embedding").cast("array<double>")
    )
    is_valid = forall(embedding, lambda x: F.abs(x) < math.inf) & exists(
        embedding, lambda x: x != 0
    )
    packed_vector = arrow_udf(_pack_vectors, "binary")(when(is_valid, embedding)).alias(
        "vector"
    )
    vectors_df = embeddings.filter(isnotnull("vec_id")).select(
        col("vec_id").cast("long"), packed_vector
    )
    vectors_df = vectors_df.withColumn(
        "digest", when(length("vector") > 0, unhex(sha2("vector", 256)))
    )

    with passing_tables(embeddings.sparkSession) as persist_result:
        digests_df = stored(
            vectors_df.groupBy("vec_id").agg(F.max("digest").alias("digest"))
        )
        grouped_by_digest = digests_df.dropna().groupBy("digest")
        nodes_df = stored(
            grouped_by_digest.agg(
                F.min("vec_id").alias("node"), count("*").alias("n_copies")
            )
        )
        deduped_df = (
            vectors_df.drop("vec_id")
            .dropDuplicates(["digest"])
            .join(nodes_df, "digest")
            .drop("digest")
        )
        links_df = cosine_self_join(
            stored(deduped_df), min_cosine, grid, SINGLE if is_float32 else DOUBLE
        )
        components_df = nodes_df.join(
            links_df.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        ).join(
            connected_components(links_df.filter(col("root") < col("node"))),
            "node",
            "left",
        )
        component_id = coalesce("root", "node", "vec_id")
        return persist_result(
            hot_join(digests_df, components_df, "digest", "left").select(
                "vec_id",
                (zeroifnull("n_links") + zeroifnull(col("n_copies") - 1)).alias(
                    "n_links"
                ),
                component_id.alias("component_id"),
                (component_id == col("vec_id")).alias("kept"),
            )
        )


def _pack_vectors(vectors: pa.Array) -> pa.Array:
    """Serialise vectors to bytes (empty for null). Doubles are scaled by a power of two so squaring cannot overflow."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    values = vectors.flatten().to_numpy()
    offsets = lengths_to_offsets(lengths)
    if values.dtype == DOUBLE:
        exponents = np.frexp(
            np.maximum.reduceat(np.abs(values), offsets[:-1][lengths > 0])
        )[1]
        values = np.ldexp(values, -np.repeat(exponents, lengths[lengths > 0]))
    return from_flat_bytes(
        values.view(np.uint8), values.itemsize * offsets, pa.binary()
    )

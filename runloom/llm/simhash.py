"""Group near-duplicate documents by their SimHash fingerprints.

Charikar, "Similarity estimation techniques from rounding algorithms", STOC 2002.
"""

from collections.abc import Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from runloom.llm.batches import map_texts
from runloom.llm.common import (
    pack_passthrough_columns,
    document_key,
    stored,
    text_or_empty,
    unpack_passthrough_columns,
)
from runloom.llm.components import connected_components
from runloom.llm.vantage import VpTreeConfig, link_fingerprints
from runloom.operators.joins import hot_join
from runloom.operators.rows import ensure_parallelism

SEED = 42


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash as a long: the bits set in more than half of the word shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single shingle, and a text
    with no words has fingerprint 0.
    """
    return map_texts(
        text.cast("binary"),
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tree_config: VpTreeConfig = VpTreeConfig(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row with the ``keep`` columns, ``fingerprint`` and ``component_id`` (the smallest id in
    the component). Fingerprints are deduplicated first, so exact copies add no search cost.

    Null, empty and blank texts have fingerprint 0 and are linked like any other; long texts are not truncated.
    Duplicate rows get the same result. Rows with a null id are grouped too, and a group with only null ids has a null
    ``component_id``. Empty input yields an empty result. Result columns overwrite ``keep`` columns of the same name.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words, keep)
    groups = _find_group_representatives(
        fingerprints, max_distance, tree_config
    ).select("fingerprint", col("leader.doc_id").alias("component_id"))
    return unpack_passthrough_columns(
        hot_join(fingerprints, groups, "fingerprint"), ["fingerprint", "component_id"]
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tree_config: VpTreeConfig = VpTreeConfig(),
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by ``near_duplicate_groups``.

    The row with the smallest id is kept; null ids sort last, and duplicate rows are reduced to one. The other rows are
    removed with an anti join on the document key, so only the texts of duplicate rows are ever sorted.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words, ["doc_id"])
    key_exprs = document_key()
    doc_counts = fingerprints.groupBy("fingerprint", "place").count()
    with_representatives = hot_join(
        doc_counts,
        _find_group_representatives(fingerprints, max_distance, tree_config),
        "fingerprint",
    )
    is_representative = col("place") == col("leader")
    duplicate_keys = stored(
        with_representatives.filter(~is_representative | (col("count") > 1)).select(
            "place.*", is_representative.alias("leads")
        )
    )
    keyed_docs = docs.select(
        pack_passthrough_columns(docs.columns),
        *(expr.alias(name) for name, expr in key_exprs.items()),
    )
    deduplicated = keyed_docs.join(duplicate_keys, list(key_exprs), "left_anti")
    if not (duplicated_representatives := duplicate_keys.filter("leads")).isEmpty():
        deduplicated = deduplicated.unionByName(
            keyed_docs.join(
                duplicated_representatives, list(key_exprs), "left_semi"
            ).dropDuplicates(list(key_exprs))
        )
    return unpack_passthrough_columns(deduplicated, [])


def _fingerprint_documents(
    docs: DataFrame, shingle_words: int, keep: Sequence[str]
) -> DataFrame:
    sort_key = struct(
        *(expr.alias(name) for name, expr in document_key().items()), "doc_id"
    )
    fingerprint_col = fingerprint(text_or_empty(), shingle_words)
    return stored(
        ensure_parallelism(docs).select(
            pack_passthrough_columns(keep),
            sort_key.alias("place"),
            fingerprint_col.alias("fingerprint"),
        )
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int, tree_config: VpTreeConfig
) -> DataFrame:
    """Return one row per ``fingerprint`` with the representative of its connected component.

    ``first`` is the sort key of the fingerprint's earliest document, and ``leader`` is that of the representative.
    """
    distinct_fingerprints = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("place").alias("first"))
    )
    roots = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance, tree_config)
    )
    with_roots = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = stored(with_roots.withColumn("root", coalesce("root", "fingerprint")))
    return hot_join(
        with_roots,
        with_roots.groupBy("root").agg(F.min("first").alias("leader")),
        "root",
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    is_set = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        is_set[row] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(is_set).view(np.int64))

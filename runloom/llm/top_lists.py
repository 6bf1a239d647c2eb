"""Merge the per-shard top-k hits for each query."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    floor,
    posexplode,
    sort_array,
)

# The cost is the negated score, so an ascending sort puts the best hit first and breaks ties by the smaller id.
TOP_LISTS_SCHEMA = "query_id long, shard int, hits array<struct<cost: long, id: long>>"
HIT_TYPE = pa.struct({"cost": pa.int64(), "id": pa.int64()})


def merge_top_lists(
    shard_hits: DataFrame, n_shards: int, k: int, fan_in: int
) -> DataFrame:
    """Return the top ``k`` hits per query as ``query_id``, 1-based ``rank``, ``id`` and ``score``.

    ``shard_hits`` follows ``TOP_LISTS_SCHEMA``. A tree aggregation merges ``fan_in`` lists at a time, so no task has
    to hold a query's hits from all shards.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be 1 at least, and the fan-in 2")
    while n_shards > 1:
        top_k = F.slice(sort_array(flatten(collect_list("hits"))), 1, k)
        parent_shard = floor(col("shard") / fan_in).alias("shard")
        shard_hits = shard_hits.groupBy("query_id", parent_shard).agg(
            top_k.alias("hits")
        )
        n_shards = math.ceil(n_shards / fan_in)
    hits = shard_hits.select("query_id", posexplode("hits").alias("place", "hit"))
    rank = col("place") + 1
    score = -col("hit.cost")
    return hits.select("query_id", rank.alias("rank"), "hit.id", score.alias("score"))

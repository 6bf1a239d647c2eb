"""Flatten event payloads with arbitrary schemas into dot-separated fields."""

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    get_json_object,
    json_array_length,
    lit,
    max_by,
    nullif,
    parse_json,
    sha2,
    sort_array,
    struct,
    when,
)

from runloom.functions import variant
from runloom.operators import json_tree
from runloom.operators.rows import with_computed
from runloom.plans.config import JobConfig
from runloom.plans.evals import log
from runloom.plans.evals.log import LINE_KEY
from runloom.sources.scratch import materialize
from runloom.sources.store import CONCURRENT_WRITES
from runloom.sources.tables import read_table

COLUMN_TYPES = {"number": "double", "boolean": "boolean"}


def _with_payload_text(lines: DataFrame) -> DataFrame:
    """Return events with ``payload`` as a JSON string, preserving the logged key order."""
    payload_json = when(variant.is_object("data"), get_json_object("line", "$.data"))
    return lines.filter("is_event").select(
        *LINE_KEY, "sample_id", "event_type", payload_json.alias("payload")
    )


def _extract_leaf_fields(events: DataFrame) -> DataFrame:
    nodes = json_tree.walk(events, "payload", json_tree.is_object)
    return nodes.withColumn("field", array_join("node.path", "."))


def eval_payload_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every event's payload into one row per dot-separated field. Arrays are not exploded.

    If keys containing dots produce duplicate field names, the last occurrence is kept.
    """
    events = _with_payload_text(log.read_log(spark, data_dir)).select(
        *LINE_KEY, "payload"
    )
    last_leaf = max_by(struct("node.kind", "node.text"), "node.places").alias("leaf")
    kind = col("leaf.kind")
    text = col("leaf.text")
    return (
        _extract_leaf_fields(events)
        .groupBy(*LINE_KEY, "field")
        .agg(last_leaf)
        .select(
            *LINE_KEY,
            "field",
            kind,
            when(kind.isin("string", "boolean"), text).alias("text_value"),
            when(kind == "number", text.try_cast("double")).alias("number_value"),
            when(kind == "array", json_array_length(text)).alias("n_elements"),
        )
    )


def eval_events_by_type(
    spark: SparkSession, data_dir: str, config: JobConfig = JobConfig()
) -> DataFrame:
    """Write one flat table per event type, including undeclared types, and report which columns each run populates.

    Staged events are partitioned by type, so each table scans only its own partition regardless of the number of types.
    """
    group_keys = ["run_id", "event_type"]
    store = config.open_store(spark)
    events = _with_payload_text(
        log.deduplicate_lines(read_table(spark, data_dir, "eval_log"))
    )
    events = materialize(
        events.withColumn("type_digest", sha2("event_type", 256)),
        partition_by=["type_digest"],
    )
    leaves = _extract_leaf_fields(events)
    tables = (
        (
            _table_name(event_type),
            _flatten_events(
                events.filter(col("type_digest") == sha2(lit(event_type), 256)), fields
            ),
        )
        for event_type, fields in _fields_by_type(events, leaves)
    )
    while table_batch := dict(islice(tables, CONCURRENT_WRITES)):
        store.publish_all(**table_batch)
    counts = events.groupBy(*group_keys).agg(
        count("*").alias("n_events"), count_distinct("sample_id").alias("n_samples")
    )
    populated_fields = leaves.groupBy(*group_keys).agg(
        sort_array(collect_set("field")).alias("payload_columns")
    )
    return counts.join(populated_fields, group_keys, "left").withColumn(
        "payload_columns", coalesce("payload_columns", array())
    )


def _fields_by_type(
    events: DataFrame, leaves: DataFrame
) -> Iterator[tuple[str, list[Row]]]:
    """Yield each event type with its fields, including their JSON paths and observed value types."""
    value_types = collect_set(nullif(col("node.kind"), lit("null"))).alias("kinds")
    fields = (
        leaves.unionByName(events.select("event_type"), allowMissingColumns=True)
        .groupBy("event_type", "field")
        .agg(sort_array(collect_set("node.path")).alias("paths"), value_types)
        .orderBy("event_type", "field")
    )
    for event_type, rows in groupby(
        fields.toLocalIterator(), key=lambda row: row.event_type
    ):
        yield event_type, [row for row in rows if row.field is not None]


def _flatten_events(events: DataFrame, fields: list[Row]) -> DataFrame:
    def extract_value(path: list[str]) -> Column:
        return reduce(lambda value, key: variant.as_map(value)[key], path, col("data"))

    columns, name_counts = [], Counter()
    for row in fields:
        data_type = (
            COLUMN_TYPES.get(row.kinds[0], "string")
            if len(row.kinds) == 1
            else "string"
        )
        # Column names are case-insensitive, so add a numeric suffix to fields that differ only in case.
        name_counts[row.field.lower()] += 1
        suffix = (
            f"#{name_counts[row.field.lower()]}"
            if name_counts[row.field.lower()] > 1
            else ""
        )
        value = variant.convert(coalesce(*map(extract_value, row.paths)), data_type)
        columns.append(value.alias(f"data.{row.field}{suffix}"))
    return with_computed(events, "data", parse_json("payload")).select(
        *LINE_KEY, "sample_id", *columns
    )


def _table_name(event_type: str) -> str:
    """Return a valid dataset name for an event type. Sanitised names get a hash suffix to avoid collisions."""
    safe_name = re.sub(r"[^a-z0-9_]", "_", event_type.lower())[:64]
    hash_suffix = (
        ""
        if safe_name == event_type
        else "-" + hashlib.sha256(event_type.encode()).hexdigest()[:12]
    )
    return f"events_{safe_name}{hash_suffix}"

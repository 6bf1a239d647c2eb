"""Strict JSON parsing and VARIANT accessors."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    greatest,
    is_variant_null,
    lit,
    map_zip_with,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    struct,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from runloom.functions.common import ColumnOrName, to_column

OBJECT_MAP_TYPE = "map<string,variant>"

# JSON options that preserve microsecond precision in timestamps.
TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def parse_json_strict(text: ColumnOrName, data_type: str = "variant") -> Column:
    """Parse a string containing exactly one JSON value as ``data_type``; return null for any other input.

    Spark's parser ignores content after the first value. To detect it, the text is wrapped in an array with its own
    hash as a sentinel second element: trailing content either makes the array invalid or displaces the sentinel.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = try_parse_json(
        concat(lit("["), to_column(text), lit(","), sentinel, lit("]"))
    )
    return transform(
        array(wrapped),
        lambda pair: when(
            field(pair, "[1]") == sentinel, field(pair, "[0]", data_type)
        ),
    )[0]


def field(value: ColumnOrName, path: str, data_type: str = "string") -> Column:
    """Extract ``path`` (``a.b`` or ``[0]``) as ``data_type``; return null if it is missing or the cast fails."""
    return try_variant_get(
        value, f"${path}" if path.startswith("[") else f"$.{path}", data_type
    )


def convert(value: ColumnOrName, data_type: str) -> Column:
    """Cast a VARIANT to ``data_type``; return null if the cast fails."""
    return try_variant_get(value, "$", data_type)


def as_map(value: ColumnOrName) -> Column:
    """Return a JSON object as a map, or null for other types."""
    return convert(value, OBJECT_MAP_TYPE)


def as_array(value: ColumnOrName) -> Column:
    """Return a JSON array as ``array<variant>``, or null for other types."""
    return convert(value, "array<variant>")


def is_present(value: ColumnOrName) -> Column:
    """Check whether a value is neither SQL null nor JSON null."""
    return to_column(value).isNotNull() & ~is_variant_null(value)


def is_object(value: ColumnOrName) -> Column:
    return convert(value, "struct<>").isNotNull()


def json_type_of(value: ColumnOrName) -> Column:
    """Return ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``; SQL null input stays null."""
    scalar_type = schema_of_variant(value)
    return (
        when(is_object(value), "object")
        .when(as_array(value).isNotNull(), "array")
        .when(is_variant_null(value), "null")
        .when(scalar_type == "STRING", "string")
        .when(scalar_type == "BOOLEAN", "boolean")
        .when(to_column(value).isNotNull(), "number")
    )


def as_text(value: ColumnOrName) -> Column:
    """Return the value of a JSON string, or null for other types."""
    return when(json_type_of(value) == "string", convert(value, "string"))


def as_number(value: ColumnOrName) -> Column:
    """Return a JSON number as a double, or null for other types, including numeric strings."""
    return when(json_type_of(value) == "number", convert(value, "double"))


def merge_objects(base: ColumnOrName, override: ColumnOrName, depth: int) -> Column:
    """Deep-merge ``override`` into ``base``.

    When both values are objects, they are merged by key for up to ``depth`` levels. Otherwise the override
    replaces the base entirely, even if it is JSON null. A depth of 1 is a shallow merge of top-level keys.
    """
    fallback = coalesce(override, base)
    if depth == 0:
        return fallback
    merged = map_zip_with(
        as_map(base),
        as_map(override),
        lambda _, left, right: merge_objects(left, right, depth - 1),
    )
    return coalesce(to_variant_object(merged), fallback)


def object_depth(text: ColumnOrName) -> Column:
    """Return the maximum object nesting depth of a JSON string."""
    without_strings = regexp_replace(text, r'"(?:[^"\\]++|\\.)*+"', "")
    braces = regexp_extract_all(without_strings, lit("[{}]"), 0)

    def update_depth(acc: Column, brace: Column) -> Column:
        depth = acc["depth"] + when(brace == "{", 1).otherwise(-1)
        return struct(
            depth.alias("depth"), greatest(depth, acc["deepest"]).alias("deepest")
        )

    return aggregate(
        braces, struct(lit(0).alias("depth"), lit(0).alias("deepest")), update_depth
    )["deepest"]

"""Compile a JSON Schema into a single column expression that lists a document's schema violations.

Supported keywords are ``type``, ``required``, ``properties``, ``items``, ``enum`` and those in ``LIMIT_CHECKS``. As in
job input forms, ``required`` may also be ``true`` on the field itself, an empty string does not satisfy it, and
optional fields are nullable. ``enumFile`` references an external list of allowed strings. Any other validation
keyword raises an error, so that no constraint is silently ignored.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    concat_ws,
    flatten,
    format_string,
    length,
    lit,
    struct,
    transform,
    try_element_at,
    when,
)

from runloom.functions import variant
from runloom.functions.common import fill_null

Schema = Mapping[str, Any]

# A violation with ``list`` set is provisional: it applies only if ``text`` is missing from the named list.
VIOLATIONS_SCHEMA = (
    "array<struct<path: string, rule: string, list: string, text: string>>"
)

JSON_TYPES = ("object", "array", "string", "number", "integer", "boolean", "null")

# Violation predicate for each keyword, in evaluation order. Each returns null for types it does not apply to.
LIMIT_CHECKS: dict[str, Callable[[Column, Any], Column]] = {
    "minItems": lambda value, limit: array_size(variant.as_array(value)) < limit,
    "maxItems": lambda value, limit: array_size(variant.as_array(value)) > limit,
    "minimum": lambda value, limit: variant.as_number(value) < limit,
    "maximum": lambda value, limit: variant.as_number(value) > limit,
    "exclusiveMinimum": lambda value, limit: variant.as_number(value) <= limit,
    "exclusiveMaximum": lambda value, limit: variant.as_number(value) >= limit,
    "minLength": lambda value, limit: length(variant.as_text(value)) < limit,
    "maxLength": lambda value, limit: length(variant.as_text(value)) > limit,
    "pattern": lambda value, pattern: ~variant.as_text(value).rlike(pattern),
}
STRUCTURAL_KEYWORDS = ("type", "required", "properties", "items", "enum", "enumFile")
ANNOTATION_KEYWORDS = (
    "$schema",
    "$id",
    "title",
    "description",
    "default",
    "examples",
    "format",
    "label",
    "placeholder",
)


def find_violations(
    value: Column, schema: Schema, path: Column | None = None, is_required: bool = False
) -> Column:
    """Recursively validate a VARIANT, returning each invalid value's first failed rule as ``VIOLATIONS_SCHEMA``.

    Paths look like ``model.name`` or ``tasks[0]``; the root path is empty. A missing optional object is treated as
    empty. Nested validation is skipped when a value has the wrong type or is required but missing.
    """
    if unknown := sorted(
        set(schema) - {*STRUCTURAL_KEYWORDS, *LIMIT_CHECKS, *ANNOTATION_KEYWORDS}
    ):
        raise ValueError(f"unsupported schema keywords: {unknown}")
    path = lit(None).cast("string") if path is None else path
    is_present = variant.is_present(value)

    def violation(rule: str, list_name: str | None = None) -> Column:
        text = variant.as_text(value) if list_name else lit(None)
        return array(struct(fill_null(path, ""), lit(rule), lit(list_name), text)).cast(
            VIOLATIONS_SCHEMA
        )

    fatal_checks = []
    if is_required or schema.get("required") is True:
        fatal_checks.append(
            when(
                ~is_present | (variant.convert(value, "string") == ""),
                violation("required"),
            )
        )
    if "type" in schema:
        fatal_checks.append(
            when(is_present & ~_has_type(value, schema["type"]), violation("type"))
        )
    checks = [
        when(fn(value, schema[rule]), violation(rule))
        for rule, fn in LIMIT_CHECKS.items()
        if rule in schema
    ]
    if "enum" in schema:
        checks.append(
            when(is_present & ~_matches_enum(value, schema["enum"]), violation("enum"))
        )
    if "enumFile" in schema:
        checks.append(when(is_present, violation("enum", schema["enumFile"])))
    violations = [
        coalesce(*checks, _empty_violations()),
        *_find_nested_violations(value, schema, path),
    ]
    return coalesce(*fatal_checks, concat(*violations))


def _find_nested_violations(
    value: Column, schema: Schema, path: Column
) -> Iterator[Column]:
    required = (
        () if isinstance(schema.get("required", False), bool) else schema["required"]
    )
    for name, field_schema in {
        **dict.fromkeys(required, {}),
        **schema.get("properties", {}),
    }.items():
        field_value = try_element_at(variant.as_map(value), lit(name))
        yield find_violations(
            field_value, field_schema, concat_ws(".", path, lit(name)), name in required
        )
    if "items" in schema:

        def validate_item(item: Column, index: Column) -> Column:
            return find_violations(
                item,
                schema["items"],
                format_string("%s[%d]", fill_null(path, ""), index),
            )

        yield coalesce(
            flatten(transform(variant.as_array(value), validate_item)),
            _empty_violations(),
        )


def _has_type(value: Column, types: str | list[str]) -> Column:
    types = [types] if isinstance(types, str) else types
    if unknown := sorted(set(types) - set(JSON_TYPES)):
        raise ValueError(f"unknown schema types: {unknown}")
    matches_type = variant.json_type_of(value).isin(types)
    return (
        matches_type | (variant.as_number(value) % 1).eqNullSafe(0)
        if "integer" in types
        else matches_type
    )


def _matches_enum(value: Column, allowed: list) -> Column:
    """Check whether a value equals an allowed scalar. Types are not coerced, so neither "1" nor true equals 1."""
    if any(isinstance(item, list | Mapping) for item in allowed):
        raise ValueError("an enum may list only scalars")
    as_boolean = when(
        variant.json_type_of(value) == "boolean", variant.convert(value, "boolean")
    )
    typed_cols = (
        (variant.as_text(value), (str,)),
        (variant.as_number(value), (int, float)),
        (as_boolean, (bool,)),
    )
    matches = (
        col.isin([item for item in allowed if type(item) in types])
        for col, types in typed_cols
    )
    return fill_null(reduce(or_, matches), False)


def _empty_violations() -> Column:
    return array().cast(VIOLATIONS_SCHEMA)

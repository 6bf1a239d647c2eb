"""Parse and format artifact references, encoded ids and DNS-safe labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    get,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    try_validate_utf8,
    unbase64,
    when,
)

from runloom.functions.common import ColumnOrName, to_column

ARTIFACT_SCHEME = "artifact://"
MAX_LABEL_LENGTH = 63


def strip_scheme(reference: ColumnOrName) -> Column:
    """Strip the URI scheme from an artifact reference, leaving ``entity/project/name:label``."""
    return regexp_replace(reference, rf"\A{ARTIFACT_SCHEME}", "")


def split_reference(reference: ColumnOrName) -> dict[str, Column]:
    """Split a reference at its last colon into ``artifact`` and ``label``; both are null if there is no colon."""
    stripped = strip_scheme(reference)
    label = when(stripped.contains(":"), substring_index(stripped, ":", -1))
    return {
        "artifact": left(stripped, length(stripped) - length(label) - 1),
        "label": label,
    }


def parse_reference(reference: ColumnOrName) -> dict[str, Column]:
    """Parse a reference into a ``valid`` flag, ``entity``, ``project``, ``name`` and ``version`` or ``alias``."""
    stripped = strip_scheme(reference)
    valid = stripped.rlike(r"\A[^/:]+/[^/:]+/[^/:]+:[^/:]+\z")
    entity, project, name, label = (
        when(valid, split(stripped, "[/:]"))[i] for i in range(4)
    )
    version = parse_prefixed_int(label, prefix="v")
    alias = when(version.isNull(), label)
    return {
        "valid": valid,
        "entity": entity,
        "project": project,
        "name": name,
        "version": version,
        "alias": alias,
    }


def format_versioned_reference(artifact: ColumnOrName, version: ColumnOrName) -> Column:
    """Format a reference as ``ARTIFACT:vVERSION``."""
    return concat(artifact, lit(":v"), version)


def base_name(path: ColumnOrName) -> Column:
    """Return the path component after the last slash."""
    return substring_index(path, "/", -1)


def parent_path(path: ColumnOrName) -> Column:
    """Return the path before the last slash, or an empty string if there is no slash."""
    return left(path, length(path) - length(base_name(path)) - 1)


def parse_prefixed_int(text: ColumnOrName, prefix: str = "") -> Column:
    """Parse ``prefix`` followed by one to nine ASCII digits as an integer; return null for any other string."""
    return regexp_extract(text, rf"\A{prefix}([0-9]{{1,9}})\z", 1).try_cast("int")


def to_dns_label(text: ColumnOrName) -> Column:
    """Sanitize text into a DNS label: lowercase letters, digits and single inner hyphens, at most 63 characters."""
    sanitized = regexp_replace(lower(text), "[^a-z0-9_-]", "")
    hyphenated = regexp_replace(sanitized, "[_-]+", "-")
    return btrim(left(hyphenated, lit(MAX_LABEL_LENGTH)), lit("-"))


def to_path_component(text: ColumnOrName, separator: str) -> Column:
    """Convert a reference or image name to one path component by replacing slashes and colons with ``separator``."""
    return regexp_replace(text, "[/:]", separator)


def decode_run_id(encoded: ColumnOrName) -> Column:
    """Extract the id from base64-encoded ``Run:v1:ID:...``; return null for invalid base64, invalid UTF-8 or no id."""
    is_base64 = to_column(encoded).rlike(
        r"\A(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
    )
    decoded = try_validate_utf8(
        unbase64(when(is_base64, to_column(encoded))).cast("string")
    )
    return nullif(get(split(decoded, ":"), 2), lit(""))

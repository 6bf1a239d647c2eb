"""Column helpers for strings, numbers, timestamps and arrays."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    regexp_extract_all,
    when,
)

ColumnOrName = Column | str

EPOCH = "1970-01-01"
MICROS_PER_SECOND = 1_000_000


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, quoting it so that dots are not parsed as nested field access."""
    return col("`" + name.replace("`", "``") + "`")


def fill_null(value: ColumnOrName, default) -> Column:
    """Replace nulls in ``value`` with the literal ``default``."""
    return coalesce(value, lit(default))


def is_null_or_empty(text: ColumnOrName) -> Column:
    """Check whether a string is null or empty. The result is never null."""
    return fill_null(text, "") == ""


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a number is neither NaN nor infinite; return null for null input."""
    return F.abs(value) < float("inf")


def size_or_zero(array: ColumnOrName) -> Column:
    """Return the array size, or 0 for null."""
    return fill_null(array_size(array), 0)


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", to_column(dividend), lit(divisor))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, independent of the session time zone."""
    return (to_column(end) - to_column(start)).cast("decimal(20,6)").cast("double")


def words(text: ColumnOrName) -> Column:
    """Split text into words on spaces, tabs and line breaks; return an empty array for null."""
    return regexp_extract_all(fill_null(text, ""), lit(r"[^ \t\n\r]+"), 0)


def failed_checks(checks: Mapping[str, Column]) -> Column:
    """Return the sorted names of the ``checks`` whose failure condition is true."""
    return array_compact(
        F.array(*(when(checks[name], name) for name in sorted(checks)))
    )


def timestamp(moment: datetime | str | None) -> Column:
    """Create a ``timestamp_ntz`` literal, matching the timestamp type of the input tables."""
    return lit(moment and str(moment)).cast("timestamp_ntz")


def to_micros(moment: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to Unix epoch microseconds, independent of the session time zone."""
    return (
        (to_column(moment) - timestamp(EPOCH)).cast("decimal(20,6)") * MICROS_PER_SECOND
    ).cast("bigint")


def from_micros(micros: ColumnOrName) -> Column:
    """Convert Unix epoch microseconds to a ``timestamp_ntz``; the inverse of ``to_micros``."""
    return timestamp(EPOCH) + expr("interval 1 microsecond") * to_column(micros)

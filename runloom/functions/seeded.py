"""Deterministic random values derived only from a seed and row key, so they are stable across retries and partitioning."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    concat_ws,
    conv,
    cos,
    greatest,
    lit,
    log,
    md5,
    pmod,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    substring,
    xxhash64,
)

from runloom.functions.common import ColumnOrName, integer_divide, to_column


def shuffle_key(seed: int | Column, *key: ColumnOrName) -> Column:
    """Return the MD5 of ``SEED:KEY:...``, a sort key giving a random row order that other systems can reproduce."""
    parts = seed if isinstance(seed, Column) else lit(str(seed)), *key
    return md5(concat_ws(":", *(to_column(part).cast("string") for part in parts)))


def portable_uniform(seed: int | Column, *key: ColumnOrName) -> Column:
    """Sample uniformly from [0, 1) using the first 32 bits of ``shuffle_key``."""
    return (
        conv(substring(shuffle_key(seed, *key), 1, 8), 16, 10).cast("double") / 2.0**32
    )


def uniform(seed: int, *key: ColumnOrName, bits: int = 53) -> Column:
    """Sample uniformly from [0, 1) with ``bits`` bits of precision; much cheaper than ``portable_uniform``."""
    return shiftrightunsigned(xxhash64(lit(seed), *key), 64 - bits) / 2.0**bits


def normal(seed: int, *key: ColumnOrName) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform (1958)."""
    radius = sqrt(-2 * log(1 - uniform(seed, *key, lit("radius"))))
    return radius * cos(2 * math.pi * uniform(seed, *key, lit("angle")))


def radical_inverse(
    index: Column, base: ColumnOrName, scramble: Column | None = None
) -> Column:
    """Compute a Halton coordinate by reflecting the digits of a positive ``index`` in ``base`` about the radix point.

    A ``scramble`` key applies a random shift at each digit position, which randomizes the points while
    preserving their low discrepancy.
    """
    base = to_column(base).cast("bigint")
    precision = index if scramble is None else greatest(index, lit(2**32))
    positions = sequence(lit(0), ceil(log(precision) / log(base)))

    def reflect_digit(acc: Column, position: Column) -> Column:
        shift = 0 if scramble is None else pmod(xxhash64(scramble, position), base)
        return struct(
            integer_divide(acc["rest"], base).alias("rest"),
            (acc["mirrored"] * base + pmod(acc["rest"] + shift, base)).alias(
                "mirrored"
            ),
            (acc["scale"] * base).alias("scale"),
        )

    initial = struct(
        index.cast("bigint").alias("rest"),
        lit(0.0).alias("mirrored"),
        lit(1.0).alias("scale"),
    )
    return aggregate(
        positions, initial, reflect_digit, lambda acc: acc["mirrored"] / acc["scale"]
    )

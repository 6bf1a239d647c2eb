"""Operators that reshape DataFrames: flatten, rename, merge and stringify columns."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, first, struct, to_json, when
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from runloom.functions.common import quoted_col
from runloom.operators.ordered import top_n_per_group


def expand_struct(df: DataFrame, struct_col: str, separator: str = ".") -> DataFrame:
    """Flatten a struct column into its leaf fields, named by their path within it. Arrays are not exploded."""

    def flatten_fields(
        column: Column, data_type: DataType, path: list[str]
    ) -> Iterator[Column]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from flatten_fields(
                    column[field.name], field.dataType, [*path, field.name]
                )
        else:
            yield column.alias(separator.join(path))

    other_cols = [quoted_col(name) for name in df.columns if name != struct_col]
    return df.select(
        *other_cols,
        *flatten_fields(quoted_col(struct_col), df.schema[struct_col].dataType, []),
    )


def stringify_nested(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize nested columns not listed in ``keep`` to JSON strings, for viewers that only support flat tables."""
    nested_types = (ArrayType, MapType, StructType, VariantType)
    names = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, nested_types) and field.name not in keep
    ]
    return df.withColumns({name: to_json(quoted_col(name)) for name in names})


def merge_frames(
    dfs: Sequence[DataFrame], join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join DataFrames on ``join_keys`` from left to right, keeping the leftmost column when names collide."""
    merged, *other_dfs = dfs
    for df in other_dfs:
        duplicate_cols = [
            quoted_col(name)
            for name in df.columns
            if name in merged.columns and name not in join_keys
        ]
        merged = merged.join(df.drop(*duplicate_cols), list(join_keys), how)
    return merged


def pivot_by_position(
    df: DataFrame, keys: Sequence[str], order_col: str, prefixes: Sequence[str]
) -> DataFrame:
    """Pivot to one row per group, where the n-th row by ``order_col`` fills the columns with the n-th prefix."""
    value_cols = [name for name in df.columns if name not in keys and name != order_col]
    ranked = top_n_per_group(df, keys, [order_col], len(prefixes), "_level")
    agg_exprs = [
        first(when(col("_level") == rank, struct(*value_cols)), ignorenulls=True).alias(
            f"_{rank}"
        )
        for rank in range(1, len(prefixes) + 1)
    ]
    pivoted_cols = [
        col(f"_{rank}")[name].alias(prefix + name)
        for rank, prefix in enumerate(prefixes, 1)
        for name in value_cols
    ]
    return ranked.groupBy(*keys).agg(*agg_exprs).select(*keys, *pivoted_cols)

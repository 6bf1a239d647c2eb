"""Generate trials from a search space alone, using random, grid, conditional or quasi-random search."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import count, islice
from math import isqrt
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    exists,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from runloom.functions import seeded
from runloom.functions.common import fill_null, integer_divide
from runloom.operators.joins import hot_join
from runloom.operators.rows import explode_range, ensure_parallelism, union_all
from runloom.plans.config import JobConfig
from runloom.plans.sweeps import spaces
from runloom.sources.tables import read_table

SEED = 42
FIXED_LEARNING_RATE = MappingProxyType({"learning_rate": 0.001})

# Halton coordinates are simple fractions that often fall exactly on the boundary between two steps of a range.
STEP_TOLERANCE = 1e-9

# A tree maps each parameter to its values or, if other parameters depend on it, to a subtree per value.
Tree = Mapping[str, Iterable | Mapping[object, "Tree"]]

# Example space: batch sizes depend on the dataset, and randomisation applies only to small batches.
SMALL_BATCHES: Tree = {"batch_size": range(16, 65), "randomize": (True, False)}
EXAMPLE_TREE: Tree = {
    "dataset": {
        "small": SMALL_BATCHES,
        "medium": {"batch_size": range(64, 257)},
        "large": SMALL_BATCHES,
    },
    "param1": range(0, 11),
}


@dataclass(frozen=True, kw_only=True)
class RandomSearchConfig(JobConfig):
    seed: int = SEED


def random_trials(
    sweeps: DataFrame, seed: int, fixed: Mapping[str, float | str] | None = None
) -> DataFrame:
    """Generate ``run_cap`` trials per sweep, with ``params`` sampled from the sweep's ``space``.

    Each sample depends only on the seed, sweep, trial and parameter, so holding some parameters ``fixed`` or raising
    the cap leaves all other samples unchanged.
    """

    def sample_parameter(parameter: Column) -> Column:
        name = parameter["param"]
        values = spaces.value_at(
            parameter, seeded.portable_uniform(seed, "sweep_id", "trial_no", name)
        )
        for fixed_name, value in (fixed or {}).items():
            column = "text_value" if isinstance(value, str) else "number_value"
            values = {
                key: when(
                    name == fixed_name, value if key == column else None
                ).otherwise(values[key])
                for key in values
            }
        return struct(
            name.alias("param"), *(value.alias(key) for key, value in values.items())
        )

    trials = explode_range(
        sweeps.select("sweep_id", "space", "run_cap"), "run_cap", "trial_no"
    )
    return trials.select(
        "sweep_id", "trial_no", transform("space", sample_parameter).alias("params")
    )


def sweep_random_trials(
    spark: SparkSession,
    data_dir: str,
    config: RandomSearchConfig = RandomSearchConfig(),
) -> DataFrame:
    """Store reproducible random trials up to each sweep's run cap, rejecting empty or invalid search spaces."""
    sweeps = spaces.with_space(read_table(spark, data_dir, "sweeps"))
    sweeps = sweeps.withColumn(
        "broken_ranges", F.filter("space", spaces.is_broken)["param"]
    )
    is_valid = (size("space") > 0) & (size("broken_ranges") == 0)
    trials, _ = config.open_store(spark).publish_all(
        random_trials=random_trials(sweeps.filter(is_valid), config.seed),
        rejected_spaces=sweeps.filter(~is_valid).select(
            "sweep_id", size("space").alias("n_params"), "broken_ranges"
        ),
    )
    return trials.select("sweep_id", "trial_no", inline("params"))


def partially_fixed_trials(
    spark: SparkSession,
    data_dir: str,
    fixed: Mapping[str, float | str] = FIXED_LEARNING_RATE,
    seed: int = SEED,
) -> DataFrame:
    """Sample random trials while holding some parameters fixed. Invalid ranges produce nulls."""
    trials = random_trials(
        spaces.with_space(read_table(spark, data_dir, "sweeps")), seed, fixed
    )
    return trials.select("sweep_id", "trial_no", inline("params"))


def expand_grid(sweeps: DataFrame) -> DataFrame:
    """Return the Cartesian product of each ``space`` that contains only choices and constants.

    Each grid index is decoded as a mixed-radix number to select its choices, so any task can generate any part of
    the grid independently.
    """

    def count_combinations(parameters: Column) -> Column:
        return aggregate(
            parameters,
            lit(1).cast("bigint"),
            lambda acc, param: acc * size(spaces.choices(param)),
        )

    def build_axis(parameter: Column, index: Column) -> Column:
        stride = count_combinations(F.slice("space", index + 2, size("space")))
        return struct(
            parameter["param"].alias("param"),
            spaces.choices(parameter).alias("choices"),
            stride.alias("stride"),
        )

    categorical_sweeps = sweeps.filter(
        (size("space") > 0) & ~exists("space", spaces.is_range)
    )
    grids = categorical_sweeps.select(
        "sweep_id",
        transform("space", build_axis).alias("axes"),
        count_combinations(col("space")).alias("size"),
    )
    choice_index = pmod(integer_divide("grid_no", col("stride")), size("choices")).cast(
        "int"
    )
    return (
        explode_range(grids, "size", "grid_no")
        .select("sweep_id", "grid_no", inline("axes"))
        .select(
            "sweep_id", "grid_no", "param", get("choices", choice_index).alias("value")
        )
    )


def grid_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enumerate every combination in each categorical search space, with the last parameter varying fastest."""
    return expand_grid(spaces.with_space(read_table(spark, data_dir, "sweeps")))


def enumerate_tree(df: DataFrame, tree: Tree) -> DataFrame:
    """Explode each row into all combinations in ``tree``, with one column per parameter (null where inactive)."""
    for name, values in tree.items():
        if isinstance(values, range) and values:
            options = sequence(lit(values[0]), lit(values[-1]), lit(values.step))
        else:
            options = lit(list(values))
        df = df.withColumn(name, explode(options))
    for name, branches in tree.items():
        if isinstance(branches, Mapping):
            df = union_all(
                enumerate_tree(df.filter(col(name) == value), branch)
                for value, branch in branches.items()
            )
    return df


def conditional_trials(
    spark: SparkSession, data_dir: str, tree: Tree = EXAMPLE_TREE
) -> DataFrame:
    """Enumerate the conditional search space ``tree`` for every brute-force sweep."""
    sweeps = read_table(spark, data_dir, "sweeps").filter(
        col("sampler") == "brute_force"
    )
    return enumerate_tree(ensure_parallelism(sweeps.select("sweep_id")), tree)


def halton_points(sweeps: DataFrame, scramble_seed: int | None = None) -> DataFrame:
    """Generate ``run_cap`` Halton points per sweep, using successive primes as the bases for its valid ranges."""
    sweep_ranges = sweeps.select(
        "sweep_id", "run_cap", F.filter("space", spaces.is_usable_range).alias("ranges")
    )
    n_bases = sweep_ranges.agg(fill_null(F.max(size("ranges")), 0)).first()[0]
    primes = (
        n for n in count(2) if all(n % factor for factor in range(2, isqrt(n) + 1))
    )
    base = lit(list(islice(primes, max(n_bases, 1))))[col("place")]
    scramble = (
        None
        if scramble_seed is None
        else xxhash64(lit(scramble_seed), "sweep_id", "place")
    )
    value = spaces.range_value(col("range"), col("u"), STEP_TOLERANCE)
    return (
        explode_range(sweep_ranges, "run_cap", "trial_no")
        .select("sweep_id", "trial_no", posexplode("ranges").alias("place", "range"))
        .withColumn("u", seeded.radical_inverse(col("trial_no") + 1, base, scramble))
        .select("sweep_id", "trial_no", "range.param", "u", value.alias("value"))
    )


def halton_trials(
    spark: SparkSession, data_dir: str, scramble_seed: int | None = None
) -> DataFrame:
    """Spread each sweep's trials evenly over its numeric ranges with a low-discrepancy sequence."""
    return halton_points(
        spaces.with_space(read_table(spark, data_dir, "sweeps")), scramble_seed
    )


def shared_distributions(runs: DataFrame) -> DataFrame:
    """Return the (``param``, ``dist``) pairs shared by all finished trials in each sweep."""
    finished = runs.filter(isnotnull("sweep_id") & (col("state") == "finished"))
    pairs = transform(
        "params",
        lambda param: struct(param["name"].alias("param"), param["dist"].alias("dist")),
    )
    n_trials = F.count("*").alias("n_trials")
    distributions = finished.select("sweep_id", inline(array_distinct(pairs))).dropna()
    counts = distributions.groupBy("sweep_id", "param", "dist").agg(n_trials)
    totals = finished.groupBy("sweep_id").agg(n_trials)
    return hot_join(counts, totals, ["sweep_id", "n_trials"], "left_semi").select(
        counts.columns
    )


def search_space_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the parameters that all finished trials in a sweep sampled from the same distribution."""
    return shared_distributions(read_table(spark, data_dir, "runs"))

"""Sample random trials from a conditional search space that is too large to enumerate.

The search tree is compiled into one nested expression, so each trial only samples the parameters on its own branch.
"""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    floor,
    lit,
    map_from_entries,
    struct,
    when,
)

from runloom.functions import seeded
from runloom.functions.common import fill_null
from runloom.operators.rows import explode_range
from runloom.plans.config import JobConfig
from runloom.plans.sweeps.search import EXAMPLE_TREE, SMALL_BATCHES, Tree
from runloom.plans.sweeps.settings import with_sweep_settings
from runloom.sources.tables import read_optional_table, read_table

# Extend the example space: the large dataset also gets a network of one to six layers, each with its own width.
LAYERS = {
    depth: {f"width_{layer}": range(16, 1025) for layer in range(1, depth + 1)}
    for depth in range(1, 7)
}
NETWORK_TREE: Tree = {
    **EXAMPLE_TREE,
    "dataset": {
        **EXAMPLE_TREE["dataset"],
        "large": {**SMALL_BATCHES, "layers": LAYERS},
    },
}


@dataclass(frozen=True, kw_only=True)
class ConditionalSearchConfig(JobConfig):
    """Search ``tree`` and fallback ``seed``. In config files, ``LOW..HIGH`` in the tree is an inclusive integer range."""

    tree: Tree = field(default_factory=lambda: NETWORK_TREE)
    seed: int = 1_000_000


def sample_branch(tree: Tree, draw_uniform: Callable[[str], Column]) -> Column:
    """Sample a branch of ``tree`` and return its parameters as an array of ``(param, value)`` string structs."""
    param_arrays = []
    for name, values in tree.items():
        choices = _choices(values)
        if not choices:
            raise ValueError(f"the parameter {name!r} has no values")
        index = floor(draw_uniform(name) * len(choices))
        param_arrays.append(
            array(
                struct(lit(name).alias("param"), _choice(choices, index).alias("value"))
            )
        )
        for indices, branch in _branches(values):
            param_arrays.append(
                when(
                    index.isin(indices), sample_branch(branch, draw_uniform)
                ).otherwise(array())
            )
    return (
        concat(*param_arrays)
        if param_arrays
        else array().cast("array<struct<param: string, value: string>>")
    )


def _choices(values: Iterable) -> Sequence:
    if isinstance(values, str):
        range_match = re.fullmatch(r"(-?[0-9]+)\.\.(-?[0-9]+)", values)
        return (
            range(int(range_match[1]), int(range_match[2]) + 1)
            if range_match
            else [values]
        )
    return values if isinstance(values, range) else list(values)


def _choice(choices: Sequence, index: Column) -> Column:
    if isinstance(choices, range):
        return (choices.start + index * choices.step).cast("string")
    return array(*(lit(choice).cast("string") for choice in choices))[index.cast("int")]


def _branches(values: Iterable) -> Iterable[tuple[list[int], Tree]]:
    """Return ``(choice indices, subtree)`` pairs, deduplicating subtrees by identity."""
    branches_by_id = {}
    for index, branch in enumerate(
        values.values() if isinstance(values, Mapping) else ()
    ):
        if branch:
            branches_by_id.setdefault(id(branch), ([], branch))[0].append(index)
    return branches_by_id.values()


def sample_tree(sweeps: DataFrame, tree: Tree) -> DataFrame:
    """Sample ``run_cap`` trials per sweep, each with a ``config`` map of the parameters on its branch.

    Each draw depends only on the sweep's ``seed`` and id, the trial number and the parameter name. Raising the cap
    or changing one part of the tree therefore leaves all other draws unchanged.
    """
    branch = sample_branch(
        tree,
        lambda name: seeded.portable_uniform(
            col("seed"), "sweep_id", "trial_no", lit(name)
        ),
    )
    trials = explode_range(
        sweeps.select("sweep_id", "seed", "run_cap"), "run_cap", "trial_no"
    )
    return trials.select(
        "sweep_id", "trial_no", map_from_entries(branch).alias("config")
    )


def conditional_random_trials(
    spark: SparkSession,
    data_dir: str,
    config: ConditionalSearchConfig = ConditionalSearchConfig(),
) -> DataFrame:
    """Sample and store reproducible trials for each sweep from a conditional search space of any depth and size."""
    settings = read_optional_table(spark, data_dir, "sweep_settings")
    sweeps = with_sweep_settings(
        read_table(spark, data_dir, "sweeps"), settings, "seed"
    )
    trials = sample_tree(
        sweeps.withColumn("seed", fill_null("seed", config.seed)), config.tree
    )
    stored = config.open_store(spark).publish("sampled_trials", trials)
    return stored.select(
        "sweep_id", "trial_no", explode("config").alias("param", "value")
    )

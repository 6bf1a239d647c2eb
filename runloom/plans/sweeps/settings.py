"""Per-sweep pruner and sampler settings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from runloom.functions.common import is_finite
from runloom.operators.joins import hot_join

INFINITY = float("inf")

# Setting name -> (minimum, maximum, default). Bounds are inclusive.
SETTINGS = {
    "percentile": (0, 100, 25),
    "startup_trials": (0, INFINITY, 5),
    "warmup": (0, INFINITY, 0),
    "check_every": (1, INFINITY, 1),
    "lower_bound": (-INFINITY, INFINITY, None),
    "upper_bound": (-INFINITY, INFINITY, None),
    "patience": (0, INFINITY, 3),
    "min_resource": (1, INFINITY, 1),
    "reduction_factor": (2, INFINITY, 4),
    "population_size": (2, INFINITY, 50),
    "crossover_prob": (0, 1, 0.9),
    "seed": (-INFINITY, INFINITY, None),
}


def with_sweep_settings(
    df: DataFrame, sweep_settings: DataFrame, *names: str
) -> DataFrame:
    """Join the named settings on ``sweep_id``, using defaults for missing, non-finite or out-of-range values."""

    def resolve_setting(name: str):
        low, high, default = SETTINGS[name]
        is_valid = is_finite(col(name).cast("double")) & col(name).between(low, high)
        return when(is_valid, col(name)).otherwise(default)

    joined = hot_join(df, sweep_settings.select("sweep_id", *names), "sweep_id", "left")
    return joined.withColumns({name: resolve_setting(name) for name in names})

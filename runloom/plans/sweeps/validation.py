"""Validate sweep configs before any trials run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, isnotnull, isnull, size, when

from runloom.functions.common import failed_checks, size_or_zero
from runloom.operators.rows import union_all
from runloom.plans.config import JobConfig
from runloom.plans.sweeps import spaces
from runloom.plans.sweeps.trials import is_bad_objective
from runloom.sources.tables import read_table

PRUNERS = (
    "none",
    "median",
    "hyperband",
    "patient",
    "percentile",
    "halving",
    "threshold",
)
SAMPLERS = (
    "brute_force",
    "cma_es",
    "grid",
    "intersection",
    "motpe",
    "nsga2",
    "partial_fixed",
    "random",
    "tpe",
    "qmc",
)
DEFAULTS = {"pruner": "median", "sampler": "tpe"}


def validate_sweeps(sweeps: DataFrame) -> DataFrame:
    """Apply the defaults and add ``n_objectives``, a sorted ``problems`` array and a ``valid`` flag."""
    range_params = F.filter("parameters", spaces.is_range)
    problems = failed_checks(
        {
            "no_metric": col("n_objectives") == 0,
            "bad_objective": isnull("metric") & exists("objectives", is_bad_objective),
            "bad_pruner": ~col("pruner").isin(*PRUNERS),
            "bad_sampler": ~col("sampler").isin(*SAMPLERS),
            "no_parameters": size_or_zero("parameters") == 0,
            "unknown_parameter": exists(
                range_params, lambda param: param["min"].isNull()
            ),
            "missing_max": exists(
                range_params,
                lambda param: param["min"].isNotNull() & param["max"].isNull(),
            ),
            "bad_range": exists(range_params, spaces.is_bad_range),
        }
    )
    return (
        sweeps.fillna(DEFAULTS)
        .withColumn(
            "n_objectives",
            when(isnotnull("metric"), 1).otherwise(size_or_zero("objectives")),
        )
        .withColumn("problems", problems)
        .withColumn("valid", size("problems") == 0)
    )


def sweep_config_validation(
    spark: SparkSession, data_dir: str, config: JobConfig = JobConfig()
) -> DataFrame:
    """Validate each sweep's objectives, parameters, pruner and sampler; publish valid sweeps, quarantine the rest."""
    validated = validate_sweeps(read_table(spark, data_dir, "sweeps"))
    published = config.open_store(spark).publish_all(
        valid_sweeps=validated.filter("valid"),
        invalid_sweeps=validated.filter(~col("valid")),
    )
    return union_all(published).select(
        "sweep_id", "n_objectives", "pruner", "sampler", "problems", "valid"
    )

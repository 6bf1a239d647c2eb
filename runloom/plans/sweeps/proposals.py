"""Propose the next trials for all sweeps in one batch, based on their completed trials.

Every parameter is normalised to the unit interval. Regardless of sweep size, its trials are aggregated into a small
model per parameter: a histogram of good and other values, plus the values of the top trials. Proposals are
sampled from these models with seeded hashes, so reruns are deterministic.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    exp,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    pi,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from runloom.functions import seeded
from runloom.functions.common import fill_null
from runloom.operators import ordered
from runloom.operators.joins import hot_join
from runloom.operators.rows import explode_range, union_all
from runloom.plans.config import JobConfig
from runloom.plans.sweeps import spaces
from runloom.plans.sweeps.settings import with_sweep_settings
from runloom.plans.sweeps.tradeoffs import with_crowding_distance, with_fronts
from runloom.plans.sweeps.trials import ended_trials, final_points, objective_list
from runloom.plans.sweeps.validation import validate_sweeps
from runloom.sources.scratch import materialize
from runloom.sources.tables import read_optional_table, read_tables

MODEL_SAMPLERS = ("tpe", "motpe", "cma_es", "nsga2")
PARAM_KEY = ["sweep_id", "param"]

# Parzen estimator: the top 10% of trials, capped at 25, form the good set. Ranges are discretised into 32 bins.
GOOD_SHARE = 0.1
MAX_GOOD = 25
RANGE_BINS = 32
KERNEL_BANDWIDTH = 0.15

# Minimum standard deviation of a Gaussian proposal.
MIN_SPREAD = 0.02

# Hash key for a proposal's random draws; ``seed`` is the optional per-sweep seed.
DRAW_KEY = ("seed", "sweep_id", "trial_no")

BELOW_ONE = 1 - 1e-12


@dataclass(frozen=True, kw_only=True)
class ProposalConfig(JobConfig):
    """Each sweep gets up to ``n_trials`` proposals, sampled randomly until ``n_startup_trials`` trials complete."""

    n_trials: int = 4
    n_startup_trials: int = 10
    n_candidates: int = 24
    seed: int = 42


def rank_trials(completed: DataFrame) -> DataFrame:
    """Add each trial's rank (``place``) within its sweep and the sweep's ``n_completed`` count.

    Single-objective trials are ranked by loss, and multi-objective trials by Pareto front, then crowding distance.
    """
    is_single_objective = size("losses") == 1
    single_objective = completed.filter(is_single_objective).withColumn(
        "merit", col("losses")
    )
    multi_objective = with_crowding_distance(
        materialize(with_fronts(completed.filter(~is_single_objective)))
    )
    scored = union_all(
        [
            single_objective,
            multi_objective.withColumn("merit", array("front", -col("crowding"))),
        ]
    )
    rank_columns = {
        "place": ordered.count(),
        "n_completed": ordered.count().over_group(),
    }
    return ordered.with_running_values(
        scored.select("sweep_id", "run_id", "params", "merit"),
        ["sweep_id"],
        ["merit", "run_id"],
        rank_columns,
    )


def parameter_models(ranked: DataFrame, parameters: DataFrame) -> DataFrame:
    """Compute the ranked ``elite`` values and the ``good`` and ``other`` densities per sweep and parameter."""
    parameter = col("parameter")
    u = col("u")
    rank = col("place")
    observations = (
        ranked.select("sweep_id", "place", "n_completed", inline("params"))
        .withColumnRenamed("name", "param")
        .transform(hot_join, parameters, PARAM_KEY)
        .withColumns(
            {
                "u": spaces.unit_position(parameter, col("value")),
                "is_range": spaces.is_range(parameter),
                "n_bins": fill_null(array_size(spaces.choices(parameter)), RANGE_BINS),
            }
        )
        .filter(u.isNotNull())
    )
    keys = [*PARAM_KEY, "n_completed", "is_range", "n_bins"]
    is_good = rank <= least(ceil(col("n_completed") * GOOD_SHARE), lit(MAX_GOOD))
    bins = observations.groupBy(
        *keys, floor(u * BELOW_ONE * col("n_bins")).alias("bin")
    ).agg(
        count_if(is_good).alias("good"),
        count_if(~is_good).alias("other"),
        collect_set(when(rank <= col("population_size"), struct("place", "u"))).alias(
            "elite"
        ),
    )
    models = bins.groupBy(*keys).agg(
        sort_array(collect_list(struct("bin", "good", "other"))).alias("histogram"),
        F.sum("good").alias("n_good"),
        F.sum("other").alias("n_other"),
        sort_array(flatten(collect_list("elite"))).alias("elite"),
    )
    return models.select(*PARAM_KEY, "elite", _density("good"), _density("other"))


def _sum(values: Column, term: Callable[[Column], Column]) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + term(value))


def _density(group: str) -> Column:
    """Return per-bin weights: a uniform prior plus the group's counts, kernel-smoothed for range parameters."""
    n_bins = col("n_bins")
    bandwidth = n_bins * KERNEL_BANDWIDTH * F.pow(col(f"n_{group}") + 1, -0.2)

    def kernel(distance: Column) -> Column:
        gaussian_pdf = exp(-F.pow(distance / bandwidth, 2) / 2) / (
            bandwidth * sqrt(2 * pi())
        )
        return when(col("is_range"), gaussian_pdf).otherwise(
            (distance == 0).cast("double")
        )

    def bin_weight(bin_index: Column) -> Column:
        return 1 / n_bins + _sum(
            col("histogram"),
            lambda entry: entry[group] * kernel(entry["bin"] - bin_index),
        )

    return transform(sequence(lit(0), n_bins - 1), bin_weight).alias(group)


class Proposer:
    """Build each sampler's column expression for ``u``, a proposed parameter value in the unit interval."""

    def __init__(self, config: ProposalConfig):
        self.config = config

    def position(self) -> Column:
        """Sample ``u`` with the row's ``strategy``, falling back to a uniform draw when the model returns null."""
        strategy = col("strategy")
        model_sample = (
            when(strategy.isin("tpe", "motpe"), self.parzen())
            .when(
                (strategy == "cma_es") & spaces.is_range(col("parameter")),
                self.gaussian(),
            )
            .when(strategy.isin("cma_es", "nsga2"), self.genetic())
        )
        return coalesce(model_sample, self._draw("random", "param")) * BELOW_ONE

    def parzen(self) -> Column:
        """Sample bins from the good density and pick the highest good/other density ratio (Bergstra et al., 2011)."""
        good, other = col("good"), col("other")

        def sample_candidate(candidate_no: Column) -> Column:
            def draw_arrival_time(weight: Column, bin_index: Column) -> Column:
                time = (
                    -log(1 - self._draw("bin", "param", candidate_no, bin_index))
                    / weight
                )
                return struct(time.alias("time"), bin_index.alias("bin"))

            # Taking the earliest exponential arrival time samples a bin in proportion to its weight.
            return array_min(transform(good, draw_arrival_time))["bin"]

        candidates = transform(
            sequence(lit(1), lit(self.config.n_candidates)), sample_candidate
        )
        best = array_max(
            transform(
                candidates,
                lambda bin_index: struct(
                    (good[bin_index] / other[bin_index]).alias("gain"),
                    bin_index.alias("bin"),
                ),
            )
        )
        return (best["bin"] + self._draw("within", "param")) / array_size(good)

    def gaussian(self) -> Column:
        """Sample from a Gaussian with the weighted mean and covariance of the top trials (Hansen, 2016).

        All parameters of a proposal share one normal draw per parent. This gives the rank-mu covariance of the
        parents, including correlations, without building the covariance matrix.
        """
        n_parents = ceil(least("n_completed", "population_size") / 2)
        parents = F.filter("elite", lambda x: x["place"] <= n_parents)

        def weight(parent: Column) -> Column:
            return log(n_parents + 0.5) - log(parent["place"])

        def weighted_noise(parent: Column) -> Column:
            return sqrt(weight(parent)) * seeded.normal(
                self.config.seed, *DRAW_KEY, parent["place"]
            )

        total_weight = _sum(parents, weight)
        mean = try_divide(_sum(parents, lambda x: weight(x) * x["u"]), total_weight)
        step = try_divide(
            _sum(parents, lambda x: weighted_noise(x) * x["u"])
            - mean * _sum(parents, weighted_noise),
            sqrt(total_weight),
        )
        unbounded = (
            mean
            + step
            + MIN_SPREAD * seeded.normal(self.config.seed, *DRAW_KEY, "param")
        )
        # Reflect out-of-bounds samples back into the unit interval.
        return 1 - F.abs(pmod(unbounded, lit(2.0)) - 1)

    def genetic(self) -> Column:
        """Return the gene of one of two tournament winners, or null on mutation (once per proposal on average)."""
        population_size = least("n_completed", "population_size")
        first_parent_rank, second_parent_rank = (
            floor(
                least(self._draw(f"{parent} 1"), self._draw(f"{parent} 2"))
                * population_size
            )
            + 1
            for parent in ("mother", "father")
        )
        is_crossover = (self._draw("crossover") < col("crossover_prob")) & (
            self._draw("swap", "param") < 0.5
        )
        parent_rank = when(is_crossover, second_parent_rank).otherwise(
            first_parent_rank
        )
        gene = get(F.filter("elite", lambda x: x["place"] == parent_rank), 0)["u"]
        return when(
            self._draw("mutation", "param") * greatest("n_params", lit(2)) >= 1, gene
        )

    def _draw(self, salt: str, *key: str | Column) -> Column:
        return seeded.uniform(self.config.seed, lit(salt), *DRAW_KEY, *key)


def propose_trials(
    sweeps: DataFrame,
    runs: DataFrame,
    history: DataFrame,
    sweep_settings: DataFrame,
    config: ProposalConfig,
) -> DataFrame:
    """Return one row per proposed trial and parameter, for valid model-based sweeps that are below their run cap."""
    eligible_sweeps = spaces.with_space(validate_sweeps(sweeps)).filter(
        col("valid") & col("sampler").isin(*MODEL_SAMPLERS)
    )
    run_stats = runs.groupBy("sweep_id").agg(
        count("*").alias("n_runs"), F.max("trial_no").alias("last_no")
    )
    n_new = least(lit(config.n_trials), col("run_cap") - fill_null("n_runs", 0))
    eligible_sweeps = materialize(
        eligible_sweeps.join(run_stats, "sweep_id", "left")
        .select(
            "sweep_id",
            "sampler",
            "space",
            objective_list().alias("objectives"),
            "last_no",
            n_new.alias("n_new"),
        )
        .filter(col("n_new") > 0)
        .transform(
            with_sweep_settings,
            sweep_settings,
            "population_size",
            "crossover_prob",
            "seed",
        )
    )
    parameters = eligible_sweeps.select(
        "*", size("space").alias("n_params"), explode("space").alias("parameter")
    )
    parameters = parameters.withColumn("param", col("parameter.param")).drop(
        "space", "objectives"
    )

    completed = final_points(history, ended_trials(eligible_sweeps, runs)).filter(
        isnotnull("losses")
    )
    completed = materialize(completed.select("sweep_id", "run_id", "params", "losses"))
    models = parameter_models(
        rank_trials(completed),
        parameters.select(*PARAM_KEY, "parameter", "population_size"),
    )
    completed_counts = completed.groupBy("sweep_id").agg(
        count("*").alias("n_completed")
    )
    sampler_inputs = parameters.join(completed_counts, "sweep_id", "left").join(
        models, PARAM_KEY, "left"
    )

    strategy = when(
        col("n_completed") >= config.n_startup_trials, col("sampler")
    ).otherwise("random")
    trial_params = explode_range(sampler_inputs, "n_new", "slot").withColumns(
        {"trial_no": fill_null("last_no", -1) + 1 + col("slot"), "strategy": strategy}
    )
    proposals = trial_params.withColumn("u", Proposer(config).position())
    value_columns = spaces.value_at(col("parameter"), col("u"))
    return proposals.withColumns(value_columns).select(
        "sweep_id", "trial_no", "param", *value_columns, "sampler", "strategy"
    )


def sweep_model_based_trials(
    spark: SparkSession, data_dir: str, config: ProposalConfig = ProposalConfig()
) -> DataFrame:
    """Propose and store each sweep's next trials using its configured model-based or evolutionary sampler.

    ``tpe`` and ``motpe`` use a Parzen estimator, ``cma_es`` uses a Gaussian fitted to the top trials, and ``nsga2``
    uses tournament selection, crossover and mutation. Population size, crossover rate and seed are read per sweep
    from ``sweep_settings``. Proposals never exceed a sweep's run cap.
    """
    tables = read_tables(spark, data_dir, "sweeps", "runs", "metric_history")
    proposals = propose_trials(
        *tables, read_optional_table(spark, data_dir, "sweep_settings"), config
    )
    return config.open_store(spark).publish("proposed_trials", proposals)

"""Early stopping rules for unpromising trials. Each trial's reports are numbered from 0 in step order."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    crc32,
    get,
    greatest,
    isnan,
    isnotnull,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from runloom.functions.common import integer_divide
from runloom.operators import ordered
from runloom.operators.joins import hot_join
from runloom.operators.quantiles import exact_quantiles, peer_quantile_as_of
from runloom.operators.rows import union_all
from runloom.plans.sweeps.trials import (
    is_active,
    loss,
    objective_rows,
    read_study,
    trial_reports,
    deduplicate_reports,
)
from runloom.session import block_rows
from runloom.sources.scratch import materialize, materialize_with_metrics

MAX_REPORT_NO = 2**63 - 1


@dataclass(frozen=True)
class ThresholdRule:
    """Prune trials whose metric is NaN or outside [``lower``, ``upper``] after the first ``warm_up`` reports."""

    lower: float | Column = 0.3
    upper: float | Column = 2.0
    warm_up: int | Column = 3

    def __call__(self, reports: DataFrame) -> DataFrame:
        """Return the reports that violate the bounds."""
        return reports.filter(self.violation().isNotNull())

    def violation(self) -> Column:
        """Return the violation reason (``nan``, ``below`` or ``above``), or null if there is none."""
        value = col("value")
        reason = (
            when(isnan(value), "nan")
            .when(value < self.lower, "below")
            .when(value > self.upper, "above")
        )
        return when(col("report_no") >= self.warm_up, reason)


@dataclass(frozen=True)
class PercentileRule:
    """Prune trials outside the top ``percent`` of completed trials, once ``min_trials`` trials have completed.

    The rule is evaluated every ``interval`` reports after ``warm_up``, provided at least ``min_peers`` completed
    trials reached the same report number.
    """

    percent: float = 25
    min_trials: int = 2
    warm_up: int = 0
    interval: int = 1
    min_peers: int = 1

    def __post_init__(self):
        if not 0 <= self.percent <= 100 or self.interval < 1:
            raise ValueError(
                "a percentile rule needs a percent from 0 to 100 and an interval of at least 1"
            )

    def __call__(self, reports: DataFrame) -> DataFrame:
        """Return running trials' reports where the best value so far is worse than the added ``threshold`` column."""
        active = reports.filter(is_active() & self.is_due())
        completed = reports.filter(~is_active())
        trial_counts = (
            completed.filter(col("report_no") == 0).groupBy("sweep_id").count()
        )
        keys = ["sweep_id", "sign", "report_no"]
        eligible_sweeps = trial_counts.filter(col("count") >= self.min_trials)
        lookup_keys = hot_join(
            active.select(*keys).distinct(), eligible_sweeps, "sweep_id", "left_semi"
        )
        q = when(col("sign") > 0, self.percent / 100).otherwise(1 - self.percent / 100)
        thresholds = exact_quantiles(
            hot_join(completed, lookup_keys, keys, "left_semi"),
            keys,
            "value",
            {"threshold": q},
        )
        return hot_join(
            active, thresholds.filter(col("n_values") >= self.min_peers), keys
        ).filter(_is_worse_than_threshold())

    def is_due(self) -> Column:
        since_warm_up = col("report_no") - self.warm_up
        return (since_warm_up >= 0) & (since_warm_up % self.interval == 0)


@dataclass(frozen=True)
class RungSchedule:
    """Successive halving rungs at reports ``first * eta**k``, up to ``last``. Each promotes 1 in ``eta`` trials."""

    eta: int = 4
    first: int = 1
    last: int = MAX_REPORT_NO

    def __post_init__(self):
        if self.eta < 2 or not 1 <= self.first <= self.last:
            raise ValueError("a ladder needs eta >= 2 and 1 <= first <= last")

    def __call__(self, reports: DataFrame) -> DataFrame:
        """Return the reports at or after the rung where successive halving prunes their trial."""
        decisions = apply_successive_halving(
            reports.withColumn("bracket", lit(0)), self
        ).select("run_id", "pruned_at")
        return (
            hot_join(reports, decisions, "run_id")
            .filter(col("report_no") >= col("pruned_at"))
            .drop("pruned_at")
        )

    def rungs(self) -> list[int]:
        rungs = [self.first]
        while rungs[-1] * self.eta <= self.last:
            rungs.append(rungs[-1] * self.eta)
        return rungs

    def is_rung(self, bracket: Column) -> Column:
        """Check whether ``report_no`` is a rung of ``bracket``. Bracket b skips the first b rungs."""
        return array_position(lit(self.rungs()), col("report_no")) > bracket


HYPERBAND_SCHEDULE = RungSchedule(eta=3, last=27)


def hyperband_bracket(eta: int | Column, n_brackets: int) -> Column:
    """Assign a trial to a Hyperband bracket (Li et al., 2018). Brackets that prune earlier get more trials."""
    budgets = (
        ceil(n_brackets * F.pow(eta, s) / (s + 1)).cast("double")
        for s in reversed(range(n_brackets))
    )
    cumulative_budgets = list(accumulate(budgets))
    hash_bucket = (
        crc32(concat("sweep_id", lit("_"), "trial_no").cast("binary"))
        % cumulative_budgets[-1]
    )
    return sum((hash_bucket >= boundary).cast("int") for boundary in cumulative_budgets)


def with_trial_progress(reports: DataFrame, **extra_aggs: ordered.Running) -> DataFrame:
    """Add ``report_no``, the running ``best_loss`` and the running aggregates in ``extra_aggs`` for each trial."""
    columns = {
        "report_no": ordered.count(),
        "best_loss": ordered.running_min(loss()),
        **extra_aggs,
    }
    return ordered.with_running_values(
        reports, ["run_id"], ["step"], columns
    ).withColumn("report_no", col("report_no") - 1)


def first_decisions(
    decisions: DataFrame, order: str, *columns: str | Column
) -> DataFrame:
    """Return ``order`` and ``columns`` from each trial's earliest decision."""
    first = min_by(struct(order, *columns), order).alias("first")
    return (
        decisions.groupBy("run_id", "sweep_id")
        .agg(first)
        .select("run_id", "sweep_id", "first.*")
    )


def _is_worse_than_threshold() -> Column:
    return col("best_loss") > col("threshold") * col("sign")


def first_threshold_breach(reports: DataFrame, order: str) -> DataFrame:
    """Return each trial's first report where its best value so far is strictly worse than ``threshold``."""
    breaches = reports.filter(_is_worse_than_threshold())
    return first_decisions(
        breaches,
        order,
        (col("best_loss") * col("sign")).alias("best_value"),
        "threshold",
    )


def threshold_decisions(
    history: DataFrame, trials: DataFrame, bounds: ThresholdRule
) -> DataFrame:
    """Return each trial's first report that violates ``bounds``, along with the violated ``bound``.

    NaN and infinite values count as reports. The fields of ``bounds`` may be columns of ``trials``.
    """
    rule_columns = {name: lit(value) for name, value in vars(bounds).items()}
    reports = deduplicate_reports(
        objective_rows(history, trials.withColumns(rule_columns)),
        "sweep_id",
        "value",
        *rule_columns,
    )
    numbered = ordered.number_rows(reports, ["run_id"], ["step"], "report_no")
    violations = numbered.withColumn(
        "reason", ThresholdRule(*map(col, rule_columns)).violation()
    ).filter(isnotnull("reason"))
    bound = when(col("reason") == "below", col("lower")).when(
        col("reason") == "above", col("upper")
    )
    return first_decisions(
        violations, "report_no", "step", "reason", bound.alias("bound")
    )


def prune_threshold(
    spark: SparkSession, data_dir: str, bounds: ThresholdRule = ThresholdRule()
) -> DataFrame:
    """Prune trials whose metric falls outside fixed bounds or becomes NaN after a warm-up."""
    return threshold_decisions(*read_study(spark, data_dir), bounds).drop("bound")


def patience_decisions(
    history: DataFrame,
    trials: DataFrame,
    patience: int | Column,
    tolerance: float = 0.0,
) -> DataFrame:
    """Return each trial's first report where the last ``patience`` + 1 reports are all worse than its previous best.

    A report counts as worse only if the gap exceeds ``tolerance``. The returned report comes ``patience`` + 1 reports
    after the last one that matched the trial's best, so running aggregates suffice and no sliding window is needed.
    """
    position = col("place")
    last_best_position = ordered.running_max(
        when(loss() <= col("best_loss") + tolerance, position)
    )
    progress = ordered.with_running_values(
        trial_reports(
            history,
            trials.withColumn("patience", lit(patience).cast("bigint")),
            "sweep_id",
            "patience",
        ),
        ["run_id"],
        ["step"],
        {"place": ordered.count(), "best_loss": ordered.running_min(loss())},
        {"best_place": last_best_position},
    )
    plateaus = (
        progress.filter((position - col("best_place")).between(1, col("patience") + 1))
        .groupBy("run_id", "sweep_id", "patience", "best_place")
        .agg(
            count("*").alias("length"),
            (F.max(position) - 1).alias("report_no"),
            F.max("step").alias("step"),
            F.max(col("best_loss") * col("sign")).alias("best_before"),
            min_by("value", loss()).alias("best_recent"),
        )
    )
    return first_decisions(
        plateaus.filter("length > patience"),
        "report_no",
        "step",
        "best_before",
        "best_recent",
    )


def prune_patient(
    spark: SparkSession, data_dir: str, patience: int = 3, tolerance: float = 0.0
) -> DataFrame:
    """Prune trials that have not improved for more than ``patience`` reports."""
    return patience_decisions(*read_study(spark, data_dir), patience, tolerance)


def percentile_decisions(
    history: DataFrame, trials: DataFrame, rule: PercentileRule
) -> DataFrame:
    """Evaluate each running trial against the completed trials in its sweep."""
    reports = materialize(
        with_trial_progress(
            trial_reports(
                history, trials.filter(col("state") != "pending"), "sweep_id", "state"
            )
        )
    )
    decisions = first_threshold_breach(rule(reports), "report_no")
    return (
        trials.filter(col("state") == "running")
        .join(decisions, ["run_id", "sweep_id"], "left")
        .select(
            "run_id",
            "sweep_id",
            isnotnull("report_no").alias("pruned"),
            "report_no",
            "best_value",
            "threshold",
        )
    )


def prune_percentile(
    spark: SparkSession, data_dir: str, rule: PercentileRule = PercentileRule()
) -> DataFrame:
    """Prune running trials that are worse than a percentile of the completed trials (the top 25% by default)."""
    return percentile_decisions(*read_study(spark, data_dir), rule)


def median_decisions(
    history: DataFrame, trials: DataFrame, min_trials: int
) -> DataFrame:
    """Evaluate each report against the median of the other trials that had finished when it was logged."""
    reports, counts = materialize_with_metrics(
        with_trial_progress(
            trial_reports(history, trials, "sweep_id", "finished_at", "logged_at")
        ),
        n_reports=count("*"),
        n_trials=count_if(col("report_no") == 0),
    )
    # A trial is eligible once ``min_trials`` other trials have finished. If it is among the first to finish,
    # wait for one more so that it does not count as its own peer.
    finished = reports.filter((col("report_no") == 0) & isnotnull("finished_at"))
    earliest = ordered.top_n_per_group(
        finished, ["sweep_id"], ["finished_at", "run_id"], min_trials + 1, "place"
    )
    finish_times = earliest.groupBy("sweep_id").agg(
        sort_array(collect_list("finished_at")).alias("finishes")
    )
    nth_finish = get("finishes", max(min_trials, 1) - 1)
    next_finish = get("finishes", max(min_trials, 1))
    eligible_after = when(col("finished_at") <= nth_finish, next_finish).otherwise(
        nth_finish
    )
    as_of_reports = (
        hot_join(reports, finish_times, "sweep_id")
        .filter(nth_finish.isNotNull())
        .withColumn(
            "asked_at", when(col("logged_at") > eligible_after, col("logged_at"))
        )
        .drop("finishes", "logged_at", "step")
    )
    keys = ["sweep_id", "report_no"]
    size_bounds = _peer_size_bounds(trials, **counts)
    with_thresholds = peer_quantile_as_of(
        as_of_reports,
        keys,
        "run_id",
        "value",
        "finished_at",
        "asked_at",
        0.5,
        "threshold",
        extent=size_bounds,
    )
    return first_threshold_breach(with_thresholds, "report_no")


def _peer_size_bounds(
    trials: DataFrame, n_reports: int, n_trials: int
) -> ordered.SizeBounds:
    """Return size bounds for peer groups, which hold at most one report per trial in a sweep.

    Per-sweep counts are computed only if the total trial count exceeds the block size.
    """
    if n_trials > block_rows(trials.sparkSession):
        n_trials = trials.groupBy("sweep_id").count().agg(F.max("count")).first()[0]
    return ordered.SizeBounds(n_reports, n_trials)


def prune_median_as_of(
    spark: SparkSession, data_dir: str, min_trials: int = 5
) -> DataFrame:
    """Apply the median rule to every trial, using only the data available when each value was logged."""
    return median_decisions(*read_study(spark, data_dir), min_trials)


def halving_decisions(
    history: DataFrame, trials: DataFrame, ladder: RungSchedule
) -> DataFrame:
    """Number each trial's reports and apply successive halving. ``trials`` must have a ``bracket`` column."""
    reports = trial_reports(history, trials, "sweep_id", "bracket")
    return apply_successive_halving(
        ordered.number_rows(reports, ["run_id"], ["step"], "report_no"), ladder
    )


def apply_successive_halving(reports: DataFrame, ladder: RungSchedule) -> DataFrame:
    """Run successive halving per sweep and ``bracket``, returning each trial's ``rungs_passed`` and ``pruned_at``.

    Each trial is first reduced to its few rung reports. Rungs are then evaluated in order, each on the trials
    promoted from the previous rung, until every bracket has fewer than two trials left.
    """
    group_keys = ["sweep_id", "bracket"]
    rung_report = when(
        ladder.is_rung(col("bracket")), struct("report_no", loss().alias("loss"))
    )
    trial_rungs = materialize(
        reports.groupBy("run_id", *group_keys).agg(
            sort_array(collect_list(rung_report)).alias("rungs")
        )
    )
    pruned = union_all(_prune_by_rung(trial_rungs, group_keys, ladder.eta))
    return trial_rungs.join(pruned, "run_id", "left").select(
        "run_id",
        *group_keys,
        coalesce("rung", size("rungs")).alias("rungs_passed"),
        get("rungs.report_no", "rung").alias("pruned_at"),
    )


def _prune_by_rung(
    trial_rungs: DataFrame, group_keys: Sequence[str], eta: int
) -> list[DataFrame]:
    """Return one DataFrame of pruned trials per evaluated rung."""
    rank = col("place")
    n_promoted = greatest(lit(1), integer_divide("n_entrants", eta))
    rank_columns = {
        "place": ordered.count(),
        "n_entrants": ordered.count().over_group(),
    }
    candidates = trial_rungs.filter(size("rungs") > 0)
    pruned = []
    while not pruned or not candidates.isEmpty():
        rung = len(pruned)
        ranked = materialize(
            ordered.with_running_values(
                candidates,
                group_keys,
                [get("rungs.loss", rung), "run_id"],
                rank_columns,
            )
        )
        pruned.append(
            ranked.filter(rank > n_promoted).select("run_id", lit(rung).alias("rung"))
        )
        candidates = ranked.filter(
            (rank <= n_promoted) & (n_promoted > 1) & (size("rungs") > rung + 1)
        ).drop(*rank_columns)
    return pruned


def prune_successive_halving(
    spark: SparkSession, data_dir: str, ladder: RungSchedule = RungSchedule()
) -> DataFrame:
    """Apply successive halving to every sweep. By default, each rung promotes the top 25% of remaining trials."""
    history, trials = read_study(spark, data_dir)
    return halving_decisions(
        history, trials.withColumn("bracket", lit(0)), ladder
    ).drop("bracket")


def prune_hyperband(
    spark: SparkSession, data_dir: str, ladder: RungSchedule = HYPERBAND_SCHEDULE
) -> DataFrame:
    """Apply Hyperband to every sweep: assign trials to brackets and run successive halving within each."""
    history, trials = read_study(spark, data_dir)
    bracket = hyperband_bracket(ladder.eta, len(ladder.rungs()))
    return halving_decisions(
        history,
        trials.filter(isnotnull("trial_no")).withColumn("bracket", bracket),
        ladder,
    )

"""Hyperparameter sweeps: search spaces, proposals, pruning, outcomes and worker commands."""

from runloom.plans.sweeps.commands import (
    alive_runs_by_worker,
    sweep_command_dispatch,
    unstarted_commanded_runs,
)
from runloom.plans.sweeps.conditional import conditional_random_trials
from runloom.plans.sweeps.configured_pruning import sweep_configured_pruning
from runloom.plans.sweeps.misconfiguration import (
    misconfigured_run_streaks,
    missing_metric_report,
)
from runloom.plans.sweeps.proposals import sweep_model_based_trials
from runloom.plans.sweeps.pruning import (
    prune_hyperband,
    prune_median_as_of,
    prune_patient,
    prune_percentile,
    prune_successive_halving,
    prune_threshold,
)
from runloom.plans.sweeps.search import (
    conditional_trials,
    grid_trials,
    halton_trials,
    partially_fixed_trials,
    search_space_intersection,
    sweep_random_trials,
)
from runloom.plans.sweeps.studies import (
    study_summary,
    sweep_best_models,
    sweep_study_resume,
    sweep_trial_outcomes,
)
from runloom.plans.sweeps.supplied_rules import prune_supplied_rule
from runloom.plans.sweeps.surrogate import trial_value_surrogate
from runloom.plans.sweeps.tradeoffs import (
    evolutionary_selection,
    pareto_front,
    pareto_front_ranks,
    study_summary_multi_objective,
)
from runloom.plans.sweeps.training_sweep import sweep_training_end_to_end
from runloom.plans.sweeps.validation import sweep_config_validation

__all__ = [
    "alive_runs_by_worker",
    "conditional_random_trials",
    "conditional_trials",
    "evolutionary_selection",
    "grid_trials",
    "halton_trials",
    "misconfigured_run_streaks",
    "missing_metric_report",
    "pareto_front",
    "pareto_front_ranks",
    "partially_fixed_trials",
    "prune_hyperband",
    "prune_median_as_of",
    "prune_patient",
    "prune_percentile",
    "prune_successive_halving",
    "prune_supplied_rule",
    "prune_threshold",
    "search_space_intersection",
    "study_summary",
    "study_summary_multi_objective",
    "sweep_best_models",
    "sweep_command_dispatch",
    "sweep_config_validation",
    "sweep_configured_pruning",
    "sweep_model_based_trials",
    "sweep_random_trials",
    "sweep_study_resume",
    "sweep_training_end_to_end",
    "sweep_trial_outcomes",
    "trial_value_surrogate",
    "unstarted_commanded_runs",
]

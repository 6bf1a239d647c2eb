"""Jobs for benchmark suite inputs, model servers, task outcomes and leaderboards."""

from runloom.plans.suites.input_schemas import job_schema_validation
from runloom.plans.suites.inputs import (
    eligible_task_list,
    model_provider_resolution,
    suite_input_audit,
)
from runloom.plans.suites.leaderboard import (
    leaderboard_column_merge,
    leaderboard_ranking,
    leaderboard_table,
)
from runloom.plans.suites.outcomes import checkpoint_suite_status, suite_task_outcomes
from runloom.plans.suites.servers import health_check_gaps
from runloom.plans.suites.standings import leaderboard_standings

__all__ = [
    "checkpoint_suite_status",
    "eligible_task_list",
    "health_check_gaps",
    "job_schema_validation",
    "leaderboard_column_merge",
    "leaderboard_ranking",
    "leaderboard_standings",
    "leaderboard_table",
    "model_provider_resolution",
    "suite_input_audit",
    "suite_task_outcomes",
]

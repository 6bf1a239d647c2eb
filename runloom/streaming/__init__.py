"""Structured Streaming jobs.

Each ``follow_*`` function takes a streaming DataFrame from any source and returns a checkpointed writer; choose a
trigger and start it. Each ``stream_*`` job replays a stored table through one of them and returns the table that it
maintains. Results do not depend on batch boundaries, arrival order, duplicates or restarts.

Jobs without a watermark delay accept arbitrarily late rows and retain state indefinitely. Jobs with one evict state
as the watermark advances, and count the rows that arrive too late.
"""

from runloom.streaming.closings import stream_run_closings
from runloom.streaming.eval_results import stream_eval_results, stream_sample_table
from runloom.streaming.evals import stream_eval_totals
from runloom.streaming.grading import stream_grading_deadlines
from runloom.streaming.metrics import (
    stream_metric_history,
    stream_prune,
    stream_recent_metrics,
    stream_run_lifecycle,
)
from runloom.streaming.releases import stream_release_notices
from runloom.streaming.scheduler import stream_sweep_scheduler
from runloom.streaming.servers import stream_health_monitor, stream_probe_sessions
from runloom.streaming.sweeps import stream_misconfigured_breaker, stream_sweep_commands

__all__ = [
    "stream_eval_results",
    "stream_eval_totals",
    "stream_grading_deadlines",
    "stream_health_monitor",
    "stream_metric_history",
    "stream_misconfigured_breaker",
    "stream_probe_sessions",
    "stream_prune",
    "stream_recent_metrics",
    "stream_release_notices",
    "stream_run_closings",
    "stream_run_lifecycle",
    "stream_sample_table",
    "stream_sweep_commands",
    "stream_sweep_scheduler",
]

"""Language-model evaluation jobs: registry, samples, model calls, logs and results."""

from runloom.plans.evals.completions import batch_completion, completion_extraction
from runloom.plans.evals.evaluation import eval_run_end_to_end
from runloom.plans.evals.log import eval_log_ingest
from runloom.plans.evals.model_specs import eval_model_spec_resolution
from runloom.plans.evals.payloads import eval_events_by_type, eval_payload_leaves
from runloom.plans.evals.registry import (
    eval_dataset_files,
    eval_model_versions,
    eval_name_resolution,
)
from runloom.plans.evals.regressions import eval_run_regressions
from runloom.plans.evals.results import (
    approx_distinct_prompts,
    eval_model_cost_ranking,
    eval_run_summary,
    eval_sample_table,
    prompt_experiment_grid,
)
from runloom.plans.evals.samples import (
    chat_template_prompts,
    eval_dataset_prompt_override,
    prompt_kinds,
    sample_limit,
)
from runloom.plans.evals.transcripts import (
    conversation_assembly,
    conversation_html,
    conversation_markdown,
    eval_graded_transcripts,
    eval_grading_levels,
)

__all__ = [
    "approx_distinct_prompts",
    "batch_completion",
    "chat_template_prompts",
    "completion_extraction",
    "conversation_assembly",
    "conversation_html",
    "conversation_markdown",
    "eval_dataset_files",
    "eval_dataset_prompt_override",
    "eval_events_by_type",
    "eval_graded_transcripts",
    "eval_grading_levels",
    "eval_log_ingest",
    "eval_model_cost_ranking",
    "eval_model_spec_resolution",
    "eval_model_versions",
    "eval_name_resolution",
    "eval_payload_leaves",
    "eval_run_end_to_end",
    "eval_run_regressions",
    "eval_run_summary",
    "eval_sample_table",
    "prompt_experiment_grid",
    "prompt_kinds",
    "sample_limit",
]

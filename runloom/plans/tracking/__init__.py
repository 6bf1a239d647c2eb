"""Experiment tracking: artifacts, lineage, run identifiers, metric history, reports and SQL exports."""

from runloom.plans.tracking.artifacts import (
    artifact_alias_resolution,
    artifact_ref_parsing,
    dataset_version_publish,
)
from runloom.plans.tracking.identifiers import parent_run_decoding, run_label_collisions
from runloom.plans.tracking.lineage import (
    artifact_downstream_impact,
    artifact_upstream_lineage,
    release_lineage_graph,
)
from runloom.plans.tracking.metric_log import metric_log_append
from runloom.plans.tracking.reports import (
    approx_metric_percentiles,
    report_latest_values,
    report_line_series,
)

__all__ = [
    "approx_metric_percentiles",
    "artifact_alias_resolution",
    "artifact_downstream_impact",
    "artifact_ref_parsing",
    "artifact_upstream_lineage",
    "dataset_version_publish",
    "metric_log_append",
    "parent_run_decoding",
    "release_lineage_graph",
    "report_latest_values",
    "report_line_series",
    "run_label_collisions",
]

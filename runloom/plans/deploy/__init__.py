"""Deployments: requests, serving configs, notifications, server reports and job queues."""

from runloom.plans.deploy.notifications import (
    deploy_notice_cards,
    workflow_dispatch_delivery,
)
from runloom.plans.deploy.serving import latency_benchmark_summary, ready_models
from runloom.plans.deploy.uploads import repository_upload_manifest

__all__ = [
    "deploy_notice_cards",
    "latency_benchmark_summary",
    "ready_models",
    "repository_upload_manifest",
    "workflow_dispatch_delivery",
]

"""Send notifications of production model releases to each project's chat webhook through a crash-safe outbox."""

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    struct,
    to_json,
)
from pyspark.sql.streaming import DataStreamWriter

from runloom import stand_ins
from runloom.functions import names
from runloom.functions.common import is_null_or_empty
from runloom.operators import ordered
from runloom.operators.external import RetryPolicy, Sender, deliver
from runloom.operators.rows import union_all
from runloom.plans.config import with_settings
from runloom.plans.tracking.lineage import is_release
from runloom.sources.scratch import materialize
from runloom.sources.store import Store
from runloom.sources.tables import read_table
from runloom.streaming.runner import ReplayConfig, build_batch_writer, replay
from runloom.streaming.state import deduplicate_stream

NOTIFICATION_COLUMNS = ["event_id", "artifact_ref", "hook_run_id", "webhook_url"]


@dataclass(frozen=True, kw_only=True)
class ReleaseConfig(ReplayConfig):
    """Without a ``sender`` the job is a dry run: messages go to a stub sender, with no backoff between attempts."""

    sender: Sender | None = None
    retry: RetryPolicy = RetryPolicy()


def get_chat_webhooks(runs: DataFrame) -> DataFrame:
    """Return the webhooks configured for each ``project``, with the configuration time in ``at``."""
    webhook_runs = with_settings(runs, "webhook_url string", "chat_notice").filter(
        ~is_null_or_empty("webhook_url")
    )
    return webhook_runs.select(
        concat_ws("/", "entity", "project").alias("project"),
        col("created_at").alias("at"),
        struct("created_at", "run_id", "webhook_url").alias("hook"),
    )


def build_release_messages(releases: DataFrame, webhooks: DataFrame) -> DataFrame:
    """Build each release's ``payload`` and attach its project's latest webhook as of the release time, if any."""
    project_releases = releases.withColumns(
        {"project": names.parent_path("artifact"), "at": col("event_at")}
    )
    timeline = union_all(
        [project_releases, webhooks.join(project_releases, "project", "left_semi")]
    )
    sort_keys = [
        "at",
        isnotnull("event_id"),
        coalesce("hook.run_id", col("event_id").cast("string")),
    ]
    with_webhook = ordered.with_running_values(
        timeline, ["project"], sort_keys, {"latest": ordered.running_max("hook")}
    )
    artifact_ref = names.format_versioned_reference("artifact", "version").alias(
        "artifact_ref"
    )
    return with_webhook.filter(isnotnull("event_id")).select(
        "event_id",
        artifact_ref,
        col("latest.run_id").alias("hook_run_id"),
        "latest.webhook_url",
        to_json(
            struct(artifact_ref, "event_at", "aliases", "description", "commit_hash")
        ).alias("payload"),
    )


def send_messages(
    outbox: DataFrame, sender: Sender | None, retry: RetryPolicy
) -> DataFrame:
    """Send the messages that have a webhook, with ``event_id`` as idempotency key, and return every message's status."""
    has_webhook = isnotnull("webhook_url")
    requests = outbox.filter(has_webhook).withColumns(
        {
            "idempotency_key": col("event_id").cast("string"),
            "address": col("webhook_url"),
            "retry": struct(
                *(lit(value).alias(name) for name, value in asdict(retry).items())
            ),
        }
    )
    attempted = (
        deliver(requests, sender)
        if sender
        else deliver(requests, stand_ins.flaky_sender, stand_ins.no_wait)
    )
    skipped = outbox.filter(~has_webhook).withColumns(
        {"status": lit("no_hook"), "n_attempts": lit(0)}
    )
    return union_all([attempted, skipped]).select(
        *NOTIFICATION_COLUMNS, "status", "n_attempts", "error_type"
    )


def follow_releases(
    artifact_events: DataFrame,
    runs: DataFrame,
    store: Store,
    sender: Sender | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> DataStreamWriter:
    """Write one message per release to ``release_outbox``, send it, then append its delivery status to ``release_log``.

    If the job crashes before writing the log, the batch's stored messages are resent with the same idempotency keys;
    once the log is written, nothing is resent. A dry run uses its own checkpoint and tables, suffixed ``_dry_run``, so
    it does not mark any release as processed for real runs.
    """
    webhooks = materialize(get_chat_webhooks(runs))
    outbox_table = _with_dry_run_suffix("release_outbox", sender)
    log_table = _with_dry_run_suffix("release_log", sender)

    def process_batch(releases: DataFrame, batch_id: int) -> None:
        store.append(outbox_table, build_release_messages(releases, webhooks), batch_id)
        store.append(
            log_table,
            send_messages(store.last_change(outbox_table), sender, retry),
            batch_id,
        )

    deduplicated = deduplicate_stream(
        artifact_events.filter(is_release()), ["event_id"]
    )
    return build_batch_writer(
        deduplicated,
        store,
        _with_dry_run_suffix("releases", sender),
        process_batch,
        "append",
    )


def _with_dry_run_suffix(name: str, sender: Sender | None) -> str:
    return name if sender else f"{name}_dry_run"


def stream_release_notices(
    spark: SparkSession, data_dir: str, config: ReleaseConfig = ReleaseConfig()
) -> DataFrame:
    """Post each production model release to its project's chat webhook without losing messages in a crash."""
    store = config.open_store(spark)
    runs = read_table(spark, data_dir, "runs")
    build_writer = partial(
        follow_releases,
        runs=runs,
        store=store,
        sender=config.sender,
        retry=config.retry,
    )
    replay(spark, data_dir, "artifact_events", store, config, build_writer)
    return store.read(_with_dry_run_suffix("release_log", config.sender)).drop(
        "error_type"
    )

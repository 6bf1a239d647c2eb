"""Notify external systems about runs: dispatch workflows and post chat cards for deployed models."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_filter,
    struct,
    to_json,
    to_variant_object,
    transform_values,
    try_parse_json,
    when,
)

from runloom import stand_ins
from runloom.functions import names, variant
from runloom.functions.common import is_null_or_empty, fill_null
from runloom.operators.external import RetryPolicy, Sender, deliver
from runloom.operators.rows import union_all
from runloom.plans.config import JobConfig, with_settings
from runloom.plans.tracking.artifacts import resolve_artifacts
from runloom.sources.scratch import materialize_if_needed
from runloom.sources.store import Store
from runloom.sources.tables import read_table, read_tables

RETRY_SETTINGS = (
    "retry struct<attempts: int, backoff: struct<multiplier: double, max: double>>"
)
DISPATCH_SETTINGS = f"""
    owner string, repo string, ref string, workflow string, inputs {variant.OBJECT_MAP_TYPE}, {RETRY_SETTINGS}"""
NOTIFICATION_SETTINGS = (
    f"artifact string, title string, color string, webhook_url string, {RETRY_SETTINGS}"
)


@dataclass(frozen=True, kw_only=True)
class DeliveryConfig(JobConfig):
    """Delivery settings. Without a ``sender``, the job is a dry run that uses a stub sender and no retry backoff."""

    sender: Sender | None = None


@dataclass(frozen=True, kw_only=True)
class NotificationConfig(DeliveryConfig):
    """Notification settings. ``hub_url`` is the base URL for each card's artifact link."""

    hub_url: str = "https://hub.example"


def _retry_policy() -> Column:
    default = RetryPolicy()
    return struct(
        fill_null("retry.attempts", default.attempts).alias("attempts"),
        fill_null("retry.backoff.multiplier", default.multiplier).alias("multiplier"),
        fill_null("retry.backoff.max", default.max_wait).alias("max_wait"),
    ).alias("retry")


def send_and_log(
    store: Store,
    log_name: str,
    requests: DataFrame,
    sender: Sender | None,
    *log_cols: str,
) -> DataFrame:
    """Send the ``requests`` marked ``is_valid`` and upsert all outcomes, along with ``log_cols``, into a delivery log.

    Requests already logged as delivered are skipped, so a rerun retries only the rest. Dry runs therefore write to
    a separate log, ``<log_name>_dry_run``.
    """
    log_name = log_name if sender else f"{log_name}_dry_run"
    if store.latest_version(log_name):
        requests = requests.join(
            store.read(log_name).filter(col("status") == "delivered"),
            "idempotency_key",
            "left_anti",
        )
    valid = requests.filter("is_valid")
    sent = (
        deliver(valid, sender)
        if sender
        else deliver(valid, stand_ins.flaky_sender, stand_ins.no_wait)
    )
    invalid = requests.filter(~col("is_valid")).select(
        "idempotency_key", lit("invalid").alias("status"), lit(0).alias("n_attempts")
    )
    log_entries = union_all([sent, invalid]).select(
        "idempotency_key", "status", *log_cols, "n_attempts", "error_type"
    )
    store.upsert(log_name, log_entries, ["idempotency_key"])
    return store.read(log_name)


def build_dispatch_requests(runs: DataFrame) -> DataFrame:
    """Build one request per webhook or workflow-dispatch run; rows marked ``is_valid`` can be passed to ``deliver``."""
    requires_owner = col("job") == "workflow_dispatch"
    is_incomplete = (
        is_null_or_empty("repo")
        | is_null_or_empty("ref")
        | is_null_or_empty("workflow")
        | (requires_owner & is_null_or_empty("owner"))
    )
    repository = concat_ws("/", when(requires_owner, col("owner")), "repo")
    return with_settings(
        runs, DISPATCH_SETTINGS, "webhook", "workflow_dispatch"
    ).select(
        col("run_id").alias("idempotency_key"),
        (~is_incomplete & isnotnull("inputs")).alias("is_valid"),
        format_string(
            "/repos/%s/actions/workflows/%s/dispatches", repository, "workflow"
        ).alias("address"),
        "ref",
        to_json(struct("ref", "inputs")).alias("payload"),
        _retry_policy(),
    )


def workflow_dispatch_delivery(
    spark: SparkSession, data_dir: str, config: DeliveryConfig = DeliveryConfig()
) -> DataFrame:
    """Send a workflow-dispatch request for every webhook run, with bounded retries, and log each outcome.

    The run ID is the idempotency key. Access tokens are handled by the sender and never appear in payloads or logs.
    """
    requests = build_dispatch_requests(read_table(spark, data_dir, "runs"))
    log = send_and_log(
        config.open_store(spark),
        "dispatch_log",
        requests,
        config.sender,
        "address",
        "ref",
        "payload",
    )
    return log.withColumnsRenamed(
        {"idempotency_key": "run_id", "address": "endpoint"}
    ).drop("error_type")


def build_notification_cards(notifications: DataFrame, hub_url: str) -> DataFrame:
    """Build the detail columns and JSON ``card`` payload for notifications with resolved artifacts."""

    def build_facts(document: Column) -> Column:
        # Omit the webhook URL from the card, since anyone who has it can post to the webhook.
        public_fields = map_filter(
            variant.as_map(document), lambda key, _: key != "webhook_url"
        )
        json_fields = transform_values(public_fields, lambda _, value: to_json(value))
        return map_entries(json_fields).cast(
            "array<struct<name: string, value: string>>"
        )

    name = names.base_name("artifact")
    detail_cols = {
        "title": concat_ws("", lit("Trigger: "), "title"),
        "artifact_name": names.format_versioned_reference(name, "version"),
        "link": format_string(
            "%s/%s/artifacts/%s/%s/v%s",
            lit(hub_url),
            names.parent_path("artifact"),
            "artifact_type",
            name,
            "version",
        ),
    }
    artifact_cols = [
        "artifact_name",
        "version",
        "description",
        "aliases",
        "commit_hash",
    ]
    card = struct(
        struct("title", "color").alias("banner"),
        build_facts(to_variant_object(struct(*artifact_cols))).alias("artifact_facts"),
        build_facts(try_parse_json("config")).alias("config_facts"),
        "link",
    )
    return notifications.withColumns(detail_cols).select(
        "run_id", "title", "color", *artifact_cols, "link", to_json(card).alias("card")
    )


def deploy_notice_cards(
    spark: SparkSession,
    data_dir: str,
    config: NotificationConfig = NotificationConfig(),
) -> DataFrame:
    """Build and send a chat card with artifact details and a link for every deployment notification.

    Notifications whose artifact is not found are quarantined. Cards without a webhook are built but logged as invalid.
    """
    runs, artifact_events = read_tables(spark, data_dir, "runs", "artifact_events")
    store = config.open_store(spark)
    requests = with_settings(
        runs.select("run_id", "job", "config"), NOTIFICATION_SETTINGS, "chat_notice"
    )
    notifications = materialize_if_needed(resolve_artifacts(requests, artifact_events))
    cards, _ = store.publish_all(
        notice_cards=build_notification_cards(
            notifications.filter(isnotnull("version")), config.hub_url
        ),
        notices_without_artifact=notifications.filter(isnull("version")).select(
            "run_id", "artifact", "label"
        ),
    )
    webhook_requests = requests.join(cards.select("run_id", "card"), "run_id").select(
        col("run_id").alias("idempotency_key"),
        (~is_null_or_empty("webhook_url")).alias("is_valid"),
        col("webhook_url").alias("address"),
        col("card").alias("payload"),
        _retry_policy(),
    )
    send_and_log(store, "notice_log", webhook_requests, config.sender)
    return cards.drop("card")

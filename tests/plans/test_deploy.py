import json

import pytest

from runloom.plans import deploy
from runloom.plans.deploy.notifications import DeliveryConfig, NotificationConfig
from tests.support import collect_sorted

NET_EVENTS = [{"event_id": 1, "artifact": "t/p/net", "version": 3, "aliases": ["best"]}]


def make_runs(job, **configs):
    return [
        {"run_id": run_id, "job": job, "config": config}
        for run_id, config in configs.items()
    ]


@pytest.fixture
def outbox(tmp_path):
    """Return a fake sender that records every request and fails on keys starting with ``down``, and a request reader."""
    path = tmp_path / "outbox.jsonl"

    def fake_sender(request):
        with path.open("a") as file:
            file.write(json.dumps(vars(request)) + "\n")
        if request.idempotency_key.startswith("down"):
            # Dummy token, not a real credential.
            raise PermissionError("bad token made-up-token")

    return fake_sender, lambda: [
        json.loads(line) for line in path.read_text().splitlines()
    ]


def test_rerun_sends_only_undelivered_requests(spark, tables, store, outbox):
    fake_sender, read_requests = outbox
    request = {"repo": "o/r", "ref": "main", "workflow": "w.yml", "inputs": {}}
    request["retry"] = {"attempts": 2, "backoff": {"max": 0}}
    input_dir = tables(
        runs=make_runs(
            "webhook", up=request, down=request, broken={**request, "ref": ""}
        )
    )
    for sender in (None, fake_sender, fake_sender):
        deploy.workflow_dispatch_delivery(
            spark, input_dir, DeliveryConfig(sender=sender, output_dir=store.root)
        )
    attempts = sorted(
        (request["idempotency_key"], request["attempt"]) for request in read_requests()
    )
    assert attempts == [("down", 1), ("down", 1), ("down", 2), ("down", 2), ("up", 1)]
    log_df = store.read("dispatch_log")
    assert collect_sorted(log_df, "status", "n_attempts", "error_type") == [
        ("delivered", 1, None),
        ("gave_up", 2, "PermissionError"),
        ("invalid", 0, None),
    ]
    assert "made-up-token" not in str(log_df.collect())


def test_card_includes_artifact_and_config_but_omits_webhook_url(
    spark, tables, store, outbox
):
    fake_sender, read_requests = outbox
    notice = {
        "artifact": "t/p/net:latest",
        "title": "live",
        "webhook_url": "https://chat.example/hook",
    }
    runs = make_runs(
        "chat_notice", found=notice, lost={**notice, "artifact": "t/p/net:v9"}
    )
    config = NotificationConfig(sender=fake_sender, output_dir=store.root)
    deploy.deploy_notice_cards(
        spark, tables(runs=runs, artifact_events=NET_EVENTS), config
    )
    [request] = read_requests()
    card = json.loads(request["payload"])
    assert request["address"] == notice["webhook_url"] and card["banner"] == {
        "title": "Trigger: live"
    }
    assert {"name": "aliases", "value": '["best"]'} in card["artifact_facts"]
    assert [fact["name"] for fact in card["config_facts"]] == ["artifact", "title"]
    assert card["link"] == "https://hub.example/t/p/artifacts/model/net/v3"
    assert collect_sorted(store.read("notices_without_artifact")) == [
        ("lost", "t/p/net", "v9")
    ]

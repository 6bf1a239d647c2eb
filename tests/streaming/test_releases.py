"""Tests for release notifications. The webhook URLs are placeholders."""

import json

from runloom.operators.external import RetryPolicy
from runloom.sources.tables import read_table
from runloom.streaming.releases import follow_releases
from tests.support import at, collect_sorted


def make_webhook_run(run_id, seconds, url):
    return {
        "run_id": run_id,
        "job": "chat_notice",
        "created_at": at(seconds),
        "config": {"webhook_url": url},
    }


def make_release(version, seconds, **overrides):
    event = {
        "event_id": version,
        "artifact": "team/lab/net",
        "version": version,
        "aliases": ["production"],
    }
    return {**event, "event_at": at(seconds), **overrides}


def test_resends_with_same_idempotency_key_after_crash(
    spark, tables, feed, store, crashing_at, tmp_path
):
    request_log = tmp_path / "received.txt"

    def fake_send(request):
        if request.address == "/down":
            raise ConnectionError
        with request_log.open("a") as file:
            print(
                request.idempotency_key,
                request.address,
                json.loads(request.payload)["artifact_ref"],
                file=file,
            )

    webhook_runs = [
        make_webhook_run("a", 10, "/old"),
        make_webhook_run("b", 10, "/new"),
        make_webhook_run("c", 15, ""),
        make_webhook_run("d", 30, "/down"),
    ]
    runs = read_table(spark, tables(runs=webhook_runs), "runs")
    deliver = feed(
        "artifact_events",
        lambda stream: follow_releases(
            stream, runs, store, fake_send, RetryPolicy(2, 0.001)
        ),
    )
    deliver(
        make_release(1, 9),
        make_release(2, 10),
        make_release(8, 20, aliases=["Production"]),
        make_release(9, 20, action="use"),
    )
    with crashing_at("release_log"):
        deliver(
            make_release(2, 10),
            make_release(3, 20),
            make_release(3, 20),
            make_release(4, 30),
        )
    assert (
        store.read("release_outbox").count() == 4
        and store.read("release_log").count() == 2
    )
    deliver(make_release(3, 20))
    assert (
        request_log.read_text().splitlines()
        == ["2 /new team/lab/net:v2"] + ["3 /new team/lab/net:v3"] * 2
    )
    assert collect_sorted(
        store.read("release_log"), "event_id", "hook_run_id", "status", "n_attempts"
    ) == [
        (1, None, "no_hook", 0),
        (2, "b", "delivered", 1),
        (3, "b", "delivered", 1),
        (4, "d", "gave_up", 2),
    ]

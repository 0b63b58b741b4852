import json
import urllib.error

import pytest

from tickhouse.sources.webhook import webhook_sender

ALERT = {"_id": "abc123", "coin_id": "bitcoin", "window_start": 0.0, "payload": json.dumps({"content": "hi"})}


class _Response:
    def __init__(self, status):
        self.status = status

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_posts_the_payload_with_the_alert_id():
    seen = []

    def opener(request, timeout):
        seen.append((request.full_url, request.data, request.get_header("Idempotency-key"), timeout))
        return _Response(204)

    # made-up endpoint; nothing is contacted
    send = webhook_sender("https://hooks.example.invalid/x", 3.0, opener)
    assert send(ALERT) == 204
    assert seen == [("https://hooks.example.invalid/x", ALERT["payload"].encode(), "abc123", 3.0)]


def test_http_errors_return_their_status_and_network_errors_raise():
    def refusing(request, timeout):
        raise urllib.error.HTTPError(request.full_url, 429, "Too Many Requests", {}, None)

    def unreachable(request, timeout):
        raise urllib.error.URLError("made-up outage")

    assert webhook_sender("https://hooks.example.invalid/x", opener=refusing)(ALERT) == 429
    with pytest.raises(urllib.error.URLError):
        webhook_sender("https://hooks.example.invalid/x", opener=unreachable)(ALERT)


def test_the_sender_runs_on_executors_through_delivery(spark, scratch):
    from tickhouse.operators.delivery import deliver_alerts

    def opener(request, timeout):
        class Response:
            status = 204 if b"bitcoin" in request.data else 503

            def __enter__(self):
                return self

            def __exit__(self, *exc):
                return False

        return Response()

    # made-up alerts and endpoint; nothing leaves the process
    alerts = spark.createDataFrame(
        [("bitcoin", 0.0, '{"content": "bitcoin up"}'), ("tron", 60.0, '{"content": "tron up"}')],
        "coin_id string, window_start double, payload string",
    )
    receipts = deliver_alerts(alerts, webhook_sender("https://hooks.example.invalid/x", opener=opener), scratch + "/r")
    assert {r.coin_id: (r.status, r.delivered) for r in receipts.collect()} == {"bitcoin": (204, True), "tron": (503, False)}

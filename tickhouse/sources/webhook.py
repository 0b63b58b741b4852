"""A ``send`` for :func:`tickhouse.operators.delivery.deliver_alerts` that posts to a chat webhook."""

from __future__ import annotations

from collections.abc import Callable, Mapping


def webhook_sender(
    url: str, timeout_s: float = 10.0, opener: Callable | None = None
) -> Callable[[Mapping[str, object]], int]:
    """A ``send(alert) -> status`` that POSTs the alert's JSON ``payload`` to ``url``.

    The alert id goes in an ``Idempotency-Key`` header, so a receiver that honours it
    ignores a repeat after a retried task. An HTTP error returns its status; a network
    failure raises, which delivery records as a failed receipt. The function is a closure
    over plain values, so Spark ships it to the executors by value. ``opener`` replaces
    ``urllib.request.urlopen``.
    """

    def send(alert: Mapping[str, object]) -> int:
        import urllib.error
        import urllib.request

        request = urllib.request.Request(
            url,
            data=str(alert["payload"]).encode("utf-8"),
            headers={"Content-Type": "application/json", "Idempotency-Key": str(alert["_id"])},
            method="POST",
        )
        open_url = opener or urllib.request.urlopen
        try:
            with open_url(request, timeout=timeout_s) as response:
                return int(response.status)
        except urllib.error.HTTPError as err:
            return int(err.code)

    return send

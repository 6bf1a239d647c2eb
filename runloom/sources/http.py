"""A sender that posts requests over HTTP."""

import os
import urllib.parse
import urllib.request
from collections.abc import Mapping
from dataclasses import dataclass, field

from runloom.operators.external import Request


@dataclass(frozen=True)
class HttpSender:
    """POST each payload to ``base_url`` plus the request's address, raising on an unsuccessful response.

    The access token is read on the executor from the environment variable named by ``token_env``. It is never
    serialized into a task, payload or table.
    """

    base_url: str = ""
    token_env: str | None = None
    headers: Mapping[str, str] = field(default_factory=dict)
    timeout: float = 30

    def __call__(self, request: Request) -> None:
        url = urllib.parse.quote(self.base_url + request.address, safe=":/?&=%@+,;")
        if urllib.parse.urlsplit(url).scheme not in ("http", "https"):
            raise ValueError("a request's address must be an HTTP URL")
        headers = {
            "Content-Type": "application/json",
            "Idempotency-Key": request.idempotency_key,
            **self.headers,
        }
        http_request = urllib.request.Request(
            url, request.payload.encode(), headers, method="POST"
        )
        if self.token_env:
            http_request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.token_env]}"
            )
        urllib.request.urlopen(http_request, timeout=self.timeout).close()

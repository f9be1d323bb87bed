"""HTTP and dry-run receivers for CMDB configuration items."""

import http.client
import json
from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from urllib.parse import urlsplit

# (status code, message). The status code is None after a timeout or dropped connection.
Response = tuple[int | None, str]
# Takes JSON items and their attempt numbers, and returns one response per item, in order. Runs on executors.
# Task retries can send an item twice, so the target system should deduplicate on `cmdb_id`.
Receiver = Callable[[Sequence[str], Sequence[int]], Sequence[Response]]

_TRANSIENT_ERRORS = (
    TimeoutError,
    ConnectionResetError,
    BrokenPipeError,
    http.client.HTTPException,
)


def identity(receiver: Receiver) -> str:
    """Return the receiver's name in the delivery log: its `identity` attribute, or else its fully qualified name."""
    func_or_class = receiver if hasattr(receiver, "__qualname__") else type(receiver)
    return getattr(
        receiver, "identity", f"{func_or_class.__module__}.{func_or_class.__qualname__}"
    )


def dry_run_receiver(items: Sequence[str], attempts: Sequence[int]) -> list[Response]:
    """Simulate the CMDB's responses without contacting it. Items without a name are rejected."""
    return [
        (201, "created") if json.loads(item)["name"] else (400, "name is required")
        for item in items
    ]


@dataclass(frozen=True)
class HttpReceiver:
    """Posts items to a REST endpoint, reusing one connection per call.

    Rejections, timeouts and dropped connections are returned as per-item responses. An unreachable endpoint raises.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30.0

    @property
    def identity(self) -> str:
        """The URL without its query string, which may contain a secret."""
        return urlsplit(self.url)._replace(query="").geturl()

    def __call__(self, items: Sequence[str], attempts: Sequence[int]) -> list[Response]:
        url_parts = urlsplit(self.url)
        connection_cls = (
            http.client.HTTPSConnection
            if url_parts.scheme == "https"
            else http.client.HTTPConnection
        )
        target = url_parts._replace(scheme="", netloc="").geturl()
        with closing(
            connection_cls(url_parts.netloc, timeout=self.timeout_seconds)
        ) as connection:
            return [
                self._post(connection, target, *item_attempt)
                for item_attempt in zip(items, attempts, strict=True)
            ]

    def _post(
        self,
        connection: http.client.HTTPConnection,
        target: str,
        item: str,
        attempt: int,
    ) -> Response:
        headers = {
            "Content-Type": "application/json",
            "Delivery-Attempt": str(attempt),
            **self.headers,
        }
        try:
            connection.request("POST", target, item.encode(), headers)
            response = connection.getresponse()
            body = response.read().decode(errors="replace")
        except _TRANSIENT_ERRORS as exc:
            # The next request reconnects automatically.
            connection.close()
            return None, type(exc).__name__
        return response.status, body if response.status >= 300 else response.reason

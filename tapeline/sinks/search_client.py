"""Search store client that validates every response and retries transient failures."""

from __future__ import annotations

import json
import random
import time
from collections.abc import Iterator
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from urllib.parse import quote

from tapeline.sinks.transports import Response, Transport

# Request-level statuses which indicate that no items were stored.
BACKPRESSURE_STATUSES = (HTTPStatus.TOO_MANY_REQUESTS, HTTPStatus.SERVICE_UNAVAILABLE)


class DeliveryError(RuntimeError):
    """Raised on a non-retryable failure or when retries are exhausted."""


@dataclass(frozen=True)
class SearchClient:
    """Search store client with a configurable retry policy.

    A bulk response can have status 200 and still report failed items. Transient failures, such as a full queue, are
    retried with exponential backoff. Any other failure, or exhausting ``attempts``, raises ``DeliveryError``.

    Items with IDs are also retried when a request's outcome is unknown, e.g. after a timeout. That could duplicate
    items without IDs, so set ``has_ids`` to ``False`` for those to raise on an unknown outcome instead.
    """

    transport: Transport
    attempts: int = 5
    pause_seconds: float = 0.5
    has_ids: bool = True

    def create_index(self, name: str, fields: dict[str, str]) -> None:
        """Create an index with the given field types if it does not exist."""
        path = quote(name, safe="")
        mapping = json.dumps(
            {
                "mappings": {
                    "properties": {
                        key: {"type": field_type} for key, field_type in fields.items()
                    }
                }
            }
        )
        for _ in self._attempts():
            response = self._send("HEAD", path)
            if response.status == HTTPStatus.NOT_FOUND:
                response = self._send("PUT", path, mapping)
            if (
                _is_success(response.status)
                or b"resource_already_exists_exception" in response.body
            ):
                return
            if not _is_retryable(response.status):
                break
        raise DeliveryError(
            f"could not create index {name!r}: status {response.status}, {response.body!r}"
        )

    def store(self, items: list[str]) -> list[int]:
        """Index one request's bulk items and return the retry count for each."""
        retry_counts = [0] * len(items)
        pending = list(range(len(items)))
        for attempt in self._attempts():
            failures = {}
            for idx, outcome in zip(
                pending, self._outcomes([items[idx] for idx in pending])
            ):
                retry_counts[idx] = attempt
                if _is_retryable(outcome["status"]):
                    failures[idx] = outcome
                elif not _is_success(outcome["status"]):
                    raise DeliveryError(f"the store refused a document: {outcome}")
            if not failures:
                return retry_counts
            pending = list(failures)
        raise DeliveryError(
            f"{len(pending)} document(s) failed {self.attempts} times, such as {failures[pending[0]]}"
        )

    def _outcomes(self, items: list[str]) -> list[dict]:
        response = self._send(
            "POST", "_bulk", "\n".join(items) + "\n", "application/x-ndjson"
        )
        if (
            not self.has_ids
            and _is_retryable(response.status)
            and response.status not in BACKPRESSURE_STATUSES
        ):
            raise DeliveryError(
                f"{len(items)} document(s) without ids may or may not be stored: {response}"
            )
        if not _is_success(response.status):
            return [{"status": response.status, "error": response.body}] * len(items)
        outcomes = [
            item["index"] for item in json.loads(response.body).get("items", [])
        ]
        if len(outcomes) != len(items):
            raise DeliveryError(
                f"the store answered for {len(outcomes)} of {len(items)} documents"
            )
        return outcomes

    def _send(
        self,
        method: str,
        path: str,
        body: str | None = None,
        content_type: str = "application/json",
    ) -> Response:
        try:
            return self.transport.send(
                method, path, None if body is None else body.encode(), content_type
            )
        except (OSError, HTTPException) as error:
            connection_refused = isinstance(
                getattr(error, "reason", error), ConnectionRefusedError
            )
            status = (
                HTTPStatus.SERVICE_UNAVAILABLE
                if connection_refused
                else HTTPStatus.GATEWAY_TIMEOUT
            )
            return Response(status, str(error).encode())

    def _attempts(self) -> Iterator[int]:
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(
                    self.pause_seconds * 2 ** (attempt - 1) * random.uniform(0.5, 1.5)
                )
            yield attempt


def _is_success(status: int) -> bool:
    return 200 <= status < 300


def _is_retryable(status: int) -> bool:
    return (
        status in (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)
        or status >= 500
    )

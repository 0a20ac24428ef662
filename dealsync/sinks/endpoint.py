"""A sink that posts batches to an HTTP endpoint."""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError
from urllib.request import HTTPRedirectHandler, Request, build_opener

import pyarrow as pa

from dealsync.sinks.batches import Batch


class _NoRedirectHandler(HTTPRedirectHandler):
    """Disables redirects: a redirected POST becomes a GET, whose success would look like an ack."""

    def redirect_request(self, *_: Any) -> None:
        return None


def _open(request: Request, timeout: float) -> Any:
    return build_opener(_NoRedirectHandler).open(request, timeout=timeout)


@dataclass(frozen=True)
class HttpSink:
    """Posts each batch as one JSON object, with its key in the ``Idempotency-Key`` header.

    The request is sent from an executor, so the rows are never collected to the driver. Connection
    errors, timeouts and malformed responses are reported as status 503, which is retryable.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 120.0
    open_url: Callable[[Request, float], Any] = _open

    def send(self, batch: Batch) -> int:
        headers = {
            **self.headers,
            "Content-Type": "application/json",
            "Idempotency-Key": batch.key,
        }
        metadata = {
            "sync_action": batch.action,
            "batch_no": batch.batch_no,
            "of": batch.n_batches,
        }

        def post_partition(
            record_batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = [
                row
                for record_batch in record_batches
                for row in record_batch.to_pylist()
            ]
            request = Request(
                self.url, json.dumps({**metadata, "rows": rows}).encode(), headers
            )
            yield pa.record_batch({"status": [int(self._status(request))]})

        return (
            batch.rows.coalesce(1)
            .mapInArrow(post_partition, "status bigint")
            .collect()[0]
            .status
        )

    def _status(self, request: Request) -> int:
        try:
            with self.open_url(request, self.timeout_seconds) as response:
                return response.status
        except HTTPError as error:
            return error.code
        except (OSError, HTTPException):
            return HTTPStatus.SERVICE_UNAVAILABLE

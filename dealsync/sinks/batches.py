"""The batch model, the sink protocol and response status helpers."""

from dataclasses import dataclass
from http import HTTPStatus
from typing import Protocol

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Batch:
    """The batch with sequence number ``seq`` in a delivery, as sent by run ``run_no``.

    It is batch ``batch_no`` of ``n_batches`` for its ``action``. ``rows`` holds ``n_rows`` full
    rows, each with its ``sheet_row``.

    Two optional fields let a sink avoid reading ``rows``, and must be cleared if ``rows`` is
    replaced: ``stored_in`` is the immutable batch directory that contains the rows, and
    ``first_row`` is the minimum ``sheet_row`` of an insert batch.
    """

    delivery_id: str
    seq: int
    run_no: int
    action: str
    batch_no: int
    n_batches: int
    n_rows: int
    rows: DataFrame
    stored_in: str | None = None
    first_row: int | None = None

    @property
    def key(self) -> str:
        """The idempotency key, unique to this batch and stable across retries."""
        return f"{self.delivery_id}-{self.seq}"


class Sink(Protocol):
    def send(self, batch: Batch) -> int:
        """Apply the batch atomically and return an HTTP status code.

        Sends are idempotent: an already applied ``key`` is acknowledged but not applied again.
        """


def is_success_status(status: int) -> bool:
    return HTTPStatus.OK <= status < HTTPStatus.MULTIPLE_CHOICES


def is_retryable_status(status: int) -> bool:
    """Return whether the status is a rate limit or server error, so a retry may succeed."""
    return (
        status == HTTPStatus.TOO_MANY_REQUESTS
        or status >= HTTPStatus.INTERNAL_SERVER_ERROR
    )

"""Production sync for a sink that limits batch size, throttles requests and can fail.

The plan is persisted to an outbox as batches before the first is sent, and each acknowledgement is
persisted before the next batch is sent. An interrupted run is not rolled back: the next run resumes
from where it stopped, preserving user edits and writes made by other syncs in the meantime.
"""

import logging
import time
from dataclasses import dataclass

from dealsync.jobs.auditing import audited_run
from dealsync.jobs.publish import BATCH_ROWS, validate_batch_rows
from dealsync.jobs.range_sync import RangeSyncResult, plan_range
from dealsync.jobs.sheet_sync import PROCESS, PURPOSE, SyncOptions
from dealsync.sinks.batches import Batch, Sink, is_success_status, is_retryable_status
from dealsync.sinks.outbox import Delivery, Outbox
from dealsync.sources.branches import BranchSource, DateRange, ViewReader
from dealsync.storage.audit_store import AuditStore
from dealsync.storage.recorder import RunRecorder, RunReport
from dealsync.storage.target import SheetTarget

log = logging.getLogger(__name__)


class DeliveryError(RuntimeError):
    """The sink rejected a batch. That batch and all later ones remain in the outbox."""


@dataclass(frozen=True)
class Pacing:
    """Batch size, throttling and exponential backoff settings.

    ``pause_seconds`` is the delay between batches and before the first retry. The delay doubles
    with each further retry.
    """

    batch_rows: int = BATCH_ROWS
    pause_seconds: float = 1.0
    max_retries: int = 3

    def __post_init__(self) -> None:
        validate_batch_rows(self.batch_rows)
        if self.pause_seconds < 0 or self.max_retries < 0:
            raise ValueError("neither the pause nor the retries can be negative")


@dataclass(frozen=True)
class Courier:
    """Delivers changes to a ``sink`` whose current rows can be read from ``target``."""

    target: SheetTarget
    sink: Sink
    outbox: Outbox
    audit: AuditStore
    pacing: Pacing = Pacing()

    def sync_range(
        self,
        sources: list[BranchSource],
        read_views: ViewReader,
        options: SyncOptions = SyncOptions(),
    ) -> RangeSyncResult:
        """Resume any pending delivery, then plan a range sync and deliver its changes."""
        if options.dry_run or options.reset_mark:
            raise ValueError("a delivery takes no option but its dates")
        date_range = DateRange.until_today(options.start_date, options.end_date)
        with self.target.exclusively(), audited_run(
            self.audit, PROCESS, PURPOSE
        ) as run:
            self._deliver(self.outbox.unfinished(), run, is_resumed=True)
            source_counts, plan = plan_range(
                run, sources, read_views, date_range, self.target, options
            )
            if plan:
                plan.report_to(self.target)
                self._deliver(
                    self.outbox.put(plan, self.pacing.batch_rows), run, is_resumed=False
                )
        return RangeSyncResult(date_range, source_counts, plan, run.report())

    def resume(self) -> RunReport:
        """Resume any pending delivery without reading the sources."""
        with self.target.exclusively(), audited_run(
            self.audit, PROCESS, PURPOSE
        ) as run:
            self._deliver(self.outbox.unfinished(), run, is_resumed=True)
        return run.report()

    def _deliver(
        self, delivery: Delivery | None, run: RunRecorder, *, is_resumed: bool
    ) -> None:
        if not (delivery and (pending_seqs := delivery.open_batches())):
            return
        run.info(
            f"Delivery {delivery.delivery_id}, batches {pending_seqs[0]} to {pending_seqs[-1]}"
        )
        try:
            for batch in delivery.start_run(self.target if is_resumed else None):
                self._send(batch, run)
                delivery.acknowledge(batch)
                run.add_metric("batches_delivered")
                run.add_metric("rows_delivered", batch.n_rows)
                if batch.seq < pending_seqs[-1]:
                    time.sleep(self.pacing.pause_seconds)
        finally:
            self.target.flush()

    def _send(self, batch: Batch, run: RunRecorder) -> None:
        n_retries = 0
        while not is_success_status(status := self.sink.send(batch)):
            error_message = f"{batch.action} batch {batch.batch_no} of {batch.n_batches} got {status}"
            if not is_retryable_status(status) or n_retries == self.pacing.max_retries:
                raise DeliveryError(f"{error_message} after {n_retries} retries")
            backoff_seconds = self.pacing.pause_seconds * 2**n_retries
            log.warning("%s; trying again in %.1f s", error_message, backoff_seconds)
            time.sleep(backoff_seconds)
            n_retries += 1
            run.add_metric("retries")

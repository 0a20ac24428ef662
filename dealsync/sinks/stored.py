"""A sink that writes to a stored sheet and journals every send, with no server required."""

import uuid
from collections.abc import Callable
from dataclasses import asdict, replace
from datetime import UTC, datetime
from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, max_by, struct

from dealsync.plans.sheet import SheetSize
from dealsync.plans.sync import INSERT
from dealsync.sinks.batches import Batch, is_success_status
from dealsync.storage.send_journal import (
    SENDS_TABLE,
    WRITES_TABLE,
    SendRecord,
    batch_path,
)
from dealsync.storage.target import SheetTarget


class JournaledSink:
    """Applies and logs each batch with a single entry in the journal of ``target``.

    With ``forward``, the sheet mirrors a downstream system. Each batch is forwarded first and
    applied only once acknowledged, so the next plan is computed against that system's actual state.
    """

    def __init__(
        self, target: SheetTarget, forward: Callable[[Batch], int] | None = None
    ) -> None:
        self.target = target
        self._forward = forward

    def send(self, batch: Batch) -> int:
        """See ``Sink``. Inserts at row positions taken since planning return 409 Conflict."""
        journal = self.target.journal
        if not (
            batch.stored_in and journal.open_page().has_room_for(batch.delivery_id)
        ):
            self.target.flush()
        size = self.target.size()
        if journal.has_applied(batch.delivery_id, batch.seq):
            self._log(batch, HTTPStatus.OK, size, applied=False)
            return HTTPStatus.OK
        if is_success_status(status := self._answer(batch, size)):
            self._apply(
                batch,
                status,
                size.grown_by(batch.n_rows if batch.action == INSERT else 0),
            )
        else:
            self._log(batch, status, size, applied=False)
        return status

    def traced_rows(self) -> DataFrame:
        """Return the sheet with each row's write count and the batch and run that last wrote it.

        ``n_sends`` counts all send attempts for that batch, including rejected ones.
        """
        store = self.target.store
        batch_keys = ["delivery_id", "batch_seq"]
        page = self.target.journal.open_page()
        sends_df = store.read(SENDS_TABLE).unionByName(page.sends())
        send_counts_df = sends_df.groupBy(batch_keys).agg(
            count("*").cast("int").alias("n_sends")
        )
        last_write = max_by(struct("batch_seq", "run_no", "n_sends"), "written_at")
        lineage_df = (
            store.read(WRITES_TABLE)
            .unionByName(page.writes())
            .join(send_counts_df, batch_keys)
            .groupBy("sheet_row")
            .agg(count("*").cast("int").alias("n_writes"), last_write.alias("last"))
            .select("sheet_row", "n_writes", "last.*")
        )
        return (
            self.target.read()
            .join(lineage_df, "sheet_row", "left")
            .fillna(0, ["n_writes"])
        )

    def _answer(self, batch: Batch, size: SheetSize) -> int:
        if batch.action == INSERT and _starts_at_or_before(batch, size.last_row):
            return HTTPStatus.CONFLICT
        return self._forward(batch) if self._forward else HTTPStatus.OK

    def _apply(self, batch: Batch, status: int, size: SheetSize) -> None:
        if batch.stored_in:
            self._log(batch, status, size, applied=True)
            return
        dir_uri = self.target.store.folder(f"_received/{uuid.uuid4().hex}").uri
        batch.rows.write.parquet(batch_path(dir_uri, batch.seq))
        self._log(replace(batch, stored_in=dir_uri), status, size, applied=True)
        self.target.flush()

    def _log(self, batch: Batch, status: int, size: SheetSize, applied: bool) -> None:
        send_result = batch.delivery_id, batch.seq, batch.run_no, int(status), applied
        now = datetime.now(UTC).isoformat()
        self.target.journal.add(
            SendRecord(*send_result, now, batch.stored_in, batch.n_rows, asdict(size))
        )


def _starts_at_or_before(batch: Batch, sheet_row: int) -> bool:
    if batch.first_row is None:
        return not batch.rows.where(col("sheet_row") <= sheet_row).isEmpty()
    return batch.first_row <= sheet_row

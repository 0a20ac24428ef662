"""An outbox that persists a sync plan's batches and tracks the sink's acknowledgements."""

import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dealsync.jobs.publish import assign_batches
from dealsync.jobs.sheet_sync import SyncPlan
from dealsync.plans.sync import INSERT, UPDATE, rebase_updates
from dealsync.schema import SHEET_COLUMNS, SHEET_SCHEMA
from dealsync.session import create_small_df
from dealsync.sinks.batches import Batch
from dealsync.storage.folders import HadoopFolder
from dealsync.storage.send_journal import batch_path
from dealsync.storage.store import Table, TableStore
from dealsync.storage.target import SheetTarget

_BATCHES_DIR = "batches"
_BATCHES_SCHEMA = (
    f"{SHEET_SCHEMA}, changes array<struct<field:string,old_value:string,new_value:string>>, "
    "delivery_no bigint"
)
_DELIVERY_TABLE = Table(
    "delivery",
    "delivery_id string, n_updates bigint, n_inserts bigint, batch_rows bigint, last_row bigint",
)


@dataclass(frozen=True)
class Delivery:
    """A plan's batches, stored one per partition directory so each can be read independently.

    Inserts are appended after sheet row ``last_row``, if the outbox recorded it.
    """

    store: TableStore
    delivery_id: str
    n_updates: int
    n_inserts: int
    batch_rows: int
    last_row: int | None

    def open_batches(self) -> range:
        """Return the sequence numbers of the unacknowledged batches, which always come last."""
        seqs = range(
            1, self._n_batches(self.n_updates) + self._n_batches(self.n_inserts) + 1
        )
        ack_dir = self._folder("acknowledged")
        return seqs[
            bisect_left(seqs, True, key=lambda seq: not ack_dir.has(str(seq))) :
        ]

    def start_run(self, target: SheetTarget | None = None) -> Iterator[Batch]:
        """Register a new run and return the pending batches in order.

        An update overwrites the entire row. If ``target`` is given, pending updates are rebased on
        it with a single lookup, so they don't revert user edits or syncs made since planning.
        """
        runs_dir = self._folder("runs")
        run_no = len(runs_dir.names()) + 1
        runs_dir.touch(str(run_no))
        pending_seqs = self.open_batches()
        dir_names = {UPDATE: _BATCHES_DIR, INSERT: _BATCHES_DIR}
        if target and pending_seqs.start <= self._n_batches(self.n_updates):
            dir_names[UPDATE] = f"updates-{run_no}"
            planned_df = self._updates_from(pending_seqs.start)
            rebased_df = rebase_updates(planned_df, target.rows_for(planned_df))
            _write_batches(rebased_df, self._folder(dir_names[UPDATE]).path)
        uris_by_action = {
            action: self._folder(name).uri for action, name in dir_names.items()
        }
        return (self._batch(seq, run_no, uris_by_action) for seq in pending_seqs)

    def acknowledge(self, batch: Batch) -> None:
        self._folder("acknowledged").touch(str(batch.seq))

    def _updates_from(self, start_seq: int) -> DataFrame:
        return (
            self.store.spark.read.schema(_BATCHES_SCHEMA)
            .parquet(self._folder(_BATCHES_DIR).path)
            .withColumn("item_no", col("_metadata.row_index"))
            .where(
                col("delivery_no").between(start_seq, self._n_batches(self.n_updates))
            )
        )

    def _batch(self, seq: int, run_no: int, uris_by_action: Mapping[str, str]) -> Batch:
        action = UPDATE
        batch_no = seq
        total_rows = self.n_updates
        if seq > (n_update_batches := self._n_batches(self.n_updates)):
            action = INSERT
            batch_no = seq - n_update_batches
            total_rows = self.n_inserts
        offset = (batch_no - 1) * self.batch_rows
        n_rows = min(self.batch_rows, total_rows - offset)
        dir_uri = uris_by_action[action]
        batch_df = self.store.spark.read.schema(SHEET_SCHEMA).parquet(
            batch_path(dir_uri, seq)
        )
        has_insert_position = action == INSERT and self.last_row is not None
        first_row = self.last_row + offset + 1 if has_insert_position else None
        batch_info = action, batch_no, self._n_batches(total_rows)
        return Batch(
            self.delivery_id,
            seq,
            run_no,
            *batch_info,
            n_rows,
            batch_df,
            dir_uri,
            first_row,
        )

    def _n_batches(self, n_rows: int) -> int:
        return -(-n_rows // self.batch_rows)

    def _folder(self, name: str) -> HadoopFolder:
        return self.store.folder(f"{self.delivery_id}/{name}")


class Outbox:
    """Holds one delivery at a time, until the sink has acknowledged all of its batches."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = TableStore(spark, path)

    def put(self, plan: SyncPlan, batch_rows: int) -> Delivery:
        """Store a plan's batches atomically. Raise if the previous delivery is unfinished."""
        if unfinished := self.unfinished():
            raise RuntimeError(f"the delivery {unfinished.delivery_id} is not finished")
        metadata = {
            "delivery_id": uuid.uuid4().hex,
            "n_updates": plan.count(UPDATE),
            "n_inserts": plan.count(INSERT),
            "batch_rows": batch_rows,
            "last_row": plan.sheet.last_row,
        }
        path = f"{self._store.path}/{metadata['delivery_id']}/{_BATCHES_DIR}"
        _write_batches(assign_batches(plan, batch_rows), path)
        metadata_df = create_small_df(
            self._store.spark, [metadata], _DELIVERY_TABLE.schema
        )
        self._store.commit(self._store.replace(_DELIVERY_TABLE, metadata_df))
        return Delivery(self._store, **metadata)

    def unfinished(self) -> Delivery | None:
        """Return the delivery that still has pending batches, if any."""
        metadata = (
            self._store.holds(_DELIVERY_TABLE)
            and self._store.read(_DELIVERY_TABLE).first()
        )
        delivery = metadata and Delivery(self._store, *metadata)
        return delivery if delivery and delivery.open_batches() else None

    def abandon(self) -> None:
        """Discard the pending batches. The next sync detects their changes again."""
        self._store.commit(self._store.replace(_DELIVERY_TABLE))


def _write_batches(df: DataFrame, path: str) -> None:
    (
        df.repartition("delivery_no")
        .sortWithinPartitions("delivery_no", "item_no")
        .select("delivery_no", "sheet_row", *SHEET_COLUMNS, "changes")
        .write.partitionBy("delivery_no")
        .parquet(path)
    )

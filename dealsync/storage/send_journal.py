"""Journal of the batches sent to a stored sheet since its tables were last written.

Each send is recorded as one small file, so it is atomic and needs no Spark job. For an applied
batch, the file references the stored rows, which are part of the sheet from then on. Sends are
grouped into numbered pages. A page is closed by the commit that copies its rows and log into the
tables.
"""

import json
from collections import defaultdict
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from dealsync.schema import SHEET_SCHEMA
from dealsync.session import create_small_df
from dealsync.storage.store import Table, TableStore, TableWrite

SENDS_TABLE = Table(
    "sends",
    "delivery_id string, batch_seq bigint, run_no int, status int, applied boolean",
)
WRITES_TABLE = Table(
    "writes",
    "sheet_row bigint, delivery_id string, batch_seq bigint, run_no int, written_at timestamp",
)

# Maximum sends per page, which bounds the file listing needed to read the sheet.
SENDS_PER_PAGE = 1_000

_BATCHES_SCHEMA = f"{SHEET_SCHEMA}, delivery_no bigint"


class SendRecord(NamedTuple):
    """The response to a batch of ``n_rows`` rows, with the resulting ``sheet_size``."""

    delivery_id: str
    batch_seq: int
    run_no: int
    status: int
    applied: bool
    written_at: str
    stored_in: str | None
    n_rows: int
    sheet_size: dict[str, int]


@dataclass(frozen=True)
class JournalPage:
    """A page of sends from a single delivery, so no two of them write the same sheet row."""

    store: TableStore
    number: int
    entries: tuple[SendRecord, ...] = ()

    @property
    def label(self) -> str:
        """The label of the commit that closes the page."""
        return f"sends-{self.number}"

    @property
    def next_file(self) -> str:
        return f"{self.number:09d}/{len(self.entries)}"

    @property
    def n_rows(self) -> int:
        return sum(send.n_rows for send in self.entries if send.applied)

    def has_room_for(self, delivery_id: str) -> bool:
        is_same_delivery = all(send.delivery_id == delivery_id for send in self.entries)
        return is_same_delivery and len(self.entries) < SENDS_PER_PAGE

    def rows(self) -> DataFrame:
        """Return the rows of the applied batches."""
        return self._batches().drop("delivery_no")

    def sends(self) -> DataFrame:
        """Return this page's rows for ``SENDS_TABLE``."""
        return self._log().drop("written_at")

    def writes(self) -> DataFrame:
        """Return this page's rows for ``WRITES_TABLE``."""
        positions = self._batches().select(
            "sheet_row", col("delivery_no").alias("batch_seq")
        )
        return positions.join(
            broadcast(self._log().where("applied")), "batch_seq"
        ).select("sheet_row", "delivery_id", "batch_seq", "run_no", "written_at")

    def log_writes(self) -> list[TableWrite]:
        return [
            self.store.append(SENDS_TABLE, self.sends()),
            self.store.append(WRITES_TABLE, self.writes()),
        ]

    def _log(self) -> DataFrame:
        records = (send._asdict() for send in self.entries)
        return create_small_df(
            self.store.spark, records, f"{SENDS_TABLE.schema}, written_at timestamp"
        )

    def _batches(self) -> DataFrame:
        spark = self.store.spark
        paths_by_folder = defaultdict(list)
        for send in self.entries:
            if send.applied:
                paths_by_folder[send.stored_in].append(
                    batch_path(send.stored_in, send.batch_seq)
                )
        scans = [
            spark.read.schema(_BATCHES_SCHEMA)
            .option("basePath", folder)
            .parquet(*paths)
            for folder, paths in paths_by_folder.items()
        ]
        return reduce(
            DataFrame.unionByName,
            scans or [create_small_df(spark, [], _BATCHES_SCHEMA)],
        )


class SendJournal:
    """The send journal of one store. Writers must hold the store's exclusive lock."""

    def __init__(self, store: TableStore) -> None:
        self._store = store
        self._folder = store.folder("_sends")
        self._page = JournalPage(
            store, max(map(int, self._folder.names("[0-9]*")), default=1)
        )
        self._logged: dict[tuple[int, str], set[int]] = {}

    def open_page(self) -> JournalPage:
        """Refresh and return the open page, reading only send files that are not yet cached."""
        page = self._page
        while self._store.has_committed(page.label):
            page = JournalPage(self._store, page.number + 1)
        while self._folder.has(page.next_file):
            send = SendRecord(**json.loads(self._folder.read_text(page.next_file)))
            page = replace(page, entries=(*page.entries, send))
        self._page = page
        return page

    def add(self, send: SendRecord) -> None:
        page = self.open_page()
        self._folder.write_text(page.next_file, json.dumps(send._asdict()))
        self._page = replace(page, entries=(*page.entries, send))

    def has_applied(self, delivery_id: str, batch_seq: int) -> bool:
        page = self.open_page()
        if (cache_key := (page.number, delivery_id)) not in self._logged:
            self._logged = {cache_key: self._in_closed_pages(delivery_id)}
        applied_batches = (
            (send.delivery_id, send.batch_seq) for send in page.entries if send.applied
        )
        return (
            batch_seq in self._logged[cache_key]
            or (delivery_id, batch_seq) in applied_batches
        )

    def _in_closed_pages(self, delivery_id: str) -> set[int]:
        if not self._store.holds(SENDS_TABLE):
            return set()
        sends = self._store.read(SENDS_TABLE).where(col("delivery_id") == delivery_id)
        return {seq for (seq,) in sends.where("applied").select("batch_seq").collect()}


def batch_path(base_path: str, batch_seq: int) -> str:
    """Return the path of a batch's partition directory under ``base_path``."""
    return f"{base_path}/delivery_no={batch_seq}"

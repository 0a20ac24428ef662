"""Storage for the follow-up sheet and the high-water mark of its source feed."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dealsync.functions.cells import deal_id, raw_deal_id
from dealsync.operators.broadcasting import KEY_BYTES, fits_broadcast
from dealsync.plans.sheet import SheetSize, compute_sheet_size, filter_complete_keys
from dealsync.plans.sheet_header import conform_sheet
from dealsync.schema import DEAL_KEY_COLUMNS, SHEET_SCHEMA
from dealsync.session import create_small_df
from dealsync.storage.key_index import with_few_keys
from dealsync.storage.send_journal import SendJournal
from dealsync.storage.store import Table, TableStore, TableWrite, upsert_rows

_SIZE_TABLE = Table("size", "n_rows bigint, last_row bigint, hidden_rows bigint")
_WATERMARK_TABLE = Table("mark", "last_id bigint")

# A key lookup beats a full scan while the deal count is below this fraction of the sheet's rows.
_LOOKUP_FRACTION = 0.5

# Below this row count, joining an unindexed sheet directly is faster than prefiltering it by key.
_SEARCH_ROW_LIMIT = 100_000


class SheetTarget:
    """The sheet as a table keyed by row position. Before its first write it is ``origin`` or empty.

    Rows are stored with their deal id and sorted by it, so that a sync can do selective lookups.
    Reads include the batches that ``journal`` records as applied.
    """

    def __init__(
        self, spark: SparkSession, path: str, origin: DataFrame | None = None
    ) -> None:
        self.store = TableStore(spark, path)
        self._origin = origin

    @cached_property
    def table(self) -> Table:
        """The table definition, built lazily so that schema errors occur inside the audited run."""
        origin = (
            None if self._origin is None else _with_deal_id(conform_sheet(self._origin))
        )
        return Table(
            "sheet", f"{SHEET_SCHEMA}, deal string", ("sheet_row",), origin, "deal"
        )

    @cached_property
    def journal(self) -> SendJournal:
        return SendJournal(self.store)

    def read(self) -> DataFrame:
        return self._rows().drop("deal")

    def rows_for(
        self,
        deals_df: DataFrame,
        n_deals: int | None = None,
        all_versions: bool = False,
    ) -> DataFrame:
        """Return a superset of the rows that match a complete deal key in ``deals_df``.

        For a large sheet, the result has few extra rows. ``n_deals`` is the row count of
        ``deals_df``, if known. With ``all_versions``, the result may include superseded rows, as in
        ``TableStore.read``; ``plan_sync`` ignores them.
        """

        def count_deals() -> int:
            return deals_df.count() if n_deals is None else n_deals

        if self.store.is_indexed(self.table):
            use_lookup = count_deals() < _LOOKUP_FRACTION * self.size().n_rows
            return self._rows(
                _select_deal_ids(deals_df) if use_lookup else None, all_versions
            ).drop("deal")
        sheet_df = self._rows(all_versions=all_versions)
        # A stored sheet without an index is too small to justify an extra pass to count the deals.
        can_prefilter = n_deals is not None or not self.store.holds(self.table)
        if can_prefilter and (n_rows := self.size().n_rows) >= _SEARCH_ROW_LIMIT:
            n_keys, spark = count_deals(), self.store.spark
            if n_keys < _LOOKUP_FRACTION * n_rows and fits_broadcast(
                spark, n_keys * KEY_BYTES
            ):
                sheet_df = with_few_keys(
                    sheet_df, "deal", _select_deal_ids(deals_df).toDF("key")
                )
        return sheet_df.drop("deal")

    def find(self, deals_df: DataFrame) -> DataFrame:
        """Return exactly the rows, hidden or not, that match a complete key in ``deals_df``."""
        deal_ids_df = _select_deal_ids(deals_df).distinct()
        return (
            self._rows(deal_ids_df).join(deal_ids_df, "deal", "left_semi").drop("deal")
        )

    def size(self) -> SheetSize:
        """Return the sheet size. Every write stores it, so only the first run has to count rows."""
        if entries := self.journal.open_page().entries:
            return SheetSize(**entries[-1].sheet_size)
        if self.store.holds(_SIZE_TABLE):
            return SheetSize(*self.store.read(_SIZE_TABLE).first())
        return (
            compute_sheet_size(self.read())
            if self.store.holds(self.table)
            else self._origin_size
        )

    def write(
        self,
        df: DataFrame,
        n_rows: int,
        size: SheetSize,
        *report_writes: TableWrite,
        label: str = "job",
    ) -> None:
        """Upsert ``n_rows`` complete rows by position and record the resulting sheet ``size``.

        The deal at a position must not change. ``report_writes`` are included in the same commit,
        which is tagged with ``label``.
        """
        self.flush()
        self._commit(df, n_rows, size, report_writes, label)

    def flush(self) -> None:
        """Flush the journal's batches and log to the tables. The sheet's contents do not change."""
        if (page := self.journal.open_page()).entries:
            self._commit(
                page.rows(), page.n_rows, self.size(), page.log_writes(), page.label
            )

    def exclusively(self, wait_seconds: float = 0.0) -> AbstractContextManager[None]:
        """Lock the sheet against concurrent runs, or raise ``AlreadyRunningError``."""
        return self.store.exclusively(wait_seconds)

    @cached_property
    def _origin_size(self) -> SheetSize:
        return compute_sheet_size(self.read())

    def _rows(
        self, deal_ids_df: DataFrame | None = None, all_versions: bool = False
    ) -> DataFrame:
        """Return all rows with their ``deal`` column, or at least those in ``deal_ids_df``."""
        # Read the journal first, so that a concurrent flush cannot cause a batch to be missed.
        page = self.journal.open_page()
        all_versions = all_versions and not page.n_rows
        if deal_ids_df is None:
            df = self.store.read(self.table, all_versions)
        else:
            df = self.store.look_up(self.table, deal_ids_df, all_versions)
        return (
            upsert_rows(df, _with_deal_id(page.rows()), self.table.key)
            if page.n_rows
            else df
        )

    def _commit(
        self,
        df: DataFrame,
        n_rows: int,
        size: SheetSize,
        report_writes: Sequence[TableWrite],
        label: str,
    ) -> None:
        writes = list(report_writes)
        if n_rows or not self.store.holds(self.table):
            writes += [
                self.store.upsert(self.table, _with_deal_id(df), n_rows),
                self._resize(size),
            ]
        self.store.commit(*writes, label=label)

    def _resize(self, size: SheetSize) -> TableWrite:
        size_df = create_small_df(self.store.spark, [asdict(size)], _SIZE_TABLE.schema)
        return self.store.replace(_SIZE_TABLE, size_df)


class HighWaterMark:
    """The maximum staging id synced to the target, or 0 before the first run."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = TableStore(spark, path)

    def read(self) -> int:
        row = self._store.read(_WATERMARK_TABLE).first()
        return row.last_id if row else 0

    def write(self, last_id: int) -> None:
        watermark_df = create_small_df(
            self._store.spark, [{"last_id": last_id}], _WATERMARK_TABLE.schema
        )
        self._store.commit(self._store.replace(_WATERMARK_TABLE, watermark_df))


def _with_deal_id(df: DataFrame) -> DataFrame:
    return df.withColumn("deal", raw_deal_id())


def _select_deal_ids(deals_df: DataFrame) -> DataFrame:
    return filter_complete_keys(deals_df.select(*DEAL_KEY_COLUMNS)).select(
        deal_id().alias("deal")
    )

"""Write-ahead journal for loads into tables that don't support atomic writes.

A failed load leaves such a table with rows from only some of its tasks. The journal records the id
after which the table may have gaps, and retains the rows needed to backfill them.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from dealsync.schema import LEGACY_COLUMNS, STAGING_SCHEMA
from dealsync.session import create_small_df
from dealsync.storage.store import Table, TableStore

_PENDING_LOAD_TABLE = Table("open_load", "after_id bigint, replaces boolean")
_PENDING_ROWS_TABLE = Table("open_rows", STAGING_SCHEMA)


@dataclass(frozen=True)
class StagingLoad:
    """Typed ``rows`` with 1-based ids that are appended after ``after_id`` or replace the table."""

    rows: DataFrame
    after_id: int
    replaces: bool

    def numbered(self, id_column: str) -> DataFrame:
        """Return the rows with their target table ids, offset by ``after_id``."""
        return self.rows.select(
            (col("id") + self.after_id).alias(id_column), *LEGACY_COLUMNS
        )

    def consists_of(self, df: DataFrame) -> bool:
        """Return whether ``df`` has exactly this load's rows, in the same id order."""
        return self.rows.exceptAll(df).isEmpty() and self.rows.count() == df.count()


class LoadJournal:
    """Tracks one pending load, from before its first row is written until after its last."""

    def __init__(self, store: TableStore) -> None:
        self._store = store

    def open(self, load: StagingLoad) -> StagingLoad:
        """Record a pending load, replacing any other, and return it backed by the stored rows."""
        store = self._store
        metadata = {"after_id": load.after_id, "replaces": load.replaces}
        store.commit(
            store.replace(
                _PENDING_ROWS_TABLE, load.rows.to(StructType.fromDDL(STAGING_SCHEMA))
            ),
            store.replace(
                _PENDING_LOAD_TABLE,
                create_small_df(store.spark, [metadata], _PENDING_LOAD_TABLE.schema),
            ),
        )
        return StagingLoad(store.read(_PENDING_ROWS_TABLE), **metadata)

    def close(self) -> None:
        """Mark the pending load as fully written to the target table."""
        self._store.commit(self._store.replace(_PENDING_LOAD_TABLE))

    def unfinished(self) -> StagingLoad | None:
        """Return the load that was opened but not closed, if any."""
        metadata = (
            self._store.holds(_PENDING_LOAD_TABLE)
            and self._store.read(_PENDING_LOAD_TABLE).first()
        )
        return (
            StagingLoad(self._store.read(_PENDING_ROWS_TABLE), *metadata)
            if metadata
            else None
        )

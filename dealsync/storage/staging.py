"""Storage backends for the typed staging table: a folder, the Spark catalog or a JDBC database."""

import json
import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import StructType

from dealsync.schema import LEGACY_COLUMNS, STAGING_SCHEMA
from dealsync.session import checkpoint, create_small_df
from dealsync.sources.database import DatabaseTable
from dealsync.sources.staging import find_watermark_column, cast_to_staging_types
from dealsync.storage.load_journal import StagingLoad, LoadJournal
from dealsync.storage.store import Table, TableStore

log = logging.getLogger(__name__)

# How long a load or a sync waits for an in-progress load to release the lock.
LOCK_TIMEOUT_SECONDS = 3600.0

_STAGING_TABLE = Table("staging", STAGING_SCHEMA, sorted_by="id", ascending=True)
_LOADS_TABLE = Table("loads", "n_rows bigint, first_id bigint, last_id bigint")


class MissingTableError(LookupError):
    """Raised when the staging table has not been created by a load yet."""


@dataclass(frozen=True)
class StagingStats:
    """Staging table statistics, captured while no load was running. An empty table has ids of 0.

    If ``has_unfinished_load`` is set, ``last_id`` is the maximum id before that load.
    """

    name: str
    columns: tuple[str, ...]
    n_rows: int
    first_id: int
    last_id: int
    has_unfinished_load: bool = False

    def __str__(self) -> str:
        return f"Table {self.name} exists, with {self.n_rows} rows of {', '.join(self.columns)}"

    @property
    def warning(self) -> str | None:
        """A warning for the operator if a load is unfinished, otherwise ``None``."""
        if not self.has_unfinished_load:
            return None
        return f"A load of {self.name} is unfinished; the ids above {self.last_id} wait for it"

    def warning_at(self, watermark: int) -> str | None:
        """Return the warning, if any, for a sync that starts at ``watermark``.

        A watermark above the maximum id predates a reset and makes the sync skip every row.
        """
        if self.has_unfinished_load or not self.n_rows or watermark <= self.last_id:
            return self.warning
        return f"The mark {watermark} hides all {self.n_rows} rows of {self.name}; reset it to sync them"


class Staging(ABC):
    """An append-only table, truncated on reset. A lease under ``path`` serializes its jobs.

    A load that cannot be written atomically first goes to a write-ahead journal under ``path``. If
    it fails, syncs ignore its rows until it completes, so the watermark never skips a missing id.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None) -> None:
        self.spark = spark
        self.name = name or path
        self._store = TableStore(spark, path)
        self._journal = LoadJournal(self._store)

    @abstractmethod
    def exists(self) -> bool:
        """Return whether a load or a reset has created the table."""

    def read(self) -> DataFrame:
        """Return all rows, or raise ``MissingTableError`` if the table does not exist."""
        if not self.exists():
            raise MissingTableError(
                f"there is no staging table {self.name}; a load creates it"
            )
        return self._scan()

    def describe(self) -> StagingStats:
        """Return the table's columns, row count and id range, or raise ``MissingTableError``."""
        with self._store.exclusively(LOCK_TIMEOUT_SECONDS):
            stats = self._facts()
            load = self._journal.unfinished()
        return (
            replace(stats, last_id=load.after_id, has_unfinished_load=True)
            if load
            else stats
        )

    def read_above(self, watermark: int, stats: StagingStats) -> DataFrame:
        """Return the rows above ``watermark``, limited to the id range in ``stats``.

        A load that started after ``stats`` was captured may expose higher ids before lower ones.
        Advancing the watermark to those ids would skip the remaining rows.
        """
        df = self._scan_ids(max(watermark + 1, stats.first_id), stats.last_id)
        return df.where(
            col(find_watermark_column(df)).between(watermark + 1, stats.last_id)
        )

    def read_complete(self) -> DataFrame:
        """Return the rows of all completed loads, so no deal is missing an earlier version."""
        stats = self.describe()
        if stats.warning:
            log.warning("%s", stats.warning)
        return self.read_above(stats.first_id - 1, stats)

    def reset(self) -> None:
        """Truncate or create the table, so that ids restart at 1."""
        empty_df = create_small_df(self.spark, [], STAGING_SCHEMA)
        self.insert(empty_df.withColumnRenamed("id", "seq"), reset=True)

    def load(self, rows: DataFrame, reset: bool = False) -> None:
        """Cast the cleaned string columns of ``rows`` to the staging types and insert them."""
        self.insert(cast_to_staging_types(rows), reset)

    def insert(self, rows: DataFrame, reset: bool = False) -> None:
        """Append typed rows after the maximum id, or overwrite the table if ``reset`` is set.

        ``seq`` must number the rows from 1. The table is created if missing. An unfinished load is
        completed first, or discarded on reset. If that load contains exactly these rows, this call
        is treated as a retry and inserts nothing more.
        """
        rows = rows.select(col("seq").alias("id"), *LEGACY_COLUMNS)
        with self._store.exclusively(LOCK_TIMEOUT_SECONDS):
            unfinished_load = self._journal.unfinished()
            if unfinished_load and not reset:
                self._finish(unfinished_load)
                if unfinished_load.consists_of(rows):
                    return
            overwrite = reset or not self.exists()
            load = StagingLoad(
                rows, 0 if overwrite else self._facts().last_id, overwrite
            )
            if self._is_atomic(load) and not unfinished_load:
                self._write(load)
            else:
                self._write(self._journal.open(load))
                self._journal.close()

    def resume(self) -> bool:
        """Complete an interrupted load using only the journal. Return whether there was one."""
        with self._store.exclusively(LOCK_TIMEOUT_SECONDS):
            if load := self._journal.unfinished():
                self._finish(load)
        return load is not None

    def _write(self, load: StagingLoad) -> None:
        write = self._replace if load.replaces else self._append
        write(
            load.numbered(
                find_watermark_column(self._scan()) if self.exists() else "id"
            )
        )

    def _finish(self, load: StagingLoad) -> None:
        if load.replaces:
            self._write(load)
        else:
            self._fill_gaps(load, find_watermark_column(self.read()))
        self._journal.close()

    def _fill_gaps(self, load: StagingLoad, id_column: str) -> None:
        """Append the load's missing rows, checkpointing them before the table changes."""
        existing_ids_df = self.read_above(load.after_id, self._facts()).select(
            id_column
        )
        self._append(
            checkpoint(
                load.numbered(id_column).join(existing_ids_df, id_column, "left_anti")
            )
        )

    def _facts(self) -> StagingStats:
        df = self.read()
        id_stats = (
            int(value or 0) for value in self._count_and_ids(find_watermark_column(df))
        )
        return StagingStats(self.name, tuple(df.columns), *id_stats)

    def _count_and_ids(self, id_column: str) -> tuple[int, int | None, int | None]:
        return _compute_id_stats(self._scan(), id_column).first()

    def _scan_ids(self, first_id: int, last_id: int) -> DataFrame:
        """Return a scan optimized for reading the ids from ``first_id`` to ``last_id``."""
        return self._scan()

    @abstractmethod
    def _is_atomic(self, load: StagingLoad) -> bool:
        """Return whether the backend can write this load atomically."""

    @abstractmethod
    def _scan(self) -> DataFrame: ...

    @abstractmethod
    def _append(self, rows: DataFrame) -> None: ...

    @abstractmethod
    def _replace(self, rows: DataFrame) -> None: ...


class FolderStagingTable(Staging):
    """A staging table stored in the folder ``path``. Every load is atomic.

    Row counts are stored with the data and files are indexed by id, so a sync reads only new files.
    """

    def exists(self) -> bool:
        return self._store.holds(_STAGING_TABLE)

    def _is_atomic(self, load: StagingLoad) -> bool:
        return True

    def _count_and_ids(self, id_column: str) -> tuple[int, int | None, int | None]:
        loads_df = self._store.read(self._loads())
        return loads_df.agg(
            F.sum("n_rows"), F.min("first_id"), F.max("last_id")
        ).first()

    def _scan(self) -> DataFrame:
        return self._store.read(_STAGING_TABLE)

    def _scan_ids(self, first_id: int, last_id: int) -> DataFrame:
        return self._store.read_range(_STAGING_TABLE, first_id, last_id)

    def _append(self, rows: DataFrame) -> None:
        store = self._store
        store.commit(
            store.append(_STAGING_TABLE, rows),
            store.append(self._loads(), _compute_id_stats(rows)),
        )

    def _replace(self, rows: DataFrame) -> None:
        store = self._store
        store.commit(
            store.replace(_STAGING_TABLE, rows),
            store.replace(_LOADS_TABLE, _compute_id_stats(rows)),
        )

    def _loads(self) -> Table:
        """Return the per-load statistics table. Rows stored without it count as a single load."""
        has_stats = self._store.holds(_LOADS_TABLE)
        return (
            _LOADS_TABLE
            if has_stats
            else replace(_LOADS_TABLE, origin=_compute_id_stats(self._scan()))
        )


class CatalogStagingTable(Staging):
    """A staging table stored under ``path`` and registered in the catalog as ``name`` for SQL use.

    A reset points the table at a new folder and deletes nothing. The current folder is recorded
    under ``path``, so a session with an in-memory catalog can find an earlier session's table.
    """

    def exists(self) -> bool:
        self._register()
        return self.spark.catalog.tableExists(self.name)

    def unregister(self) -> None:
        """Drop the catalog entry if the table's data is under ``path``. The data is kept."""
        if self._current_folder():
            self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(?)", [self.name])

    def _is_atomic(self, load: StagingLoad) -> bool:
        return load.replaces

    def _fill_gaps(self, load: StagingLoad, id_column: str) -> None:
        """Rewrite to a new folder, as another append would also commit the failed one's files."""
        pre_load_df = self._scan().where(
            ~coalesce(col(id_column) > load.after_id, lit(False))
        )
        self._replace(
            pre_load_df.unionByName(load.numbered(id_column).to(pre_load_df.schema))
        )

    def _scan(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def _append(self, rows: DataFrame) -> None:
        rows.to(self._scan().schema).write.insertInto(self.name)

    def _replace(self, rows: DataFrame) -> None:
        versions = self._store.folder("_versions")
        folder = f"{len(versions.names()) + 1:06d}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self._store.path}/{folder}")
        versions.touch(folder)
        self._register()

    def _register(self) -> None:
        if not (folder := self._current_folder()):
            return
        location = self._store.folder(folder).uri
        if not self.spark.catalog.tableExists(self.name):
            schema = StructType.fromDDL(STAGING_SCHEMA)
            self.spark.catalog.createTable(self.name, location, "parquet", schema)
        elif not self._location().endswith(folder):
            self.spark.sql(
                "ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [self.name, location]
            )

    def _current_folder(self) -> str | None:
        return max(self._store.folder("_versions").names(), default=None)

    def _location(self) -> str:
        metadata_df = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(?) AS JSON", [self.name]
        )
        return json.loads(metadata_df.collect()[0][0])["location"]


class JdbcStagingTable(Staging):
    """A staging table stored in the database table named by ``dbtable`` in the JDBC ``options``.

    Row counts are pushed down to the database, and only rows above the watermark are fetched. Each
    write task is one transaction. Add a unique constraint on the id column; otherwise a task that
    is retried just after its commit leaves exact duplicates, which a sync treats as one version.
    """

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str]
    ) -> None:
        self._table = DatabaseTable(spark, options)
        super().__init__(spark, path, self._table.name)

    def exists(self) -> bool:
        return self._table.exists()

    def _is_atomic(self, load: StagingLoad) -> bool:
        return False

    def _count_and_ids(self, id_column: str) -> tuple[int, int | None, int | None]:
        return self._table.ask(
            f"COUNT(*) AS n_rows, MIN({id_column}) AS first_id, MAX({id_column}) AS last_id"
        )

    def _scan(self) -> DataFrame:
        return self._table.scan()

    def _scan_ids(self, first_id: int, last_id: int) -> DataFrame:
        return self._table.scan_in_ranges(
            find_watermark_column(self._scan()), first_id, last_id
        )

    def _append(self, rows: DataFrame) -> None:
        self._table.append(rows)

    def _replace(self, rows: DataFrame) -> None:
        self._table.replace(rows)


def _compute_id_stats(rows: DataFrame, id_column: str = "id") -> DataFrame:
    return rows.agg(count("*"), F.min(id_column), F.max(id_column)).toDF(
        "n_rows", "first_id", "last_id"
    )

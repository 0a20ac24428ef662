"""Parquet tables with atomic commits that do not require a table format.

Every write goes to a new numbered folder of its table and becomes visible only once its commit
marker exists. A job that fails midway leaves the tables unchanged, one commit can span several
tables, and nothing is ever overwritten or deleted.

Write cost is proportional to the changed data. When a table has too many folders, the next write
compacts the newest one with preceding folders that aren't much larger, so the base data is
rewritten only after the changes have grown to half its size.

Lookup cost is proportional to the matched data. Sorted tables are stored in files of bounded size,
and their large folders have an index of each file's key range.
"""

import math
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from dealsync.operators.broadcasting import KEY_BYTES, fits_broadcast
from dealsync.operators.latest import keep_latest
from dealsync.schema import WRITE_NO_COLUMN
from dealsync.session import run_concurrently, create_small_df
from dealsync.storage.folders import HadoopFolder
from dealsync.storage.key_index import KeyIndex
from dealsync.storage.lease import lease

# Maximum number of folders that a reader has to scan.
MAX_LIVE_FOLDERS = 9

# Maximum rows per file of a sorted table, which bounds the data read by a single-key lookup.
ROWS_PER_FILE_KEY = "spark.dealsync.rowsPerFile"
DEFAULT_ROWS_PER_FILE = 250_000

# Folders below this size are not indexed, since a full scan is faster than an index lookup.
INDEX_MIN_BYTES_KEY = "spark.dealsync.indexFromBytes"
DEFAULT_INDEX_MIN_BYTES = 32 << 20

# Writes per bucket directory. Bucketing saves readers from listing a table's entire history.
WRITES_PER_SHELF = 1_000

_BUCKET_DIR_PREFIX = "from-"
_WHOLE, _ADDED, _SINCE = "whole", "added", "since"

# A write folder is named <number>.<mode>.<label>.<commit id>. The mode says which earlier writes
# it supersedes: all, none, or those from a given number onward.
_WRITE_FOLDER_PATTERN = re.compile(
    rf"([0-9]+)\.(?:({_WHOLE})|{_ADDED}|{_SINCE}([0-9]+))\.(.+)\.([0-9a-f]+)"
)


@dataclass(frozen=True)
class Table:
    """A table definition. Tables with a ``key`` accept upserts; the others accept appends.

    ``origin`` supplies the table's contents until the first write copies it, and is never modified.
    Rows are sorted and looked up by ``sorted_by``, which must be immutable for each key, or by
    ``key`` if it is unset. Input to an ``ascending`` table must be presorted and is not shuffled.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    origin: DataFrame | None = None
    sorted_by: str | None = None
    ascending: bool = False

    @property
    def order(self) -> tuple[str, ...]:
        return (self.sorted_by, *self.key) if self.sorted_by else self.key


@dataclass(frozen=True)
class TableWrite:
    """A pending write to one table, to be passed to ``TableStore.commit``."""

    table: Table
    mode: str
    rows: DataFrame


class _WriteFolder(NamedTuple):
    """A write folder, which covers the writes numbered ``since`` through ``number``."""

    name: str
    number: int
    since: int
    marker: str


class TableStore:
    """Reads and writes the tables under one root folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def folder(self, name: str) -> HadoopFolder:
        return HadoopFolder(self.spark, f"{self.path}/{name}")

    def exclusively(self, wait_seconds: float = 0.0) -> AbstractContextManager[None]:
        """Lock out other writers between reading the tables and committing to them."""
        return lease(self.folder("_leases"), wait_seconds)

    def read(self, table: Table, all_versions: bool = False) -> DataFrame:
        """Return a snapshot of the committed table, unaffected by later commits.

        ``all_versions`` skips the merge by key, for callers that group the rows anyway. If there
        are upserts, superseded rows are then retained and each row has a ``WRITE_NO_COLUMN`` value.
        """
        if live_folders := self._live(table):
            layers = [self._scan(table, folder) for folder in live_folders]
            return _merge_layers(layers, table.key, all_versions)
        return self._empty(table) if table.origin is None else table.origin

    def look_up(
        self, table: Table, keys_df: DataFrame, all_versions: bool = False
    ) -> DataFrame:
        """Return a superset of the rows whose leading sort column matches a key in ``keys_df``.

        For an indexed table, only files containing a key are read, and their non-matching rows are
        not shuffled unless there are too many keys to broadcast. If that many keys also match most
        of the files, the whole table is returned. See ``read`` for ``all_versions``.
        """
        if not self.is_indexed(table):
            join_condition = col(table.order[0]) == col("_wanted")
            df = self.read(table, all_versions)
            return df.join(keys_df.toDF("_wanted"), join_condition, "left_semi")
        layers = self._index(table).read(self._live_paths(table), keys_df)
        return _merge_layers(layers, table.key, all_versions)

    def read_range(self, table: Table, low: object, high: object) -> DataFrame:
        """Use the index to read rows whose leading sort column is between ``low`` and ``high``."""
        index = self._index(table)
        layers = [
            index.read_range(folder, low, high) for folder in self._live_paths(table)
        ]
        df = _merge_layers(layers, table.key) if layers else self.read(table)
        return df.where(col(index.column).between(low, high))

    def is_indexed(self, table: Table) -> bool:
        """Return whether any live folder has an index, so that lookups can avoid a full scan."""
        return any(map(self._index(table).location, self._live_paths(table)))

    def index(self, table: Table) -> None:
        """Index every unindexed live folder of a sorted table, regardless of size."""
        index = self._index(table)
        for folder in self._live_paths(table):
            if not index.location(folder):
                index.build(folder)

    def replace(self, table: Table, df: DataFrame | None = None) -> TableWrite:
        """Prepare a write that overwrites the table with ``df``, or truncates it if omitted."""
        return TableWrite(table, _WHOLE, self._empty(table) if df is None else df)

    def append(self, table: Table, df: DataFrame) -> TableWrite:
        """Prepare a write that appends ``df`` to a table without a key."""
        mode, existing_df = self._taken_in(table)
        return TableWrite(
            table, mode, df if existing_df is None else existing_df.unionByName(df)
        )

    def upsert(
        self, table: Table, df: DataFrame, n_rows: int | None = None
    ) -> TableWrite:
        """Prepare a write that upserts ``df``, which must have one row per key.

        For numeric keys, pass the row count ``n_rows`` so that a small key set can be broadcast.
        """
        mode, existing_df = self._taken_in(table)
        if existing_df is None:
            return TableWrite(table, mode, df)
        can_broadcast = n_rows is not None and fits_broadcast(
            self.spark, n_rows * KEY_BYTES
        )
        return TableWrite(
            table, mode, upsert_rows(existing_df, df, table.key, can_broadcast)
        )

    def commit(self, *writes: TableWrite, label: str = "job") -> None:
        """Commit the writes atomically. Pass at most one write per table."""
        commit_id = uuid.uuid4().hex[:12]

        def save(write: TableWrite) -> None:
            table = write.table
            write_number = (
                next((folder.number for folder in self._newest_first(table)), 0) + 1
            )
            bucket_dir = _bucket_dir(write_number - write_number % WRITES_PER_SHELF)
            name = f"{bucket_dir}{write_number:09d}.{write.mode}.{label}.{commit_id}"
            if table.order:
                self._save_sorted(table, name, write.rows)
            else:
                write.rows.write.parquet(self._path(table, name))

        run_concurrently(self.spark, *(partial(save, write) for write in writes))
        self.folder(f"_commits/{label}").touch(commit_id)

    def has_committed(self, label: str) -> bool:
        """Return whether a commit with this label succeeded."""
        return bool(self.folder(f"_commits/{label}").names())

    def holds(self, table: Table) -> bool:
        """Return whether the table has any committed write."""
        return bool(self._live(table))

    def compact(self, table: Table) -> None:
        """Rewrite the whole table, so that readers scan only one folder."""
        with self.exclusively():
            self.commit(self.replace(table, self.read(table)))

    def superseded(self, table: Table) -> list[str]:
        """Return the folders superseded by later writes, which a retention job may delete."""
        live_folders = self._live(table)
        return [
            self._path(table, candidate.name)
            for candidate in self._newest_first(table)
            if any(
                folder.since <= candidate.number < folder.number
                for folder in live_folders
            )
        ]

    def _save_sorted(self, table: Table, name: str, df: DataFrame) -> None:
        path = self._path(table, name)
        conf = self.spark.conf
        rows_per_file = conf.get(ROWS_PER_FILE_KEY, str(DEFAULT_ROWS_PER_FILE))
        partitioned_df = df if table.ascending else df.repartitionByRange(*table.order)
        sorted_df = partitioned_df.sortWithinPartitions(*table.order)
        sorted_df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        index_min_bytes = int(
            conf.get(INDEX_MIN_BYTES_KEY, str(DEFAULT_INDEX_MIN_BYTES))
        )
        if self.folder(table.name).size(name) >= index_min_bytes:
            self._index(table).build(path)

    def _taken_in(self, table: Table) -> tuple[str, DataFrame | None]:
        """Return the mode of the next write and the existing rows it must rewrite, if any."""
        live_folders = self._live(table)
        if not live_folders:
            return _WHOLE, table.origin
        if len(live_folders) < MAX_LIVE_FOLDERS:
            return _ADDED, None
        sizes = [self.folder(table.name).size(folder.name) for folder in live_folders]
        start = len(live_folders) - 1
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        layers = [self._scan(table, folder) for folder in live_folders[start:]]
        return f"{_SINCE}{live_folders[start].since}", _merge_layers(layers, table.key)

    def _live(self, table: Table) -> list[_WriteFolder]:
        """Return the committed write folders that have not been superseded, oldest first."""
        markers = self.folder("_commits")
        live_folders: list[_WriteFolder] = []
        while True:
            candidates = self._newest_first(
                table, live_folders[0].since if live_folders else math.inf
            )
            if not (
                committed := next(
                    (folder for folder in candidates if markers.has(folder.marker)),
                    None,
                )
            ):
                return live_folders
            live_folders.insert(0, committed)

    def _live_paths(self, table: Table) -> list[str]:
        return [self._path(table, folder.name) for folder in self._live(table)]

    def _newest_first(
        self, table: Table, upper_bound: float = math.inf
    ) -> Iterator[_WriteFolder]:
        """Yield the write folders numbered below ``upper_bound``, committed or not, newest first.

        Bucket directories are listed lazily.
        """
        root_names = self.folder(table.name).names() if upper_bound > 1 else []
        bucket_starts = [
            int(name.removeprefix(_BUCKET_DIR_PREFIX))
            for name in root_names
            if name.startswith(_BUCKET_DIR_PREFIX)
        ]
        for bucket_dir in (
            _bucket_dir(start)
            for start in reversed([0, *bucket_starts])
            if start < upper_bound
        ):
            names = (
                self.folder(f"{table.name}/{bucket_dir}").names()
                if bucket_dir
                else root_names
            )
            for match in filter(
                None, map(_WRITE_FOLDER_PATTERN.fullmatch, reversed(names))
            ):
                number, is_overwrite, since, label, commit_id = match.groups()
                if int(number) < upper_bound:
                    first_number = 0 if is_overwrite else int(since or number)
                    yield _WriteFolder(
                        bucket_dir + match.string,
                        int(number),
                        first_number,
                        f"{label}/{commit_id}",
                    )

    def _scan(self, table: Table, folder: _WriteFolder) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(
            self._path(table, folder.name)
        )

    def _path(self, table: Table, name: str) -> str:
        return f"{self.path}/{table.name}/{name}"

    def _index(self, table: Table) -> KeyIndex:
        return KeyIndex(self.spark, table.schema, table.order[0])

    def _empty(self, table: Table) -> DataFrame:
        return create_small_df(self.spark, [], table.schema)


def _bucket_dir(first_number: int) -> str:
    return f"{_BUCKET_DIR_PREFIX}{first_number:09d}/" if first_number else ""


def _merge_layers(
    layers: Sequence[DataFrame], key_columns: Sequence[str], all_versions: bool = False
) -> DataFrame:
    """Union the layers. With key columns, keep each key's latest row unless ``all_versions``."""
    base_df, *upserts = layers
    if not (key_columns and upserts):
        return reduce(DataFrame.unionByName, layers)
    if all_versions:
        return _union_versioned_layers(layers)
    if len(upserts) == 1:
        return upsert_rows(base_df, upserts[0], key_columns)
    latest_df = keep_latest(
        _union_versioned_layers(upserts), key_columns, WRITE_NO_COLUMN
    ).drop(WRITE_NO_COLUMN)
    # Keys taken from plain scans have a known size, so Spark broadcasts them if they are small.
    upsert_keys_df = reduce(
        DataFrame.unionByName, (df.select(*key_columns) for df in upserts)
    )
    return (
        base_df.join(upsert_keys_df, list(key_columns), "left_anti")
        .select(base_df.columns)
        .unionByName(latest_df)
    )


def _union_versioned_layers(layers: Sequence[DataFrame]) -> DataFrame:
    versioned_layers = (
        df.withColumn(WRITE_NO_COLUMN, lit(i)) for i, df in enumerate(layers)
    )
    return reduce(DataFrame.unionByName, versioned_layers)


def upsert_rows(
    base_df: DataFrame,
    updates_df: DataFrame,
    key_columns: Sequence[str],
    can_broadcast: bool = False,
) -> DataFrame:
    """Return ``updates_df`` plus the rows of ``base_df`` that have no matching key in it."""
    keys_df = updates_df.select(*key_columns)
    if can_broadcast and {data_type for _, data_type in keys_df.dtypes} == {"bigint"}:
        keys_df = broadcast(keys_df)
    return (
        base_df.join(keys_df, list(key_columns), "left_anti")
        .select(base_df.columns)
        .unionByName(updates_df)
    )

"""Min/max key index for file pruning in sorted tables.

A folder's index has one row per file with its minimum and maximum key. Files are bounded in size
and hold contiguous key ranges, so a key maps to about one file per folder regardless of folder
size. Only the key column of these candidate files is read to eliminate false positives: files whose
range covers a key they don't contain, such as those written by a sparse upsert.

Keys are matched to file bounds with an interval join, so lookups scale to any number of keys.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from operator import or_
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, xxhash64
from pyspark.sql.types import StructType

from dealsync.operators.broadcasting import KEY_BYTES, fits_broadcast
from dealsync.operators.intervals import values_in_intervals
from dealsync.session import checkpoint_with_metrics, create_small_df
from dealsync.storage.folders import HadoopFolder

# Spark scans ignore this subfolder because of its leading underscore.
_INDEX_DIR = "_index"
_COMPLETE_MARKER = ".complete"

# Maximum number of key range predicates pushed down to a scan for Parquet page skipping.
_MAX_PUSHDOWN_RANGES = 16

# Keys too large to broadcast need a shuffle join, which only pays off up to this fraction of files.
_SHUFFLE_FRACTION = 0.5


class _FileKeyRange(NamedTuple):
    """The minimum and maximum lookup key matched to a file."""

    low: Any
    high: Any
    file_name: str


_KeyRangesByFolder = dict[str, list[_FileKeyRange]]


@dataclass(frozen=True)
class KeyIndex:
    """Builds and queries indexes for Parquet folders with ``schema``, sorted by ``column``."""

    spark: SparkSession
    schema: str
    column: str

    def build(self, folder: str) -> None:
        """Build a folder's index. Failed attempts are never read and don't block retries."""
        attempt_id = uuid.uuid4().hex[:12]
        bounds = _bounds(self._keys_by_file(self._scan([folder])), "file_name")
        bounds.write.parquet(f"{folder}/{_INDEX_DIR}/{attempt_id}")
        HadoopFolder(self.spark, f"{folder}/{_INDEX_DIR}").touch(
            attempt_id + _COMPLETE_MARKER
        )

    def location(self, folder: str) -> str | None:
        """Return the path of the folder's index, or ``None`` if it has no index."""
        markers = HadoopFolder(self.spark, f"{folder}/{_INDEX_DIR}").names(
            f"*{_COMPLETE_MARKER}"
        )
        return (
            f"{folder}/{_INDEX_DIR}/{markers[0].removesuffix(_COMPLETE_MARKER)}"
            if markers
            else None
        )

    def read(self, folders: Sequence[str], keys: DataFrame) -> list[DataFrame]:
        """Return one DataFrame per folder with a superset of the rows matching ``keys``.

        ``keys`` is evaluated only once. Small key sets are broadcast as hashes. Large ones are
        shuffle-joined with the candidate files, unless most files are candidates, in which case all
        rows are returned. Unindexed folders get a full scan; at least one folder must be indexed.
        """
        # Cast to the key column's type, since equal values of different types can hash differently.
        key_type = StructType.fromDDL(self.schema)[self.column].dataType
        distinct_keys = keys.toDF("key").select(col("key").cast(key_type)).distinct()
        keys, (n_keys,) = checkpoint_with_metrics(distinct_keys, n_keys=count("key"))
        index_paths = {
            folder: index_path
            for folder in folders
            if (index_path := self.location(folder))
        }
        bounds = _union_with_folder_tag(
            {f: self.spark.read.parquet(path) for f, path in index_paths.items()}
        )
        key_ranges = _collect_key_ranges(
            values_in_intervals(keys, bounds, "low", "high")
        )
        if fits_broadcast(self.spark, n_keys * KEY_BYTES):
            key_ranges, filter_by_keys = self._holding(key_ranges, keys), with_few_keys
        elif sum(map(len, key_ranges.values())) <= _SHUFFLE_FRACTION * bounds.count():
            filter_by_keys = _filter_by_shuffle_join
        else:
            return [self._scan([path]) for path in folders]
        scans = (
            (
                self._scan_hits(path, key_ranges.get(path, []))
                if path in index_paths
                else self._scan([path])
            )
            for path in folders
        )
        return [filter_by_keys(scan, self.column, keys) for scan in scans]

    def read_range(self, folder: str, low: Any, high: Any) -> DataFrame:
        """Read all rows of the files that may contain a key between ``low`` and ``high``."""
        if not (index_path := self.location(folder)):
            return self._scan([folder])
        overlaps = (col("low") <= high) & (col("high") >= low)
        file_names = (
            self.spark.read.parquet(index_path)
            .where(overlaps)
            .select("file_name")
            .collect()
        )
        return self._scan(f"{folder}/{name}" for (name,) in file_names)

    def _holding(
        self, candidates: _KeyRangesByFolder, keys: DataFrame
    ) -> _KeyRangesByFolder:
        """Prune the candidate files to those whose key column contains one of ``keys``."""
        if not candidates:
            return {}
        file_keys = {
            f: self._keys_by_file(self._scan_hits(f, ranges))
            for f, ranges in candidates.items()
        }
        return _collect_key_ranges(
            with_few_keys(_union_with_folder_tag(file_keys), "key", keys)
        )

    def _scan_hits(self, folder: str, key_ranges: Sequence[_FileKeyRange]) -> DataFrame:
        rows = self._scan(f"{folder}/{key_range.file_name}" for key_range in key_ranges)
        return rows.where(self._near(key_ranges)) if key_ranges else rows

    def _near(self, key_ranges: Sequence[_FileKeyRange]) -> Column:
        groups = batched(
            sorted(key_ranges), -(-len(key_ranges) // _MAX_PUSHDOWN_RANGES)
        )
        key = col(self.column)
        return reduce(
            or_, (key.between(g[0].low, max(r.high for r in g)) for g in groups)
        )

    def _keys_by_file(self, scan: DataFrame) -> DataFrame:
        return scan.select(col(self.column).alias("key"), "_metadata.file_name")

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        if not (paths := list(paths)):
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


def _union_with_folder_tag(dfs_by_folder: Mapping[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.withColumn("folder", lit(folder)) for folder, df in dfs_by_folder.items()
    )
    return reduce(DataFrame.union, tagged_dfs)


def _bounds(keys: DataFrame, *group_columns: str) -> DataFrame:
    return keys.groupBy(*group_columns).agg(
        F.min("key").alias("low"), F.max("key").alias("high")
    )


def _collect_key_ranges(keys: DataFrame) -> _KeyRangesByFolder:
    key_ranges = defaultdict(list)
    for row in _bounds(keys, "folder", "file_name").collect():
        key_ranges[row.folder].append(_FileKeyRange(row.low, row.high, row.file_name))
    return key_ranges


def with_few_keys(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to broadcast hashes of ``keys.key``. Collisions may keep extra rows."""
    key_hashes = broadcast(keys.select(xxhash64("key").alias("_wanted")))
    return rows.join(key_hashes, xxhash64(column) == col("_wanted"), "left_semi")


def _filter_by_shuffle_join(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Sort-merge semi-join. Both sides come directly from a shuffle, so AQE can split hot keys."""
    lookup_keys = keys.toDF("_wanted").hint("merge")
    return rows.join(lookup_keys, col(column) == col("_wanted"), "left_semi")

"""Web archives stored as seekable Zstandard bundles.

Each task groups its WARC records into independent frames and appends a seek table to every file it
writes. An index maps each record id to its bundle, frame and offset within the frame, so reading a
record decompresses only one frame, while the records in a frame still compress together.

The index is a table sorted by record id, so a small lookup reads only a few of its files. Crawls
are appended incrementally, and payloads that are already archived are stored as revisit records.

A bundle is visible only if the index references it. A crawl's index entries are committed
atomically, so orphan files from failed or duplicate task attempts, or aborted crawls, are harmless.

Corruption affects only the frames it occurs in, or the whole bundle if it is in the seek table. The
archive can list the unreadable records and remain usable after dropping them.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    nullif,
    regexp_replace,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealsync.llm.frames import (
    filter_by_keys,
    prepare_lookup,
    set_default_arrow_batch_size,
    checkpoint_and_release_shuffle,
    to_utf8_bytes,
    total,
)
from dealsync.llm.seekable import CorruptBundle, FrameReader, FrameWriter
from dealsync.llm.warc_records import RESPONSE, WARCINFO, Record, iter_records
from dealsync.operators.skew import find_hot_keys
from dealsync.storage.store import Table, TableStore

_COLUMN_TYPES = {
    "record_id": "string",
    "page_id": "bigint",
    "url": "string",
    "record_type": "string",
    "refers_to": "string",
    "date": "string",
    "payload_sha256": "binary",
    "payload_digest": "string",
    "payload_bytes": "bigint",
    "payload": "binary",
    "bundle": "string",
    "frame": "int",
    "offset": "bigint",
    "length": "bigint",
    "problem": "string",
}
_IDENTITY_COLUMNS = ("record_id", "page_id", "url", "record_type", "refers_to")
_CAPTURE_COLUMNS = ("date", "payload_sha256")
_LOCATION_COLUMNS = ("bundle", "frame", "offset", "length")
_INDEX_COLUMNS = _IDENTITY_COLUMNS + _CAPTURE_COLUMNS + _LOCATION_COLUMNS

# Target uncompressed bytes per read task and per output batch.
_TASK_BYTES, _BATCH_BYTES = 128 << 20, 2 << 20

# Label for commits that drop damaged records. It is not a valid crawl name, so it cannot collide.
_REPAIR_SUFFIX = "+repair"

_Row = dict[str, Any]
_PartitionFunc = Callable[[Iterator[_Row]], Iterator[_Row]]


@dataclass(frozen=True)
class BundleLayout:
    """Uncompressed frame size, compressed bundle rollover size and compression level."""

    frame_bytes: int = 256 << 10
    bundle_bytes: int = 1 << 30
    level: int = 3


class WarcArchive:
    """WARC bundles and their index under ``path``, which executors must reach through PyArrow."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._store = TableStore(spark, path)
        self._index = Table(
            "index", _build_schema(_INDEX_COLUMNS).toDDL(), sorted_by="record_id"
        )
        self._bundles = self._store.folder("bundles").uri

    def write(
        self,
        pages: DataFrame,
        layout: BundleLayout = BundleLayout(),
        *,
        crawl: str = "first",
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        id_column: str = "page_id",
        url_column: str = "url",
        html_column: str = "html",
    ) -> None:
        """Append a crawl, writing one record per row with the full HTML as its UTF-8 payload.

        Payloads of at least ``min_revisit_bytes`` are deduplicated. Those stored by an earlier
        crawl become revisits. Among other rows that share a payload, the row with the lowest id is
        the response and the rest are revisits of it. Null ids sort last, and ties go to the lowest
        URL. The record id is a hash of the crawl name and the page's id, URL and payload, so
        duplicate rows produce identical records.

        Null HTML is stored as an empty payload. Null ids and arbitrary URLs round-trip unchanged.
        Other columns are ignored, and empty input creates an empty crawl. Raises
        ``FileExistsError`` if the crawl already exists.
        """
        if not re.fullmatch("[A-Za-z0-9_-]+", crawl):
            raise ValueError("a crawl's name takes only letters, digits, _ and -")
        set_default_arrow_batch_size(self._spark)
        df = pages.select(
            col(id_column).cast("long").alias("page_id"),
            make_valid_utf8(url_column).alias("url"),
            to_utf8_bytes(html_column).alias("payload"),
        ).withColumn("digest", unhex(sha2("payload", 256)))
        df = df.withColumn("record_id", _record_id(crawl))
        date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        with self._store.exclusively():
            if self._store.has_committed(crawl):
                raise FileExistsError(f"the crawl {crawl} already exists")
            records = _resolve_revisits(df, date, self.index(), min_revisit_bytes)
            entries = _map_partitions(
                records,
                partial(_write_bundles, self._bundles, layout, date),
                _INDEX_COLUMNS,
            )
            # Sorting evaluates its input twice, so checkpoint to write the bundles only once.
            self._store.commit(
                self._store.append(
                    self._index, checkpoint_and_release_shuffle(entries)
                ),
                label=crawl,
            )

    def index(self) -> DataFrame:
        """Return each record's ids, URL, type, date, location and, for responses, SHA-256."""
        return self._store.read(self._index)

    def records(
        self, ids: DataFrame | None = None, *, payloads: bool = True
    ) -> DataFrame:
        """Read records as stored in the bundles, optionally filtered to the given record ``ids``.

        Only the required frames are read. Revisits have a digest but no payload or payload size.
        """
        payload_columns = (
            "payload_digest",
            "payload_bytes",
            *(["payload"] if payloads else []),
        )
        return self._read(
            self._entries(ids).select(*_LOCATION_COLUMNS),
            _IDENTITY_COLUMNS + payload_columns,
        )

    def pages(self, ids: DataFrame | None = None) -> DataFrame:
        """Read ``page_id``, ``url`` and ``html``, resolving revisits to their original response."""
        entries = self._entries(ids).select(
            "page_id", "url", coalesce("refers_to", "record_id").alias("refers_to")
        )
        responses = self._entries(None if ids is None else entries.select("refers_to"))
        locations = _join_referenced_response(entries, responses, _LOCATION_COLUMNS)
        payloads_df = self._read(
            checkpoint_and_release_shuffle(
                locations.select("page_id", "url", "response.*")
            ),
            ["payload"],
        )
        return payloads_df.select(
            "page_id", "url", col("payload").cast("string").alias("html")
        )

    def contents(self) -> DataFrame:
        """Read every record and join each revisit to its response, as read from the bundles.

        ``payload_bytes`` and ``payload_digest`` describe the full payload. For a revisit,
        ``refers_to`` is the ``page_id`` of its response.
        """
        records = checkpoint_and_release_shuffle(
            self.records(payloads=False).drop("url")
        )
        payload_columns = "payload_bytes", "payload_digest"
        return _join_referenced_response(
            records, records, ["page_id", *payload_columns]
        ).select(
            "page_id",
            *(
                coalesce(f"response.{name}", name).alias(name)
                for name in payload_columns
            ),
            "record_type",
            col("response.page_id").alias("refers_to"),
            "record_id",
        )

    def damaged(self) -> DataFrame:
        """Validate every frame and return the records whose page is no longer readable.

        These are the records in corrupt or missing frames, plus any revisits of them. Each appears
        once, with its ``record_id``, ``page_id``, ``url`` and a ``problem``. A record stored more
        than once is reported if any copy is damaged.
        """
        index = self.index()
        frame_key = ["bundle", "frame"]
        frames = checkpoint_and_release_shuffle(
            index.groupBy(frame_key).agg(F.sum("length").alias("length"))
        )
        check_frames = partial(_find_corrupt_frames, self._bundles)
        corrupt_frames = prepare_lookup(
            _map_partitions(
                self._in_ranges(frames, frame_key),
                check_frames,
                [*frame_key, "problem"],
            )
        )
        problem = F.min("problem").alias("problem")
        corrupt_records = (
            index.join(corrupt_frames, frame_key)
            .groupBy(expr("record_id AS needed"))
            .agg(problem)
        )
        return (
            index.withColumn("needed", explode(array("record_id", "refers_to")))
            .join(prepare_lookup(corrupt_records), "needed")
            .groupBy("record_id", "page_id", "url")
            .agg(problem)
        )

    def drop_damaged(self) -> DataFrame:
        """Remove the ``damaged`` records from the index and return them. Bundles are not modified.

        All remaining pages are then readable, and a later crawl stores the lost payloads again.
        """
        with self._store.exclusively():
            damaged_df = checkpoint_and_release_shuffle(self.damaged())
            if not damaged_df.isEmpty():
                damaged_ids = damaged_df.select("record_id")
                valid_entries = filter_by_keys(
                    self.index(), col("record_id"), damaged_ids, keep=False
                )
                self._store.commit(
                    self._store.replace(self._index, valid_entries),
                    label=_REPAIR_SUFFIX,
                )
        return damaged_df

    def scan_bundles(self, names: DataFrame) -> DataFrame:
        """Rebuild the ``index`` entries of the named bundles from the bundle files alone."""
        names = checkpoint_and_release_shuffle(names.toDF("bundle").distinct())
        partitioned_names = names.repartition(max(names.count(), 1))
        return _map_partitions(
            partitioned_names, partial(_scan, self._bundles), _INDEX_COLUMNS
        )

    def _entries(self, ids: DataFrame | None) -> DataFrame:
        if ids is None:
            return self.index()
        candidates = self._store.look_up(self._index, ids)
        return checkpoint_and_release_shuffle(
            filter_by_keys(candidates, col("record_id"), ids.distinct(), keep=True)
        )

    def _read(self, entries: DataFrame, wanted: Sequence[str]) -> DataFrame:
        """Fetch the ``wanted`` fields of each entry's record, keeping its non-location columns."""
        passthrough_columns = [
            name for name in entries.columns if name not in _LOCATION_COLUMNS
        ]
        # Partition on the passthrough columns too, to avoid skew when many entries share a record.
        partitioned = self._in_ranges(
            entries, [*_LOCATION_COLUMNS, *passthrough_columns]
        )
        return _map_partitions(
            partitioned,
            partial(_fetch_records, self._bundles, wanted),
            [*passthrough_columns, *wanted],
        )

    def _in_ranges(self, entries: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
        """Range-partition and sort materialized entries, scaling task count by total ``length``."""
        n_tasks = total(entries, col("length")) // _TASK_BYTES
        partitioned = entries.repartitionByRange(
            max(n_tasks, self._spark.sparkContext.defaultParallelism), *sort_columns
        )
        return partitioned.sortWithinPartitions(*sort_columns)


def _record_id(crawl: str) -> Column:
    """Build a deterministic record id as a version 8 UUID, the version that allows custom hashes."""
    digest = sha2(to_json(struct(lit(crawl), "page_id", "url", "digest")), 256)
    return regexp_replace(
        digest, "(.{8})(.{4})(...)(...)(.{12}).*", "urn:uuid:$1-$2-8$3-a$4-$5"
    )


def _resolve_revisits(
    df: DataFrame, date: str, index: DataFrame, min_bytes: int
) -> DataFrame:
    """Add the original record's id as ``refers_to`` (null for responses), plus its URL and date."""
    capture_columns = "page_id", "url", "record_id"
    new_captures = df.where(F.length("payload") >= min_bytes).select(
        "digest", *capture_columns, lit(date).alias("date"), lit(True).alias("is_new")
    )
    stored_responses = index.where(col("record_type") == RESPONSE)
    first_capture = F.min(struct("is_new", "date", isnull("page_id"), *capture_columns))
    originals = prepare_lookup(
        new_captures.union(
            stored_responses.select(
                "payload_sha256", *capture_columns, "date", lit(False)
            )
        )
        .groupBy("digest")
        .agg(count_if("is_new").alias("n_rows"), first_capture.alias("first"))
        .where("n_rows > IF(first.is_new, 1, 0)")
        .select("digest", "n_rows", "first.record_id", "first.url", "first.date")
        .toDF("digest", "n_rows", "original", "original_url", "original_date")
    )
    joined = find_hot_keys(originals, ["digest"], weight="n_rows").join(
        df, originals, "left"
    )
    refers_to = nullif("original", "record_id").alias("refers_to")
    return joined.select(
        *capture_columns, "payload", refers_to, "original_url", "original_date"
    )


def _join_referenced_response(
    df: DataFrame, records: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add a ``response`` struct with ``columns`` from the record that each row ``refers_to``."""
    responses = (
        records.where(col("record_type") == RESPONSE)
        .groupBy(col("record_id").alias("refers_to"))
        .agg(F.min(struct(*columns)).alias("response"))
    )
    referring_df = df.where("refers_to IS NOT NULL")
    joined = find_hot_keys(referring_df, ["refers_to"]).join(
        referring_df, responses, "left"
    )
    return joined.unionByName(df.where("refers_to IS NULL"), allowMissingColumns=True)


def _write_bundles(
    folder: str, layout: BundleLayout, date: str, pages: Iterator[_Row]
) -> Iterator[_Row]:
    fs, path = _resolve_file_system(folder)
    for first_page in pages:
        bundle_id = uuid.uuid4()
        name = f"{bundle_id.hex}.warc.zst"
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{name}", compression=None) as stream:
            writer = FrameWriter(stream, layout.frame_bytes, layout.level)
            writer.add(Record.about_file(bundle_id.urn, name, date).to_bytes())
            for page in chain([first_page], pages):
                data = (record := Record.of_page(date, **page)).to_bytes()
                yield _build_index_entry(record, name, *writer.add(data), len(data))
                if writer.n_written >= layout.bundle_bytes:
                    break
            writer.finish()


def _fetch_records(
    folder: str, wanted: Sequence[str], entries: Iterator[_Row]
) -> Iterator[_Row]:
    fs, path = _resolve_file_system(folder)
    for name, bundle_entries in groupby(entries, itemgetter("bundle")):
        with fs.open_input_file(f"{path}/{name}") as file:
            reader = FrameReader(file, name)
            for frame_index, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                decompressed = reader.frame(frame_index)
                for entry in frame_entries:
                    *_, record = next(iter_records(decompressed, entry["offset"]))
                    yield entry | {field: getattr(record, field) for field in wanted}


def _find_corrupt_frames(folder: str, entries: Iterator[_Row]) -> Iterator[_Row]:
    """Yield corrupt or missing frames with a ``problem``. Raise if the file system is unreachable."""
    fs, path = _resolve_file_system(folder)
    for name, bundle_entries in groupby(entries, itemgetter("bundle")):
        try:
            with fs.open_input_file(f"{path}/{name}") as file:
                reader = FrameReader(file, name)
                for entry in bundle_entries:
                    if problem := reader.problem(entry["frame"]):
                        yield entry | {"problem": problem}
        except FileNotFoundError:
            yield from (
                entry | {"problem": f"{name} is missing"} for entry in bundle_entries
            )
        except CorruptBundle as error:
            yield from (entry | {"problem": str(error)} for entry in bundle_entries)


def _scan(folder: str, bundles: Iterator[_Row]) -> Iterator[_Row]:
    fs, path = _resolve_file_system(folder)
    for name in map(itemgetter("bundle"), bundles):
        with fs.open_input_file(f"{path}/{name}") as file:
            reader = FrameReader(file, name)
            for frame_index in range(reader.n_frames):
                for offset, length, record in iter_records(reader.frame(frame_index)):
                    if record.record_type != WARCINFO:
                        yield _build_index_entry(
                            record, name, frame_index, offset, length
                        )


def _build_index_entry(record: Record, *location: Any) -> _Row:
    return {
        field: getattr(record, field) for field in _IDENTITY_COLUMNS + _CAPTURE_COLUMNS
    } | dict(zip(_LOCATION_COLUMNS, location))


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _map_partitions(
    df: DataFrame, func: _PartitionFunc, columns: Sequence[str]
) -> DataFrame:
    """Apply ``func`` to each partition. Every output row needs a ``length``, used to size batches."""
    schema = _build_schema(columns)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, n_bytes = [], 0
        for result in func(row for batch in batches for row in batch.to_pylist()):
            results.append(result)
            if (n_bytes := n_bytes + result["length"]) >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def _build_schema(columns: Sequence[str]) -> StructType:
    return StructType.fromDDL(
        ", ".join(f"`{name}` {_COLUMN_TYPES[name]}" for name in columns)
    )

"""Find duplicate keys among entries too numerous to shuffle as rows, such as one per word.

Each task first deduplicates the keys within each chunk of its own entries and forwards one entry
per key, so a hot key is shuffled once per chunk. Forwarded entries are packed into binary columns,
one row per chunk and hash bucket. The bucket count scales with the number of entries, so a bucket
is no larger than a chunk regardless of corpus size. A chunk is split into at most ``FAN_OUT`` rows
to keep them well filled. If there are more buckets, entries are routed to ranges of buckets and
repartitioned in further shuffle stages.

Entries are generated from rows sorted by ``id``, so a retried task produces the same chunks.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, shiftleft, shiftright
from pyspark.sql.pandas.types import from_arrow_schema

from dealsync.llm.buffers import Texts, flag_run_starts
from dealsync.llm.frames import checkpoint_and_release_shuffle

# Equal-length columns, including ``key``, a uniformly distributed unsigned 64-bit hash.
Entries = dict[str, np.ndarray]
EntrySource = Callable[[pa.RecordBatch], Iterable[Entries]]

CHUNK_ENTRIES = 1 << 19
FAN_OUT = 1 << 11

# Buckets are made smaller than a chunk, down to this size, if tasks would otherwise be idle.
_MIN_BUCKET_ENTRIES = 1 << 13

# A truncated key consists of its bucket number and this many low bits of the original key.
_TRUNCATED_KEY_BITS = 32

_INDEXED, _REPORTED = np.uint8(1), np.uint8(2)

_SHARED_KEYS_SCHEMA = pa.schema({"id": pa.int64(), "key": pa.int64()})
_EARLIER_OCCURRENCES_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "place": pa.int32(),
        "source_id": pa.int64(),
        "source_place": pa.int32(),
    }
)


def find_shared_keys(
    rows: DataFrame, extract_entries: EntrySource, n_entries: int
) -> DataFrame:
    """Return the ``id`` and truncated ``key`` of each entry that shares its key with another.

    Entries have ``key``, ``id`` and an ``indexed`` flag; a match needs at least one indexed entry.
    The result is a candidate set: it has no false negatives but may have a few false positives.
    """
    fields = {"id": np.int64, "indexed": np.uint8}
    return _match_entries(
        rows, extract_entries, fields, n_entries, _resolve_shared, _SHARED_KEYS_SCHEMA
    )


def collect_keys_by_id(
    rows: DataFrame, extract_entries: EntrySource, n_entries: int
) -> DataFrame:
    """Collect the shared keys of each ``id`` into a ``keys`` array for ``is_shared_key``."""
    low_bits = shiftright(
        shiftleft("key", _TRUNCATED_KEY_BITS), _TRUNCATED_KEY_BITS
    ).cast("int")
    shared_keys = find_shared_keys(rows, extract_entries, n_entries)
    return checkpoint_and_release_shuffle(
        shared_keys.groupBy("id").agg(collect_set(low_bits).alias("keys"))
    )


def join_shared_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Join one row per id to the output of ``collect_keys_by_id``, in a deterministic order.

    Duplicate rows are aggregated map-side, so even a heavily duplicated id does not cause skew.
    """
    aggregations = (F.max(name).alias(name) for name in rows.columns if name != "id")
    deduplicated = rows.groupBy("id").agg(*aggregations)
    return deduplicated.join(keys.hint("merge"), "id").sortWithinPartitions("id")


def find_earlier_occurrences(
    rows: DataFrame, extract_entries: EntrySource, n_entries: int
) -> DataFrame:
    """Return the ``id`` and ``place`` of each duplicate entry and of an earlier occurrence of it.

    Entries have ``key``, an independent hash ``check``, ``id`` and ``place``. Two entries are
    duplicates if their bucket and 96 further hash bits match.
    """
    fields = {"check": np.uint64, "id": np.int64, "place": np.int32}
    return _match_entries(
        rows,
        extract_entries,
        fields,
        n_entries,
        _resolve_earlier,
        _EARLIER_OCCURRENCES_SCHEMA,
    )


def is_shared_key(
    rows: np.ndarray, keys: np.ndarray, shared_rows: np.ndarray, shared_keys: np.ndarray
) -> np.ndarray:
    """Return a mask of the (batch row, key) pairs that ``collect_keys_by_id`` reported."""

    def encode_pairs(row: np.ndarray, key: np.ndarray) -> np.ndarray:
        return row << _TRUNCATED_KEY_BITS | key.astype(np.uint32)

    shared_pairs = np.append(np.sort(encode_pairs(shared_rows, shared_keys)), -1)
    query_pairs = encode_pairs(rows, keys)
    return shared_pairs[np.searchsorted(shared_pairs[:-1], query_pairs)] == query_pairs


def _match_entries(
    rows: DataFrame,
    extract_entries: EntrySource,
    fields: dict[str, type],
    n_entries: int,
    resolve: Callable[[Entries, bool], tuple[Entries, np.ndarray]],
    result_schema: pa.Schema,
) -> DataFrame:
    """Apply ``resolve`` to each chunk map-side, then to each bucket of the forwarded entries."""
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_buckets = min(2 * n_partitions, n_entries // _MIN_BUCKET_ENTRIES + 1)
    n_buckets = max(math.ceil(n_entries / CHUNK_ENTRIES), min_buckets)
    hop = _Hop(fields)
    while hop.width * FAN_OUT < n_buckets:
        hop = _Hop(fields, hop.width * FAN_OUT, hop)
    first_hop = hop
    packet_schema = from_arrow_schema(hop.schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in extract_entries(batch))
        for chunk in _iter_chunks(parts, {"key": np.uint64, **fields}):
            origin = int((chunk["key"] + chunk["id"].view(np.uint64)).sum() >> 1)
            bucket = (chunk["key"] >> _TRUNCATED_KEY_BITS) * np.uint64(n_buckets) >> (
                64 - _TRUNCATED_KEY_BITS
            )
            chunk["key"] = bucket.view(np.int64) << _TRUNCATED_KEY_BITS | chunk[
                "key"
            ].astype(np.uint32)
            matches, forward_indices = resolve(chunk, False)
            # Matches found within a chunk are shuffled under a separate, negative route.
            serialized_matches = (
                pa.record_batch(matches, result_schema).serialize().to_pybytes()
            )
            matches_packet = {"route": ~origin, "found": serialized_matches}
            yield pa.RecordBatch.from_pylist([matches_packet], first_hop.schema)
            yield first_hop.pack(chunk, forward_indices, origin)

    def reduce_route(packets: pa.Table) -> pa.Table:
        if packets["route"][0].as_py() < 0:
            matches = [
                pa.ipc.read_record_batch(blob.as_buffer(), result_schema)
                for blob in packets["found"]
            ]
            return pa.Table.from_batches(matches, result_schema)
        return pa.table(resolve(_Hop(fields).unpack(packets), True)[0], result_schema)

    packets = rows.sortWithinPartitions("id").mapInArrow(map_partition, packet_schema)
    while hop.onward:
        packets = packets.groupBy("route", "share").applyInArrow(
            hop.relay(), packet_schema
        )
        hop = hop.onward
    return packets.groupBy("route").applyInArrow(
        reduce_route, from_arrow_schema(result_schema)
    )


@dataclass(frozen=True)
class _Hop:
    """A shuffle stage in which each route covers ``width`` buckets and is salted ``width`` ways."""

    fields: dict[str, type]
    width: int = 1
    onward: "_Hop | None" = None

    @property
    def schema(self) -> pa.Schema:
        binary_fields = dict.fromkeys(["key", *self.fields, "found"], pa.binary())
        return pa.schema({"route": pa.int64(), "share": pa.int64(), **binary_fields})

    def pack(
        self, entries: Entries, indices: np.ndarray, origin: int
    ) -> pa.RecordBatch:
        """Pack the entries at ``indices`` into one row per route, salted by ``origin``."""
        routes = (entries["key"][indices] >> _TRUNCATED_KEY_BITS) // self.width
        # Routes within one call are consecutive, so their low bits are unique and faster to sort.
        order = np.argsort(routes.astype(np.uint16), kind="stable")
        routes, indices = routes[order], indices[order]
        bounds = np.append(np.flatnonzero(flag_run_starts(routes)), len(indices))
        columns = (
            entries[name][indices].astype(dtype, copy=False)
            for name, dtype in self._sent()
        )
        packed = [
            Texts(c.view(np.uint8), bounds * c.itemsize).to_arrow() for c in columns
        ]
        routes = routes[bounds[:-1]]
        salts = np.full(len(routes), origin % self.width)
        null_matches = pa.nulls(len(routes), pa.binary())
        return pa.record_batch([routes, salts, *packed, null_matches], self.schema)

    def unpack(self, packets: pa.Table) -> Entries:
        entries = {
            name: Texts.of(packets[name]).data.view(dtype)
            for name, dtype in self._sent()
        }
        if not self.onward:
            entries["key"] = (
                np.int64(packets["route"][0].as_py() << _TRUNCATED_KEY_BITS)
                | entries["key"]
            )
        return entries

    def relay(self) -> Callable[[pa.Table], pa.Table]:
        """Return a function that repacks a group's packets for the next hop, ``onward``."""

        def repack(packets: pa.Table) -> pa.Table:
            if packets["route"][0].as_py() < 0:
                return packets
            entries = self.unpack(packets)
            salt = packets["share"][0].as_py()
            return pa.table(
                self.onward.pack(entries, np.arange(len(entries["key"])), salt)
            )

        return repack

    def _sent(self) -> Iterable[tuple[str, type]]:
        # On the last hop the route is the bucket, so only the low bits of the key are needed.
        return {"key": np.int64 if self.onward else np.uint32, **self.fields}.items()


def _iter_chunks(
    parts: Iterable[Entries], dtypes: dict[str, type]
) -> Iterator[Entries]:
    def concat_buffered() -> Entries:
        return {
            name: np.concatenate([part[name] for part in buffered]).astype(
                dtype, copy=False
            )
            for name, dtype in dtypes.items()
        }

    buffered: list[Entries] = []
    n_buffered = 0
    for part in parts:
        buffered.append(part)
        n_buffered += len(part["key"])
        if n_buffered >= CHUNK_ENTRIES:
            yield concat_buffered()
            buffered, n_buffered = [], 0
    if n_buffered:
        yield concat_buffered()


def _resolve_shared(entries: Entries, complete: bool) -> tuple[Entries, np.ndarray]:
    order = np.argsort(entries["key"])
    run_starts = np.flatnonzero(flag_run_starts(entries["key"][order]))
    run_lengths = np.diff(run_starts, append=len(order))
    flags = entries["indexed"][order]
    indexed = np.bitwise_or.reduceat(flags, run_starts) & _INDEXED
    # A key may be indexed in another chunk, so the map side reports every duplicate key.
    is_shared = (run_lengths > 1) & (indexed.view(bool) | (not complete))
    match_indices = order[np.repeat(is_shared, run_lengths) & (flags & _REPORTED == 0)]
    if not complete:
        entries["indexed"][order[run_starts]] = indexed | is_shared * _REPORTED
    match_indices.sort()
    return {
        name: entries[name][match_indices] for name in _SHARED_KEYS_SCHEMA.names
    }, np.sort(order[run_starts])


def _resolve_earlier(entries: Entries, _complete: bool) -> tuple[Entries, np.ndarray]:
    order = np.lexsort([entries[name] for name in ("place", "id", "check", "key")])
    is_first = flag_run_starts(entries["key"][order], entries["check"][order])
    duplicates = order[~is_first]
    originals = order[is_first][np.cumsum(is_first)[~is_first] - 1]
    columns = [
        entries[name][indices]
        for indices in (duplicates, originals)
        for name in ("id", "place")
    ]
    return dict(zip(_EARLIER_OCCURRENCES_SCHEMA.names, columns)), np.sort(
        order[is_first]
    )

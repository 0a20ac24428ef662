"""Prune the suffixes that need sorting, without changing the result of the sort.

Each string of the threshold length is keyed by its minimizer: the minimum hash of its substrings
of a fixed, shorter length. Equal strings have equal minimizers, which allows two exact reductions:

* A string whose minimizer is unique to one document cannot occur in any other document.
* Splitting texts at selected minimizers yields overlapping phrases, and duplicate passages yield
  identical phrases. Only one document's copy of a phrase needs its suffixes sorted, as in Boucher
  et al., "Prefix-Free Parsing for Building Big BWTs" (2019).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    substr,
    transform,
    when,
)

from dealsync.llm.buffers import (
    GOLDEN_RATIO_64,
    CHUNK_BYTES,
    Texts,
    chunk_by_bytes,
    doubling_steps,
    flatten_lists,
    mix,
    numbered,
    flag_run_starts,
)
from dealsync.llm.frames import total
from dealsync.llm.key_matching import (
    Entries,
    is_shared_key,
    collect_keys_by_id,
    join_shared_keys,
)

OCTET = 8

# Maximum number of text chunks whose phrases a task deduplicates at a time.
_MAX_FOLDED_RUNS = 8


class _MinimizerRuns(NamedTuple):
    """Runs of consecutive start positions in ``texts`` that share a minimizer."""

    texts: Texts
    row: np.ndarray
    shift: np.ndarray
    first: np.ndarray
    end: np.ndarray
    key: np.ndarray


@dataclass(frozen=True)
class PhraseSplitter:
    """Splits each ``id``'s ``spans``, an array of (``start``, ``bytes``) segments, into phrases.

    A span represents every string of ``length`` bytes that it fully contains. Each string's
    minimizer is chosen from its substrings of ``anchor`` bytes. About one in ``stride`` minimizers
    starts a new phrase; without a stride, shared regions are not split.
    """

    length: int
    anchor: int
    stride: int | None = None

    def whole_spans(self, texts: DataFrame) -> DataFrame:
        """Split the binary ``text`` column into bounded-size spans that cover all its strings."""
        starts = sequence(lit(0), F.length("text") - self.length, lit(CHUNK_BYTES))
        size = lit(CHUNK_BYTES + self.length - 1)
        spans = transform(
            starts,
            lambda start: struct(
                start.alias("start"), substr("text", start + 1, size).alias("bytes")
            ),
        )
        is_eligible = col("id").isNotNull() & (F.length("text") >= self.length)
        return texts.where(is_eligible).select("id", spans.alias("spans"))

    def shared_phrases(self, spans: DataFrame) -> DataFrame:
        """Return phrases (``id``, ``start``, ``bytes``) covering all potentially shared strings."""
        return self._with_hits(spans).mapInArrow(
            self._phrases, "id long, start int, bytes binary"
        )

    def fold(self, spans: DataFrame) -> DataFrame:
        """Return ``shared_phrases`` plus ``end``, with null ``bytes`` if a smaller id has the phrase.

        Phrases are deduplicated map-side first, so a frequent phrase is not a hot key.
        """

        def deduplicate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer: list[pa.RecordBatch] = []
            for phrases in self._phrases(batches):
                buffer.append(phrases)
                if len(buffer) == _MAX_FOLDED_RUNS:
                    yield _deduplicate_phrases(pa.concat_batches(buffer))
                    buffer = []
            if buffer:
                yield _deduplicate_phrases(pa.concat_batches(buffer))

        phrase_window = Window.partitionBy("bytes", when(isnull("bytes"), col("id")))
        is_first = col("id") == F.min("id").over(phrase_window)
        return (
            self._with_hits(spans)
            .mapInArrow(
                deduplicate_partition,
                "id long, starts array<int>, size int, bytes binary",
            )
            .withColumn("bytes", when(is_first, col("bytes")))
            .withColumn("start", explode("starts"))
            .selectExpr("id", "start", "start + size AS end", "bytes")
        )

    def _with_hits(self, spans: DataFrame) -> DataFrame:
        n_bytes = aggregate(
            "spans.bytes", lit(0).cast("long"), lambda acc, x: acc + F.length(x)
        )
        n_minimizers = 2 * total(spans, n_bytes) // (self.length - self.anchor + 2)
        return join_shared_keys(
            spans, collect_keys_by_id(spans, self._minimizers, n_minimizers)
        )

    def _stretches(self, batch: pa.RecordBatch) -> Iterator[_MinimizerRuns]:
        rows, spans = flatten_lists(batch["spans"])
        for span_slice in chunk_by_bytes(spans.field("bytes")):
            texts = Texts.of(spans.field("bytes")[span_slice])
            min_hashes = _window_hashes(texts, self.anchor)
            for step in doubling_steps(1, self.length - self.anchor + 1):
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])

            span_ends = texts.offsets[1:] - self.length + 1
            is_boundary = np.append(flag_run_starts(min_hashes), True)
            is_boundary[texts.offsets[:-1]] = is_boundary[span_ends] = True
            bounds = np.flatnonzero(is_boundary)
            span_idx = np.searchsorted(texts.offsets, bounds[:-1], side="right") - 1
            in_span = bounds[:-1] < span_ends[span_idx]
            span_idx = span_idx[in_span]
            start = bounds[:-1][in_span]
            end = bounds[1:][in_span]
            shift = spans.field("start")[span_slice].to_numpy() - texts.offsets[:-1]
            yield _MinimizerRuns(
                texts,
                rows[span_slice][span_idx],
                shift[span_idx],
                start,
                end,
                mix(min_hashes[start]),
            )

    def _minimizers(self, batch: pa.RecordBatch) -> Iterator[Entries]:
        for runs in self._stretches(batch):
            # Only cross-document matches count, so deduplicate minimizers within each document.
            pair_keys = runs.key + runs.row.view(np.uint64)
            order = np.argsort(pair_keys)
            unique_idx = np.sort(
                order[flag_run_starts(pair_keys[order], runs.row[order])]
            )
            ids = batch["id"].to_numpy()[runs.row[unique_idx]]
            yield {
                "key": runs.key[unique_idx],
                "id": ids,
                "indexed": np.ones(len(unique_idx), bool),
            }

    def _phrases(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for runs in self._stretches(batch):
                yield self._cut(batch, runs)

    def _cut(self, batch: pa.RecordBatch, runs: _MinimizerRuns) -> pa.RecordBatch:
        first_row = int(runs.row[0])
        hit_rows, hit_keys = flatten_lists(
            batch["keys"][first_row : int(runs.row[-1]) + 1]
        )
        is_hit = is_shared_key(
            runs.row - first_row, runs.key, hit_rows, hit_keys.to_numpy()
        )
        row, shift, start, end, key = (column[is_hit] for column in runs[1:])

        is_boundary = np.ones(len(start) + 1, bool)
        is_boundary[1:-1] = start[1:] != end[:-1]
        if self.stride:
            # Copies differ at both ends of a shared region, so split the ends into separate phrases.
            is_boundary[1:-1] |= is_boundary[:-2] | is_boundary[2:]
            is_boundary[:-1] |= key % self.stride == 0
        row, shift, start = (column[is_boundary[:-1]] for column in (row, shift, start))
        end = end[is_boundary[1:]] + self.length - 1
        return pa.record_batch(
            {
                "id": batch["id"].take(row),
                "start": (start + shift).astype(np.int32),
                "bytes": runs.texts.slices(start, end).to_arrow(),
            }
        )


def _window_hashes(texts: Texts, width: int) -> np.ndarray:
    """Hash the ``width`` bytes at each position. Collisions add work but do not affect results."""
    hashes = texts.octets().copy()
    for step in doubling_steps(OCTET, width):
        hashes = hashes[:-step] * (GOLDEN_RATIO_64 + 2 * step) + hashes[step:]
    hashes ^= hashes >> 32
    hashes *= GOLDEN_RATIO_64
    return hashes


def _deduplicate_phrases(phrases: pa.RecordBatch) -> pa.RecordBatch:
    """Collect ``starts`` per phrase and document. Only the smallest id keeps the phrase's bytes."""
    ids = phrases["id"].to_numpy()
    phrase_ids = numbered(phrases["bytes"])
    order = np.lexsort([ids, phrase_ids])
    bounds = np.flatnonzero(flag_run_starts(phrase_ids[order], ids[order]))
    rows = order[bounds]
    offsets = np.append(bounds, len(order)).astype(np.int32)
    phrase_bytes = phrases["bytes"].take(rows)
    return pa.record_batch(
        {
            "id": ids[rows],
            "starts": pa.ListArray.from_arrays(offsets, phrases["start"].take(order)),
            "size": pc.binary_length(phrase_bytes),
            "bytes": pc.if_else(flag_run_starts(phrase_ids[rows]), phrase_bytes, None),
        }
    )

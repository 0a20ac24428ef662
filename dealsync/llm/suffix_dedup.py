"""Deduplicate byte substrings across documents by sorting suffixes with prefix doubling.

A suffix's initial rank is its first few bytes. Each round pairs a rank with the one at a growing
offset, then sorts and reranks the pairs, doubling the prefix length that a rank represents (Manber
and Myers, 1993). A suffix is discarded as soon as no other document shares its rank (Dementiev et
al., 2008). Ranks that are still shared at the length threshold are the repeats. Ranks are derived
from the bytes themselves, so hash collisions cannot cause false positives.

``suffix_phrases`` prunes suffixes whose outcome is already known before the sort.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    isnull,
    lead,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    substr,
    when,
    zip_with,
)

from dealsync.functions.expressions import let
from dealsync.llm.buffers import Texts, chunk_by_bytes, coverage_mask, doubling_steps
from dealsync.llm.frames import select_id_and_bytes, checkpoint_and_release_shuffle
from dealsync.llm.suffix_phrases import OCTET, PhraseSplitter

_RANK_PAIR_COLUMNS = ["rank", "next_rank"]
_MAX_SEED_LENGTH = 16


@dataclass(frozen=True)
class SuffixDedup:
    """Finds substrings of ``length`` UTF-8 bytes that also occur in a document with a smaller id.

    With ``fold_copies``, a phrase shared by several documents is sorted only for the first one.
    This affects performance, not the result.

    Null text is treated as empty, and texts shorter than ``length`` are unchanged. Each integer id
    must identify one text: duplicate rows count as one document, and each row receives its result.
    Rows with a null id are never matched. Empty input produces empty output, and only the id and
    text columns are read. Long texts are hashed in chunks of bounded size.
    """

    length: int = 50
    fold_copies: bool = True
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self) -> None:
        if self.length <= OCTET:
            raise ValueError(f"length must be more than {OCTET} bytes")

    def find_repeats(self, docs: DataFrame) -> DataFrame:
        """Return the id and repeated ``spans`` (``start``, ``end``) of each document with repeats."""
        # A longer anchor identifies shared content more precisely but produces more minimizers.
        coarse = PhraseSplitter(
            self.length, max(self.length * 2 // 3 - 1, OCTET), stride=16
        )
        fine = PhraseSplitter(self.length, max(self.length - 6, OCTET), stride=1)
        final = PhraseSplitter(
            self.length, self.length - 1 if self.fold_copies else coarse.anchor
        )
        spans = coarse.whole_spans(
            select_id_and_bytes(docs, self.id_column, self.text_column)
        )
        range_dfs = []
        for splitter in (coarse, fine) if self.fold_copies else ():
            deduped = checkpoint_and_release_shuffle(
                _group_phrases_by_document(splitter.fold(spans))
            )
            range_dfs.append(deduped.select("id", inline("copied")))
            spans = deduped.select("id", "spans").where(size("spans") > 0)

        duplicates = self._later_suffixes(
            checkpoint_and_release_shuffle(final.shared_phrases(spans))
        )
        range_dfs.append(duplicates.withColumn("end", col("start") + self.length))
        by_document = reduce(DataFrame.union, range_dfs).groupBy(
            col("id").alias(self.id_column)
        )
        return by_document.agg(_merge_overlapping_ranges(lit(True)).alias("spans"))

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``n_bytes``, removed ``spans`` and remaining bytes (``kept``).

        A span may split a multi-byte character; use ``make_valid_utf8`` to decode ``kept``.
        """
        repeats = checkpoint_and_release_shuffle(
            self.find_repeats(docs).toDF("id", "spans")
        )
        joined = select_id_and_bytes(docs, self.id_column, self.text_column).join(
            repeats, "id", "left"
        )
        joined = joined.withColumn("spans", coalesce("spans", array()))
        retained_segments = zip_with(
            array_prepend("spans.end", 0),
            array_append("spans.start", F.length("text")),
            lambda start, end: substr("text", start + 1, end - start).cast("string"),
        )
        return joined.select(
            col("id").alias(self.id_column),
            F.length("text").cast("long").alias("n_bytes"),
            "spans",
            array_join(retained_segments, "").cast("binary").alias("kept"),
        )

    @property
    def _seed(self) -> int:
        """The initial rank's prefix length, chosen so that doubling reaches ``length`` directly."""
        seed_length = (self.length + 1) // 2
        while seed_length > _MAX_SEED_LENGTH:
            seed_length = (seed_length + 1) // 2
        return seed_length

    def _later_suffixes(self, phrases: DataFrame) -> DataFrame:
        """Return the ``id`` and ``start`` of suffixes whose prefix occurs in an earlier document."""
        schema = "id long, start int, rank binary, next_rank binary"
        pairs = phrases.mapInArrow(self._first_pairs, schema)
        for offset in doubling_steps(self._seed, self.length)[1:]:
            # With this ordering, the next row is start + offset unless that suffix was discarded.
            window = Window.partitionBy("id").orderBy(col("start") % offset, "start")
            lead_columns = {
                f"next_{name}": lead(name).over(window) for name in ("start", "rank")
            }
            pairs = checkpoint_and_release_shuffle(
                _rerank_suffixes(pairs)
                .withColumns(lead_columns)
                .where(col("next_start") == col("start") + offset)
                .select("id", "start", *_RANK_PAIR_COLUMNS)
            )
            if pairs.isEmpty():
                break
        return _rerank_suffixes(pairs).where("id > first_id").select("id", "start")

    def _first_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the initial rank pairs at the positions needed to rank full-length substrings."""
        first_offset, *later_offsets = doubling_steps(self._seed, self.length)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_by_bytes(batch["bytes"])
        ):
            texts = Texts.of(chunk["bytes"])
            ends = texts.offsets[1:] - self.length + 1
            is_needed = coverage_mask(texts.offsets[:-1], ends, len(texts.data))
            for offset in later_offsets:
                is_needed[offset:] |= is_needed[:-offset].copy()
            positions = np.flatnonzero(is_needed)
            row = np.searchsorted(texts.offsets, positions, side="right") - 1
            starts = positions - texts.offsets[row] + chunk["start"].to_numpy()[row]
            next_positions = positions + first_offset
            yield pa.record_batch(
                {
                    "id": chunk["id"].take(row),
                    "start": starts.astype(np.int32),
                    "rank": texts.slices(positions, positions + self._seed).to_arrow(),
                    "next_rank": texts.slices(
                        next_positions, next_positions + self._seed
                    ).to_arrow(),
                }
            )


def _rerank_suffixes(pairs: DataFrame) -> DataFrame:
    """Rerank suffixes by their rank pair, dropping pairs that occur in only one document.

    Equal pairs are aggregated map-side and sorted once, so a frequent pair is not a hot key.
    """
    shared_pairs = checkpoint_and_release_shuffle(
        pairs.groupBy(_RANK_PAIR_COLUMNS)
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .where("first_id < last_id")
        .orderBy(_RANK_PAIR_COLUMNS)
        .select(
            *_RANK_PAIR_COLUMNS,
            "first_id",
            monotonically_increasing_id().alias("new_rank"),
        )
    )
    return pairs.join(shared_pairs.hint("merge"), _RANK_PAIR_COLUMNS).select(
        "id", "start", "first_id", col("new_rank").alias("rank")
    )


def _group_phrases_by_document(phrases: DataFrame) -> DataFrame:
    """Group phrases by ``id`` into first occurrences (``spans``) and duplicate ranges (``copied``)."""
    is_duplicate = isnull("bytes")
    first_occurrences = sort_array(
        collect_list(when(~is_duplicate, struct("start", "bytes")))
    )
    return phrases.groupBy("id").agg(
        first_occurrences.alias("spans"),
        _merge_overlapping_ranges(is_duplicate).alias("copied"),
    )


def _merge_overlapping_ranges(condition: Column) -> Column:
    """Return an aggregate that merges the ``start``/``end`` ranges of rows matching ``condition``.

    Starts and ends are sorted independently; a gap exists wherever a start exceeds the previous end.
    """

    def merge_ranges(bounds: Column) -> Column:
        def is_gap(i: Column) -> Column:
            return coalesce(get(bounds.start, i) > get(bounds.end, i - 1), lit(True))

        return zip_with(
            F.filter(bounds.start, lambda _, i: is_gap(i)),
            F.filter(bounds.end, lambda _, i: is_gap(i + 1)),
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    def collect_sorted(name: str) -> Column:
        return sort_array(collect_list(when(condition, col(name)))).alias(name)

    return let(struct(collect_sorted("start"), collect_sorted("end")), merge_ranges)

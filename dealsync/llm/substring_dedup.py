"""Deduplicate repeated word sequences using fixed-block anchors.

1. Split every text into non-overlapping blocks of half a window and index them. Every window
   contains a full block, so every repeat of at least a window's length contains an anchor.
2. Probe the index with the block-length n-gram that starts at each word of each text.
3. Expand each hit to the windows that contain it. Pairwise comparison would be quadratic for a
   frequent block, so windows are matched by hash and each keeps one earlier occurrence.
4. ``repeat_extension`` extends each match left and right, word by word, until the texts differ.
   Only matches verified against the actual words count as repeats.

Texts are shuffled only by document id. The per-word shuffle data is just a few bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, octet_length, size, struct

from dealsync.llm.buffers import (
    Texts,
    Words,
    chunk_by_bytes,
    coverage_mask,
    flatten_lists,
    rolling_hashes,
)
from dealsync.llm.frames import (
    select_id_and_bytes,
    checkpoint_and_release_shuffle,
    total,
)
from dealsync.llm.key_matching import (
    Entries,
    find_earlier_occurrences,
    is_shared_key,
    collect_keys_by_id,
    join_shared_keys,
)
from dealsync.llm.repeat_extension import find_maximal_repeats

# Estimated size of a word including its trailing space, used to size the index.
_BYTES_PER_WORD = 5


@dataclass(frozen=True)
class SubstringDedup:
    """Finds every sequence of ``window`` words that also occurs earlier in the corpus.

    An earlier occurrence starts in a document with a smaller integer id, or at a lower offset in
    the same document. Words are split on ASCII whitespace and compared without normalization.

    Null text is treated as empty, and texts shorter than the window are unchanged. Each id must
    identify one text: duplicate rows count as one document, and each row receives its result. Rows
    with a null id are never matched. Empty input produces empty output, and only the id and text
    columns are read. A task needs memory of about thirty times the size of the longest text.
    """

    window: int = 20
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("a window needs at least one word")

    @property
    def block(self) -> int:
        """The largest block size for which every window contains a full block."""
        return (self.window + 1) // 2

    def find_repeats(self, docs: DataFrame) -> DataFrame:
        """Return each repeat's id, ``start``, ``n_words``, ``source_id`` and ``source_start``.

        Word offsets are zero-based. The source is one of the earlier occurrences, and the match
        against it is maximal. Repeats contained in another repeat are omitted.
        """
        texts = select_id_and_bytes(docs, self.id_column, self.text_column).where(
            col("id").isNotNull()
        )
        n_words = total(texts, octet_length("text")) // _BYTES_PER_WORD
        hits = collect_keys_by_id(texts, self._probes, n_words)
        n_windows = min(total(hits, size("keys")) * self.block, n_words)
        matches = find_earlier_occurrences(
            join_shared_keys(texts, hits), self._extensions, n_windows
        )
        windows = matches.selectExpr(
            "id",
            "source_id",
            "source_place - place AS shift",
            "place AS first",
            f"place + {self.window - 1} AS last",
        )
        return find_maximal_repeats(texts, windows, self.window).select(
            col("id").alias(self.id_column),
            col("first").alias("start"),
            expr("last - first + 1 AS n_words"),
            "source_id",
            expr("first + shift AS source_start"),
        )

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, deduplicated text, original ``n_words`` and ``n_removed``.

        Each word is removed along with its trailing whitespace; all other whitespace is preserved.
        """
        repeats = checkpoint_and_release_shuffle(
            self.find_repeats(docs)
            .groupBy(col(self.id_column).alias("id"))
            .agg(collect_list(struct("start", "n_words")).alias("repeats"))
        )
        deduped = (
            select_id_and_bytes(docs, self.id_column, self.text_column)
            .join(repeats, "id", "left")
            .mapInArrow(
                _remove_repeated_spans,
                "id long, text binary, n_words long, n_removed long",
            )
        )
        text = col("text").cast("string").alias(self.text_column)
        return deduped.select(
            col("id").alias(self.id_column), text, "n_words", "n_removed"
        )

    def _probes(self, batch: pa.RecordBatch) -> Iterator[Entries]:
        for chunk, words in _iter_tokenized_chunks(batch):
            row, position = words.windows(self.block)
            yield {
                "key": rolling_hashes(words.hashes(), self.block)[
                    words.firsts[row] + position
                ],
                "id": chunk["id"].to_numpy()[row],
                "indexed": position % self.block == 0,
            }

    def _extensions(self, batch: pa.RecordBatch) -> Iterator[Entries]:
        for chunk, words in _iter_tokenized_chunks(batch):
            hashes = words.hashes()
            row, position = words.windows(self.block)
            word_idx = words.firsts[row] + position
            hit_rows, hit_keys = flatten_lists(chunk["keys"])
            keys = rolling_hashes(hashes, self.block)[word_idx]
            hits = word_idx[is_shared_key(row, keys, hit_rows, hit_keys.to_numpy())]

            leftmost = np.maximum(hits - (self.window - self.block), 0)
            contains_hit = coverage_mask(leftmost, hits + 1, len(hashes))
            row, position = words.windows(self.window)
            word_idx = words.firsts[row] + position
            row, position, word_idx = (
                column[contains_hit[word_idx]] for column in (row, position, word_idx)
            )
            yield {
                "key": rolling_hashes(hashes, self.window)[word_idx],
                "check": rolling_hashes(words.hashes(seed=1), self.window)[word_idx],
                "id": chunk["id"].to_numpy()[row],
                "place": position,
            }


def _iter_tokenized_chunks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for row_slice in chunk_by_bytes(batch["text"]):
        yield batch[row_slice], Words.of(Texts.of(batch["text"][row_slice]))


def _remove_repeated_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk, words in _iter_tokenized_chunks(batch):
            row, repeats = flatten_lists(chunk["repeats"])
            start = words.firsts[row] + repeats.field("start").to_numpy()
            end = np.minimum(
                start + repeats.field("n_words").to_numpy(), words.firsts[row + 1]
            )
            row, start, end = (column[start < end] for column in (row, start, end))

            removed_idx = np.flatnonzero(coverage_mask(start, end, len(words.starts)))
            n_bytes = len(words.texts.data)
            next_word_start = np.append(words.starts, n_bytes)[end]
            end_byte = np.minimum(next_word_start, words.texts.offsets[row + 1])
            deduped = words.texts.where(
                ~coverage_mask(words.starts[start], end_byte, n_bytes)
            )
            yield pa.record_batch(
                {
                    "id": chunk["id"],
                    "text": deduped.to_arrow(),
                    "n_words": np.diff(words.firsts),
                    "n_removed": np.diff(np.searchsorted(removed_idx, words.firsts)),
                }
            )

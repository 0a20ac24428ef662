"""Vectorized helpers for text batches within a task: byte buffers, words, hashes and ranges."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in chunks of about this size so the working arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 18

# Odd constants with well-distributed bits, taken from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Texts:
    """Texts in one contiguous byte buffer; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def where(self, mask: np.ndarray) -> "Texts":
        """Return the texts with only the bytes selected by ``mask``."""
        dropped = np.flatnonzero(~mask)
        return Texts(
            self.data[mask], self.offsets - np.searchsorted(dropped, self.offsets)
        )

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract each byte range as a separate text."""
        offsets = np.append(0, np.cumsum(ends - starts))
        positions = np.repeat((starts - offsets[:-1]).astype(np.int32), ends - starts)
        positions += np.arange(len(positions), dtype=np.int32)
        return Texts(self.data[positions], offsets)

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=1)


@dataclass(frozen=True)
class Words:
    """The byte ranges of all words; text ``i`` has words ``firsts[i]`` up to ``firsts[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        """Tokenize the texts on ASCII whitespace."""
        data = texts.data
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(texts, starts, ends, np.searchsorted(starts, texts.offsets))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word. Different seeds give unrelated hashes."""
        n_blocks = (self.ends - self.starts + 7) >> 3
        word_idx, block_idx = expand_counts(n_blocks)
        block_starts = self.starts[word_idx] + 8 * block_idx
        remaining = (self.ends[word_idx] - block_starts).view(np.uint64)
        blocks = self.texts.octets()[block_starts] & (
            ~np.uint64(0) >> (64 - 8 * np.minimum(remaining, 8))
        )
        multiplier = mix(np.array([seed + 1], np.uint64)) | 1
        prefix_sums = np.cumsum(mix(blocks * multiplier + remaining * GOLDEN_RATIO_64))
        return np.diff(prefix_sums[np.cumsum(n_blocks) - 1], prepend=np.uint64(0))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and word offset of each sliding window of ``width`` words."""
        return expand_counts(np.maximum(np.diff(self.firsts) - width + 1, 0))


def chunk_by_bytes(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a text column into slices of about ``size`` bytes without splitting any text."""
    chunk_ids = Texts.of(column).offsets[:-1] // size
    boundaries = [*np.flatnonzero(flag_run_starts(chunk_ids)).tolist(), len(column)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values."""
    for step in doubling_steps(1, width):
        values = mix(values[:-step]) + values[step:]
    return mix(values)


def doubling_steps(span: int, width: int) -> list[int]:
    """Return the offsets at which to merge window pairs to grow from ``span`` to ``width``."""
    steps = []
    while span < width:
        steps.append(min(span, width - span))
        span += steps[-1]
    return steps


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each item's group index and its position within the group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(counts) - counts)[group_idx],
    )


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous row in any column."""
    flags = np.ones(len(columns[0]), bool)
    flags[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return flags


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range."""
    starts, ends = merge_ranges(starts, ends)
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def flatten_lists(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column into row indices and elements. Null lists are treated as empty."""
    counts = column.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(column)), counts), column.flatten()


def numbered(values: pa.Array) -> np.ndarray:
    """Dictionary-encode the values as dense integer codes."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)

"""b-bit MinHash signatures and multi-index hashing keys for near-duplicate search.

The normalized Hamming distance of two signatures approximates the Jaccard distance of their texts'
shingle sets. If they differ in at most ``radius`` positions, then by the pigeonhole principle some
chunk differs in at most ``chunk_errors`` (Norouzi, Punjani and Fleet, 2012). Each chunk is indexed
once for every way of omitting that many positions, so any such pair shares a key.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa

from dealsync.llm.buffers import (
    Texts,
    Words,
    mix,
    numbered,
    expand_counts,
    flag_run_starts,
)

_SYMBOL_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class SignatureScheme:
    """Computes MinHash signatures from texts, and multi-index keys from signatures."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_hashes: int = 128
    bits: int = 16
    chunk_errors: int = 1
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 1 <= self.bits <= 16 and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold must be in (0, 1], bits in 1 to 16, shingle_words above 0"
            )
        if min(map(len, self.key_places)) < 2:
            raise ValueError("keys would be too short; raise n_hashes or chunk_errors")

    @cached_property
    def radius(self) -> int:
        """Hamming distance that a pair at the threshold exceeds with probability <= ``miss_rate``."""
        n, p_match = self.n_hashes, self.threshold
        tail_prob = 0.0
        for distance in range(n, 0, -1):
            tail_prob += (
                math.comb(n, distance)
                * (1 - p_match) ** distance
                * p_match ** (n - distance)
            )
            if tail_prob > self.miss_rate:
                return distance
        return 0

    @cached_property
    def key_places(self) -> list[tuple[int, ...]]:
        """The signature positions that make up each index key."""
        n_chunks = self.radius // (self.chunk_errors + 1) + 1
        chunks = [
            chunk.tolist() for chunk in np.array_split(range(self.n_hashes), n_chunks)
        ]
        sized_chunks = (
            (chunk, max(len(chunk) - self.chunk_errors, 0)) for chunk in chunks
        )
        return [
            positions
            for chunk, size in sized_chunks
            for positions in combinations(chunk, size)
        ]

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a row of index keys for each row of ``signatures``."""
        positions = np.arange(1, self.n_hashes + 1, dtype=np.uint64)
        terms = mix(signatures.T + (positions[:, None] << self.bits))
        return np.stack(
            [terms[list(key)].sum(axis=0) for key in self.key_places], axis=1
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and 64-bit hash of each text's distinct shingles, ordered by row."""
        words = _tokenize_lowercase(texts)
        row, columns = self._shingles(words, words.hashes())
        hashes = np.zeros(len(row), np.uint64)
        for column in columns:
            hashes = mix(hashes + column)
        bounds = np.searchsorted(row, np.arange(len(texts) + 1))
        for row_hashes in np.split(hashes, bounds[1:-1]):
            row_hashes.sort()
        is_distinct = flag_run_starts(row, hashes)
        return row[is_distinct], hashes[is_distinct]

    def sign(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingle count and the MinHash signature of each text."""
        row, hashes = self.shingle_sets(texts)
        hashes32 = hashes.astype(np.uint32)
        row_starts = np.flatnonzero(flag_run_starts(row))
        factors = (
            mix(np.arange(1, self.n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        signatures = np.zeros((len(texts), self.n_hashes), _SYMBOL_DTYPE)
        min_hashes = np.stack(
            [np.minimum.reduceat(hashes32 * factor, row_starts) for factor in factors]
        )
        signatures[row[row_starts]] = min_hashes.T & ((1 << self.bits) - 1)
        return np.bincount(row, minlength=len(texts)), signatures

    def within_radius(
        self, payloads: pa.Array
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a predicate for Hamming distance <= ``radius``, given signature payloads."""
        rows = self.matrix(payloads)
        return (
            lambda query, candidates: (rows[candidates] != rows[query]).sum(axis=1)
            <= self.radius
        )

    def similar(self, payloads: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a predicate for exact Jaccard similarity >= ``threshold``, given text payloads."""
        words = _tokenize_lowercase(payloads)
        tokens = words.texts.slices(words.starts, words.ends)
        row, columns = self._shingles(words, numbered(tokens.to_arrow()) + 1)
        shingles = np.zeros(len(row), np.int64)
        for column in columns:
            shingles = numbered(pa.array(shingles << 32 | column))
        pairs = np.sort(row << 32 | shingles)
        row, shingles = np.divmod(pairs[flag_run_starts(pairs)], 1 << 32)
        bounds = np.searchsorted(row, np.arange(len(payloads) + 1))
        sizes = np.diff(bounds)

        def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
            in_query = np.zeros(len(pairs), bool)
            in_query[shingles[bounds[query] : bounds[query + 1]]] = True
            start = bounds[candidates[0]]
            end = bounds[candidates[-1] + 1]
            prefix_sums = np.append(0, np.cumsum(in_query[shingles[start:end]]))
            overlap = (
                prefix_sums[bounds[candidates + 1] - start]
                - prefix_sums[bounds[candidates] - start]
            )
            return (
                overlap / np.maximum(sizes[query] + sizes[candidates] - overlap, 1)
                >= self.threshold
            )

        return is_similar

    def matrix(self, signatures: pa.Array) -> np.ndarray:
        """View a binary column of signatures as a matrix with one row per signature."""
        return Texts.of(signatures).data.view(_SYMBOL_DTYPE).reshape(-1, self.n_hashes)

    def _shingles(
        self, words: Words, values: np.ndarray
    ) -> tuple[np.ndarray, Iterator[np.ndarray]]:
        """Return each shingle's row and one value column per word, zero-padded past the text's end."""
        counts = np.diff(words.firsts)
        row, position = expand_counts(
            np.maximum(counts - self.shingle_words + 1, counts > 0)
        )
        start = words.firsts[row] + position
        end = words.firsts[row + 1]
        offsets = range(self.shingle_words)
        return row, (
            values.take(start + i, mode="clip") * (start + i < end) for i in offsets
        )


def _tokenize_lowercase(texts: pa.Array) -> Words:
    raw = Texts.of(texts)
    is_upper = (raw.data >= ord("A")) & (raw.data <= ord("Z"))
    return Words.of(Texts(raw.data | is_upper * np.uint8(0x20), raw.offsets))

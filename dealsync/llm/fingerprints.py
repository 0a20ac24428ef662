"""Compact document fingerprints using one-permutation MinHash, built as column expressions.

Each shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum
hash (Li, Owen and Zhang, 2012). Each empty bin is filled from a non-empty bin chosen by its own
hashed probe sequence (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing",
2017). Only the lowest bits of each bin are stored, so estimates are corrected for random collisions.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    bit_count,
    coalesce,
    concat,
    conv,
    get,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from dealsync.functions.expressions import ColumnOrName, collection_literal, let
from dealsync.llm.shingles import tokenize_lowercase, shingle_hashes

# Bins are packed into hex-encoded words of this many bits.
_WORD_BITS = 32
_WORD_DIGITS = _WORD_BITS // 4

# Probes to try for an empty bin before falling back to ranking all non-empty bins.
DIRECT_PROBES = 6


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints of ``bins * bits`` bits from lowercase word shingles."""

    bins: int = 128
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16):
            raise ValueError("bits must be 1, 2, 4, 8 or 16")
        if self.bins < _WORD_BITS or self.bins.bit_count() != 1:
            raise ValueError(f"bins must be a power of two, at least {_WORD_BITS}")

    def add_fingerprints(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace the ``fingerprint`` column. Keeps all rows and does not shuffle."""
        return docs.withColumn("fingerprint", self.fingerprint(text_column))

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return the hex fingerprint of the full text. The result depends only on the text.

        A text shorter than one shingle is treated as a single shingle, so null, empty and blank
        texts share one fingerprint that differs from all others.
        """
        minima = self._minima(
            shingle_hashes(tokenize_lowercase(text), self.shingle_words)
        )
        return let(let(minima, self._densified), self._packed)

    def similarity(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate Jaccard similarity from two fingerprints. Returns null if either is null."""
        low_bit_mask = sum(1 << offset for offset in range(0, _WORD_BITS, self.bits))

        def count_mismatches(xor_word: Column) -> Column:
            shifted = (shiftright(xor_word, shift) for shift in range(self.bits))
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        def add_mismatches(acc: Column, offset: Column) -> Column:
            left_word, right_word = (
                conv(substring(fingerprint, offset, _WORD_DIGITS), 16, 10).cast("long")
                for fingerprint in (left, right)
            )
            return acc + let(left_word.bitwiseXOR(right_word), count_mismatches)

        word_offsets = _range_array(1, self.bins * self.bits // 4, _WORD_DIGITS)
        match_rate = 1 - aggregate(word_offsets, lit(0), add_mismatches) / self.bins
        collision_rate = 0.5**self.bits
        corrected = (match_rate - collision_rate) / (1 - collision_rate)
        return let(corrected, lambda value: when(value < 0, 0.0).otherwise(value))

    def _minima(self, hashes: Column) -> Column:
        """Return the minimum hash of each bin, or null for an empty bin.

        Each bin's maximum value is added as a sentinel before sorting, so every bin has an element.
        """
        shift = 65 - self.bins.bit_length()
        max_offset = (1 << shift) - 1
        sentinels = [
            (bin_id << shift) + max_offset
            for bin_id in range(-self.bins // 2, self.bins // 2)
        ]

        def first_per_bin(sorted_hashes: Column) -> Column:
            def is_bin_start(value: Column, index: Column) -> Column:
                changed_bits = value.bitwiseXOR(get(sorted_hashes, index - 1))
                return (index == 0) | (shiftright(changed_bits, shift) != 0)

            return F.filter(sorted_hashes, is_bin_start)

        minima = let(
            sort_array(concat(hashes, collection_literal(sentinels, "array<bigint>"))),
            first_per_bin,
        )
        return transform(
            minima,
            lambda value: when(value.bitwiseAND(max_offset) != max_offset, value),
        )

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in a probe order seeded by its index.

        The fallback ranks the non-empty bins by hash, which gives the same distribution as further
        probing and always terminates. A copied value is rehashed with the target bin's index;
        otherwise one random collision in its low bits would repeat in every bin that copies it.
        """

        def fill_empty_bins(filled_ids: Column) -> Column:
            def fill_bin(bin_min: Column, bin_id: Column) -> Column:
                probes = (
                    get(minima, pmod(F.hash(bin_id, lit(attempt)), self.bins))
                    for attempt in range(DIRECT_PROBES)
                )
                rank_keys = transform(
                    filled_ids,
                    lambda source_id: xxhash64(bin_id, source_id).bitwiseAND(-self.bins)
                    + source_id,
                )
                fallback_id = pmod(array_min(rank_keys), self.bins).cast("int")
                source_hash = coalesce(*probes, get(minima, fallback_id))
                return coalesce(bin_min, xxhash64(source_hash, bin_id))

            return transform(minima, fill_bin)

        bin_ids = _range_array(0, self.bins, 1)
        return let(
            F.filter(bin_ids, lambda bin_id: get(minima, bin_id).isNotNull()),
            fill_empty_bins,
        )

    def _packed(self, values: Column) -> Column:
        bins_per_word = _WORD_BITS // self.bits
        mask = (1 << self.bits) - 1

        def pack_word(start: Column) -> Column:
            low_bits = (
                get(values, start + i).bitwiseAND(mask) for i in range(bins_per_word)
            )
            packed = reduce(lambda acc, x: shiftleft(acc, self.bits) + x, low_bits)
            return lpad(F.hex(packed), _WORD_DIGITS, "0")

        return lower(
            array_join(
                transform(_range_array(0, self.bins, bins_per_word), pack_word), ""
            )
        )


def _range_array(start: int, stop: int, step: int) -> Column:
    return sequence(lit(start), lit(stop - 1), lit(step))

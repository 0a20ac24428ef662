"""Test fingerprints against a reference implementation and exact Jaccard similarities."""

from statistics import mean
from struct import pack

import pytest
from xxhash import xxh64_intdigest

from dealsync.llm.fingerprints import DIRECT_PROBES, Fingerprinter
from dealsync.llm.shingles import tokenize_lowercase, shingle_hashes
from tests.llm.support import make_docs_df, jaccard, make_text, shingles, make_words
from tests.support import frame


def estimate_similarities(spark, fingerprinter, pairs):
    texts_df = frame(spark, pairs, "a string, b string")
    fingerprints_df = texts_df.select(
        fingerprinter.fingerprint("a").alias("a"),
        fingerprinter.fingerprint("b").alias("b"),
    )
    return [
        row[0]
        for row in fingerprints_df.select(fingerprinter.similarity("a", "b")).collect()
    ]


def pair_hash(first, second):
    """Compute Spark's xxhash64 of two packed numbers."""
    return (xxh64_intdigest(second, xxh64_intdigest(first, 42)) + 2**63) % 2**64 - 2**63


def test_bins_store_low_bits_of_min_hash_or_densified_hash(spark):
    probe_exprs = (
        f"pmod(hash(int(id), {attempt}), 128)" for attempt in range(DIRECT_PROBES)
    )
    probes = spark.range(128).selectExpr(*probe_exprs).collect()
    docs_df = make_docs_df(spark, [(n, make_text(n, n)) for n in (1, 30, 300, 100_000)])
    fingerprinted_df = Fingerprinter().add_fingerprints(docs_df)
    for fingerprint, hashes in fingerprinted_df.select(
        "fingerprint", shingle_hashes(tokenize_lowercase("text"), 5)
    ).collect():
        min_hashes = {
            (value >> 57) + 64: value for value in sorted(hashes, reverse=True)
        }
        expected = []
        for bin_index in range(128):
            packed_bin = pack("<i", bin_index)
            fallback_bin = min(
                min_hashes,
                key=lambda candidate: pair_hash(packed_bin, pack("<i", candidate)),
            )
            source_bin = next(
                candidate
                for candidate in (*probes[bin_index], fallback_bin)
                if candidate in min_hashes
            )
            expected.append(
                min_hashes.get(
                    bin_index, pair_hash(pack("<q", min_hashes[source_bin]), packed_bin)
                )
                & 0xFF
            )
        assert bytes.fromhex(fingerprint) == bytes(expected)


@pytest.mark.parametrize("printer", [Fingerprinter(), Fingerprinter(bins=256, bits=1)])
@pytest.mark.parametrize("n_words", [12, 600])
def test_estimates_are_unbiased_even_when_most_bins_are_empty(spark, printer, n_words):
    originals = [make_words(n_words, seed) for seed in range(200)]
    pairs = [
        (words, words[: 3 * n_words // 4] + make_words(n_words // 4, words[0]))
        for words in originals
    ]
    estimates = estimate_similarities(
        spark, printer, [tuple(map(" ".join, pair)) for pair in pairs]
    )
    errors = [
        estimate - jaccard(*map(shingles, pair))
        for estimate, pair in zip(estimates, pairs)
    ]
    assert abs(mean(errors)) < 0.015
    assert mean(error**2 for error in errors) ** 0.5 < 0.075


def test_edge_case_texts(spark):
    equivalent_pairs = [
        (None, ""),
        ("", " \n"),
        ("Uno  DOS", "uno\tdos"),
        (make_text(900, 1), make_text(900, 1)),
    ]
    dissimilar_pairs = [
        ("", "uno"),
        ("uno", "dos"),
        ("uno dos", "dos uno"),
        (make_text(900, 1), make_text(900, 2)),
    ]
    estimates = estimate_similarities(
        spark, Fingerprinter(), equivalent_pairs + dissimilar_pairs
    )
    assert estimates[:4] == [1.0] * 4
    assert all(0 <= estimate < 0.05 for estimate in estimates[4:])
    assert Fingerprinter().add_fingerprints(make_docs_df(spark, [])).collect() == []


@pytest.mark.parametrize("options", [{"bins": 100}, {"bits": 3}])
def test_rejects_sizes_that_cannot_be_bit_packed(options):
    with pytest.raises(ValueError):
        Fingerprinter(**options)

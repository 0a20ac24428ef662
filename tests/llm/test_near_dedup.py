"""Test Hamming join recall and check connected components against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from dealsync.llm import linking, near_dedup
from dealsync.llm.linking import find_spanning_edges
from dealsync.llm.near_dedup import NearDeduplicator
from dealsync.llm.prefix_filter import rare_shingle_groups
from dealsync.llm.signatures import SignatureScheme
from tests.llm.support import (
    make_docs_df,
    jaccard,
    min_reachable_nodes,
    near_duplicate_components,
    make_text,
    shingles,
    make_words,
)
from tests.support import assert_same_rows, frame


def apply_edits(words, n_edits, seed):
    rng, edited = random.Random(seed), list(words)
    for pos in rng.sample(range(len(edited)), n_edits):
        edited[pos] = f"edit{seed}"
    return " ".join(edited)


def make_corpus():
    hot_words = make_words(150, "hot")
    chain_words = make_words(400, "chain")
    boundary_words = make_words(24, "edge")
    return [
        # Skewed group with a third of the rows, some of them too dissimilar to match any other.
        *(
            (100 + i, apply_edits(hot_words, (0, 1, 1, 2, 5)[i % 5], i))
            for i in range(70)
        ),
        # Only adjacent documents are similar, but all are transitively connected.
        *((299 - i, " ".join(chain_words[6 * i : 6 * i + 100])) for i in range(40)),
        *(
            (300 + i, f"{make_text(40, 'template')} {make_text(12, i)}")
            for i in range(70)
        ),
        (1, " ".join(boundary_words)),
        (2, " ".join(boundary_words[:21])),
        (3, " ".join(boundary_words[4:])),
        (4, None),
        (5, None),
        (6, ""),
        (7, " \t\n"),
        (8, "Dos Palabras"),
        (9, " dos\npalabras "),
        (10, "dos palabras más"),
        (11, "dos palabras MÁS"),
        (12, "la " * 50),
        (-13, "la " * 5),
        (14, make_text(70_000, "long")),
        (2**62, make_text(69_000, "long")),
        *[(15, make_text(30, "twice"))] * 2,
        (None, " ".join(hot_words)),
    ]


@pytest.mark.parametrize(
    "scheme",
    [SignatureScheme(0.8), SignatureScheme(0.85), SignatureScheme(0.9, chunk_errors=2)],
)
def test_signatures_within_hamming_radius_share_join_key(scheme):
    rng = np.random.default_rng(0)
    signatures = rng.integers(0, 1 << 16, (300, scheme.n_hashes), dtype=np.uint16)
    perturbed = signatures.copy()
    for row in perturbed[1:]:
        row[rng.choice(scheme.n_hashes, scheme.radius, replace=False)] ^= 1
    # Worst case: the mismatches are spread evenly across the signature.
    perturbed[0, np.linspace(0, scheme.n_hashes - 1, scheme.radius).astype(int)] ^= 1
    assert (scheme.keys(signatures) == scheme.keys(perturbed)).any(axis=1).all()
    assert not np.isin(scheme.keys(signatures[:1]), scheme.keys(signatures[1:])).any()


def test_hamming_distance_estimates_jaccard_distance():
    texts = [
        " ".join(make_words(104, i)[offset:]) for i in range(400) for offset in (0, 20)
    ]
    sizes, signatures = SignatureScheme().sign(pa.array(texts))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert sizes[:2].tolist() == [100, 80]
    assert distances.mean() == pytest.approx(128 * 0.2, abs=1)
    assert distances.std() == pytest.approx((128 * 0.2 * 0.8) ** 0.5, rel=0.2)


@pytest.mark.usefixtures("as_if_large")
def test_splitting_groups_preserves_connectivity(spark):
    def make_match_predicate(payloads):
        values = np.array([int(value) for value in payloads.to_pylist()])
        return lambda idx, candidates: abs(values[candidates] - values[idx]) <= 3

    rng = random.Random(2)
    values = {i: rng.randrange(4 if i % 2 else 600) for i in range(400)}
    values |= dict.fromkeys(duplicate_ids := range(1_000, 1_500), 0)
    groups = {
        1: range(300),
        2: range(290, 295),
        3: range(300, 400, 2),
        4: duplicate_ids,
    }
    rows = [(group, i, b"%d" % values[i]) for group, ids in groups.items() for i in ids]
    edges = find_spanning_edges(
        frame(spark, rows, "group long, id long, payload binary"),
        make_match_predicate,
        16,
    ).collect()
    pairs = (pair for ids in groups.values() for pair in combinations(ids, 2))
    matching_pairs = [(a, b) for a, b in pairs if abs(values[a] - values[b]) <= 3]
    assert min_reachable_nodes(values, edges) == min_reachable_nodes(
        values, matching_pairs
    )
    assert sum(a in duplicate_ids for a, _ in edges) == len(duplicate_ids) - 1


@pytest.mark.usefixtures("as_if_large")
def test_components_match_all_pairs_reference(spark):
    dedup = NearDeduplicator(SignatureScheme(0.85), block_signatures=16, block_texts=16)
    components_df = dedup.components(make_docs_df(spark, make_corpus()))
    expected = near_duplicate_components(make_corpus(), 0.85)
    assert_same_rows(components_df, expected)
    assert {(2, 17, 1, False), (3, 16, 3, True), (299, 96, 260, False)} <= set(expected)


def make_templated_pages(n_pages, unique_word_count_fn):
    """Build pages sharing 100 shingles, a near duplicate of every other page, then the template."""
    template = make_text(104, "template")
    pages = [
        f"{template} {make_text(unique_word_count_fn(i), i)}" for i in range(n_pages)
    ]
    return list(
        enumerate(pages + [f"{page} again" for page in pages[::2]] + [template])
    )


@pytest.mark.parametrize("n_own", [50, 21], ids=["similarity 0.5", "similarity 0.7"])
def test_work_scales_linearly_with_templated_pages(spark, monkeypatch, n_own):
    original_label_tiles = linking._label_tiles
    row_counts = []

    def spy_label_tiles(tiled_df, make_predicate):
        row_counts[-1] += tiled_df.count()
        return original_label_tiles(tiled_df, make_predicate)

    monkeypatch.setattr(linking, "_label_tiles", spy_label_tiles)
    for n_pages in (2_000, 4_000):
        row_counts.append(0)
        components_df = NearDeduplicator().components(
            make_docs_df(spark, make_templated_pages(n_pages, lambda _: n_own)[:-1])
        )
        assert components_df.where("kept").count() == n_pages
    assert row_counts[1] <= 2.5 * row_counts[0]


@pytest.mark.parametrize("threshold", [0.8, 0.85])
def test_finds_all_near_duplicates_among_templated_pages(spark, threshold):
    rows = make_templated_pages(200, lambda i: 8 + i % 50)
    dedup = NearDeduplicator(
        SignatureScheme(threshold), block_signatures=16, block_texts=16
    )
    assert_same_rows(
        dedup.components(make_docs_df(spark, rows)),
        near_duplicate_components(rows, threshold),
    )


def test_prefix_filter_runs_once_for_oversized_template_group(spark, monkeypatch):
    calls = []

    def spy_rare_shingle_groups(texts_df, scheme):
        calls.append(texts_df)
        return rare_shingle_groups(texts_df, scheme)

    monkeypatch.setattr(near_dedup, "rare_shingle_groups", spy_rare_shingle_groups)
    rows = make_templated_pages(100, lambda _: 21)[:-1]
    dedup = NearDeduplicator(block_signatures=16, block_texts=16)
    assert_same_rows(
        dedup.components(make_docs_df(spark, rows)),
        near_duplicate_components(rows, 0.8),
    )
    assert len(calls) == 1


@pytest.mark.usefixtures("as_if_large")
def test_similar_texts_share_a_rare_shingle_group(spark):
    texts = [make_text(4 + i % 9, i, vocabulary=9) for i in range(300)]
    texts_df = frame(spark, enumerate(map(str.encode, texts)), "id long, text binary")
    groups = [set() for _ in texts]
    for group, text_id in rare_shingle_groups(
        texts_df, SignatureScheme(shingle_words=1)
    ).collect():
        groups[text_id].add(group)
    shingle_sets = [shingles(text.split(), 1) for text in texts]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(300), 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    assert len(similar_pairs) > 1_000 and all(
        groups[a] & groups[b] for a, b in similar_pairs
    )


def test_drop_duplicates_keeps_one_unmodified_row_per_component(spark):
    docs_df = make_docs_df(spark, make_corpus())
    kept_ids = {
        doc_id
        for doc_id, _, _, is_kept in near_duplicate_components(make_corpus(), 0.8)
        if is_kept
    }
    assert_same_rows(
        NearDeduplicator().drop_duplicates(docs_df),
        {r for r in docs_df.collect() if r.doc_id in kept_ids},
    )


def test_sign_handles_blank_texts():
    sizes, _ = SignatureScheme().sign(pa.array(["", " "]))
    assert sizes.tolist() == [0, 0]


def test_rejects_threshold_too_low_for_join_keys():
    with pytest.raises(ValueError, match="too short"):
        SignatureScheme(0.3)

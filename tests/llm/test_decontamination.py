"""Test the sketch-based search against the exact containment of every item in every document."""

import re

import pytest

from dealsync.llm.decontamination import ContainmentSearch
from tests.llm.support import make_docs_df, make_text, shingles
from tests.support import assert_same_rows

ITEM_SCHEMA = "item_id long, text string"
TEMPLATE = "which of the following is true"

# Synthetic benchmark items.
ITEMS = [
    *((n, make_text(n, f"item {n}")) for n in (3, 4, 5, 6, 14, 24, 40, 104, 1_000)),
    *((2_000 + i, f"{TEMPLATE}: {make_text(8, i)}") for i in range(30)),
    (24, make_text(24, "item 24")),
    (25, make_text(24, "item 24").upper()),
    (None, make_text(9, "nameless")),
    (1, "Yes."),
    (2, None),
]


def make_corpus():
    full_matches = [
        (i, f"{make_text(30, i)} ({text}) {make_text(30, -i)}")
        for i, (_, text) in enumerate(ITEMS[:12])
    ]
    # Item prefixes exactly at and just below the containment threshold.
    partial_matches = [
        (
            1_000 * n + n_dropped,
            f"{make_text(n // 2 + 2 - n_dropped, f'item {n}')} {make_text(10, 'tail')}",
        )
        for n in (14, 24, 40, 104, 1_000)
        for n_dropped in (0, 1)
    ]
    return (
        full_matches
        + partial_matches
        + [
            *((100 + i, f"{TEMPLATE}? Yes. {make_text(20, -i)}") for i in range(20)),
            (50, f"{make_text(80_000, 'long')} {make_text(14, 'item 14')}"),
            (
                51,
                make_text(40, "item 40").upper().replace(" ", ",\n")
                + " "
                + make_text(9, "nameless"),
            ),
            *[(52, make_text(6, "item 6"))] * 2,
            (None, make_text(5, "item 5")),
            (53, None),
            (54, ""),
        ]
    )


def expected_leaks():
    def tokenize(text):
        return re.findall(r"\w+", (text or "").lower())

    for doc_id, text in make_corpus():
        doc_shingles = {width: shingles(tokenize(text), width) for width in (3, 4, 5)}
        for item_id, item_text in set(ITEMS):
            if len(tokens := tokenize(item_text)) >= 3:
                containment = len(
                    shingles(tokens) & doc_shingles[min(len(tokens), 5)]
                ) / len(shingles(tokens))
                if containment >= 0.5:
                    yield doc_id, item_id, containment


@pytest.mark.usefixtures("as_if_large")
def test_finds_all_leaks_without_false_positives(spark):
    docs_df = make_docs_df(spark, make_corpus())
    items_df = make_docs_df(spark, ITEMS, ITEM_SCHEMA)
    expected = list(expected_leaks())
    assert_same_rows(ContainmentSearch().find_leaks(docs_df, items_df), expected)
    assert {(50, 14, 1.0), (104_000, 104, 0.5)} <= set(expected)


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = make_docs_df(spark, make_corpus())
    items_df = make_docs_df(spark, ITEMS, ITEM_SCHEMA)
    contaminated_ids = {doc_id for doc_id, _, _ in expected_leaks()}
    clean_rows = [
        row for row in docs_df.collect() if row.doc_id not in contaminated_ids
    ]
    assert_same_rows(
        ContainmentSearch().drop_contaminated(docs_df, items_df), clean_rows
    )


def test_long_shared_template_alone_produces_no_candidates(spark, monkeypatch):
    template = make_text(22, "template")
    original_verified = ContainmentSearch._verified
    candidate_counts = []

    def spy_verified(search, texts, candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verified(search, texts, candidates, *args)

    monkeypatch.setattr(ContainmentSearch, "_verified", spy_verified)
    items = [(i, f"{template} own{i} {make_text(21, i)}") for i in range(40)]
    docs = [(i, f"{template} {make_text(30, f'page {i}')}") for i in range(200)]
    docs += [(-7, f"{template} own7 {make_text(1, 7)}"), (-8, f"{template} own8")]
    input_dfs = make_docs_df(spark, docs), make_docs_df(spark, items, ITEM_SCHEMA)
    assert_same_rows(ContainmentSearch().find_leaks(*input_dfs), [(-7, 7, 0.5)])
    assert candidate_counts == [1]


def test_empty_benchmark_flags_no_documents(spark):
    docs_df = make_docs_df(spark, [(1, "a b c")])
    items_df = make_docs_df(spark, [], ITEM_SCHEMA)
    assert_same_rows(
        ContainmentSearch().flag_documents(docs_df, items_df),
        [(1, False, 0, None, 0.0)],
    )


def test_sketch_size_grows_with_partition_but_stays_bounded():
    tuned_params = [
        ContainmentSearch().tune(1 << k, (2 << k) - 1) for k in (0, 3, 5, 14)
    ]
    assert tuned_params[:2] == [(1, 1), (10, 3)]
    assert tuned_params == sorted(tuned_params) and tuned_params[-1][0] < 32

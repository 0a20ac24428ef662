"""Test prefix-doubling deduplication against a brute-force set of all substrings."""

import pytest

from dealsync.llm.suffix_dedup import SuffixDedup
from tests.llm.support import make_docs_df, make_text, remove_repeated_bytes
from tests.support import assert_same_rows


def make_corpus():
    passage = make_text(40, "passage")
    long_text = make_text(50_000, "long")
    return [
        *((i, f"{make_text(i, i)}|{passage}|{make_text(3, -i)}") for i in range(1, 40)),
        (-3, passage[:49]),
        (40, None),
        (41, ""),
        (42, passage[:50]),
        (43, "a" * 500),
        (44, "a" * 49),
        (45, "b" + "a" * 50 + "b"),
        (46, make_text(30, "own") * 3),
        # The common prefix ends in the middle of a multi-byte UTF-8 character.
        (47, "🏠" * 20 + "é"),
        (48, "🏠" * 20 + "è"),
        (49, "\0" * 30),
        (50, "\0" * 30),
        (51, make_text(12, "halves")[:30]),
        (52, make_text(12, "halves")[30:]),
        (53, make_text(12, "halves")),
        (54, long_text),
        (55, long_text[262_000:262_300] + "#" + long_text[-60:]),
        (56, make_text(300, 1, vocabulary=2)),
        (2**62, make_text(300, 2, vocabulary=2)),
        *[(57, make_text(30, "twice"))] * 2,
        (None, passage),
    ]


@pytest.mark.parametrize(
    "dedup",
    [SuffixDedup(), SuffixDedup(fold_copies=False), SuffixDedup(13), SuffixDedup(100)],
)
def test_removes_exactly_the_substrings_seen_in_earlier_documents(spark, dedup):
    cleaned_df = dedup.remove_repeats(make_docs_df(spark, make_corpus()))
    assert_same_rows(
        cleaned_df, list(remove_repeated_bytes(make_corpus(), dedup.length))
    )


@pytest.mark.parametrize("rows", [[], [(1, make_text(30, 1)), (2, None)]])
def test_handles_input_without_repeats(spark, rows):
    cleaned_df = SuffixDedup().remove_repeats(make_docs_df(spark, rows))
    assert_same_rows(cleaned_df, list(remove_repeated_bytes(rows, 50)))

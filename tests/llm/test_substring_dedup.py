"""Test anchor-based substring deduplication against a brute-force set of all word windows."""

import pytest

from dealsync.llm.repeat_extension import find_maximal_repeats
from dealsync.llm.substring_dedup import SubstringDedup
from tests.llm.support import (
    encode_texts_by_id,
    make_docs_df,
    make_text,
    find_repeated_word_positions,
)
from tests.support import assert_same_rows, frame


def make_corpus():
    passage = make_text(20, "passage")
    rows = [
        (i, f"{make_text(i, i)}\n{passage}\t{make_text(7, -i)}") for i in range(1, 12)
    ]
    # Each pair shares exactly one window; the shifts cover every block alignment.
    for shift in range(10):
        shared_window = make_text(20, f"once {shift}")
        rows += [
            (20 + shift, f"{make_text(shift, 'a')} {shared_window}"),
            (40 + shift, f"{shared_window} end{shift}"),
        ]
    return rows + [
        (-5, make_text(19, "passage")),
        (60, None),
        (61, ""),
        (62, " \n "),
        (63, "la " * 45),
        (64, f"{make_text(25, 'own')} mitad ñ🏠 {make_text(25, 'own')}"),
        (65, passage.upper()),
        (66, passage.replace(" ", "\xa0", 1)),
        (67, make_text(60_000, "long")),
        (68, "x" * 300_000 + " " + make_text(60_000, "long")[200_000:]),
        (69, make_text(400, 1, vocabulary=2)),
        (2**62, make_text(400, 2, vocabulary=2)),
        *[(70, make_text(30, "twice"))] * 2,
        (None, passage),
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("window", [20, 7])
def test_removes_exactly_the_repeated_windows(spark, window):
    rows = make_corpus()
    repeated_positions = find_repeated_word_positions(rows, window)
    expected = []
    for doc_id, text in rows:
        words, removed_positions = (
            text or ""
        ).encode().split(), repeated_positions.get(doc_id, ())
        expected.append(
            (
                doc_id,
                [w for i, w in enumerate(words) if i not in removed_positions],
                len(words),
                len(removed_positions),
            )
        )
    cleaned_rows = (
        SubstringDedup(window).remove_repeats(make_docs_df(spark, rows)).collect()
    )
    assert_same_rows(
        [(i, text.encode().split(), *rest) for i, text, *rest in cleaned_rows], expected
    )
    assert (
        next(row.text for row in cleaned_rows if row.doc_id == 3)
        == f"{make_text(3, 3)}\n{make_text(7, -3)}"
    )


def test_repeats_are_maximal_and_reference_their_source(spark):
    shared_text = make_text(57, "shared")
    rows = [
        (1, f"{make_text(13, 1)} {shared_text} one"),
        (2, f"{make_text(4, 2)} {shared_text} two"),
        *make_corpus()[11:],
    ]
    words_by_id = {
        doc_id: text.split() for doc_id, text in encode_texts_by_id(rows).items()
    }
    repeats = SubstringDedup().find_repeats(make_docs_df(spark, rows)).collect()
    assert [tuple(repeat) for repeat in repeats if repeat.doc_id == 2] == [
        (2, 4, 57, 1, 13)
    ]
    for doc_id, start, n_words, source_id, source_start in repeats:
        assert (source_id, source_start) < (doc_id, start)
        repeat_words = [0, *words_by_id[doc_id], 0][start : start + n_words + 2]
        source_words = [1, *words_by_id[source_id], 1][
            source_start : source_start + n_words + 2
        ]
        assert [a == b for a, b in zip(repeat_words, source_words)] == [
            False,
            *[True] * n_words,
            False,
        ]


def test_duplicate_document_is_single_repeat_when_middle_has_earlier_source(spark):
    middle = make_text(25, "middle")
    text = f"{make_text(20, 'start')} {middle} {make_text(15, 'end')}"
    repeats_df = SubstringDedup().find_repeats(
        make_docs_df(spark, [(1, middle), (2, text), (3, text)])
    )
    assert_same_rows(repeats_df, [(2, 20, 25, 1, 0), (3, 0, 60, 2, 0)])


def test_consecutive_duplicate_lines_form_single_repeat(spark):
    repeats_df = SubstringDedup().find_repeats(
        make_docs_df(spark, [(1, f"{make_text(7, 1)}\n" * 1_000)])
    )
    assert_same_rows(repeats_df, [(1, 7, 6_993, 1, 0)])


def test_candidate_matches_are_verified_and_extended_by_word_comparison(spark):
    long_text = make_text(5_000, "long")
    rows = [
        (1, f"a {long_text} b"),
        (2, f"c d e {long_text}"),
        (3, make_text(50, "other")),
    ]
    texts_df = frame(
        spark, [(i, text.encode()) for i, text in rows], "id long, text binary"
    )
    candidates = [(2, 1, -2, 3_000, 3_019), (3, 1, 0, 0, 19)]
    matches_df = frame(
        spark, candidates, "id long, source_id long, shift int, first int, last int"
    )
    assert_same_rows(
        find_maximal_repeats(texts_df, matches_df, 20), [(2, 1, -2, 3, 5_002)]
    )


def test_handles_empty_input(spark):
    assert SubstringDedup().remove_repeats(make_docs_df(spark, [])).collect() == []

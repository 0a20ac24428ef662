"""Test the vectorised helpers against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dealsync.llm.buffers import (
    Texts,
    Words,
    chunk_by_bytes,
    coverage_mask,
    rolling_hashes,
)

TEXTS_STRATEGY = st.lists(
    st.text("ab\0é \n\x0b\x1c\xa0", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_words_split_on_ascii_whitespace_and_text_boundaries(texts):
    words = Words.of(Texts.of(pa.array(["cut off", *texts])[1:]))
    tokens = [
        words.texts.data[start:end].tobytes()
        for start, end in zip(words.starts, words.ends)
    ]
    tokens_per_text = [
        tokens[start:end] for start, end in zip(words.firsts, words.firsts[1:])
    ]
    assert tokens_per_text == [text.encode().split() for text in texts]


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 7))
def test_rolling_hashes_match_only_for_equal_ngrams(texts, width):
    words = [word for text in texts for word in text.encode().split()]
    ngrams = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    hashes = rolling_hashes(
        Words.of(Texts.of(pa.array(texts))).hashes(), width
    ).tolist()
    assert len(hashes) == len(ngrams)
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 10))))
def test_coverage_mask_marks_positions_within_ranges(ranges):
    starts, lengths = np.array(ranges, int).reshape(-1, 2).T
    expected = [
        any(start <= pos < start + length for start, length in ranges)
        for pos in range(30)
    ]
    assert coverage_mask(starts, starts + lengths, 30).tolist() == expected


@given(TEXTS_STRATEGY)
def test_chunks_contain_every_text_exactly_once(texts):
    assert [
        text for chunk in chunk_by_bytes(pa.array(texts), 16) for text in texts[chunk]
    ] == texts

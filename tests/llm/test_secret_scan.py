"""Test guess cost estimation and secret span detection. All credentials here are fake."""

import math
import random
import re
import tracemalloc
from functools import cache

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealsync.llm import guess_cost, queries
from dealsync.llm.guess_cost import find_min_cost_segments, build_word_ranks
from dealsync.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    get_frequent_words,
    mask_secrets,
)
from tests.llm.support import digest, make_docs_df
from tests.support import make_arrow_table, assert_same_rows

RANKS = build_word_ranks(["horse", "staple"])
HEX_SECRET = "9f3b07c2e81d4a65b0c7f912"
AWS_ACCESS_KEY = "AKIA" + "Q7X2M9Z4" * 2

# Maps each input text to its expected secrets as (kind, value) pairs.
CASES = {
    None: [],
    "": [],
    f'🏠ñ token = "{HEX_SECRET}" fin': [
        ("assign", HEX_SECRET),
        ("hex", HEX_SECRET),
        ("credential", HEX_SECRET),
    ],
    f"{HEX_SECRET[:-1]} {HEX_SECRET.upper()} {AWS_ACCESS_KEY[:-1]}": [],
    f"x{AWS_ACCESS_KEY}x": [("access", AWS_ACCESS_KEY)],
    "'API_KEY' : 'changeme'": [("assign", "changeme")],
    # The first assignment's value is too short, but its match consumes the second key name.
    "token=token:aaaaaaaa": [("credential", "token:aaaaaaaa")],
    "ſecret=aaaaaaaa": [],
    "pwd: T7#kq!Zp2w": [("credential", "T7#kq!Zp2w")],
    "pwd: qwerty123 and pwd=xxxxxxxxxxxx and pwd=${DB_PASSWORD_X9}": [],
    "the password is unknowable, but my password is j8Hw2kLq": [
        ("credential", "j8Hw2kLq")
    ],
    "db://ana:r9$Kd2_vm@db.example.com/x": [("credential", "r9$Kd2_vm")],
    "filler " * 200_000 + HEX_SECRET: [("hex", HEX_SECRET)],
    "ab" * 10_000: [("hex", "ab" * 10_000)],
}


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("", []),
        ("P@ssw0rd", ["word"]),
        ("esroh", ["word"]),
        ("horsestaple1987", ["word", "word", "date"]),
        ("24/12/1999", ["date"]),
        ("k7Xk7Xk7Xk7X", ["repeat"]),
        ("qwertyhnm", ["walk"]),
        ("zaq1xsw2", ["walk", "walk"]),
        ("lmnopqr", ["sequence"]),
        ("x9#Qdragon", ["brute", "word"]),
    ],
)
def test_recognises_password_patterns(value, kinds):
    assert [
        segment.kind for segment in find_min_cost_segments(value, RANKS)[1]
    ] == kinds


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(["horse", "Key", "1999", "asdf", "zz", "7", "İ", "#q"]),
        max_size=5,
    )
)
def test_segmentation_has_minimum_cost(parts):
    value = "".join(parts)

    @cache
    def min_cost_from(start):
        ends = range(start + 1, len(value) + 1)
        candidates = [
            (end, sum(map(guess_cost.character_bits, value[start:end]))) for end in ends
        ]
        candidates += [
            (segment.end, segment.bits)
            for segment in guess_cost.match_patterns_at(value, start, RANKS)
        ]
        return min(
            (
                bits + guess_cost.SEGMENT_BITS + min_cost_from(end)
                for end, bits in candidates
            ),
            default=0,
        )

    bits, segments = find_min_cost_segments(value, RANKS)
    assert bits == pytest.approx(min_cost_from(0))
    assert bits == pytest.approx(
        sum(segment.bits + guess_cost.SEGMENT_BITS for segment in segments)
    )
    assert "".join(value[segment.start : segment.end] for segment in segments) == value
    assert find_min_cost_segments(value, RANKS, ceiling=25)[0] == pytest.approx(
        min(bits, 25)
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from(["a", "ab", "aab", "aabaab", "abaab"]), min_size=1).map(
        "".join
    )
)
def test_matches_all_repeat_patterns(value):
    units = (value[:n] for n in range(1, len(value)) if value.startswith(2 * value[:n]))
    expected_ends = [
        re.match(f"({u})+", value).end()
        for u in units
        if not re.fullmatch(r"(.+)\1+", u)
    ]
    segments = guess_cost.match_patterns_at(value, 0, RANKS)
    assert [
        segment.end for segment in segments if segment.kind == "repeat"
    ] == expected_ends


def test_patterns_have_no_length_limit():
    unit = "".join(random.Random(1).sample("bdfhkmpsuxz" * 3, 33))
    for text in (unit, unit + unit[::-1] + "7"):
        assert (
            find_min_cost_segments(text * 4, RANKS)[0]
            <= find_min_cost_segments(text, RANKS)[0] + 3 + 1e-9
        )
    assert find_min_cost_segments(unit, build_word_ranks([unit]))[0] == 1
    (secret,) = SecretScanner(RANKS, 20).secrets(f"the password is {unit * 3}7")
    assert secret.end - secret.start == 100


def test_finds_full_span_of_20mb_secrets_in_bounded_memory():
    size = 20_000_000
    random_hex = random.Random(1).randbytes(size // 2).hex()
    repeat_bits = math.log2(33) + math.log2(size) + 2
    cases = [
        ("dump ", random_hex, "hex", None),
        ("pwd: ", random_hex.upper(), "credential", 64),
    ]
    for prefix, value, kind, bits in [
        *cases,
        ("pwd: ", "*" * size, "credential", repeat_bits),
    ]:
        text = prefix + value
        tracemalloc.start()
        secrets = SecretScanner(RANKS, 20).secrets(text)
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert secrets[0][:4] == (kind, 5, 5 + size, pytest.approx(bits))
        assert peak < 3 * size


def test_base_spans_are_leftmost_matches_of_each_pattern(spark, tmp_path):
    key_names = "password|passwd|secret|token|api_?key"
    patterns = {
        "assign": (rf"""(?ai)(?:{key_names})["']? *[:=] *["']?([\w+/.=-]+)""", 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    parts = "TOKEN passwd apikey Secret abc 🏠 = = : ' \" AKIA".split()
    parts += [" ", "\t", HEX_SECRET[:12], AWS_ACCESS_KEY]
    texts = [
        None,
        *("".join(random.Random(i).choices(parts, k=i % 60)) for i in range(300)),
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        spans = [
            (kind, *match.span())
            for kind, (pattern, min_length) in patterns.items()
            for match in re.finditer(pattern, text or "")
            if len(match[1]) >= min_length
        ]
        serialized_spans = ",".join(
            f"{kind}:{a}:{b}" for kind, a, b in sorted(spans, key=lambda s: s[1])
        )
        counts = [sum(span[0] == kind for span in spans) for kind in patterns]
        expected.append((doc_id, *counts, digest(serialized_spans)))
    assert all(any(row[column] > 1 for row in expected) for column in (1, 2, 3))
    table = make_arrow_table(enumerate(texts), "doc_id long, text string")
    pq.write_table(table, tmp_path / "documents.parquet")
    result_df = queries.secret_scan(spark, str(tmp_path))
    assert_same_rows(result_df.select(result_df.columns[:5]), expected)


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # In the second text, the hex match includes the first letter of the following key name.
    texts = [f'🏠 Token = "{HEX_SECRET}"', f"{HEX_SECRET}apikey:aaaaaa"]
    table = make_arrow_table(enumerate(texts), "doc_id long, text string")
    pq.write_table(table, tmp_path / "documents.parquet")
    result_df = queries.secret_scan(spark, str(tmp_path)).select(
        "doc_id", "base_sha256", "spans"
    )
    first_spans = "assign:2:35,hex:11:35"
    second_spans = "hex:0:25,assign:24:37"
    expected = [
        (0, digest(first_spans), f"{first_spans},credential:11:35"),
        (1, digest(second_spans), second_spans),
    ]
    assert_same_rows(result_df, expected)


def test_finds_secrets_at_correct_offsets(spark):
    result_rows = find_secrets(
        make_docs_df(spark, [(None, text) for text in CASES] * 2)
    ).collect()
    assert len(result_rows) == 2 * len(CASES)
    for row in result_rows:
        assert [(s.kind, row.text[s.start : s.end]) for s in row.secrets] == CASES[
            row.text
        ]


def test_corpus_dictionary_words_are_not_flagged(spark):
    docs_df = make_docs_df(
        spark, [(1, "pwd: Zanahorias"), (2, "zanahorias y zanahorias"), (3, None)]
    )
    dictionary = get_frequent_words(docs_df)
    assert (dictionary, get_frequent_words(docs_df, 1)) == (
        ["zanahorias", "pwd"],
        ["zanahorias"],
    )
    assert find_secrets(docs_df).where("size(secrets) > 0").count() == 1
    assert find_secrets(docs_df, dictionary).where("size(secrets) > 0").count() == 0


def test_dictionary_excludes_frequently_leaked_password(spark):
    templates = [
        "x: pwd: {}",
        "pwd => '{}'",
        'pwd := "a {}"',
        "x: --password {}",
        "db://ana:{}@host",
    ]
    docs_df = make_docs_df(
        spark,
        list(enumerate([template.format("xkqzjvwmtr") for template in templates] * 20)),
    )
    dictionary = get_frequent_words(docs_df)
    assert dictionary == ["pwd"]
    assert find_secrets(docs_df, dictionary).where("size(secrets) = 0").isEmpty()


def test_dictionary_includes_words_after_long_separators_and_unclosed_quotes(spark):
    rows = [
        (1, separator * 300_000 + "\nhorse") for separator in ("-", "=", ": ", '="')
    ]
    docs_df = make_docs_df(spark, [*rows, (2, 'said: "a staple')])
    assert get_frequent_words(docs_df) == ["horse", "said", "staple"]


def test_masking_replaces_only_secrets(spark):
    rows = [
        (1, f'ñ token="{HEX_SECRET}" y {AWS_ACCESS_KEY}.'),
        (2, "a token of thanks"),
        (3, None),
    ]
    masked_rows = [(1, 'ñ token="[SECRET]" y [SECRET].'), *rows[1:]]
    assert_same_rows(
        mask_secrets(mask_secrets(make_docs_df(spark, rows))),
        make_docs_df(spark, masked_rows),
    )
    assert find_secrets(make_docs_df(spark, [])).isEmpty()

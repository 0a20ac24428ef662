"""Estimate password strength from the minimum-cost segmentation into patterns that attackers try.

Costs are in bits (log2 of the number of guesses), so segment costs are additive. The approach
follows Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016).
"""

import re
from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush
from itertools import chain, groupby, takewhile
from math import inf, log2
from typing import NamedTuple

# Well-known passwords and common placeholder values, most likely first.
COMMON_PASSWORDS = (
    "password",
    "admin",
    "secret",
    "test",
    "example",
    "changeme",
    "welcome",
    "letmein",
    "default",
    "root",
    "user",
    "login",
    "guest",
    "pass",
    "token",
    "key",
    "api",
    "your",
    "here",
    "none",
    "null",
    "true",
    "false",
    "empty",
    "dummy",
    "sample",
    "placeholder",
    "redacted",
    "hidden",
    "required",
    "optional",
    "string",
    "value",
    "undefined",
    "todo",
    "master",
    "hello",
    "iloveyou",
    "love",
    "monkey",
    "dragon",
    "football",
    "baseball",
    "sunshine",
    "princess",
    "shadow",
    "superman",
    "hunter",
    "qwerty",
    "spring",
    "summer",
    "autumn",
    "winter",
)

MIN_WORD_LENGTH = 3

# US keyboard rows, unshifted and shifted. Each row starts half a key right of the one above.
_KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: (row, 2 * column + row)
    for rows in (_KEYBOARD_ROWS, _SHIFTED_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_SHIFTED_CHARS = frozenset("".join(_SHIFTED_ROWS))
_NEIGHBOUR_OFFSETS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}

# Maps leetspeak digits and symbols back to letters.
_LEET_TABLE = str.maketrans("4@3!10$57", "aaeiiosst")

_DAY = "(?:0?[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0?[1-9]|1[0-2])"
_YEAR = "(?:19|20)?[0-9]{2}"
_DATE_RE = re.compile(
    rf"{_DAY}([-/._]?){_MONTH}\1{_YEAR}|{_MONTH}([-/._]?){_DAY}\2{_YEAR}"
    rf"|{_YEAR}([-/._]?){_MONTH}\3{_DAY}"
)
_DATE_START_RE = re.compile("[0-9][-/._0-9]{3,9}")
_FULL_YEAR_RE = re.compile("(?:19|20)[0-9]{2}")
_YEAR_SEARCH_SPACE = 100

# Maximum chunk size, in characters, when comparing long substrings.
_COMPARE_CHUNK_CHARS = 1 << 16

# Per-segment penalty, since the attacker also has to guess which pattern comes next.
SEGMENT_BITS = 1.0


class Segment(NamedTuple):
    """A span of a password matched by a single pattern."""

    kind: str
    start: int
    end: int
    bits: float


class WordRanks(NamedTuple):
    """The guess rank of each dictionary word, and the distinct word lengths in ascending order."""

    ranks: dict[str, int]
    lengths: list[int]


def build_word_ranks(words: Iterable[str] = ()) -> WordRanks:
    """Rank each word by its earliest position in ``words`` or ``COMMON_PASSWORDS``."""
    ranks: dict[str, int] = {}
    for rank, word in chain(enumerate(COMMON_PASSWORDS, 1), enumerate(words, 1)):
        ranks[word] = min(rank, ranks.get(word, rank))
    return WordRanks(
        ranks, sorted({len(word) for word in ranks if len(word) >= MIN_WORD_LENGTH})
    )


def find_min_cost_segments(
    value: str,
    word_ranks: WordRanks,
    ceiling: float = inf,
    is_repeat_unit: bool = False,
) -> tuple[float, list[Segment]]:
    """Return the minimum cost of ``value`` and its segments, or ``(ceiling, [])`` if not below it.

    The dynamic programming table only holds positions reachable for less than ``ceiling``, so a
    finite ceiling keeps it small regardless of input length.
    """
    # A state is (position, in a brute-force span). Extending such a span has no segment penalty.
    best: dict[tuple[int, bool], tuple[float, tuple[Segment, ...]]] = {
        (0, False): (0.0, ())
    }
    positions = [0]

    def relax(path: tuple[Segment, ...], bits: float) -> None:
        state = path[-1].end, path[-1].kind == "brute"
        if bits < best.get(state, (ceiling,))[0]:
            best[state] = bits, path
            heappush(positions, state[0])

    while positions:
        pos = heappop(positions)
        best_pattern = best.pop((pos, False), None)
        best_brute = best.pop((pos, True), None)
        if not (best_pattern or best_brute):
            continue
        bits, path = min(filter(None, (best_pattern, best_brute)))
        if pos == len(value):
            return bits, list(path)
        brute_char = Segment("brute", pos, pos + 1, character_bits(value[pos]))
        if best_brute:
            path_bits, (*prefix, span) = best_brute
            extended_span = span._replace(end=pos + 1, bits=span.bits + brute_char.bits)
            relax((*prefix, extended_span), path_bits + brute_char.bits)
        for segment in (
            brute_char,
            *match_patterns_at(value, pos, word_ranks, ceiling - bits, is_repeat_unit),
        ):
            relax((*path, segment), bits + segment.bits + SEGMENT_BITS)
    return ceiling, []


def character_bits(character: str) -> float:
    """Return the cost of brute-forcing one character within its character class."""
    if character.isdigit():
        return log2(10)
    return log2(26) + character.isupper() if character.isalpha() else log2(33)


def match_patterns_at(
    value: str,
    start: int,
    word_ranks: WordRanks,
    ceiling: float = inf,
    is_repeat_unit: bool = False,
) -> Iterator[Segment]:
    """Yield the pattern matches at ``start``. Matches costing ``ceiling`` or more may be omitted.

    A repeat costs the bits of its unit plus log2 of its count. Within a repeat unit, only
    single-character repeats are matched.
    """
    yield from _match_words(value, start, word_ranks)
    yield from _match_dates(value, start)
    for matches in (
        _match_sequences(
            value,
            start,
            "walk",
            _keyboard_step,
            len(_KEY_POSITIONS) // 2,
            len(_NEIGHBOUR_OFFSETS),
        ),
        _match_sequences(value, start, "sequence", _alphabet_step, 36, 2),
    ):
        yield from takewhile(lambda segment: segment.bits < ceiling, matches)
    for length, count in _find_repeats(
        value, start, 1 if is_repeat_unit else (len(value) - start) // 2
    ):
        unit_bits, _ = find_min_cost_segments(
            value[start : start + length], word_ranks, ceiling, True
        )
        yield Segment("repeat", start, start + length * count, unit_bits + log2(count))


def _match_words(value: str, start: int, word_ranks: WordRanks) -> Iterator[Segment]:
    for length in word_ranks.lengths:
        token = value[start : start + length]
        word = (lower := token.lower()).translate(_LEET_TABLE)
        if len(token) < length or not word.isalpha():
            return
        rank = min(
            word_ranks.ranks.get(word, inf), 2 * word_ranks.ranks.get(word[::-1], inf)
        )
        if rank < inf:
            leet_bits = sum(a != b for a, b in zip(word, lower))
            case_bits = _variant_bits([letter.isupper() for letter in token])
            yield Segment(
                "word", start, start + length, log2(rank) + leet_bits + case_bits
            )


def _match_dates(value: str, start: int) -> Iterator[Segment]:
    if match := _DATE_START_RE.match(value, start):
        candidate = match[0]
        if _FULL_YEAR_RE.match(candidate):
            yield Segment("date", start, start + 4, log2(_YEAR_SEARCH_SPACE))
        for length in range(6, len(candidate) + 1):
            if _DATE_RE.fullmatch(candidate, 0, length):
                separator_choices = 1 if candidate[:length].isdigit() else 4
                yield Segment(
                    "date",
                    start,
                    start + length,
                    log2(365 * _YEAR_SEARCH_SPACE * separator_choices),
                )


def _match_sequences(
    value: str,
    start: int,
    kind: str,
    step_fn: Callable[[str, str], object],
    n_starts: int,
    n_directions: int,
) -> Iterator[Segment]:
    """Yield adjacent-character sequences from ``start`` to the end of each same-direction run."""
    steps = takewhile(
        bool, (step_fn(value[i], value[i + 1]) for i in range(start, len(value) - 1))
    )
    n_steps = 0
    for n_runs, (_, run) in enumerate(groupby(steps), 1):
        if (n_steps := n_steps + len(list(run))) > 1:
            end = start + n_steps + 1
            shift_bits = _variant_bits(
                [key in _SHIFTED_CHARS for key in value[start:end]]
            )
            run_bits = n_runs * log2(n_directions * (1 + n_steps / n_runs))
            yield Segment(kind, start, end, log2(n_starts) + run_bits + shift_bits)


def _find_repeats(value: str, start: int, max_length: int) -> Iterator[tuple[int, int]]:
    """Yield ``(length, count)`` for each unit that repeats at ``start`` and is not itself a repeat.

    A unit of at least n characters repeats its first n, so a substring search finds the next
    candidate. After a repeat, the next unit must be about as long as that whole repeat (the Fine
    and Wilf periodicity theorem).
    """
    min_length = 1
    while min_length <= max_length:
        next_start = value.find(
            value[start : start + min_length],
            start + min_length,
            start + 3 * min_length - 1,
        )
        if next_start < 0:
            min_length *= 2
            continue
        length = next_start - start
        prefix_length = _common_prefix_length(value, start, next_start)
        if prefix_length >= length:
            yield length, prefix_length // length + 1
        min_length = max(length, prefix_length) + 1


def _common_prefix_length(value: str, one: int, other: int) -> int:
    """Return the common prefix length of ``value[one:]`` and ``value[other:]``, for one < other."""
    length, stride = 0, 1
    while stride:
        if value.startswith(
            value[one + length : one + length + stride], other + length
        ):
            length = length + stride
            stride = min(2 * stride, _COMPARE_CHUNK_CHARS)
        else:
            stride //= 2
    return length


def _keyboard_step(one: str, other: str) -> tuple[int, int] | None:
    if one not in _KEY_POSITIONS or other not in _KEY_POSITIONS:
        return None
    (row, column), (next_row, next_column) = _KEY_POSITIONS[one], _KEY_POSITIONS[other]
    step = next_row - row, next_column - column
    return step if step in _NEIGHBOUR_OFFSETS else None


def _alphabet_step(one: str, other: str) -> int | None:
    step = ord(other) - ord(one)
    return step if abs(step) == 1 and (one + other).isalnum() else None


def _variant_bits(is_shifted: list[bool]) -> float:
    """Return the cost of guessing which characters are uppercase or shifted.

    Shifting all characters or only the first is common, so it costs just one bit.
    """
    if not any(is_shifted):
        return 0.0
    if all(is_shifted) or not any(is_shifted[1:]):
        return 1.0
    minority_count = min(sum(is_shifted), len(is_shifted) - sum(is_shifted))
    return min(minority_count * log2(len(is_shifted)), len(is_shifted))

"""Secret detection and masking.

Three fixed patterns detect secrets by their format. In addition, every value in a credential context
is scored by ``guess_cost``. A value with a high guess cost is treated as a real credential; one with
a low cost, such as ``changeme`` or ``xxxxxxxx``, is treated as a placeholder.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    length,
    make_valid_utf8,
    regexp_replace,
)

from dealsync.llm.frames import (
    set_default_arrow_batch_size,
    checkpoint_and_release_shuffle,
)
from dealsync.llm.guess_cost import (
    MIN_WORD_LENGTH,
    WordRanks,
    find_min_cost_segments,
    build_word_ranks,
)
from dealsync.llm.shingles import tokenize_lowercase
from dealsync.operators.broadcasting import collect_settings

# About a million guesses, which is more than an online attack can try.
MIN_GUESS_BITS = 20.0

# Infeasible for any attack. Scoring stops here, so its runtime doesn't grow with a value's length.
STRONG_BITS = 64.0

# A word uses one dictionary slot per this many letters, rounded up.
_LETTERS_PER_DICTIONARY_SLOT = 32

# Maps each secret kind to its regex (the last group captures the secret) and minimum length.
_FIXED_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
FIXED_PATTERN_KINDS = tuple(_FIXED_PATTERNS)
CREDENTIAL = "credential"

# Keywords that introduce a credential in config settings, command-line options and prose.
_CREDENTIAL_NAME_PATTERN = (
    "(?:pass(?:word|wort|wd|phrase|code)|[_-]pass|pwd|secret|token|credentials?|contraseña|kennwort"
    "|mot de passe|(?:api|access|auth|private|secret)[_-]?key)"
)
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]+))"""
_CREDENTIAL_CONTEXT_RE = re.compile(
    "|".join(
        [
            rf"""{_CREDENTIAL_NAME_PATTERN}["']?[ \t]*(?:=>|:=|[:=])[ \t]*{_VALUE_PATTERN}""",
            rf"--{_CREDENTIAL_NAME_PATTERN}[ \t]+{_VALUE_PATTERN}",
            # In prose, a word only counts as a value if it contains a digit.
            rf"(?:{_CREDENTIAL_NAME_PATTERN} (?:is|was|es|est|ist)|\bbearer) (?=[^\s0-9]*+[0-9]){_VALUE_PATTERN}",
            r"://[^\s/:@]+:([^\s/@]+)@",
        ]
    ),
    re.IGNORECASE,
)

# Matches references to a credential: variables, template placeholders and function calls.
_PLACEHOLDER_RE = re.compile(
    r"\$[A-Z_]+|%\w+%|\$?\{.*|\$\(.*|<.*>|\[.*\]\W{0,3}|[a-z_.]+[(\[].*"
)

# Matches any assignment or command-line option together with its value, regardless of the name.
_ANY_VALUE_PATTERN = (
    r"""(?:[:=]++>?|--[\w-]*+)[ \t]*+(?:"[^"\n]*+"|'[^'\n]*+'|(?!--)[^\s:=]++)?"""
)

# Texts that don't match this prefilter can skip the full scan.
_PREFILTER_PATTERN = (
    rf"(?i:{_CREDENTIAL_NAME_PATTERN}|bearer )|://[^\s/@]+@|AKIA|[0-9a-f]{{24}}"
)

_SECRETS_SCHEMA = (
    "array<struct<kind:string,start:long,end:long,guess_bits:double,patterns:string,"
    "match_start:long>>"
)


class Secret(NamedTuple):
    """A detected secret: its span, its guess cost and the patterns that account for that cost.

    Only values in a credential context are scored, and scores are capped at ``STRONG_BITS``. A
    value that reaches the cap has no patterns. ``match_start`` is the start of the full match: the
    key name for the ``assign`` kind, and ``start`` for all other kinds.
    """

    kind: str
    start: int
    end: int
    guess_bits: float | None
    patterns: str | None
    match_start: int


def get_frequent_words(
    docs: DataFrame, n_words: int | None = 30_000, text_column: str = "text"
) -> list[str]:
    """Build an attack dictionary of the most frequent words in the corpus, most frequent first.

    Values of settings and options are excluded; otherwise a password would become a dictionary word
    just because it leaked. Words with equal counts are kept or dropped together, and a very long
    word uses several slots, so the result may have fewer than ``n_words`` entries. Pass None to
    keep all words, which must be small enough to broadcast.
    """
    prose = regexp_replace(text_column, _ANY_VALUE_PATTERN, " ")
    words = tokenize_lowercase(prose, rf"\p{{L}}{{{MIN_WORD_LENGTH},}}")
    word_counts = checkpoint_and_release_shuffle(
        docs.select(explode(words).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    count_cutoff = 0 if n_words is None else _find_count_cutoff(word_counts, n_words)
    frequent_words = collect_settings(
        word_counts.where(col("n") > count_cutoff).repartition(1), "the dictionary"
    )
    return [
        row.word for row in sorted(frequent_words, key=lambda row: (-row.n, row.word))
    ]


def find_secrets(
    docs: DataFrame,
    dictionary: Sequence[str] = (),
    *,
    min_guess_bits: float = MIN_GUESS_BITS,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column: an array of ``Secret`` sorted by start offset, then by kind.

    Offsets are zero-based code point positions with an exclusive end, and cover the secret value
    without its key name. Secrets of different kinds may overlap. Each row is scanned in full and
    independently, so duplicate rows get identical results and other columns have no effect. Null or
    empty texts have no secrets, empty input gives an empty result, and an existing ``secrets``
    column is replaced. Secrets can be any length: in addition to the text itself, a task uses at
    most three times the text's size in memory.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    scanner = SecretScanner(build_word_ranks(dictionary), min_guess_bits)

    @arrow_udf(_SECRETS_SCHEMA)
    def scan_texts(texts: pa.Array) -> pa.Array:
        secrets_by_row: list[list[Secret]] = [[] for _ in range(len(texts))]
        for row_index, text in _iter_candidate_texts(texts):
            secrets_by_row[row_index] = scanner.secrets(text)
        field_types = (
            pa.string(),
            pa.int64(),
            pa.int64(),
            pa.float64(),
            pa.string(),
            pa.int64(),
        )
        return pa.array(
            secrets_by_row, pa.list_(pa.struct(zip(Secret._fields, field_types)))
        )

    return docs.withColumn("secrets", scan_texts(make_valid_utf8(text_column)))


def mask_secrets(
    docs: DataFrame,
    dictionary: Sequence[str] = (),
    *,
    mask: str = "[SECRET]",
    min_guess_bits: float = MIN_GUESS_BITS,
    text_column: str = "text",
) -> DataFrame:
    """Replace the secrets that ``find_secrets`` detects with ``mask``, merging overlapping spans.

    All rows and columns are preserved. Texts without secrets, including nulls, are unchanged.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    scanner = SecretScanner(build_word_ranks(dictionary), min_guess_bits)

    @arrow_udf("string")
    def mask_texts(texts: pa.Array) -> pa.Array:
        masked_texts: list[str | None] = [None] * len(texts)
        for row_index, text in _iter_candidate_texts(texts):
            parts, cursor = [], 0
            for secret in scanner.secrets(text):
                if secret.start >= cursor:
                    parts += [text[cursor : secret.start], mask]
                cursor = max(cursor, secret.end)
            masked_texts[row_index] = (
                "".join([*parts, text[cursor:]]) if parts else None
            )
        return pa.array(masked_texts, pa.string())

    text = coalesce(mask_texts(make_valid_utf8(text_column)), text_column)
    return docs.withColumn(text_column, text)


def _find_count_cutoff(word_counts: DataFrame, n_slots: int) -> int:
    # A plain top-N would fetch N words from every partition, whereas there are few distinct counts.
    total_slots = F.sum(ceil(length("word") / _LETTERS_PER_DICTIONARY_SLOT))
    for count, slots_needed in sorted(
        word_counts.groupBy("n").agg(total_slots).collect(), reverse=True
    ):
        if (n_slots := n_slots - slots_needed) < 0:
            return count
    return 0


def _iter_candidate_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    for row_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        yield row_index, texts[row_index].as_py()


@dataclass(frozen=True)
class SecretScanner:
    """Scans a single text for secrets."""

    ranks: WordRanks
    min_guess_bits: float

    def secrets(self, text: str) -> list[Secret]:
        detections = [
            (kind, match.span(match.lastindex), match.start())
            for kind, (pattern, min_length) in _FIXED_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if len(match[match.lastindex]) >= min_length
        ]
        guess_costs = {
            match.span(match.lastindex): self._price(match[match.lastindex])
            for match in _CREDENTIAL_CONTEXT_RE.finditer(text)
            if not _PLACEHOLDER_RE.fullmatch(text, *match.span(match.lastindex))
        }
        credential_spans = (
            span
            for span, (bits, _) in guess_costs.items()
            if bits >= self.min_guess_bits
        )
        detections += [(CREDENTIAL, span, span[0]) for span in credential_spans]
        secrets = (
            Secret(kind, *span, *guess_costs.get(span, (None, None)), match_start)
            for kind, span, match_start in detections
        )
        return sorted(secrets, key=lambda secret: secret.start)

    def _price(self, value: str) -> tuple[float, str]:
        bits, segments = find_min_cost_segments(
            value, self.ranks, max(STRONG_BITS, self.min_guess_bits)
        )
        return bits, "+".join(dict.fromkeys(segment.kind for segment in segments))

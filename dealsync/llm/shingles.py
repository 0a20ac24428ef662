"""Column expressions for tokenization and word shingles (n-grams)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    get,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    transform,
    xxhash64,
)

from dealsync.functions.expressions import ColumnOrName, let

# Matches a token delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Matches a token made up of only Unicode letters, combining marks and digits.
ALPHANUMERIC_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def word_count(text: ColumnOrName) -> Column:
    """Return the number of words, or 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def tokenize_lowercase(text: ColumnOrName, pattern: str = WORD_PATTERN) -> Column:
    """Lowercase the text and return its words, or an empty array for null."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(pattern), 0)


def shingle_hashes(words: ColumnOrName, width: int) -> Column:
    """Return a 64-bit hash of each ``width``-word shingle. Shorter or empty input is one shingle."""

    def hash_shingles(tokens: Column) -> Column:
        return transform(
            _starts(tokens, width),
            lambda start: xxhash64(*(get(tokens, start + i) for i in range(width))),
        )

    return let(words, hash_shingles)


def shingle_texts(words: ColumnOrName, width: int) -> Column:
    """Return the shingles that ``shingle_hashes`` hashes, as strings of space-separated words."""

    def build_shingles(tokens: Column) -> Column:
        return transform(
            _starts(tokens, width),
            lambda start: array_join(F.slice(tokens, start + 1, width), " "),
        )

    return let(words, build_shingles)


def _starts(words: Column, width: int) -> Column:
    return sequence(lit(0), greatest(size(words) - width, lit(0)))

"""Expressions for cleaning and normalizing text cells."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    java_method,
    length,
    lit,
    ltrim,
    octet_length,
    regexp_extract,
    regexp_like,
    regexp_replace,
    trim,
    when,
)

from dealsync.functions.expressions import ColumnOrName, matches_fully

# Unicode White_Space plus the four information separators; Spark's trim only removes spaces.
_WHITESPACE_CHARS = r"\t\n\x0B\f\r\x1C\x1D\x1E\x1F\x85\p{Z}"

# Placeholders that export tools write for missing values. In legacy data, "Nat" is a valid value.
NULL_TOKENS = ("nan", "nat", "none", "null")
LEGACY_NULL_TOKENS = ("nan", "none", "null")


def strip(text: ColumnOrName, null_tokens: Sequence[str] = ()) -> Column:
    """Trim leading and trailing whitespace, mapping null and ``null_tokens`` to an empty string."""
    null_token_lookahead = (
        rf"(?!(?i:{'|'.join(null_tokens)})[{_WHITESPACE_CHARS}]*+\z)"
        if null_tokens
        else ""
    )
    content_pattern = rf"(?s)\A[{_WHITESPACE_CHARS}]*+{null_token_lookahead}(.*[^{_WHITESPACE_CHARS}])"
    return coalesce(regexp_extract(text, content_pattern, 1), lit(""))


def clean(text: ColumnOrName) -> Column:
    """Trim a source or sheet cell for syncing, treating ``NULL_TOKENS`` as empty."""
    return strip(text, NULL_TOKENS)


def legacy_clean(text: ColumnOrName) -> Column:
    """Trim a legacy export or staging feed cell, treating ``LEGACY_NULL_TOKENS`` as empty."""
    return strip(text, LEGACY_NULL_TOKENS)


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Trim the text and collapse each run of whitespace, including newlines, to a single space."""
    irregular_whitespace = f"[{_WHITESPACE_CHARS}](?:[{_WHITESPACE_CHARS}]+|(?<! ))"
    return coalesce(trim(regexp_replace(text, irregular_whitespace, " ")), lit(""))


def has_content(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-whitespace character; returns null for null input."""
    return regexp_like(text, lit(f"[^{_WHITESPACE_CHARS}]"))


def extract_digits(text: ColumnOrName) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def without_leading_zeros(text: ColumnOrName) -> Column:
    """Strip leading zeros from an all-digit code, as a spreadsheet does; other values are unchanged."""
    return regexp_replace(text, r"\A(?=[0-9]++\z)0+(?=[0-9])", "")


def is_padded_form(code: Column, padded: Column) -> Column:
    """Check whether ``padded`` is the all-digit ``code`` left-padded with zeros."""
    return (ltrim(padded, lit("0")) == code) & matches_fully(code, "[0-9]++")


def decompose_unicode(text: ColumnOrName, canonical: bool = False) -> Column:
    """Normalize non-null text to Unicode NFKD, or to NFD if ``canonical`` is set.

    NFD preserves the ordinal indicators U+00BA and U+00AA. Spark has no built-in normalization
    function, so this calls the ICU library that Spark bundles for collations.
    """
    normalizer = lit("com.ibm.icu.text.Normalizer")
    is_ascii = length(text) == octet_length(text)
    decomposed = java_method(normalizer, lit("decompose"), text, lit(not canonical))
    return coalesce(when(~is_ascii, decomposed), text)


def strip_accents(text: ColumnOrName) -> Column:
    """Decompose the text and remove its combining marks."""
    return regexp_replace(decompose_unicode(text), r"\p{Mn}+", "")

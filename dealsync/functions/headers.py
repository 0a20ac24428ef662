"""Match header cells in legacy exports to column names."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_like,
    regexp_replace,
    try_element_at,
    when,
)

from dealsync.functions.expressions import ColumnOrName, collection_literal
from dealsync.functions.text import decompose_unicode
from dealsync.schema import LEGACY_COLUMNS

# Alternative header tokens that exports use for legacy columns.
HEADER_ALIASES = {
    "ano": "anio",
    "precio": "precioventa",
    "codigo": "codigounidad",
    "modelo": "marcamodelo",
}
TOKEN_TO_COLUMN = {name: name for name in LEGACY_COLUMNS} | HEADER_ALIASES


def normalize_header(cell: ColumnOrName) -> Column:
    """Reduce a cleaned cell to lowercase alphanumerics, removing accents and any suffix like ``.1``."""
    stem = regexp_replace(cell, r"\.[0-9]++\z", "")
    return regexp_replace(decompose_unicode(lower(stem)), "[^a-z0-9]+", "")


def match_header_token(cell: ColumnOrName, tokens: Collection[str]) -> Column:
    """Return the normalized cell if it is in ``tokens`` (each at least three letters), else null.

    Unicode decomposition is expensive, so it is skipped for the many cells that can't match: those
    that are empty, start with a digit, or start with three ASCII alphanumerics that prefix no token.
    """
    prefixes = "|".join(sorted({token[:3] for token in tokens}))
    skip_pattern = rf"(?i)\A(?:\z|[0-9]|(?!{prefixes})[a-z0-9]{{3}})"
    vocabulary = collection_literal(
        {token: token for token in tokens}, "map<string,string>"
    )
    return when(
        ~regexp_like(cell, lit(skip_pattern)),
        try_element_at(vocabulary, normalize_header(cell)),
    )


def resolve_column_name(token: ColumnOrName) -> Column:
    """Map a header token to its legacy column name, or null if it is unknown."""
    return try_element_at(
        collection_literal(TOKEN_TO_COLUMN, "map<string,string>"), token
    )

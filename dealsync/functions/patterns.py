"""Predicates for inferring the value type of a cleaned cell."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, octet_length, replace, substring_index

from dealsync.functions.expressions import matches_fully
from dealsync.functions.headers import match_header_token

# Deal stages found in legacy exports, normalized like header tokens.
STAGE_TOKENS = (
    "asignado",
    "autorizado",
    "facturada",
    "turnoentrega",
    "ingresado",
    "patentado",
    "entregado",
)


def _matches_numeric(
    cell: Column, min_length: int, max_length: int, pattern: str
) -> Column:
    """Match a pattern of digits and punctuation. Two cheap prechecks skip the regex for most cells."""
    return (
        (cell < ":")
        & octet_length(cell).between(min_length, max_length)
        & matches_fully(cell, pattern)
    )


def _matches_alphanumeric(cell: Column, min_length: int, max_length: int) -> Column:
    without_spaces = replace(cell, lit(" "))
    return octet_length(without_spaces).between(min_length, max_length) & matches_fully(
        cell, "[A-Za-z0-9 ]+"
    )


PATTERNS: Mapping[str, Callable[[Column], Column]] = {
    "prereserva": lambda cell: _matches_numeric(cell, 5, 20, "[0-9.-]+"),
    "short": lambda cell: _matches_numeric(cell, 1, 4, "[0-9]+"),
    "code": lambda cell: _matches_numeric(cell, 1, 15, "[0-9.-]+"),
    "money": lambda cell: (cell.contains(".") | cell.contains(","))
    & matches_fully(cell, "[0-9.,]+"),
    "date": lambda cell: _matches_numeric(
        cell, 8, 10, "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
    ),
    "cuit": lambda cell: _matches_numeric(
        replace(cell, lit(" ")), 11, 13, "[0-9]{2}-?[0-9]{8}-?[0-9]"
    ),
    "vin": lambda cell: _matches_alphanumeric(cell, 10, 20),
    "plate": lambda cell: _matches_alphanumeric(cell, 6, 8),
    "email": lambda cell: cell.contains("@")
    & substring_index(cell, "@", -1).contains("."),
    "phone": lambda cell: (octet_length(cell) >= 8)
    & matches_fully(cell, r"(?>\D*)(?>\d\D*){8,18}"),
    "status": lambda cell: match_header_token(cell, STAGE_TOKENS).isNotNull(),
    "label": lambda cell: (length(cell) <= 40) & cell.rlike("[A-Za-z]"),
    "text": lambda cell: length(cell) >= 2,
}

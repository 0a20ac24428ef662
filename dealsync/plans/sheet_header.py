"""Validation, repair and column lookup for the sheet's header row.

Each header is held in the array column ``cells``. Sheets are edited by hand, so case, accents and spacing vary.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_max,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    forall,
    get,
    lit,
    lower,
    replace,
    size,
    transform,
    try_element_at,
    when,
)

from dealsync.functions.expressions import collection_literal, texts
from dealsync.functions.text import (
    clean,
    has_content,
    normalize_whitespace,
    strip_accents,
)
from dealsync.schema import (
    SYNC_COLUMNS,
    USER_COLUMNS,
    DISPLAY_NAMES,
    SchemaError,
    require_columns,
)
from dealsync.session import create_small_df

# Possible outcomes of a header repair.
CREATED = "CREATED"
EXTENDED = "EXTENDED"
KEPT = "KEPT"
REFUSED = "REFUSED"

# Normalized legacy names that older sheets use instead of a column's current header.
COLUMN_ALIASES = {
    "sucursal_origen": ("sucursal_origen", "sucursalorigen", "sucursal"),
    "marca": ("marca",),
    "anio": ("anio",),
    "nrosucursal": ("sucursal",),
}

# Header spellings used to locate the columns that have a format or a validation rule.
LOOKUP_COLUMNS = {
    "delivery_col": ("fecha de entrega", "fechaentrega"),
    "deal_date_col": ("fechaprereserva", "fecha prereserva"),
    "sale_date_col": ("fechaventa", "fecha venta"),
    "price_col": ("precioventa", "precio venta"),
    "first_contact_col": ("primer contacto",),
    "second_contact_col": ("segundo contacto",),
    "status_col": ("vendido / no vendido", "vendido/no vendido", "vendido no vendido"),
}


def normalize_header_name(display_name: str) -> str:
    """Lowercase a display name and strip its accents."""
    return (
        unicodedata.normalize("NFKD", display_name)
        .encode("ascii", "ignore")
        .decode()
        .lower()
    )


def validate_headers(headers_df: DataFrame) -> DataFrame:
    """Clean ``cells`` and compare them with the sync columns by position.

    Adds ``verdict`` (BLANK, INVALID or VALID), the 1-based ``bad_positions``, and the
    ``expected_name`` and ``received_name`` of the first mismatch. A truncated header is valid.
    """
    accepted_names = collection_literal(
        [
            [
                normalize_header_name(DISPLAY_NAMES[name]).replace(" ", ""),
                *COLUMN_ALIASES.get(name, ()),
            ]
            for name in SYNC_COLUMNS
        ],
        "array<array<string>>",
    )

    def position_if_invalid(cell: Column, index: Column) -> Column:
        normalized = replace(lower(strip_accents(cell)), lit(" "))
        return when(~array_contains(get(accepted_names, index), normalized), index + 1)

    is_blank = forall("cells", lambda cell: cell == "")
    cells_to_check = F.slice(
        "cells", lit(1), when(is_blank, 0).otherwise(len(SYNC_COLUMNS))
    )
    first_mismatch = get("bad_positions", 0)
    status = (
        when(is_blank, "BLANK")
        .when(first_mismatch.isNull(), "VALID")
        .otherwise("INVALID")
    )
    return (
        headers_df.withColumn("cells", transform("cells", lambda cell: clean(cell)))
        .withColumn(
            "bad_positions",
            array_compact(transform(cells_to_check, position_if_invalid)),
        )
        .withColumns(
            {
                "verdict": status,
                "expected_name": try_element_at(
                    texts(DISPLAY_NAMES.values()), first_mismatch
                ),
                "received_name": try_element_at("cells", first_mismatch),
            }
        )
    )


def repair_headers(headers_df: DataFrame) -> DataFrame:
    """Add the repaired ``header``, the names ``added`` to it and the repair ``outcome``.

    A blank header is CREATED and an invalid one REFUSED. A valid one is EXTENDED with any missing
    user columns, or KEPT if it has them all. Existing cells keep their positions.
    """
    is_blank = col("verdict") == "BLANK"
    is_invalid = col("verdict") == "INVALID"
    missing_names = array_except(
        texts(DISPLAY_NAMES[name] for name in USER_COLUMNS), "cells"
    )
    added_names = when(is_blank, texts(DISPLAY_NAMES.values())).when(
        is_invalid, texts([])
    )
    outcome = when(is_blank, CREATED).when(is_invalid, REFUSED)
    return (
        validate_headers(headers_df)
        .withColumn("added", added_names.otherwise(missing_names))
        .withColumns(
            {
                "header": when(is_blank, col("added")).otherwise(
                    concat("cells", "added")
                ),
                "outcome": outcome.when(size("added") > 0, EXTENDED).otherwise(KEPT),
            }
        )
    )


def locate_columns(headers_df: DataFrame) -> DataFrame:
    """Add the 1-based position of each ``LOOKUP_COLUMNS`` entry (0 if absent), and ``used_cols``."""

    def first_position(spellings: tuple[str, ...]) -> Column:
        positions = array(
            *(array_position("_names", spelling) for spelling in spellings)
        )
        return coalesce(array_min(array_remove(positions, 0)), lit(0)).cast("int")

    names = transform(
        "cells",
        lambda c: normalize_whitespace(strip_accents(lower(coalesce(c, lit(""))))),
    )
    used_positions = transform(
        "cells", lambda cell, index: when(has_content(cell), index + 1)
    )
    return (
        headers_df.withColumn("_names", names)
        .withColumns(
            {
                name: first_position(spellings)
                for name, spellings in LOOKUP_COLUMNS.items()
            }
        )
        .withColumn("used_cols", coalesce(array_max(used_positions), lit(1)))
        .drop("_names")
    )


def conform_sheet(sheet_df: DataFrame) -> DataFrame:
    """Conform a sheet to ``sheet_row`` plus the 27 columns, adding missing user columns as empty.

    The input may use the internal column names, in any order, or a valid header of display names.
    Anything else raises ``SchemaError``, since writes would put values in the wrong columns.
    """
    require_columns(sheet_df, ["sheet_row"], "the sheet")
    header = [name for name in sheet_df.columns if name != "sheet_row"]
    if set(SYNC_COLUMNS) <= set(header):
        source_columns = {name: name for name in DISPLAY_NAMES}
    else:
        header_df = create_small_df(
            sheet_df.sparkSession, [{"cells": header}], "cells array<string>"
        )
        if _get_header_verdict(header_df) == "BLANK" or len(header) < len(SYNC_COLUMNS):
            raise SchemaError(
                f"the sheet names fewer than the {len(SYNC_COLUMNS)} sync columns"
            )
        source_columns = DISPLAY_NAMES | dict(zip(SYNC_COLUMNS, header))
    return sheet_df.selectExpr(
        "CAST(sheet_row AS bigint) AS sheet_row",
        *(
            (
                f"CAST(`{source}` AS string) AS {name}"
                if source in header
                else f"'' AS {name}"
            )
            for name, source in source_columns.items()
        ),
    )


def _get_header_verdict(header_df: DataFrame) -> str:
    result = validate_headers(header_df).first()
    if result and result.verdict == "INVALID":
        raise SchemaError(
            f"the sheet's header is wrong at the positions {result.bad_positions}: "
            f"expected {result.expected_name!r} but found {result.received_name!r}"
        )
    return result.verdict if result else "BLANK"

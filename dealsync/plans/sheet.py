"""Sheet queries: the latest row per deal, duplicate keys and user follow-up."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    count,
    count_if,
    expr,
    max_by,
    upper,
    when,
    zip_with,
)

from dealsync.functions.cells import build_cleaning_exprs, has_complete_key
from dealsync.functions.dates import is_user_format_date
from dealsync.operators.latest import keep_latest
from dealsync.operators.skew import skew_join
from dealsync.schema import DEAL_KEY_COLUMNS, SHEET_COLUMNS, USER_COLUMNS

log = logging.getLogger(__name__)

HEADER_ROW = 1

# Allowed values for the vendido column.
OUTCOMES = ("Vendido", "No vendido", "Pendiente")


@dataclass(frozen=True)
class SheetSize:
    """Sheet row counts. ``hidden_rows`` counts rows superseded by a later row of the same deal."""

    n_rows: int
    last_row: int
    hidden_rows: int

    def grown_by(self, n_inserts: int) -> "SheetSize":
        return SheetSize(
            self.n_rows + n_inserts, self.last_row + n_inserts, self.hidden_rows
        )

    def warn_of_hidden_rows(self) -> None:
        if self.hidden_rows:
            log.warning(
                "%d sheet rows are hidden by a later row of their deal",
                self.hidden_rows,
            )


def filter_complete_keys(df: DataFrame) -> DataFrame:
    """Clean the key columns and keep rows with a complete key. Other columns are unchanged."""
    return df.withColumns(build_cleaning_exprs(DEAL_KEY_COLUMNS)).where(
        has_complete_key()
    )


def get_latest_rows(sheet_df: DataFrame) -> DataFrame:
    """Return each deal's row with the highest ``sheet_row``, which is the one the sync updates."""
    return keep_latest(filter_complete_keys(sheet_df), DEAL_KEY_COLUMNS, "sheet_row")


def build_snapshot(sheet_df: DataFrame) -> DataFrame:
    """Return the result of ``get_latest_rows`` with all sheet columns cleaned."""
    value_columns = [
        name
        for name in sheet_df.columns
        if name in SHEET_COLUMNS and name not in DEAL_KEY_COLUMNS
    ]
    return get_latest_rows(sheet_df).withColumns(build_cleaning_exprs(value_columns))


def compute_sheet_size(sheet_df: DataFrame) -> SheetSize:
    """Count the sheet's rows, reading only ``sheet_row`` and the key columns."""
    n_rows, last_row, hidden_rows = (
        sheet_df.withColumns(build_cleaning_exprs(DEAL_KEY_COLUMNS))
        .groupBy(*DEAL_KEY_COLUMNS)
        .agg(count("*").alias("n"), F.max("sheet_row").alias("last_row"))
        .agg(
            F.sum("n"),
            F.max("last_row"),
            F.sum(when(has_complete_key(), expr("n - 1"))),
        )
        .first()
    )
    return (
        SheetSize(n_rows, last_row, hidden_rows or 0)
        if n_rows
        else SheetSize(0, HEADER_ROW, 0)
    )


def user_notes() -> Column:
    """Return the cleaned user columns as an array."""
    return array(*build_cleaning_exprs(USER_COLUMNS).values())


def has_notes() -> Column:
    """Return whether any user column is non-empty after cleaning."""
    return concat(*build_cleaning_exprs(USER_COLUMNS).values()) != ""


def find_duplicate_keys(sheet_df: DataFrame) -> DataFrame:
    """Find duplicate deal keys and count superseded rows with notes missing from the latest row."""
    notes_df = filter_complete_keys(sheet_df).select(
        *DEAL_KEY_COLUMNS, "sheet_row", user_notes().alias("notes")
    )
    duplicates_df = (
        notes_df.groupBy(*DEAL_KEY_COLUMNS)
        .agg(
            max_by("notes", "sheet_row").alias("kept_notes"), count("*").alias("n_rows")
        )
        .where("n_rows > 1")
    )
    is_note_lost = zip_with(
        "notes", "kept_notes", lambda note, latest: (note != "") & (note != latest)
    )
    return (
        skew_join(notes_df, duplicates_df, DEAL_KEY_COLUMNS)
        .groupBy(*DEAL_KEY_COLUMNS)
        .agg(
            F.max("sheet_row").alias("kept_row"),
            F.min("sheet_row").alias("first_row"),
            (count("*") - 1).alias("n_hidden"),
            count_if(array_contains(is_note_lost, True)).alias("n_hidden_notes"),
        )
    )


def validate_follow_up(sheet_df: DataFrame) -> DataFrame:
    """Clean the user columns, then add a flag per validation rule and the outcome as ``status_class``."""

    def is_date_or_empty(name: str) -> Column:
        return (col(name) == "") | is_user_format_date(name)

    outcome = upper("vendido")
    return sheet_df.withColumns(build_cleaning_exprs(USER_COLUMNS)).withColumns(
        {
            "first_contact_ok": is_date_or_empty("primer_contacto"),
            "second_contact_ok": is_date_or_empty("segundo_contacto"),
            "status_ok": col("vendido").isin("", *OUTCOMES),
            "status_class": when(
                outcome.isin([text.upper() for text in OUTCOMES]), outcome
            ),
        }
    )


def summarize_follow_up_by_seller(sheet_df: DataFrame) -> DataFrame:
    """Count outcomes, deals without follow-up and deals with invalid input per branch and seller."""
    deals_df = get_latest_rows(
        sheet_df.select("sheet_row", *DEAL_KEY_COLUMNS, "vendedor", *USER_COLUMNS)
    )
    count_conditions = {
        "n_sold": "status_class = 'VENDIDO'",
        "n_not_sold": "status_class = 'NO VENDIDO'",
        "n_pending": "status_class = 'PENDIENTE'",
        "n_untouched": f"concat({', '.join(USER_COLUMNS)}) = ''",
        "n_flagged": "NOT (first_contact_ok AND second_contact_ok AND status_ok)",
    }
    return (
        validate_follow_up(deals_df.withColumns(build_cleaning_exprs(["vendedor"])))
        .groupBy("sucursal_origen", "vendedor")
        .agg(
            count("*").alias("n_deals"),
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
        .withColumn("sold_share", expr("try_divide(n_sold, n_sold + n_not_sold)"))
    )

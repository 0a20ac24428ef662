"""Transformations for sheets stored as raw grids of ``sheet_id``, ``sheet_row`` and ``cells``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from dealsync.functions.cells import has_complete_key
from dealsync.functions.expressions import texts
from dealsync.operators.intervals import interval_join
from dealsync.operators.skew import skew_join
from dealsync.plans.sheet import HEADER_ROW, user_notes, filter_complete_keys
from dealsync.plans.sheet_header import CREATED, KEPT, repair_headers
from dealsync.plans.sync import latest_per_deal
from dealsync.schema import DEAL_KEY_COLUMNS, SHEET_COLUMNS, USER_COLUMNS
from dealsync.session import ensure_repeatable_read


def validate_sheet_headers(grid: DataFrame) -> DataFrame:
    """Return each sheet's ``header_outcome``, ``header`` to store, ``n_rows`` and ``last_row``.

    A missing header is treated as blank. Existing header cells are preserved as entered.
    """
    row_no = col("sheet_row")
    raw_header = coalesce(F.max(when(row_no == HEADER_ROW, col("cells"))), texts([]))
    sheets = grid.groupBy("sheet_id").agg(
        raw_header.alias("typed"),
        count_if(row_no > HEADER_ROW).alias("n_rows"),
        greatest(F.max(row_no), lit(HEADER_ROW)).alias("last_row"),
    )
    is_new = col("outcome") == CREATED
    header = when(is_new, col("added")).otherwise(concat("typed", "added"))
    return repair_headers(sheets.withColumn("cells", col("typed"))).select(
        "sheet_id",
        col("outcome").alias("header_outcome"),
        header.alias("header"),
        "bad_positions",
        "n_rows",
        "last_row",
    )


def select_body_rows(grid: DataFrame) -> DataFrame:
    """Map rows below the header to the sheet schema by position, with extra cells in ``beyond``."""
    return grid.where(col("sheet_row") > HEADER_ROW).selectExpr(
        "sheet_id",
        "sheet_row",
        *(
            f"coalesce(get(cells, {i}), '') AS {name}"
            for i, name in enumerate(SHEET_COLUMNS)
        ),
        f"slice(cells, {len(SHEET_COLUMNS) + 1}, size(cells)) AS beyond",
    )


def route_rows_to_sheets(extract: DataFrame, sheets: DataFrame) -> DataFrame:
    """Join each source row to the ``sheet_id`` of every sheet whose range contains its raw date."""
    ranges = sheets.select("sheet_id", "start_date", "end_date")
    # Filter on the overall date range first so the predicate is pushed down to the scan.
    start, end = ranges.agg(F.min("start_date"), F.max("end_date")).first()
    in_range = extract.where(col("fechaprereserva").between(start or "", end or ""))
    return interval_join(
        ensure_repeatable_read(in_range),
        "fechaprereserva",
        ranges,
        "start_date",
        "end_date",
    )


def select_edited_rows(copies: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the body rows of copies needing no header repair, per ``validate_sheet_headers``."""
    valid_sheets = headers.where(col("header_outcome") == KEPT).select("sheet_id")
    return skew_join(
        select_body_rows(copies).drop("beyond"), valid_sheets, ["sheet_id"], "left_semi"
    )


def get_latest_edits(rows: DataFrame) -> DataFrame:
    """Return each deal's last row from the copy with the highest ``sheet_id``."""
    return latest_per_deal(rows, struct("sheet_id", "sheet_row")).where(
        has_complete_key()
    )


def find_overridden_notes(rows: DataFrame) -> DataFrame:
    """Return the non-empty user cells that differ from those in the deal's latest row."""
    notes = filter_complete_keys(rows).select(
        *DEAL_KEY_COLUMNS, "sheet_id", "sheet_row", user_notes().alias("notes")
    )
    duplicated_deals = get_latest_edits(notes).where("n_versions > 1")
    latest_notes = duplicated_deals.selectExpr(
        *DEAL_KEY_COLUMNS, "sheet_id AS kept_sheet_id", "notes AS kept_notes"
    )
    cells = arrays_zip(texts(USER_COLUMNS), "notes", "kept_notes")
    return (
        skew_join(notes, latest_notes, DEAL_KEY_COLUMNS)
        .select(
            *DEAL_KEY_COLUMNS,
            "sheet_id",
            "sheet_row",
            "kept_sheet_id",
            inline(cells).alias("column_name", "lost_value", "kept_value"),
        )
        .where("lost_value NOT IN ('', kept_value)")
    )

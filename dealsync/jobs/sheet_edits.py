"""Merge copies of the sheet that users edited while syncs kept running."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct

from dealsync.functions.cells import build_cleaning_exprs, has_complete_key, raw_deal_id
from dealsync.operators.latest import keep_latest
from dealsync.operators.numbering import number_rows
from dealsync.plans.grids import (
    select_edited_rows,
    validate_sheet_headers,
    get_latest_edits,
)
from dealsync.plans.sheet_header import KEPT
from dealsync.schema import DEAL_KEY_COLUMNS, SHEET_COLUMNS, SYNC_COLUMNS, USER_COLUMNS
from dealsync.session import checkpoint, run_concurrently
from dealsync.storage.store import Table
from dealsync.storage.target import SheetTarget

log = logging.getLogger(__name__)

# Copies and rows excluded from the latest merge, stored alongside the sheet.
REJECTED_COPIES = Table(
    "refused_copies", "sheet_id bigint, header_outcome string, n_rows bigint"
)
SKIPPED_EDITS = Table("skipped_edits", "sheet_id bigint, sheet_row bigint")


@dataclass(frozen=True)
class EditMergeResult:
    """Counts of updated deals, appended deals, rejected copies and skipped rows."""

    updated: int
    appended: int
    refused_copies: int
    skipped_rows: int


def merge_edits(copies: DataFrame, target: SheetTarget) -> EditMergeResult:
    """Merge grids of ``sheet_id``, ``sheet_row`` and ``cells`` into the stored sheet by deal key.

    Only copies with a complete, valid header are merged, and only rows with a complete key. Each
    deal is deduplicated to its last row in the copy with the highest ID. For existing deals, only
    the user columns are updated, since the copy's sync columns may be stale. New deals are appended
    in full. Nothing is deleted, so deals synced after a copy was made are preserved.
    """
    spark, store = copies.sparkSession, target.store
    headers = checkpoint(
        validate_sheet_headers(copies).select("sheet_id", "header_outcome", "n_rows")
    )
    edited_rows = select_edited_rows(copies, headers)
    skipped_rows = edited_rows.withColumns(
        build_cleaning_exprs(DEAL_KEY_COLUMNS)
    ).where(~has_complete_key())
    latest_edits = checkpoint(
        get_latest_edits(edited_rows).withColumns(build_cleaning_exprs(SHEET_COLUMNS))
    )

    with target.exclusively():
        sheet, sheet_size = run_concurrently(
            spark, lambda: target.rows_for(latest_edits), target.size
        )
        existing_rows = sheet.select(
            raw_deal_id().alias("deal"), struct("*").alias("stored")
        )
        latest_existing = keep_latest(existing_rows, ["deal"], "stored.sheet_row")
        has_user_changes = " OR ".join(
            f"NOT {name} <=> stored.{name}" for name in USER_COLUMNS
        )
        changes = checkpoint(
            latest_edits.join(latest_existing, "deal", "left").where(has_user_changes)
        )

        preserved_columns = (f"stored.{name}" for name in ("sheet_row", *SYNC_COLUMNS))
        updates = changes.where("stored IS NOT NULL").select(
            *preserved_columns, *USER_COLUMNS
        )
        inserts = changes.where("stored IS NULL")
        numbered_inserts, (n_changes, n_updates) = run_concurrently(
            spark,
            lambda: number_rows(
                inserts, ["sheet_id", "sheet_row"], "position", sheet_size.last_row + 1
            ),
            changes.agg(count("*"), count("stored")).first,
        )
        target.write(
            updates.union(numbered_inserts.select("position", *SHEET_COLUMNS)),
            n_changes,
            sheet_size.grown_by(n_changes - n_updates),
            store.replace(
                REJECTED_COPIES, headers.where(col("header_outcome") != KEPT)
            ),
            store.replace(SKIPPED_EDITS, skipped_rows.select("sheet_id", "sheet_row")),
        )
        excluded_counts = run_concurrently(
            spark,
            *(store.read(table).count for table in (REJECTED_COPIES, SKIPPED_EDITS)),
        )

    if any(excluded_counts):
        log.warning(
            "left out %d copies for their header and %d rows without a key",
            *excluded_counts,
        )
    return EditMergeResult(n_updates, n_changes - n_updates, *excluded_counts)

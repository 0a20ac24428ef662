"""Export the sheet or a sync plan for external consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from dealsync.functions.cells import build_cleaning_exprs
from dealsync.jobs.sheet_sync import SyncPlan
from dealsync.plans.sheet import HEADER_ROW
from dealsync.plans.sheet_header import conform_sheet
from dealsync.plans.sync import INSERT, UPDATE
from dealsync.schema import (
    DEAL_KEY_COLUMNS,
    INPUT_SCHEMAS,
    SHEET_COLUMNS,
    DISPLAY_NAMES,
    require_columns,
)
from dealsync.session import checkpoint, create_small_df
from dealsync.storage.exports import read_csv, write_csv, write_json

BATCH_ROWS = 2_000

# Larger than any real sheet row number, so rows without a position sort last.
_UNASSIGNED_POSITION = 1 << 62


def export_sheet(sheet: DataFrame, path: str) -> None:
    """Write the cleaned sheet as CSV with display names in the header."""
    rows = conform_sheet(sheet).withColumns(build_cleaning_exprs(SHEET_COLUMNS))
    write_csv(rows.toDF("sheet_row", *DISPLAY_NAMES.values()), path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a sheet export, validate its header and restore the internal column names."""
    return conform_sheet(read_csv(spark, path))


def read_edited_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a user-edited export as a single-sheet grid for ``merge_edits``.

    Rows added without a position are placed after all other rows.
    """
    rows = read_csv(spark, path)
    require_columns(rows, ["sheet_row"], "the export")
    header = [name for name in rows.columns if name != "sheet_row"]
    parsed_position = col("sheet_row").try_cast("bigint")
    fallback_position = _UNASSIGNED_POSITION + monotonically_increasing_id()
    position = when(parsed_position > HEADER_ROW, parsed_position).otherwise(
        fallback_position
    )
    cells = array(*(f"`{name.replace('`', '``')}`" for name in header))
    header_row = {"sheet_id": 1, "sheet_row": HEADER_ROW, "cells": header}
    header_df = create_small_df(spark, [header_row], INPUT_SCHEMAS["grid_rows"])
    return checkpoint(header_df.union(rows.select(lit(1), position, cells)))


def write_batches(plan: SyncPlan, path: str, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Write a plan as batches for a sink that limits the number of rows per request.

    Each batch is one JSON line containing complete rows and their positions. Batches are ordered
    by ``delivery_no``, with updates before inserts. Returns each deal's batch assignment.
    """
    batched_rows = assign_batches(plan, batch_rows)
    sorted_rows = sort_array(
        collect_list(struct("item_no", "sheet_row", *SHEET_COLUMNS))
    )
    batches = (
        batched_rows.repartitionByRange("delivery_no")
        .groupBy("delivery_no", "sync_action", "batch_no", "n_batches")
        .agg(sorted_rows.alias("rows"))
        .sortWithinPartitions("delivery_no")
    )
    write_json(batches, path)
    return batched_rows.select(
        *DEAL_KEY_COLUMNS, "sync_action", "batch_no", "item_no", "n_batches"
    )


def assign_batches(plan: SyncPlan, batch_rows: int) -> DataFrame:
    """Assign a plan's rows to batches: ``delivery_no`` is global, ``batch_no`` is per action."""
    validate_batch_rows(batch_rows)
    n_update_batches, n_insert_batches = (
        -(-plan.count(a) // batch_rows) for a in (UPDATE, INSERT)
    )

    def build_action_expr(update_value: int, insert_value: int) -> str:
        return f"IF(sync_action = '{UPDATE}', {update_value}L, {insert_value}L)"

    row_index = f"(seq - 1 - {build_action_expr(0, plan.count(UPDATE))})"
    return plan.sheet_rows().selectExpr(
        "*",
        f"{row_index} DIV {batch_rows} + 1 AS batch_no",
        f"{row_index} DIV {batch_rows} + 1 + {build_action_expr(0, n_update_batches)} AS delivery_no",
        f"int({row_index} % {batch_rows} + 1) AS item_no",
        f"{build_action_expr(n_update_batches, n_insert_batches)} AS n_batches",
    )


def validate_batch_rows(batch_rows: int) -> None:
    if batch_rows < 1:
        raise ValueError(f"a batch must hold at least one row, not {batch_rows}")

"""Sync job for sheets stored as raw cell grids.

All sheets are planned in a single pass. The sheet list, counts and audit records stay in DataFrames
throughout, so the job scales to any number of sheets.
"""

import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    isnull,
    lit,
    lower,
    posexplode,
    struct,
    when,
)

from dealsync.functions.cells import format_changes, build_cleaning_exprs, entity_key
from dealsync.jobs.sheet_sync import PROCESS, PURPOSE
from dealsync.operators.numbering import number_rows
from dealsync.operators.skew import broadcast_or_skew_join
from dealsync.plans import sync
from dealsync.plans.grids import (
    select_body_rows,
    validate_sheet_headers,
    route_rows_to_sheets,
)
from dealsync.plans.sheet import HEADER_ROW, filter_complete_keys
from dealsync.plans.sheet_header import CREATED, EXTENDED, KEPT, REFUSED
from dealsync.plans.sync import INSERT, NOOP, SKIP, UPDATE
from dealsync.schema import (
    DEAL_KEY_COLUMNS,
    INPUT_SCHEMAS,
    SHEET_COLUMNS,
    USER_COLUMNS,
    build_ddl,
)
from dealsync.session import checkpoint, checkpoint_with_metrics, create_small_df
from dealsync.storage.audit_store import AuditStore
from dealsync.storage.recorder import describe
from dealsync.storage.store import Table, TableStore

log = logging.getLogger(__name__)

# Diagnostics from the latest run, committed together with the grids it wrote.
HEADER_OUTCOMES = Table("header_outcomes", "sheet_id bigint, header_outcome string")
DATE_WARNINGS = Table("date_warnings", f"sheet_id bigint, {sync.DATE_WARNING_SCHEMA}")
DUPLICATE_KEYS = Table(
    "duplicate_keys",
    f"sheet_id bigint, {build_ddl(DEAL_KEY_COLUMNS)}, kept_row bigint, n_hidden bigint",
)

# Call IDs reserved for a sheet's audit messages, which must number fewer than this.
# Calls for changed deals are numbered after them.
_MESSAGE_SLOTS = 16


class GridTargets:
    """Stored sheet grids. Before the first write, reads return ``origin`` or an empty table."""

    def __init__(
        self, spark: SparkSession, path: str, origin: DataFrame | None = None
    ) -> None:
        self.store = TableStore(spark, path)
        self.table = Table(
            "grids", INPUT_SCHEMAS["grid_rows"], ("sheet_id", "sheet_row"), origin
        )

    def read(self) -> DataFrame:
        return self.store.read(self.table)

    def last_synced(self) -> DataFrame:
        """Return the rows of the sheets in the latest run, with their ``header_outcome``."""
        rows = broadcast_or_skew_join(
            self.read(), self.store.read(HEADER_OUTCOMES), ["sheet_id"]
        )
        return rows.select("sheet_id", "sheet_row", "header_outcome", "cells")


def sync_grids(
    sheets: DataFrame, source_rows: DataFrame, targets: GridTargets, audit: AuditStore
) -> int:
    """Upsert into each sheet the latest row per deal of ``source_rows`` within its date range.

    ``sheets`` has one row per ``sheet_id``, with its ``start_date`` and ``end_date``. If a header
    is blank, it is created and the rows below it are not treated as deals. A header missing user
    columns is extended. A sheet with an invalid header is left unchanged and its run ends in the
    ERROR state, without affecting other sheets. Cells are read by position and user edits are
    preserved. Every sheet gets an audit run, even if the job fails. All grids are written in a
    single commit. Returns the number of rejected sheets, which are listed in ``HEADER_OUTCOMES``.
    """
    started_at = datetime.now(UTC)
    sheet_ranges = sheets.select("sheet_id", "start_date", "end_date")
    runs = number_rows(
        sheet_ranges, ["sheet_id"], "run_id", start=uuid.uuid4().int >> 66
    )
    with targets.store.exclusively():
        try:
            audit_calls, n_rejected = _plan_and_write(runs, source_rows, targets)
        except Exception as error:
            error_message = _build_audit_message("mark_error", lit(describe(error)))
            _persist_audit_runs(audit, runs, started_at, _messages(runs, error_message))
            raise
        _persist_audit_runs(audit, runs, started_at, audit_calls)
    return n_rejected


def _plan_and_write(
    runs: DataFrame, source_rows: DataFrame, targets: GridTargets
) -> tuple[DataFrame, int]:
    """Sync the grids and return their audit calls and the number of rejected sheets."""
    store = targets.store
    grid = targets.read()
    outcome = col("header_outcome")
    # Add a placeholder row per sheet so that empty sheets get a blank header.
    headers = validate_sheet_headers(
        grid.unionByName(runs.select("sheet_id"), allowMissingColumns=True)
    )
    sheets, sheet_counts = checkpoint_with_metrics(
        headers.join(runs, "sheet_id"),
        listed=count("*"),
        refused=count_if(outcome == REFUSED),
    )
    readable_ids = sheets.where(outcome.isin(KEPT, EXTENDED)).select("sheet_id")
    existing_rows = select_body_rows(
        broadcast_or_skew_join(grid, readable_ids, ["sheet_id"], "left_semi")
    )
    actions, n_changes = _plan_actions(
        route_rows_to_sheets(source_rows, sheets.where(outcome != REFUSED)),
        existing_rows,
    )
    changes = _assign_change_positions(actions, sheets)

    repaired_headers = sheets.where(outcome.isin(CREATED, EXTENDED)).selectExpr(
        "sheet_id", f"{HEADER_ROW}L AS sheet_row", "header AS cells"
    )
    upsert_rows = _to_grid_rows(changes).unionByName(repaired_headers)
    store.commit(
        store.upsert(targets.table, upsert_rows, n_changes + sheet_counts.listed),
        store.replace(HEADER_OUTCOMES, sheets.select("sheet_id", "header_outcome")),
        store.replace(DATE_WARNINGS, sync.date_warnings(actions, ["sheet_id"])),
        store.replace(DUPLICATE_KEYS, _find_duplicate_keys(existing_rows)),
    )
    audit_calls = _build_outcome_audit_calls(sheets, actions).unionByName(
        _entities(changes), allowMissingColumns=True
    )
    return audit_calls, sheet_counts.refused


def _plan_actions(
    source_rows: DataFrame, existing_rows: DataFrame
) -> tuple[DataFrame, int]:
    """Return the sync action per sheet and deal, and the total number of inserts and updates."""
    action = col("sync_action")
    latest_rows = sync.latest_per_deal(source_rows, sync.branch_recency(), ["sheet_id"])
    actions, totals = checkpoint_with_metrics(
        sync.plan_sync(latest_rows, existing_rows, ["sheet_id"]).withColumn(
            "bad_dates", sync.invalid_dates()
        ),
        n_changes=count_if(action.isin(UPDATE, INSERT)),
        n_skipped=F.sum(when(action == SKIP, col("n_versions"))),
    )
    if totals.n_skipped:
        log.warning(
            "skipped %d source rows without a full key, over all sheets",
            totals.n_skipped,
        )
    return actions, totals.n_changes


def _assign_change_positions(actions: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return the changes with ``run_id``, ``sheet_row`` and ``seq`` (updates first per sheet)."""
    changes = actions.where(col("sync_action").isin(UPDATE, INSERT))
    numbered = number_rows(
        changes, ["sheet_id", isnull("sheet_row"), *sync.SYNC_ORDER], "seq"
    )
    first_inserts = (
        numbered.where("sheet_row IS NULL")
        .groupBy("sheet_id")
        .agg(F.min("seq").alias("seq"))
    )
    offsets = sheets.join(first_inserts, "sheet_id", "left").selectExpr(
        "sheet_id", "run_id", "last_row + 1 - seq AS shift"
    )
    with_offsets = broadcast_or_skew_join(numbered, offsets, ["sheet_id"])
    return with_offsets.withColumn(
        "sheet_row", F.expr("coalesce(sheet_row, seq + shift)")
    )


def _to_grid_rows(changes: DataFrame) -> DataFrame:
    cells = concat(array(*SHEET_COLUMNS), coalesce("beyond", array()))
    formatted = sync.format_for_display(changes).withColumns(
        build_cleaning_exprs(USER_COLUMNS)
    )
    return formatted.select("sheet_id", "sheet_row", cells.alias("cells"))


def _find_duplicate_keys(existing_rows: DataFrame) -> DataFrame:
    return (
        filter_complete_keys(existing_rows)
        .groupBy("sheet_id", *DEAL_KEY_COLUMNS)
        .agg(F.max("sheet_row").alias("kept_row"), (count("*") - 1).alias("n_hidden"))
        .where("n_hidden > 0")
    )


def _build_outcome_audit_calls(sheets: DataFrame, actions: DataFrame) -> DataFrame:
    """Build audit calls for each sheet's header outcome and, unless rejected, its metrics."""
    metrics = {
        "extraidos": F.sum("n_versions"),
        "deduplicados": count("*"),
        "noop": count_if(col("sync_action") == NOOP),
    }
    counts = actions.groupBy("sheet_id").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    is_rejected = col("header_outcome") == REFUSED
    header_error = F.expr(
        "'The header is wrong at the positions ' || string(bad_positions)"
    )
    return _messages(
        sheets.join(counts, "sheet_id", "left").fillna(0, list(metrics)),
        _build_audit_message("info", format_string("header %s", "header_outcome")),
        when(is_rejected, _build_audit_message("mark_error", header_error)),
        *(
            when(~is_rejected, _build_audit_message("set_metric", lit(name), name))
            for name in metrics
        ),
    )


def _entities(changes: DataFrame) -> DataFrame:
    """Build audit calls for each inserted deal and each updated cell."""
    is_update = col("sync_action") == UPDATE
    entries = when(is_update, format_changes("changes")).otherwise(array(entity_key()))
    return changes.select(
        "run_id",
        (col("seq") + _MESSAGE_SLOTS).alias("call_id"),
        lower("sync_action").alias("kind"),
        when(is_update, entity_key()).alias("body"),
        entries.alias("entries"),
    )


def _build_audit_message(kind: str, body: Column, amount_sql: str = "NULL") -> Column:
    amount = F.expr(amount_sql).cast("bigint")
    return struct(lit(kind).alias("kind"), body.alias("body"), amount.alias("amount"))


def _messages(sheets: DataFrame, *messages: Column) -> DataFrame:
    """Build audit calls per run: one identifying the sheet, then one per non-null message."""
    title = format_string("Sheet %d, %s to %s", "sheet_id", "start_date", "end_date")
    audit_calls = posexplode(
        array_compact(array(_build_audit_message("info", title), *messages))
    )
    return sheets.select("run_id", audit_calls).selectExpr(
        "run_id", "bigint(pos) AS call_id", "col.*"
    )


def _persist_audit_runs(
    audit: AuditStore, runs: DataFrame, started_at: datetime, audit_calls: DataFrame
) -> None:
    def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
        empty_df = create_small_df(audit.spark, [], INPUT_SCHEMAS[table_name])
        return empty_df.unionByName(df, allowMissingColumns=True)

    run_metadata = {
        "process_name": PROCESS,
        "process_description": PURPOSE,
        "create_if_missing": True,
        "started_at": started_at,
        "ended_at": datetime.now(UTC),
    }
    audit_runs = runs.select(
        "run_id", *(lit(value).alias(name) for name, value in run_metadata.items())
    )
    audit.persist(
        conform_to_schema(audit_runs, "audit_runs"),
        checkpoint(conform_to_schema(audit_calls, "audit_calls")),
    )

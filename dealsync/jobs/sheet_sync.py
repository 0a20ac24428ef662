"""Shared sync logic: plan changes against the sheet, then write and audit them."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count_if,
    isnull,
    struct,
    when,
)

from dealsync.functions.cells import format_changes, build_cleaning_exprs, entity_key
from dealsync.functions.expressions import ColumnOrName
from dealsync.operators.numbering import number_rows
from dealsync.plans.sheet import SheetSize
from dealsync.plans.sync import (
    ACTIONS,
    DATE_WARNING_SCHEMA,
    INSERT,
    NOOP,
    SKIP,
    UPDATE,
    invalid_dates,
    date_warnings,
    format_for_display,
    latest_per_deal,
    plan_sync,
)
from dealsync.schema import DEAL_KEY_COLUMNS, SHEET_COLUMNS, USER_COLUMNS
from dealsync.session import checkpoint, checkpoint_with_metrics, run_concurrently
from dealsync.storage.recorder import RunRecorder
from dealsync.storage.store import Table
from dealsync.storage.target import SheetTarget

log = logging.getLogger(__name__)

PROCESS = "SYNC_OPERACIONES"
PURPOSE = "Keeps the follow-up sheet in step with the branches"

# Invalid dates that the last sync kept as text, stored alongside the sheet.
DATE_WARNINGS = Table("date_warnings", DATE_WARNING_SCHEMA)

# Sorting the output scans it twice. Checkpoint at this row count or above to format it only once.
_CHECKPOINTED_ROWS = 50_000


@dataclass(frozen=True)
class SyncOptions:
    """User-supplied sync options. Each job rejects the options it does not support."""

    start_date: str | None = None
    end_date: str | None = None
    reset_mark: bool = False
    dry_run: bool = False


@dataclass(frozen=True)
class SyncPlan:
    """A computed sync plan.

    ``actions`` has one row per source key. ``changed`` holds the updates followed by the inserts,
    each in sync order and numbered by ``seq``. ``counts`` holds the number of keys per action.
    ``n_rows`` is the source row count and ``newest`` is the maximum recency value in the source.
    """

    actions: DataFrame
    changed: DataFrame
    counts: Counter[str]
    n_rows: int
    newest: Any
    sheet: SheetSize
    date_warnings: DataFrame | None

    def count(self, *actions: str) -> int:
        """Return the number of keys with any of the given actions."""
        return sum(self.counts[action] for action in actions)

    def sheet_rows(self) -> DataFrame:
        """Return the full rows to upsert: updates in place, inserts appended after the last row.

        Each row includes its ``seq``, ``sync_action`` and ``changes``.
        """
        append_position = col("seq") + (self.sheet.last_row - self.count(UPDATE))
        position = coalesce("sheet_row", append_position).alias("sheet_row")
        rows = self.changed.select(
            "seq", "sync_action", "changes", position, *SHEET_COLUMNS
        )
        return format_for_display(rows).withColumns(build_cleaning_exprs(USER_COLUMNS))

    def write_to(self, target: SheetTarget) -> None:
        """Apply the plan in a single commit to the sheet it was computed against."""
        rows = self.sheet_rows().drop("seq", "sync_action", "changes")
        if self.count(UPDATE, INSERT) >= _CHECKPOINTED_ROWS:
            rows = checkpoint(rows)
        size = self.sheet.grown_by(self.count(INSERT))
        warnings = target.store.replace(DATE_WARNINGS, self.date_warnings)
        target.write(rows, self.count(UPDATE, INSERT), size, warnings)

    def report_to(self, target: SheetTarget) -> None:
        """Write only the warnings, plus the unchanged sheet if it has never been stored."""
        warnings = target.store.replace(DATE_WARNINGS, self.date_warnings)
        target.write(target.read().limit(0), 0, self.sheet, warnings)

    def record_in(self, run: RunRecorder) -> None:
        """Record the counts, inserted deals and changed cells in the audit log."""
        run.set_metric("deduplicados", self.counts.total())
        run.set_metric("noop", self.count(NOOP))
        entities = self.changed.withColumns(
            {"entity_id": entity_key(), "changes": format_changes("changes")}
        )
        run.upserted(entities, self.count(UPDATE), self.count(INSERT))


def compute_plan(
    rows: DataFrame,
    sheet: DataFrame,
    get_sheet_size: Callable[[], SheetSize],
    recency: ColumnOrName,
    order: Sequence[str],
) -> SyncPlan:
    """Plan the sync of the source ``rows`` against their matching target rows in ``sheet``.

    ``recency`` selects the latest record per deal and ``order`` sorts the changes. The source is
    scanned once: all counts are collected as observed metrics while the plan is checkpointed.
    ``get_sheet_size`` runs concurrently.
    """
    action = col("sync_action")
    is_change = action.isin(UPDATE, INSERT)

    def classify_rows() -> tuple[DataFrame, Row, DataFrame]:
        actions = plan_sync(latest_per_deal(rows, recency), sheet).withColumns(
            {
                "cells": when(is_change, struct(*SHEET_COLUMNS)),
                "bad_dates": invalid_dates(),
            }
        )
        checkpointed, metrics = checkpoint_with_metrics(
            actions.drop(
                *(
                    name
                    for name in SHEET_COLUMNS
                    if name not in (*DEAL_KEY_COLUMNS, *order)
                )
            ),
            n_rows=F.sum("n_versions"),
            newest=F.max(recency),
            n_skipped=F.sum(when(action == SKIP, col("n_versions"))),
            n_bad_dates=F.sum(F.size("bad_dates")),
            a_bad_date=F.min(array_min("bad_dates")),
            **{name: count_if(action == name) for name in ACTIONS},
        )
        return (
            checkpointed,
            metrics,
            _assign_sync_order(checkpointed.where(is_change), order),
        )

    (plan, metrics, changed), size = run_concurrently(
        rows.sparkSession, classify_rows, get_sheet_size
    )
    _log_data_quality_warnings(metrics, size)
    return SyncPlan(
        actions=plan.drop("cells", "bad_dates"),
        changed=changed,
        counts=Counter({name: metrics[name] for name in ACTIONS}),
        n_rows=metrics.n_rows or 0,
        newest=metrics.newest,
        sheet=size,
        date_warnings=date_warnings(plan) if metrics.n_bad_dates else None,
    )


def _assign_sync_order(changed: DataFrame, order: Sequence[str]) -> DataFrame:
    """Number the updates, then the inserts, shuffling only the data that is written or audited."""
    is_new = isnull("sheet_row")
    extra_sort_columns = (name for name in order if name not in SHEET_COLUMNS)
    rows = changed.select("sheet_row", "changes", *extra_sort_columns, "cells.*")
    numbered = number_rows(rows, [is_new, *order], "seq")
    return numbered.withColumn("sync_action", when(is_new, INSERT).otherwise(UPDATE))


def _log_data_quality_warnings(metrics: Row, size: SheetSize) -> None:
    """Log data quality issues without setting the run's status to warning."""
    if metrics.n_skipped:
        log.warning(
            "skipped %d source rows without a deal number or branch", metrics.n_skipped
        )
    size.warn_of_hidden_rows()
    if n_invalid_dates := metrics.n_bad_dates:
        name, value = metrics.a_bad_date
        log.warning(
            "kept %d impossible dates as text, such as %s in %s",
            n_invalid_dates,
            value,
            name,
        )

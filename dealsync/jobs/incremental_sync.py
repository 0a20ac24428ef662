"""Incremental sync job: processes only the staging rows added since the last run."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dealsync.jobs.auditing import audited_run
from dealsync.jobs.sheet_sync import (
    PROCESS,
    PURPOSE,
    SyncOptions,
    SyncPlan,
    compute_plan,
)
from dealsync.session import ensure_repeatable_read
from dealsync.sources.staging import to_sync_rows
from dealsync.storage.audit_store import AuditStore
from dealsync.storage.recorder import RunReport
from dealsync.storage.staging import Staging, StagingStats
from dealsync.storage.target import HighWaterMark, SheetTarget

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IncrementalSyncResult:
    """Result of an incremental sync.

    ``plan`` is None if there were no new rows. ``staging`` is None if the input was a DataFrame.
    """

    mark_used: int
    extracted: int
    plan: SyncPlan | None
    report: RunReport
    staging: StagingStats | None

    def count(self, action: str) -> int:
        return self.plan.count(action) if self.plan else 0


def run_incremental_sync(
    staging: Staging | DataFrame,
    target: SheetTarget,
    high_water_mark: HighWaterMark,
    audit: AuditStore,
    options: SyncOptions = SyncOptions(),
) -> IncrementalSyncResult:
    """Upsert the latest version of each deal above the high-water mark, then advance the mark.

    The mark advances only after the sheet is written. If a run stops in between, the next one
    reprocesses the same rows idempotently. A dry run persists only its audit and does not reset
    the stored mark. For a staging table, its stats are audited first, and the run fails if the
    table is missing. Rows from an incomplete load are deferred to a later run with a warning. A
    warning is also recorded if the table was reset and reloaded below the mark.
    """
    if options.start_date is not None or options.end_date is not None:
        raise ValueError("the incremental sync goes by its mark and takes no dates")

    with target.exclusively(), audited_run(audit, PROCESS, PURPOSE) as run:
        if options.reset_mark and not options.dry_run:
            high_water_mark.write(0)
        start_mark = 0 if options.reset_mark else high_water_mark.read()
        run.info(
            f"{'Dry run' if options.dry_run else 'Incremental sync'} above id {start_mark}"
        )

        plan = staging_stats = None
        if isinstance(staging, Staging):
            staging_stats = staging.describe()
            log.info("%s", staging_stats)
            run.info(str(staging_stats))
            if warning := staging_stats.warning_at(start_mark):
                run.warning(warning)
            staging = staging.read_above(start_mark, staging_stats)
        new_rows = ensure_repeatable_read(to_sync_rows(staging, above=start_mark))
        run.metrics.update(extraidos=0, deduplicados=0, noop=0)
        if not new_rows.isEmpty():
            plan = compute_plan(
                new_rows, target.rows_for(new_rows), target.size, "id", ["id"]
            )
            run.set_metric("extraidos", plan.n_rows)
            plan.record_in(run)
            if not options.dry_run:
                plan.write_to(target)
                high_water_mark.write(plan.newest)
    return IncrementalSyncResult(
        start_mark, run.metrics["extraidos"], plan, run.report(), staging_stats
    )

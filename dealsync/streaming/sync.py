"""Streaming upserts of deals whose versions may arrive late, duplicated or out of order.

Lateness is unbounded, so state cannot expire. It is therefore persisted in tables, where it can
also be queried, rather than in the executors' state stores.
"""

from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from dealsync.functions.cells import has_complete_key
from dealsync.jobs.auditing import audited_run
from dealsync.jobs.sheet_sync import PROCESS, PURPOSE, compute_plan
from dealsync.operators.latest import drop_stale_records
from dealsync.plans.sync import branch_recency, format_for_display, latest_per_deal
from dealsync.schema import SYNC_COLUMNS, build_ddl
from dealsync.session import checkpoint
from dealsync.sources.branches import BranchSource, tag_with_branch
from dealsync.sources.staging import to_sync_rows
from dealsync.storage.audit_store import AuditStore
from dealsync.storage.store import Table, TableStore, TableWrite
from dealsync.storage.target import SheetTarget
from dealsync.streaming.batches import start_foreach_batch

# How long a micro-batch waits for a batch job to release the lock on the same sheet.
SHEET_LOCK_TIMEOUT_SECONDS = 3600.0

APPLIED_IDS_TABLE = Table("applied_ids", "deal string, id bigint", ("deal",))
LATEST_DEALS_TABLE = Table(
    "latest_deals",
    f"deal string, arrival_no bigint, {build_ddl(SYNC_COLUMNS)}, "
    "recency struct<undated:boolean,fechaprereserva:string,arrival_no:bigint>",
    ("deal",),
)
SKIPPED_ROWS_TABLE = Table("skipped_rows", "reason string, n_rows bigint")


def sync_staging_feed(
    feed: DataFrame,
    target: SheetTarget,
    store: TableStore,
    every: str | None = None,
    reset: bool = False,
    audit: AuditStore | None = None,
) -> StreamingQuery:
    """Upsert a stream of staging rows into the sheet.

    If ``audit`` is given, each micro-batch is recorded as an audit run.

    ``APPLIED_IDS_TABLE`` tracks which version of each deal is in the sheet, so that a late row never
    overwrites a newer one. It is committed after the sheet upsert, which is idempotent.
    """

    def upsert_batch(batch_df: DataFrame) -> list[TableWrite]:
        latest_df = checkpoint(
            latest_per_deal(batch_df, "id").where(has_complete_key()).drop("n_versions")
        )
        applied_df = store.look_up(APPLIED_IDS_TABLE, latest_df.select("deal"))
        updates_df = checkpoint(
            drop_stale_records(latest_df, applied_df, ["deal"], "id")
        )
        audit_context = audited_run(audit, PROCESS, PURPOSE) if audit else nullcontext()
        with target.exclusively(SHEET_LOCK_TIMEOUT_SECONDS), audit_context as run:
            plan = compute_plan(
                updates_df, target.rows_for(updates_df), target.size, "id", ["id"]
            )
            if run:
                plan.record_in(run)
            plan.write_to(target)
        return [store.upsert(APPLIED_IDS_TABLE, updates_df.select("deal", "id"))]

    return start_foreach_batch(to_sync_rows(feed), store, upsert_batch, every, reset)


def track_branch_rows(
    feed: DataFrame,
    sources: list[BranchSource],
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each deal's latest branch row into ``LATEST_DEALS_TABLE``, in the sheet's display format.

    Each micro-batch appends its count of skipped rows per reason to ``SKIPPED_ROWS_TABLE``.
    """

    def upsert_batch(batch_df: DataFrame) -> list[TableWrite]:
        with_recency_df = batch_df.withColumn("recency", branch_recency())
        latest_df = checkpoint(latest_per_deal(with_recency_df, "recency"))
        stored_df = store.look_up(LATEST_DEALS_TABLE, latest_df.select("deal"))
        updates_df = drop_stale_records(
            latest_df.where(has_complete_key()), stored_df, ["deal"], "recency"
        )
        skip_reason = expr(
            "IF(sucursal_origen = '', 'unknown branch', 'no deal number')"
        )
        skipped_df = (
            latest_df.where(~has_complete_key())
            .groupBy(skip_reason.alias("reason"))
            .agg(F.sum("n_versions").alias("n_rows"))
        )
        formatted_df = format_for_display(updates_df).select(
            "deal", "arrival_no", *SYNC_COLUMNS, "recency"
        )
        return [
            store.upsert(LATEST_DEALS_TABLE, formatted_df),
            store.append(SKIPPED_ROWS_TABLE, skipped_df),
        ]

    return start_foreach_batch(
        tag_with_branch(feed, sources), store, upsert_batch, every
    )

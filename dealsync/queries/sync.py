"""Queries that run the sheet sync jobs or preview their changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from dealsync.functions.cells import entity_key, has_complete_key
from dealsync.jobs import publish
from dealsync.jobs.grid_sync import GridTargets, sync_grids
from dealsync.jobs.incremental_sync import run_incremental_sync
from dealsync.jobs.range_sync import (
    RangeSyncResult,
    daily_schedule,
    summarize_by_run,
    sync_range,
)
from dealsync.jobs.sheet_edits import merge_edits
from dealsync.jobs.sheet_sync import SyncOptions, compute_plan
from dealsync.plans import estimates, sync
from dealsync.plans.completeness import missed_deals
from dealsync.plans.sheet import compute_sheet_size
from dealsync.queries import inputs
from dealsync.queries.inputs import SEASON
from dealsync.schema import DEAL_KEY_COLUMNS
from dealsync.session import new_work_dir
from dealsync.sources.branches import DateRange, extract
from dealsync.sources.tables import read_table
from dealsync.storage.target import HighWaterMark, SheetTarget

ALL_TIME = DateRange("20000101", "20991231")
SCHEDULED_DAYS = ("20260428", "20260429", "20260430")
LAST_DAY = DateRange(SEASON.end, SEASON.end)


def range_sync(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Run the production sync on a copy of the sheet and return the updated sheet."""
    target = inputs.create_sheet_copy(spark, data_dir)
    _run_range_sync(spark, data_dir, target, dates)
    return target.read()


def range_sync_dry_run(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Dry-run the production sync and return the planned action for each deal."""
    result = _run_range_sync(
        spark, data_dir, inputs.create_sheet_copy(spark, data_dir), dates, dry_run=True
    )
    actions_df = (
        result.plan.actions if result.plan else _build_sync_plan(spark, data_dir, dates)
    )
    return actions_df.where(has_complete_key()).select(
        *DEAL_KEY_COLUMNS,
        entity_key().alias("entity_key"),
        "arrival_no",
        "sheet_row",
        "sync_action",
        col("changes.field").alias("changed_columns"),
    )


def range_sync_audit(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Run the production sync and return its audit trail: summary, deals, changes and status."""
    result = _run_range_sync(
        spark, data_dir, inputs.create_sheet_copy(spark, data_dir), dates
    )
    return result.report.trail().where(
        "tag IN ('RESUMEN', 'INSERT', 'UPDATE', 'CHANGE', 'FIN')"
    )


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full history of all branches into a new sheet, oldest deal first."""
    target = SheetTarget(spark, new_work_dir(spark, "target"))
    _run_range_sync(spark, data_dir, target, ALL_TIME)
    return target.read()


def scheduled_sync(
    spark: SparkSession, data_dir: str, days: Sequence[str] = SCHEDULED_DAYS
) -> DataFrame:
    """Run both daily syncs for each day on one copy of the sheet and summarize each run."""
    sources, read_views = inputs.load_branch_views(spark, data_dir)
    target = inputs.create_sheet_copy(spark, data_dir)
    audit = inputs.create_audit_store(spark)
    results = (
        sync_range(sources, read_views, target, audit, options)
        for options in daily_schedule(days)
    )
    return summarize_by_run(spark, results)


def incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first incremental sync from the staging table and return the updated sheet."""
    return _sync_staging_to_target(spark, data_dir).read()


def sheet_edits_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental sync, merge in concurrent user edits, and return the sheet."""
    target = _sync_staging_to_target(spark, data_dir)
    merge_edits(read_table(spark, data_dir, "grid_rows"), target)
    return target.read()


def sheet_grid_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync branch data into a copy of the raw grid sheets and return the synced grids."""
    sheets_df = read_table(spark, data_dir, "grid_sheets")
    grids_df = read_table(spark, data_dir, "grid_rows")
    targets = GridTargets(spark, new_work_dir(spark, "grids"), grids_df)
    audit = inputs.create_audits(spark).production
    sync_grids(sheets_df, inputs.extract_branch_rows(spark, data_dir), targets, audit)
    return targets.last_synced()


def write_batches(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = SEASON,
    batch_rows: int = publish.BATCH_ROWS,
) -> DataFrame:
    """Write the sync's changes in size-limited batches and return each deal's batch assignment."""
    source_df = inputs.extract_branch_rows(spark, data_dir, dates)
    sheet_df = inputs.sheet(spark, data_dir)
    plan = compute_plan(
        source_df,
        sheet_df,
        lambda: compute_sheet_size(sheet_df),
        sync.branch_recency(),
        sync.SYNC_ORDER,
    )
    return publish.write_batches(plan, new_work_dir(spark, "batches"), batch_rows)


def branch_action_counts(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Count deals, source rows and changed cells per branch and sync action."""
    return (
        _build_sync_plan(spark, data_dir, dates)
        .where(has_complete_key())
        .groupBy("sucursal_origen", "sync_action")
        .agg(
            count("*").alias("n_deals"),
            F.sum("n_versions").alias("n_source_rows"),
            F.sum(size("changes")).alias("n_changed_cells"),
        )
    )


def sync_field_changes(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return every cell the sync would change, with its old and new values."""
    return sync.explode_field_changes(_build_sync_plan(spark, data_dir, dates))


def format_only_differences(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Count the spurious updates that value normalization prevents, per branch and column."""
    return sync.count_differences(
        _get_latest_deals(spark, data_dir, dates), inputs.sheet(spark, data_dir)
    )


def target_only_rows(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return the sheet deals that the sync doesn't refresh, and why. They are never deleted."""
    sources, read_views = inputs.load_branch_views(spark, data_dir)
    sheet_df = inputs.sheet(spark, data_dir)
    return sync.find_unrefreshed_deals(
        extract(read_views, sources), sheet_df, sources, dates
    )


def sheet_deal_lookup(
    spark: SparkSession, data_dir: str, dates: DateRange = LAST_DAY
) -> DataFrame:
    """Compact and index a copy of the sheet, then look up all rows for the deals in ``dates``."""
    target = inputs.create_sheet_copy(spark, data_dir)
    target.store.compact(target.table)
    target.store.index(target.table)
    return target.find(inputs.extract_branch_rows(spark, data_dir, dates))


def range_missed_deals(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return the deals with rows missed by the sync's date filter, and their state in the sheet."""
    return missed_deals(
        inputs.extract_branch_rows(spark, data_dir),
        inputs.sheet(spark, data_dir),
        dates,
    )


def approx_plan_shares(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Estimate each sync action's share, to detect an emptied sheet or a format change early."""
    source_df = inputs.extract_branch_rows(spark, data_dir, dates)
    return estimates.estimate_action_shares(source_df, inputs.sheet(spark, data_dir))


def _run_range_sync(
    spark: SparkSession,
    data_dir: str,
    target: SheetTarget,
    dates: DateRange,
    dry_run: bool = False,
) -> RangeSyncResult:
    sources, read_views = inputs.load_branch_views(spark, data_dir)
    options = SyncOptions(dates.start, dates.end, dry_run=dry_run)
    return sync_range(
        sources, read_views, target, inputs.create_audits(spark).production, options
    )


def _sync_staging_to_target(spark: SparkSession, data_dir: str) -> SheetTarget:
    target = inputs.create_sheet_copy(spark, data_dir)
    high_water_mark = HighWaterMark(spark, new_work_dir(spark, "mark"))
    run_incremental_sync(
        inputs.staging(spark, data_dir),
        target,
        high_water_mark,
        inputs.create_audits(spark).test,
    )
    return target


def _get_latest_deals(
    spark: SparkSession, data_dir: str, dates: DateRange
) -> DataFrame:
    return sync.latest_per_deal(
        inputs.extract_branch_rows(spark, data_dir, dates), sync.branch_recency()
    )


def _build_sync_plan(spark: SparkSession, data_dir: str, dates: DateRange) -> DataFrame:
    return sync.plan_sync(
        _get_latest_deals(spark, data_dir, dates), inputs.sheet(spark, data_dir)
    )

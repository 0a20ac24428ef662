"""Queries that run each streaming job until all available input files are processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dealsync.functions.cells import COMPARISON_RULES, build_cleaning_exprs
from dealsync.plans.sheet import get_latest_rows
from dealsync.queries import inputs
from dealsync.schema import SHEET_COLUMNS
from dealsync.sources.tables import stream_table
from dealsync.streaming import audit, feed, intake, sync


def stream_incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staging feed into a copy of the sheet and return its deals.

    Values are normalized for comparison, as their stored format depends on micro-batch boundaries.
    """
    target = inputs.create_sheet_copy(spark, data_dir)
    stream_df = stream_table(spark, data_dir, "staging_operations")
    sync.sync_staging_feed(
        stream_df, target, inputs.create_table_store(spark)
    ).awaitTermination()
    deals_df = get_latest_rows(target.read()).drop("sheet_row")
    return deals_df.withColumns(build_cleaning_exprs(SHEET_COLUMNS, COMPARISON_RULES))


def stream_branch_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the branch rows and return the latest stored row for each deal."""
    store = inputs.create_table_store(spark)
    stream_df = stream_table(spark, data_dir, "branch_operations")
    sync.track_branch_rows(
        stream_df, inputs.catalog(spark, data_dir), store
    ).awaitTermination()
    return store.read(sync.LATEST_DEALS_TABLE).drop("deal", "recency")


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staging feed and return the stored counts per stage."""
    store = inputs.create_table_store(spark)
    feed.count_stages(
        stream_table(spark, data_dir, "staging_operations"), store
    ).awaitTermination()
    return store.read(feed.STAGE_COUNTS_TABLE)


def stream_last_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staging feed into the change log and return each deal's latest stored version."""
    store = inputs.create_table_store(spark)
    feed.log_changes(
        stream_table(spark, data_dir, "staging_operations"), store
    ).awaitTermination()
    return feed.read_last_versions(store)


def stream_legacy_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw exports through normalization and return the ledger of ingested files."""
    store = inputs.create_table_store(spark)
    raw_files_df = stream_table(spark, data_dir, "legacy_files").where(
        col("folder") == inputs.RAW_FOLDER
    )
    intake.take_in_exports(raw_files_df, store).awaitTermination()
    return store.read(intake.LEDGER_TABLE)


def stream_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the audit calls and return the stored counts and state of each run."""
    store = inputs.create_table_store(spark)
    audit.follow_runs(
        stream_table(spark, data_dir, "audit_calls"), store
    ).awaitTermination()
    return store.read(audit.RUN_COUNTS_TABLE)

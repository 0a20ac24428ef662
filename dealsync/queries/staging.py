"""Staging table lifecycle: loads, resets and the incremental syncs that follow them."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from dealsync.jobs.incremental_sync import run_incremental_sync
from dealsync.jobs.sheet_sync import SyncOptions
from dealsync.jobs.staging_load import read_numbered_history
from dealsync.operators.numbering import number_rows
from dealsync.plans.sync import INSERT, NOOP, UPDATE
from dealsync.queries import inputs
from dealsync.schema import build_ddl
from dealsync.session import run_concurrently, new_work_dir, create_small_df
from dealsync.sources.staging import find_watermark_column, cast_to_staging_types
from dealsync.storage.staging import CatalogStagingTable
from dealsync.storage.target import HighWaterMark


def staging_table_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a catalog staging table through its lifecycle and return the metrics of four syncs.

    The table is created from the history files, appended to from the feed, then reset and reloaded.
    The stale high-water mark filters out all reloaded ids until the last sync resets it too.
    """
    work_dir = new_work_dir(spark, "staging")
    staging_table = CatalogStagingTable(
        spark, f"{work_dir}/table", f"staging_{uuid.uuid4().hex}"
    )
    target = inputs.create_sheet_copy(spark, data_dir)
    watermark = HighWaterMark(spark, f"{work_dir}/mark")
    audit_store = inputs.create_audits(spark).test
    files_df = inputs.read_legacy_folder(spark, data_dir, inputs.HISTORY_FOLDER)
    operations_df = inputs.staging(spark, data_dir)
    history_df, feed_df = run_concurrently(
        spark,
        lambda: cast_to_staging_types(
            read_numbered_history(files_df, f"{work_dir}/report")
        ),
        lambda: number_rows(
            operations_df, [find_watermark_column(operations_df)], "seq"
        ),
    )

    def load_and_sync(
        df: DataFrame | None, reset: bool = False, reset_mark: bool = False
    ) -> dict[str, int]:
        if df is not None:
            staging_table.insert(df, reset)
        result = run_incremental_sync(
            staging_table,
            target,
            watermark,
            audit_store,
            SyncOptions(reset_mark=reset_mark),
        )
        return {
            "loaded": 0 if df is None else df.count(),
            "staging_rows": result.staging.n_rows,
            "mark_used": result.mark_used,
            "extracted": result.extracted,
            "inserts": result.count(INSERT),
            "updates": result.count(UPDATE),
            "noops": result.count(NOOP),
            "mark_after": watermark.read(),
            "target_rows": target.size().n_rows,
        }

    try:
        sync_metrics = [
            load_and_sync(history_df),
            load_and_sync(feed_df),
            load_and_sync(history_df, reset=True),
            load_and_sync(None, reset_mark=True),
        ]
    finally:
        staging_table.unregister()
    metrics_ddl = build_ddl(sync_metrics[0], dict.fromkeys(sync_metrics[0], "bigint"))
    rows = (
        {"round_no": round_no, **metrics}
        for round_no, metrics in enumerate(sync_metrics, 1)
    )
    return create_small_df(spark, rows, f"round_no int, {metrics_ddl}")

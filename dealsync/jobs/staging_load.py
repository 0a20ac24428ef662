"""Load the typed staging table that feeds the incremental sync."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from dealsync.jobs.incremental_sync import IncrementalSyncResult, run_incremental_sync
from dealsync.jobs.normalize import normalize_files
from dealsync.jobs.sheet_sync import SyncOptions
from dealsync.operators.numbering import number_rows
from dealsync.session import checkpoint, run_concurrently
from dealsync.sources.legacy_files import HistoryReader, filter_usable_lines
from dealsync.storage.audit_store import AuditStore
from dealsync.storage.exports import write_json
from dealsync.storage.staging import Staging
from dealsync.storage.target import HighWaterMark, SheetTarget

log = logging.getLogger(__name__)


def read_history(
    files: DataFrame, report_dir: str, detect_utf8: bool = False
) -> DataFrame:
    """Return the usable rows of history files and write a per-file report to ``report_dir/files``."""
    reader = HistoryReader(files, detect_utf8)
    lines = checkpoint(reader.lines())
    write_json(reader.report(lines), f"{report_dir}/files")
    return filter_usable_lines(lines)


def read_numbered_history(
    files: DataFrame, report_dir: str, detect_utf8: bool = False
) -> DataFrame:
    """Return the usable history rows, numbered by ``seq`` in file name and row order."""
    return number_rows(
        read_history(files, report_dir, detect_utf8), ["file_name", "row_no"], "seq"
    )


def load_history(
    files: DataFrame,
    staging: Staging,
    report_dir: str,
    reset: bool = False,
    detect_utf8: bool = False,
) -> int:
    """Load history files in file name order and return the number of rows inserted.

    Writes inserted row counts by stage to ``report_dir/stages``, in addition to the
    ``read_history`` report.
    """
    rows = read_numbered_history(files, report_dir, detect_utf8)
    staging.load(rows, reset)
    stage_counts = rows.groupBy("estadoavance").agg(count("*").alias("rows_inserted"))
    n_inserted, _ = run_concurrently(
        files.sparkSession,
        rows.count,
        lambda: write_json(stage_counts, f"{report_dir}/stages"),
    )
    log.info("inserted %d rows into the staging table", n_inserted)
    return n_inserted


def backfill(
    files: DataFrame,
    output_dir: str,
    staging: Staging,
    target: SheetTarget,
    watermark: HighWaterMark,
    audit: AuditStore,
) -> IncrementalSyncResult:
    """Normalize raw exports, reset and reload the staging table, and sync it to the sheet."""
    staging.load(normalize_files(files, output_dir).history, reset=True)
    return run_incremental_sync(
        staging, target, watermark, audit, SyncOptions(reset_mark=True)
    )

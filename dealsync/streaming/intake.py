"""Streaming ingestion and normalization of legacy export files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dealsync.plans import export_rows
from dealsync.schema import LEGACY_COLUMNS, build_ddl
from dealsync.session import checkpoint
from dealsync.sources.legacy_files import parse_export_grid, filter_export_files
from dealsync.storage.store import Table, TableStore, TableWrite
from dealsync.streaming.batches import start_foreach_batch

HISTORY_TABLE = Table(
    "history", f"file_name string, row_no bigint, {build_ddl(LEGACY_COLUMNS)}"
)
QUARANTINE_TABLE = Table(
    "quarantine",
    f"source_file string, row_no bigint, reject_reason string, {build_ddl(LEGACY_COLUMNS)}",
)
LEDGER_TABLE = Table(
    "ledger",
    "file_name string, rows_in bigint, rows_out bigint, rows_rejected bigint",
    ("file_name",),
)


def take_in_exports(
    files: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Ingest new exports into ``HISTORY_TABLE``, ``QUARANTINE_TABLE`` and ``LEDGER_TABLE``.

    All three tables are written in one commit. Files are deduplicated by name: a file that is
    already in the ledger is skipped, regardless of why it was redelivered.
    """

    def normalize_batch(batch_df: DataFrame) -> list[TableWrite]:
        processed_files_df = store.look_up(LEDGER_TABLE, batch_df.select("file_name"))
        new_files_df = batch_df.join(processed_files_df, "file_name", "left_anti")
        exports_df = checkpoint(new_files_df.dropDuplicates(["file_name"]))
        validated_df = checkpoint(
            export_rows.ExportPipeline(parse_export_grid(exports_df)).triage()
        )
        ledger_df = export_rows.with_row_counts(
            exports_df.select("file_name"), validated_df
        ).selectExpr(
            "file_name", "rows_in", "rows_out", "rows_in - rows_out AS rows_rejected"
        )
        return [
            store.append(HISTORY_TABLE, export_rows.select_accepted_rows(validated_df)),
            store.append(QUARANTINE_TABLE, export_rows.rejected(validated_df)),
            store.upsert(LEDGER_TABLE, ledger_df),
        ]

    input_columns = [
        name for name in ("file_name", "content", "path") if name in files.columns
    ]
    stream_df = filter_export_files(files).select(input_columns)
    return start_foreach_batch(stream_df, store, normalize_batch, every)

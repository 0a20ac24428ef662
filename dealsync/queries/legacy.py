"""Ingestion queries for legacy delimited files: raw exports and manually saved history files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from dealsync.jobs import normalize, staging_load
from dealsync.plans import export_rows, feed
from dealsync.queries import inputs
from dealsync.session import checkpoint, new_work_dir
from dealsync.sources import legacy_files
from dealsync.sources.read_attempts import detect_read_strategies
from dealsync.storage.staging import FolderStagingTable
from dealsync.storage.target import HighWaterMark, SheetTarget


def legacy_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the raw exports and return the consolidated history."""
    output_dir = new_work_dir(spark, "normalized")
    return normalize.normalize_files(_read_exports(spark, data_dir), output_dir).history


def legacy_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rejected raw export rows, which need manual correction."""
    classified = normalize.classify_files(_read_exports(spark, data_dir))
    rejected_df = checkpoint(export_rows.rejected(classified.triaged))
    normalize.write_rows(rejected_df, new_work_dir(spark, "rejected"))
    return rejected_df


def legacy_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report of how each raw export's rows and columns were processed."""
    reports = normalize.classify_files(_read_exports(spark, data_dir)).reports()
    report_df = normalize.write_report(reports, new_work_dir(spark, "report"))
    return report_df.withColumn("n_warnings", size("warnings")).drop("warnings")


def legacy_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw export's new, changed and unchanged rows relative to earlier exports."""
    classified = normalize.classify_files(_read_exports(spark, data_dir))
    return feed.count_changes_by_file(classified.consolidate().history)


def legacy_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty sheet from the raw exports."""
    work_dir = new_work_dir(spark, "backfill")
    target = SheetTarget(spark, f"{work_dir}/target")
    staging_load.backfill(
        _read_exports(spark, data_dir),
        f"{work_dir}/normalized",
        FolderStagingTable(spark, f"{work_dir}/staging"),
        target,
        HighWaterMark(spark, f"{work_dir}/mark"),
        inputs.create_audit_store(spark),
    )
    return target.read()


def legacy_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw exports from oldest to newest."""
    return legacy_files.assign_export_order(_read_exports(spark, data_dir))


def legacy_read_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw exports into rows of string cells, with the detected encoding and delimiter."""
    return legacy_files.parse_export_grid(_read_exports(spark, data_dir))


def history_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of the history files and write a report of how each file was parsed."""
    return staging_load.read_history(
        _read_histories(spark, data_dir), new_work_dir(spark, "report")
    )


def history_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each history file's encoding, delimiter, and parsed and skipped lines."""
    reader = legacy_files.HistoryReader(_read_histories(spark, data_dir))
    return reader.report(reader.lines())


def history_read_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first candidate encoding and delimiter that parse each history file."""
    return detect_read_strategies(_read_histories(spark, data_dir))


def history_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate a staging table, load the history files into it and return its contents."""
    work_dir = new_work_dir(spark, "staging")
    staging_table = FolderStagingTable(spark, f"{work_dir}/table")
    staging_load.load_history(
        _read_histories(spark, data_dir),
        staging_table,
        f"{work_dir}/report",
        reset=True,
    )
    return staging_table.read()


def _read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy_files.filter_export_files(
        inputs.read_legacy_folder(spark, data_dir, inputs.RAW_FOLDER)
    )


def _read_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_legacy_folder(spark, data_dir, inputs.HISTORY_FOLDER)

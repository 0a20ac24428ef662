"""Helpers that load the tables in a data directory as job inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dealsync.plans.sheet_header import conform_sheet
from dealsync.session import run_concurrently, new_work_dir
from dealsync.sources import branches
from dealsync.sources.branches import BranchSource, DateRange, ViewReader
from dealsync.sources.tables import read_raw_table, read_table
from dealsync.storage.audit_store import Audits, AuditStore
from dealsync.storage.store import TableStore
from dealsync.storage.target import SheetTarget

# Default deal date range for the queries.
SEASON = DateRange("20260101", "20260430")

RAW_FOLDER, HISTORY_FOLDER = "raw", "history"


def catalog(spark: SparkSession, data_dir: str) -> list[BranchSource]:
    return branches.load_catalog(read_table(spark, data_dir, "branch_sources"))


def operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows landed from the branch views, including databases not in the catalog."""
    return read_table(spark, data_dir, "branch_operations")


def load_branch_views(
    spark: SparkSession, data_dir: str
) -> tuple[list[BranchSource], ViewReader]:
    """Return the catalog's sources and a reader for their landed rows."""
    sources, landed_df = run_concurrently(
        spark, lambda: catalog(spark, data_dir), lambda: operations(spark, data_dir)
    )
    return sources, branches.make_table_view_reader(landed_df)


def extract_branch_rows(
    spark: SparkSession, data_dir: str, date_range: DateRange | None = None
) -> DataFrame:
    """Extract rows from the catalog's sources, optionally filtered by date range."""
    sources, read_views = load_branch_views(spark, data_dir)
    return branches.extract(read_views, sources, date_range)


def sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_sheet(read_raw_table(spark, data_dir, "target_sheet"))


def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "staging_operations")


def read_legacy_folder(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return read_table(spark, data_dir, "legacy_files").where(col("folder") == folder)


def create_sheet_copy(spark: SparkSession, data_dir: str) -> SheetTarget:
    """Create an isolated target initialized from the data directory's sheet."""
    initial_df = read_raw_table(spark, data_dir, "target_sheet")
    return SheetTarget(spark, new_work_dir(spark, "target"), initial_df)


def create_audit_store(
    spark: SparkSession, registry_df: DataFrame | None = None
) -> AuditStore:
    return AuditStore(spark, new_work_dir(spark, "audit"), registry_df)


def create_audits(spark: SparkSession) -> Audits:
    return Audits(spark, new_work_dir(spark, "audit"))


def create_table_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, new_work_dir(spark, "stream"))

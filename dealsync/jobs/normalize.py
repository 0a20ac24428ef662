"""Normalise legacy exports into a consolidated history, a quarantine and a report."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, shiftleft

from dealsync.operators.numbering import number_by_position
from dealsync.plans import export_rows
from dealsync.schema import LEGACY_COLUMNS
from dealsync.session import checkpoint, run_concurrently
from dealsync.sources.legacy_files import (
    HISTORY_HEADER,
    parse_export_grid,
    assign_export_order,
    filter_export_files,
)
from dealsync.storage.exports import write_csv, write_json

_CSV_COLUMN_NAMES = dict(zip(LEGACY_COLUMNS, HISTORY_HEADER))

# Low bits of the sort key reserved for row_no: supports 134 million files of 68 billion records.
_ROW_BITS = 36


@dataclass(frozen=True)
class OutputNames:
    """Names of the subdirectories written under the output directory."""

    history: str = "history"
    rejected: str = "rejected"
    report: str = "report"


@dataclass(frozen=True)
class NormalizationResult:
    """The accepted rows, the rejected rows with their reasons, and one report row per file."""

    history: DataFrame
    rejected: DataFrame
    reports: DataFrame

    def write(self, output_dir: str, dir_names: OutputNames = OutputNames()) -> None:
        """Write the rows as CSV and the report as JSON. Fails if an output already exists."""
        run_concurrently(
            self.history.sparkSession,
            lambda: write_rows(self.history, f"{output_dir}/{dir_names.history}"),
            lambda: write_rows(self.rejected, f"{output_dir}/{dir_names.rejected}"),
            lambda: write_report(self.reports, f"{output_dir}/{dir_names.report}"),
        )


@dataclass(frozen=True)
class ClassifiedFiles:
    """Parsed delimited exports with their ``file_no``, layouts and classified data rows."""

    order: DataFrame
    steps: export_rows.ExportPipeline
    triaged: DataFrame

    def consolidate(self) -> NormalizationResult:
        """Build the history, rejected rows and reports; ``seq`` starts at the oldest export.

        Rows are classified only once, when the checkpoint shared by all outputs is materialised.
        """
        numbered = number_by_position(
            self.steps.join_by_file(self.triaged, self.order),
            shiftleft("file_no", _ROW_BITS) + col("row_no"),
            self.steps.join_by_file(self.steps.rows.where("is_filled"), self.order),
            "seq",
            only=col("verdict") == export_rows.ACCEPTED,
        )
        return NormalizationResult(
            export_rows.select_accepted_rows(numbered, "seq"),
            export_rows.rejected(numbered),
            replace(self, triaged=numbered).reports(),
        )

    def reports(self) -> DataFrame:
        """Return one row per file with its counts, columns, column mapping and warnings."""
        return export_rows.build_file_reports(
            self.order, self.steps.layouts, self.triaged
        )


def normalize_files(
    files: DataFrame, output_dir: str, dir_names: OutputNames = OutputNames()
) -> NormalizationResult:
    """Normalise the delimited exports in ``files``, numbering the history in export order."""
    exports = filter_export_files(files)
    if exports.select("file_name").isEmpty():
        raise FileNotFoundError("there is no .csv or .txt export to normalise")
    result = classify_files(exports).consolidate()
    result.write(output_dir, dir_names)
    return result


def normalize_workbooks(
    grid: DataFrame, output_dir: str, dir_names: OutputNames = OutputNames()
) -> NormalizationResult:
    """Normalise spreadsheet exports provided as cell grids."""
    pipeline = export_rows.ExportPipeline(grid)
    classified_rows = checkpoint(pipeline.triage())
    result = NormalizationResult(
        export_rows.select_accepted_rows(classified_rows),
        export_rows.rejected(classified_rows),
        export_rows.build_file_reports(
            pipeline.layouts.select("file_name"), pipeline.layouts, classified_rows
        ),
    )
    result.write(output_dir, dir_names)
    return result


def classify_files(exports: DataFrame) -> ClassifiedFiles:
    """Order delimited exports, detect their layouts and lazily classify their rows."""

    def classify_rows() -> tuple[export_rows.ExportPipeline, DataFrame]:
        pipeline = export_rows.ExportPipeline(parse_export_grid(exports))
        return pipeline, pipeline.triage()

    file_order, (pipeline, classified_rows) = run_concurrently(
        exports.sparkSession, lambda: assign_export_order(exports), classify_rows
    )
    return ClassifiedFiles(
        file_order.select("file_name", "file_no"), pipeline, classified_rows
    )


def write_rows(rows: DataFrame, path: str) -> None:
    """Write legacy rows as CSV with the header expected when reading history files."""
    write_csv(rows.withColumnsRenamed(_CSV_COLUMN_NAMES), path)


def write_report(reports: DataFrame, path: str) -> DataFrame:
    """Write ``files`` (one JSON line per file) and ``totals``, and return the per-file reports."""
    reports = checkpoint(reports)
    totals = reports.agg(
        count("*").alias("files_processed"),
        F.sum("rows_out").alias("rows_output"),
        F.sum(expr("rows_in - rows_out")).alias("rows_rejected"),
    )
    run_concurrently(
        reports.sparkSession,
        lambda: write_json(reports, f"{path}/files"),
        lambda: write_json(totals.fillna(0), f"{path}/totals"),
    )
    return reports

"""Queries that normalize legacy spreadsheet exports and expose each intermediate step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from dealsync.jobs.normalize import normalize_workbooks
from dealsync.models.column_names import predict_column_names
from dealsync.plans import export_layout as layout
from dealsync.plans.export_rows import (
    ExportPipeline,
    build_file_reports,
    explode_warnings,
)
from dealsync.session import new_work_dir
from dealsync.sources.delimited import repartition_in_chunks
from dealsync.sources.tables import read_table


def workbook_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the workbooks and return the accepted rows."""
    return normalize_workbooks(
        _read_workbook_grid(spark, data_dir), new_work_dir(spark, "normalized")
    ).history


def header_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct cell value, its token, and the legacy column it maps to as a header."""
    return layout.tokenize_cells(_read_workbook_grid(spark, data_dir))


def header_row_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the header row of each workbook."""
    return layout.detect_headers(
        layout.prepare_grid(_read_workbook_grid(spark, data_dir))
    ).drop("header")


def header_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's header-derived column names and its body row count."""
    pipeline = ExportPipeline(_read_workbook_grid(spark, data_dir))
    row_counts_df = (
        pipeline.body().groupBy("file_name").agg(count("*").alias("body_rows"))
    )
    files_df = pipeline.headers.join(row_counts_df, "file_name", "left").fillna(
        0, ["body_rows"]
    )
    return layout.explode_source_columns(files_df).select(
        "file_name", "column_no", "source_column", "named_column", "body_rows"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the first values of each column by type: deal numbers, prices, dates and so on."""
    return (
        ExportPipeline(_read_workbook_grid(spark, data_dir))
        .profiles()
        .drop("named_column")
    )


def column_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each source column against each legacy column, by content alone and with its header."""
    return layout.explode_scores(
        layout.score_columns(
            ExportPipeline(_read_workbook_grid(spark, data_dir)).profiles()
        )
    )


def column_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's mapping from source columns to legacy columns."""
    return layout.explode_matches(
        ExportPipeline(_read_workbook_grid(spark, data_dir)).layouts
    )


def row_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each body row as accepted, a repeated header, or missing its deal number."""
    return ExportPipeline(_read_workbook_grid(spark, data_dir)).triage().drop("values")


def mapping_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warnings that need manual review for each normalized workbook."""
    pipeline = ExportPipeline(_read_workbook_grid(spark, data_dir))
    reports_df = build_file_reports(
        pipeline.headers.select("file_name"), pipeline.layouts, pipeline.triage()
    )
    return explode_warnings(reports_df)


def learned_column_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each column's name with a model trained on the values of well-labeled columns."""
    return predict_column_names(ExportPipeline(_read_workbook_grid(spark, data_dir)))


def _read_workbook_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_in_chunks(read_table(spark, data_dir, "workbook_rows"))

"""Queries on the follow-up sheet's deals, header and user-entered values."""

import re

from pyspark.sql import DataFrame, SparkSession

from dealsync.functions.cells import COMPARISON_RULES, build_cleaning_exprs
from dealsync.jobs.publish import export_sheet, read_export
from dealsync.models.sale_outcome import predict_sales
from dealsync.operators.spreading import repartition_if_few_files
from dealsync.plans import grids, sheet, sheet_header
from dealsync.queries import inputs
from dealsync.schema import SYNC_COLUMNS, DISPLAY_NAMES
from dealsync.session import checkpoint, new_work_dir
from dealsync.sources.tables import read_table


def target_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last row of each deal, cleaned, and log the number of superseded rows."""
    sheet_df = inputs.sheet(spark, data_dir)
    sheet.compute_sheet_size(sheet_df).warn_of_hidden_rows()
    return sheet.build_snapshot(sheet_df)


def target_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deals with duplicate rows and the user notes lost to deduplication."""
    return sheet.find_duplicate_keys(inputs.sheet(spark, data_dir))


def sheet_edit_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the notes overridden by another copy's row when the edited sheet copies are merged."""
    copies_df = read_table(spark, data_dir, "grid_rows")
    headers_df = checkpoint(grids.validate_sheet_headers(copies_df))
    return grids.find_overridden_notes(grids.select_edited_rows(copies_df, headers_df))


def comparison_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet's values normalized for comparison during a sync."""
    sheet_df = inputs.sheet(spark, data_dir).select("sheet_row", *SYNC_COLUMNS)
    return repartition_if_few_files(sheet_df, "sheet_row").withColumns(
        build_cleaning_exprs(SYNC_COLUMNS, COMPARISON_RULES)
    )


def follow_up_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each row's user-entered values and classify the recorded outcome."""
    return sheet.validate_follow_up(inputs.sheet(spark, data_dir)).select(
        "sheet_row",
        "first_contact_ok",
        "second_contact_ok",
        "status_ok",
        "status_class",
    )


def follow_up_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize follow-up status by seller."""
    return sheet.summarize_follow_up_by_seller(inputs.sheet(spark, data_dir))


def sale_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each deal's sale probability, for prioritizing follow-up calls."""
    return predict_sales(inputs.sheet(spark, data_dir))


def visible_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sheet as CSV and read it back, using snake_case display names as column names."""
    path = new_work_dir(spark, "export")
    export_sheet(
        repartition_if_few_files(inputs.sheet(spark, data_dir), "sheet_row"), path
    )
    column_names = (
        re.sub("[^a-z]+", "_", sheet_header.normalize_header_name(n))
        for n in DISPLAY_NAMES.values()
    )
    return read_export(spark, path).toDF("sheet_row", *column_names)


def sheet_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each header read by past runs is valid for the sync to write to the sheet."""
    return sheet_header.validate_headers(_read_headers(spark, data_dir)).select(
        "read_id", "verdict", "bad_positions", "expected_name", "received_name"
    )


def sheet_header_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each recorded header by creating it if blank or adding missing user columns."""
    repaired_df = sheet_header.repair_headers(_read_headers(spark, data_dir))
    return repaired_df.select("read_id", "outcome", "header", "added")


def sheet_column_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of the date, price and user columns in each recorded header."""
    return sheet_header.locate_columns(_read_headers(spark, data_dir)).drop("cells")


def _read_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_few_files(
        read_table(spark, data_dir, "sheet_headers"), "read_id"
    )

"""Readers for the two legacy file types: raw exports and manually saved consolidated histories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    desc,
    expr,
    format_string,
    get,
    isnull,
    lit,
    regexp_extract,
    replace,
    right,
    size,
    transform,
    when,
)

from dealsync.functions.expressions import texts
from dealsync.functions.text import legacy_clean
from dealsync.operators.numbering import number_rows
from dealsync.operators.skew import broadcast_or_skew_join
from dealsync.operators.spreading import rebalance
from dealsync.schema import LEGACY_COLUMNS
from dealsync.sources import delimited
from dealsync.sources.delimited import EncodingRule, Evidence
from dealsync.sources.large_files import LargeFileReader

# Expected header of a consolidated history file.
HISTORY_HEADER = tuple(name.capitalize() for name in LEGACY_COLUMNS)


def filter_export_files(files_df: DataFrame) -> DataFrame:
    """Filter to delimited export files by file extension."""
    return files_df.where(right("file_name", lit(4)).isin(*delimited.EXPORT_SUFFIXES))


def assign_export_order(exports_df: DataFrame) -> DataFrame:
    """Number the files: those with a timestamp in their name first, the rest by modification time."""
    name_ts = replace(regexp_extract("file_name", "[0-9]{8}_[0-9]{6}", 0), lit("_"))
    modified_ts = format_string("%014d", expr("unix_micros(modified_at) DIV 1000000"))
    sort_keys_df = exports_df.select(
        "file_name",
        when(name_ts != "", "name").otherwise("modified").alias("ordered_by"),
        when(name_ts != "", name_ts).otherwise(modified_ts).alias("sort_time"),
    )
    order_by = [desc("ordered_by"), "sort_time", "file_name"]
    numbered_df = number_rows(sort_keys_df, order_by, "file_no")
    return numbered_df.select("file_name", "file_no", "ordered_by", "sort_time")


def parse_export_grid(exports_df: DataFrame) -> DataFrame:
    """Parse every record of every file into raw ``cells``, without header detection."""
    small_df, large_reader = _split_by_size(exports_df, delimited.detected_encoding)
    records_df = delimited.explode_records(
        delimited.with_records(small_df, delimited.detected_encoding)
    )
    if large_reader:
        records_df = records_df.unionByName(large_reader.grid().drop("byte_offset"))
    return records_df.select("file_name", "row_no", "encoding", "separator", "cells")


class HistoryReader:
    """Reads history files, whose first record is a header naming the legacy columns.

    Files without a byte order mark are assumed to be Windows-1252, the spreadsheet default, unless
    ``detect_utf8`` is set.
    """

    def __init__(self, files_df: DataFrame, detect_utf8: bool = False) -> None:
        self._rule = (
            delimited.detected_encoding if detect_utf8 else delimited.declared_encoding
        )
        self._small, self._large = _split_by_size(files_df, self._rule)

    def lines(self) -> DataFrame:
        """Return all data records. ``skipped`` holds the rejection reason, or null if valid."""
        # Resolve the header while each file is still one row, to avoid a join after exploding.
        header = delimited.split_cells(get("records", 0), col("separator"))
        files_df = delimited.with_records(self._small, self._rule)
        records_df = delimited.explode_records(_with_header_layout(files_df, header))
        if self._large:
            layouts_df = _with_header_layout(self._large.headers(), col("cells"))
            layouts_df = layouts_df.select("file_name", "positions", "width")
            large_df = broadcast_or_skew_join(
                self._large.grid(), layouts_df, ["file_name"]
            )
            records_df = records_df.unionByName(large_df.drop("byte_offset"))
        cleaned_cols = {
            name: legacy_clean(expr(f"get(cells, positions[{i}])"))
            for i, name in enumerate(LEGACY_COLUMNS)
        }
        skip_reason = when(size("cells") > col("width"), "too many cells").when(
            col("prereserva") == "", "no deal number"
        )
        data_df = records_df.where("row_no > 0").withColumns(cleaned_cols)
        return data_df.select(
            "file_name", "row_no", *LEGACY_COLUMNS, skip_reason.alias("skipped")
        )

    def report(self, lines_df: DataFrame) -> DataFrame:
        """Report each file's encoding, separator and counts of read and skipped lines."""
        content = col("content")
        encoding = self._rule(Evidence.of(content))
        separator = delimited.detect_separator(
            delimited.decode_without_bom(content, encoding)
        )
        formats_df = rebalance(self._small, "file_name").select(
            "file_name", encoding.alias("encoding"), separator.alias("separator")
        )
        if self._large:
            formats_df = formats_df.unionByName(self._large.formats)
        counts_df = lines_df.groupBy("file_name").agg(
            count_if(isnull("skipped")).alias("rows_read"),
            count_if(col("skipped") == "too many cells").alias("skipped_too_wide"),
            count_if(col("skipped") == "no deal number").alias("skipped_no_key"),
        )
        return formats_df.join(counts_df, "file_name", "left").fillna(0)


def filter_usable_lines(lines_df: DataFrame) -> DataFrame:
    """Drop skipped records from the output of ``HistoryReader.lines``."""
    return lines_df.where("skipped IS NULL").drop("skipped")


def _split_by_size(
    files_df: DataFrame, rule: EncodingRule
) -> tuple[DataFrame, LargeFileReader | None]:
    """Return the small files and a reader for any large ones, collecting their paths for the scan."""
    if "path" not in files_df.columns:
        return files_df.select("file_name", "content"), None
    paths = [path for (path,) in files_df.select("path").dropna().collect()]
    small_df = files_df.where("path IS NULL").select("file_name", "content")
    return small_df, (
        LargeFileReader(files_df.sparkSession, paths, rule) if paths else None
    )


def _with_header_layout(files_df: DataFrame, header: Column) -> DataFrame:
    """Add the header's legacy column indexes (``positions``) and column count (``width``)."""
    positions = transform(
        texts(HISTORY_HEADER), lambda n: array_position("header", n) - 1
    )
    layout_cols = {"positions": positions.cast("array<int>"), "width": size("header")}
    return files_df.withColumn("header", header).withColumns(layout_cols).drop("header")

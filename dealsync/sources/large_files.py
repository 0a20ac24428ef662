"""Read delimited files of any size in parallel, including multiline quoted cells.

A task that starts mid-file can't know whether it is inside quotes. The file is therefore split into
line-aligned blocks, and each block is parsed speculatively for both quote states. A single pass over
the small per-block summaries resolves each block's actual state, first row number and byte offset.
The blocks are then split into records with the same rules as small files, and only fragments of
records that span blocks are shuffled.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    isnotnull,
    last,
    length,
    lit,
    ltrim,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    right,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from dealsync.functions.expressions import let, prefix_sums
from dealsync.operators.skew import broadcast_or_skew_join
from dealsync.session import checkpoint
from dealsync.sources import delimited
from dealsync.sources.delimited import BYTE_ORDER_MARK, EncodingRule, Evidence
from dealsync.storage.folders import read_first_bytes

BLOCK_BYTES = 1 << 20

# Number of leading bytes sampled to detect a file's line terminator.
_HEAD_BYTES = 1 << 16

_FORMAT_COLUMNS = ("file_name", "encoding", "separator")


def read_large_file(
    spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read a file's records: ``row_no``, ``byte_offset``, ``encoding``, ``separator``, ``cells``."""
    return (
        LargeFileReader(spark, [path], block_bytes=block_bytes).grid().drop("file_name")
    )


class LargeFileReader:
    """Reads uniquely named files once, in blocks. No column value exceeds a block or a record.

    ``formats`` holds each file's ``separator`` and its ``encoding``, which ``rule`` determines from
    the whole file.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Iterable[str],
        rule: EncodingRule = delimited.detected_encoding,
        block_bytes: int = BLOCK_BYTES,
    ) -> None:
        blocks_df = checkpoint(_blocks(spark, paths, block_bytes))
        formats_df = checkpoint(_detect_formats(blocks_df, rule))
        decoded_df = _decode_blocks(
            broadcast_or_skew_join(blocks_df, formats_df, ["file_name"])
        )
        self.formats = formats_df.select(*_FORMAT_COLUMNS)
        self._blocks = broadcast_or_skew_join(
            decoded_df, _compute_block_boundaries(decoded_df), ["block_id"]
        )

    def grid(self) -> DataFrame:
        """Return every record as raw ``cells``, with its ``row_no`` and ``byte_offset``."""
        return _parse_records(self._blocks)

    def headers(self) -> DataFrame:
        """Return the first ``grid`` row of each file, parsing only its leading blocks."""
        return _parse_records(self._blocks.where("first_row_no = 0")).where(
            "row_no = 0"
        )


def _blocks(spark: SparkSession, paths: Iterable[str], block_bytes: int) -> DataFrame:
    """Read files as line-aligned binary blocks, ordered by ``range_start`` and then ``block_id``.

    Spark's text reader splits a file across tasks and preserves its bytes, except that it strips a
    byte order mark (BOM) and doesn't report whether the last line had a terminator.
    """
    paths_by_line_sep = defaultdict(list)
    for path in paths:
        head = read_first_bytes(spark, path, _HEAD_BYTES)
        line_sep = "\r" if b"\r" in head and b"\n" not in head else "\n"
        paths_by_line_sep[line_sep].append(re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path))
    lines_df = reduce(
        DataFrame.union,
        (
            spark.read.text(escaped_paths, lineSep=line_sep).select(
                "_metadata.file_name",
                "_metadata.file_size",
                col("_metadata.file_block_start").alias("range_start"),
                concat(col("value").cast("binary"), lit(line_sep.encode())).alias(
                    "content"
                ),
            )
            for line_sep, escaped_paths in paths_by_line_sep.items()
        ),
    )
    return (
        lines_df.mapInArrow(
            partial(_merge_lines_into_blocks, block_bytes), lines_df.schema
        )
        .withColumn("file_name", delimited.file_name_from_uri("file_name"))
        .withColumn("block_id", monotonically_increasing_id())
    )


def _merge_lines_into_blocks(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive lines of a file split, avoiding the shuffle of an aggregation."""
    for batch in batches:
        content = batch["content"]
        block_no = pa.array(
            np.cumsum(pc.binary_length(content), dtype=np.int64) // block_bytes
        )
        keys = batch["file_name"], batch["range_start"], block_no
        key_changed = reduce(pc.or_, (pc.not_equal(key[1:], key[:-1]) for key in keys))
        block_starts = np.append(0, np.flatnonzero(key_changed) + 1)
        block_lines = pa.ListArray.from_arrays(
            np.append(block_starts, len(batch)), content
        )
        merged = pc.binary_join(block_lines, pa.scalar(b"", content.type))
        yield batch.drop_columns("content").take(block_starts).append_column(
            "content", merged
        )


def _detect_formats(blocks_df: DataFrame, rule: EncodingRule) -> DataFrame:
    encoding_checks = Evidence.of(col("content"))
    text = delimited.decode_latin1(col("content"))
    sort_key = struct("range_start", "block_id")
    files_df = (
        blocks_df.withColumns(
            {
                "n_bytes": length("content"),
                "is_utf8": encoding_checks.is_utf8,
                "is_cp1252": encoding_checks.is_cp1252,
                "separator": when(
                    text.rlike(r"[^\r\n]"), delimited.detect_separator(text)
                ),
            }
        )
        .groupBy("file_name")
        .agg(
            (F.max("file_size") - F.sum("n_bytes")).alias("n_unread"),
            bool_and("is_utf8").alias("is_utf8"),
            bool_and("is_cp1252").alias("is_cp1252"),
            min_by("separator", when(isnotnull("separator"), sort_key)).alias(
                "separator"
            ),
            min_by("block_id", sort_key).alias("first_block"),
            max_by("block_id", sort_key).alias("last_block"),
        )
    )
    # The blocks omit the 3-byte BOM, and have one extra byte if the last line was unterminated.
    has_bom = col("n_unread") > 0
    bom = when(has_bom, lit(BYTE_ORDER_MARK)).otherwise(lit(b""))
    return files_df.select(
        "file_name",
        rule(Evidence(has_bom, col("is_utf8"), col("is_cp1252"))).alias("encoding"),
        coalesce("separator", lit(delimited.SEPARATORS[0])).alias("separator"),
        bom.alias("mark"),
        (length(bom) - col("n_unread")).alias("n_added"),
        "first_block",
        "last_block",
    )


def _decode_blocks(blocks_df: DataFrame) -> DataFrame:
    """Decode each block to ``text``, with its size in the source file as ``n_bytes``."""
    bom = expr("IF(block_id = first_block, mark, X'')")
    payload = expr(
        "substr(content, 1, length(content) - IF(block_id = last_block, n_added, 0))"
    )
    encoding = col("encoding")
    # In encodings other than UTF-8, the BOM bytes are ordinary characters and must be restored.
    content = when(encoding == "utf-8", payload).otherwise(concat(bom, payload))
    return blocks_df.select(
        *_FORMAT_COLUMNS,
        "range_start",
        "block_id",
        delimited.decode_bytes(content, encoding).alias("text"),
        (length(bom) + length(payload)).alias("n_bytes"),
    )


def _compute_block_boundaries(blocks_df: DataFrame) -> DataFrame:
    """Compute each block's start and end quote state, row number range and end byte offset."""

    def scan_block(starts_quoted: bool) -> Column:
        def summarize(fragments: Column) -> Column:
            # A fragment ends with a line break only if it has an unclosed quote.
            last_character = right(try_element_at(fragments, lit(-1)), lit(1))
            ends_quoted = coalesce(last_character.isin("\r", "\n"), lit(False))
            n_started = size(fragments) - int(starts_quoted)
            return struct(
                ends_quoted.alias("ends_quoted"), n_started.alias("n_started")
            )

        return let(_split_block(lit(starts_quoted)), summarize)

    file_window = Window.partitionBy("file_name").orderBy("range_start", "block_id")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    # A block toggles the quote state, preserves it, or resets it regardless of the start state.
    toggles = expr("outside.ends_quoted AND NOT inside.ends_quoted")
    resets = expr("outside.ends_quoted = inside.ends_quoted")
    last_reset = last(
        when(resets, expr("int(inside.ends_quoted) + n_flips")), ignorenulls=True
    )
    parity = (zeroifnull(last_reset.over(preceding_window)) + col("n_flips")) % 2
    n_preceding_rows = zeroifnull(F.sum("read.n_started").over(preceding_window))
    return (
        blocks_df.withColumns(
            {"outside": scan_block(False), "inside": scan_block(True)}
        )
        .withColumn("n_flips", count_if(toggles).over(preceding_window))
        .withColumn("starts_quoted", parity == 1)
        .withColumn("read", expr("IF(starts_quoted, inside, outside)"))
        .select(
            "block_id",
            "starts_quoted",
            "read.ends_quoted",
            (n_preceding_rows - col("starts_quoted").cast("int")).alias("first_row_no"),
            (n_preceding_rows + col("read.n_started") - 1).alias("last_row_no"),
            F.sum("n_bytes").over(file_window).alias("end_offset"),
        )
    )


def _split_block(starts_quoted: Column) -> Column:
    """Split a block into records with leading line breaks. Prepend a quote to resume a quoted cell."""
    text = when(starts_quoted, concat(lit('"'), "text")).otherwise(col("text"))
    return delimited.split_records_with_newlines(text, col("separator"))


def _parse_records(blocks_df: DataFrame) -> DataFrame:
    complete_df = _parts(blocks_df).where("is_whole").drop("is_whole")
    sorted_fragments = sort_array(collect_list(struct("byte_offset", "record")))
    reassembled_df = (
        _parts(blocks_df.where("starts_quoted OR ends_quoted"))
        .where("NOT is_whole")
        .groupBy(*_FORMAT_COLUMNS, "row_no")
        .agg(
            F.min("byte_offset").alias("byte_offset"),
            array_join(sorted_fragments["record"], "").alias("record"),
        )
    )
    cells = delimited.split_cells(col("record"), col("separator"))
    return complete_df.unionByName(reassembled_df).select(
        "file_name",
        "row_no",
        "byte_offset",
        "encoding",
        "separator",
        cells.alias("cells"),
    )


def _parts(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into ``record`` fragments, flagging complete records with ``is_whole``."""

    def byte_length(text: Column | str) -> Column:
        return when(col("encoding") == "utf-8", octet_length(text)).otherwise(
            length(text)
        )

    def with_end_offsets(fragments: Column) -> Column:
        ends = prefix_sums(transform(fragments, byte_length))
        return zip_with(
            fragments, ends, lambda x, end: struct(x.alias("text"), end.alias("end"))
        )

    is_continuation = expr("starts_quoted AND pos = 0")
    is_unterminated = expr("ends_quoted AND first_row_no + pos = last_row_no")
    record = when(is_continuation, substr("col.text", lit(2))).otherwise(
        ltrim("col.text", lit("\r\n"))
    )
    start_offset = (
        col("end_offset") - byte_length("text") - col("starts_quoted").cast("int")
    )
    # posexplode_outer stops Spark from inferring a filter that would parse every block again.
    fragments = posexplode_outer(
        let(_split_block(col("starts_quoted")), with_end_offsets)
    )
    return (
        blocks_df.withColumn("start", start_offset)
        .select("*", fragments)
        .where("pos IS NOT NULL")
        .withColumn("record", record)
        .select(
            *_FORMAT_COLUMNS,
            expr("first_row_no + pos AS row_no"),
            (expr("start + col.end") - byte_length("record")).alias("byte_offset"),
            "record",
            (~is_continuation & ~is_unterminated).alias("is_whole"),
        )
    )

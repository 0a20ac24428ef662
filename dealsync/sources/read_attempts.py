"""Detect which encoding and parsing strategy can read a manually saved history file."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    length,
    map_from_entries,
    posexplode_outer,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from dealsync.functions.expressions import collection_literal, texts
from dealsync.operators.spreading import rebalance
from dealsync.sources import delimited
from dealsync.sources.legacy_files import HISTORY_HEADER

# Candidates, in the order tried. A strategy without a separator detects it from the first line.
ENCODINGS = ("cp1252", "latin1", "utf-8")
STRATEGIES = (
    {"strategy": "comma", "separator": ","},
    {"strategy": "sniffed"},
    {"strategy": "semicolon", "separator": ";"},
    {"strategy": "bar", "separator": "|"},
    {"strategy": "sniffed, skipping bad lines", "skips": True},
)

_ATTEMPTS = [
    {"no": attempt_no, "encoding": encoding, **strategy}
    for attempt_no, (encoding, strategy) in enumerate(product(ENCODINGS, STRATEGIES), 1)
]
_ATTEMPT_TYPE = (
    "struct<no:int,encoding:string,strategy:string,separator:string,skips:boolean>"
)


def detect_read_strategies(files_df: DataFrame) -> DataFrame:
    """Return the first encoding and strategy that can read each file, with the attempt count.

    An attempt succeeds if the bytes match the encoding, the header has the deal number column, and
    either no line has more cells than the header or the strategy skips such lines. If all attempts
    fail, the encoding, strategy and separator are null. Each file is parsed once per viable
    separator rather than once per attempt, and its lines are split into cells in parallel.
    """
    content = col("content")
    decoded_df = (
        rebalance(files_df, "file_name")
        .withColumn("encoding", _first_valid_encoding(content))
        .withColumn("text", delimited.decode_without_bom(content, col("encoding")))
    )
    detected_separator = delimited.detect_separator("text")
    return (
        decoded_df.select("file_name", "encoding", detected_separator.alias("sniffed"))
        .join(_evaluate_separators(decoded_df), "file_name", "left")
        .withColumn("won", _first_successful_attempt(col("trials")))
        .selectExpr(
            "file_name",
            "won IS NOT NULL AS readable",
            f"coalesce(won.no, {len(_ATTEMPTS)}) AS attempts",
            "won.encoding",
            "won.strategy",
            "won.separator",
            "won.trial.lines - won.trial.bad_lines AS lines_read",
            "won.trial.bad_lines AS lines_skipped",
        )
    )


def _first_valid_encoding(content: Column) -> Column:
    """Choose the encoding. Non-ASCII UTF-8 rules out single-byte encodings, which would garble it."""
    is_multibyte = delimited.is_utf8(content) & (
        length(content.cast("string")) < length(content)
    )
    return (
        when(is_multibyte, "utf-8")
        .when(delimited.is_cp1252(content), "cp1252")
        .otherwise("latin1")
    )


def _evaluate_separators(decoded_df: DataFrame) -> DataFrame:
    """Count ``lines`` and ``bad_lines`` per file for each separator that yields a valid header."""

    def parse_header(separator: Column) -> Column:
        header = delimited.split_cells(
            delimited.first_record("text", separator), separator
        )
        return struct(separator.alias("separator"), header.alias("header"))

    def parse_records(candidate: Column) -> Column:
        records = delimited.split_records("text", candidate.separator).alias("records")
        return struct(
            candidate.separator.alias("separator"),
            size(candidate.header).alias("width"),
            records,
        )

    candidates = transform(texts(delimited.SEPARATORS), parse_header)
    viable = F.filter(candidates, lambda c: array_contains(c.header, HISTORY_HEADER[0]))
    lines_df = decoded_df.select(
        "file_name", inline(transform(viable, parse_records))
    ).select(
        "file_name",
        "separator",
        "width",
        posexplode_outer("records").alias("row_no", "record"),
    )
    cells = delimited.split_cells(col("record"), col("separator"))
    is_too_wide = size(cells) > col("width")
    counts = struct(
        (count("*") - 1).alias("lines"), count_if(is_too_wide).alias("bad_lines")
    )
    return (
        delimited.repartition_in_chunks(lines_df)
        .groupBy("file_name", "separator")
        .agg(counts.alias("counts"))
        .groupBy("file_name")
        .agg(
            map_from_entries(collect_list(struct("separator", "counts"))).alias(
                "trials"
            )
        )
    )


def _first_successful_attempt(counts_by_separator: Column) -> Column:
    def evaluate_attempt(attempt: Column) -> Column:
        separator = coalesce(attempt["separator"], "sniffed")
        counts = try_element_at(counts_by_separator, separator)
        is_parsable = (counts["bad_lines"] == 0) | (
            attempt["skips"] & counts.isNotNull()
        )
        result = attempt.withField("separator", separator).withField("trial", counts)
        return when((attempt["encoding"] == col("encoding")) & is_parsable, result)

    attempts = collection_literal(_ATTEMPTS, f"array<{_ATTEMPT_TYPE}>")
    return get(array_compact(transform(attempts, evaluate_attempt)), 0)

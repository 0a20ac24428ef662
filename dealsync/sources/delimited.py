"""Read delimited files with per-file encoding and separator detection.

Spark's CSV reader applies one encoding and one separator to all files, doesn't support
Windows-1252 and doesn't expose line numbers. Each file is therefore loaded as a row (``file_name``,
``modified_at``, ``content``), then decoded and parsed with column expressions. A file too large for
a single value has a ``path`` instead of content and is read by ``large_files``.
"""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    col,
    concat,
    decode,
    expr,
    is_valid_utf8,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    startswith,
    struct,
    substr,
    substring_index,
    timestamp_seconds,
    transform,
    translate,
    url_decode,
    when,
)

from dealsync.functions.expressions import ColumnOrName, let, texts
from dealsync.operators.spreading import rebalance
from dealsync.session import list_input_files
from dealsync.storage.folders import HadoopFolder

log = logging.getLogger(__name__)

EXPORT_SUFFIXES = (".csv", ".txt")

# Listed in order of preference, which breaks ties in frequency.
SEPARATORS = (",", ";", "\t", "|")

# Records are repartitioned in chunks of this size, so a large file is processed in parallel.
RECORDS_PER_CHUNK = 512

# Size threshold in bytes above which a file in a folder is split across multiple tasks.
WHOLE_FILE_BYTES_KEY = "spark.dealsync.wholeFileBytes"
DEFAULT_WHOLE_FILE_BYTES = 32 << 20

BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# Windows-1252 matches Latin-1 except for bytes 0x80 to 0x9F, five of which are undefined.
_CP1252 = {
    chr(byte): bytes([byte]).decode("cp1252", "ignore") for byte in range(0x80, 0xA0)
}
_CP1252_UNDEFINED = "".join(
    latin1 for latin1, decoded in _CP1252.items() if not decoded
)
_CP1252_DEFINED = "".join(latin1 for latin1, decoded in _CP1252.items() if decoded)

# The patterns use a semicolon as the separator placeholder. Possessive quantifiers avoid a stack
# overflow on long cells. A quoted section ends at its closing quote or at EOF. A record consists of
# unquoted text, quoted sections at the start of a cell, and literal quotes anywhere else.
_QUOTED_PATTERN = '"((?:[^"]+|"")*+)"?+'
_CELL_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^;\r\n]*"
_RECORD_PATTERN = rf'(?:[^"\r\n]+|(?<![^;\r\n]){_QUOTED_PATTERN}|")++'


class Evidence(NamedTuple):
    """Byte-level checks used to detect a file's encoding."""

    is_marked: Column
    is_utf8: Column
    is_cp1252: Column

    @classmethod
    def of(cls, content: Column) -> "Evidence":
        return cls(has_byte_order_mark(content), is_utf8(content), is_cp1252(content))


EncodingRule = Callable[[Evidence], Column]


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder as one row per file. Raise if Spark would skip any export as a hidden file.

    Large files have a ``path`` instead of ``content``. Empty files have no records to order, so
    their modification time isn't looked up and they sort as the oldest.
    """
    if message := _describe_hidden_exports(HadoopFolder(spark, path)):
        raise ValueError(message)
    scan_df = spark.read.format("binaryFile").load(path)
    small_df, large_df = _split_by_size(scan_df)
    # Spark's scan skips empty files, but empty exports must still appear in the report.
    empty_df = (
        list_input_files(scan_df)
        .select(file_name_from_uri("uri").alias("file_name"))
        .join(_select_file_columns(scan_df), "file_name", "left_anti")
        .select("file_name", timestamp_seconds(lit(0)), lit(b""))
    )
    df = small_df.union(empty_df)
    return (
        df if large_df.isEmpty() else df.unionByName(large_df, allowMissingColumns=True)
    )


def file_name_from_uri(uri: ColumnOrName) -> Column:
    """Extract the URL-decoded file name from a URI."""
    return url_decode(replace(substring_index(uri, "/", -1), lit("+"), lit("%2B")))


def stream_folder(spark: SparkSession, path: str) -> DataFrame:
    """Stream a folder's files as they arrive. Each file must be written atomically.

    Hidden exports present at startup only log a warning, since files that are still being copied
    often have hidden names.
    """
    if message := _describe_hidden_exports(HadoopFolder(spark, path)):
        log.warning(message)
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    small_df, large_df = _split_by_size(
        spark.readStream.format("binaryFile").schema(schema).load(path)
    )
    return small_df.unionByName(large_df, allowMissingColumns=True)


def has_byte_order_mark(content: ColumnOrName) -> Column:
    return startswith(content, lit(BYTE_ORDER_MARK))


def is_utf8(content: Column) -> Column:
    return is_valid_utf8(content.cast("string"))


def is_cp1252(content: Column) -> Column:
    return ~decode_latin1(content).rlike(f"[{_CP1252_UNDEFINED}]")


def detected_encoding(file: Evidence) -> Column:
    """Return the first of utf-8, cp1252 and latin1 that can decode the file."""
    return (
        when(file.is_utf8, "utf-8").when(file.is_cp1252, "cp1252").otherwise("latin1")
    )


def declared_encoding(file: Evidence) -> Column:
    """Return utf-8 with a BOM and cp1252 without, as spreadsheets save; latin1 if that is invalid."""
    return (
        when(file.is_marked & file.is_utf8, "utf-8")
        .when(~file.is_marked & file.is_cp1252, "cp1252")
        .otherwise("latin1")
    )


def decode_without_bom(content: Column, encoding: Column) -> Column:
    """Decode a file's bytes, stripping any UTF-8 byte order mark (BOM)."""
    has_bom = (encoding == "utf-8") & has_byte_order_mark(content)
    without_bom = substr(content, lit(len(BYTE_ORDER_MARK) + 1)).cast("string")
    return when(has_bom, without_bom).otherwise(decode_bytes(content, encoding))


def decode_bytes(content: Column, encoding: Column) -> Column:
    """Decode bytes with the given encoding, keeping any BOM."""
    latin1 = decode_latin1(content)
    return (
        when(encoding == "utf-8", content.cast("string"))
        .when(
            (encoding == "cp1252") & latin1.rlike(f"[{_CP1252_DEFINED}]"),
            translate(latin1, _CP1252_DEFINED, "".join(_CP1252.values())),
        )
        .otherwise(latin1)
    )


def decode_latin1(content: Column) -> Column:
    """Decode bytes as Latin-1, which maps each byte to one character."""
    return decode(content, "ISO-8859-1")


def detect_separator(text: ColumnOrName) -> Column:
    """Return the most frequent separator in the first non-empty line."""

    def most_frequent(line: Column) -> Column:
        ranked = transform(
            texts(SEPARATORS),
            lambda s, rank: struct(
                length(replace(line, s)), rank, s.alias("separator")
            ),
        )
        return array_min(ranked)["separator"]

    return let(regexp_extract(text, r"[^\r\n]++", 0), most_frequent)


def split_records(text: ColumnOrName, separator: Column) -> Column:
    """Split text into non-empty records. Line breaks inside quotes don't end a record."""
    return regexp_extract_all(
        text, _substitute_separator(_RECORD_PATTERN, separator), lit(0)
    )


def split_records_with_newlines(text: ColumnOrName, separator: Column) -> Column:
    """Like ``split_records``, but keep leading line breaks so that lengths sum to offsets."""
    return regexp_extract_all(
        text, _substitute_separator(rf"\G[\r\n]*+{_RECORD_PATTERN}", separator), lit(0)
    )


def first_record(text: ColumnOrName, separator: Column) -> Column:
    return regexp_substr(text, _substitute_separator(_RECORD_PATTERN, separator))


def split_cells(record: Column, separator: Column) -> Column:
    """Split a record into cells. A quote only opens a quoted section at the start of a cell."""

    def unquote(cell: Column) -> Column:
        unescaped = replace(
            regexp_extract(cell, _QUOTED_PATTERN, 1), lit('""'), lit('"')
        )
        suffix = regexp_replace(cell, rf"\A{_QUOTED_PATTERN}", "")
        return when(cell.startswith('"'), concat(unescaped, suffix)).otherwise(cell)

    cell_pattern = _substitute_separator(f"[;]({_CELL_PATTERN})", separator)
    raw_cells = regexp_extract_all(concat(separator, record), cell_pattern, lit(1))
    return when(record.contains('"'), transform(raw_cells, unquote)).otherwise(
        split(record, concat(lit("\\"), separator))
    )


def with_records(files_df: DataFrame, encoding_rule: EncodingRule) -> DataFrame:
    """Return one row per file with its ``encoding``, ``separator`` and ``records`` array."""
    # Rebalance first: text compresses so well that the scan packs many files into few partitions.
    return (
        rebalance(files_df, "file_name")
        .withColumn("encoding", encoding_rule(Evidence.of(col("content"))))
        .withColumn("text", decode_without_bom(col("content"), col("encoding")))
        .withColumn("separator", detect_separator("text"))
        .withColumn("records", split_records("text", col("separator")))
        .drop("content", "text")
    )


def explode_records(files_df: DataFrame) -> DataFrame:
    """Explode ``with_records`` output into one row per record, with ``row_no`` and ``cells``."""
    file_cols = [name for name in files_df.columns if name != "records"]
    # posexplode_outer stops Spark from inferring a filter that would decode every file again.
    records_df = files_df.select(
        *file_cols, posexplode_outer("records").alias("row_no", "record")
    )
    return repartition_in_chunks(records_df.where("record IS NOT NULL")).select(
        *file_cols,
        col("row_no").cast("bigint"),
        split_cells(col("record"), col("separator")).alias("cells"),
    )


def repartition_in_chunks(df: DataFrame) -> DataFrame:
    """Repartition records evenly, keeping chunks of consecutive rows from a file together."""
    return rebalance(df, "file_name", expr(f"row_no DIV {RECORDS_PER_CHUNK}"))


def _describe_hidden_exports(folder: HadoopFolder) -> str | None:
    hidden = ", ".join(folder.names(f"[_.]*{{{','.join(EXPORT_SUFFIXES)}}}"))
    return (
        f"Spark skips names that start with _ or a dot; rename {hidden}"
        if hidden
        else None
    )


def _split_by_size(scan_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a scan into small files with their content and large files with only their path."""
    max_bytes = int(
        scan_df.sparkSession.conf.get(
            WHOLE_FILE_BYTES_KEY, str(DEFAULT_WHOLE_FILE_BYTES)
        )
    )
    is_small = col("length") <= max_bytes
    return _select_file_columns(scan_df.where(is_small)), _select_file_columns(
        scan_df.where(~is_small), "path"
    )


def _select_file_columns(scan_df: DataFrame, payload_col: str = "content") -> DataFrame:
    return scan_df.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("modified_at"),
        payload_col,
    )


def _substitute_separator(pattern: str, separator: Column) -> Column:
    return replace(lit(pattern), lit(";"), separator)

"""CSV and JSON exports for users and downstream systems. Existing output is never overwritten."""

from pyspark.sql import DataFrame, SparkSession

# Every field is quoted and whitespace is preserved so that any text round-trips unchanged.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable on read, so cap the number of rows per file.
_ROWS_PER_CSV_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with headers. An empty DataFrame produces one header-only file."""
    df.write.options(
        **_CSV_OPTIONS,
        quoteAll=True,
        emptyValue="",
        maxRecordsPerFile=_ROWS_PER_CSV_FILE,
    ).csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_csv`` output as string columns. Fails if headers differ between files."""
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)
    return reader.csv(path, mode="FAILFAST").fillna("")


def write_json(df: DataFrame, path: str) -> None:
    """Write one JSON object per line, including null fields."""
    df.write.json(path, ignoreNullFields=False)

"""Batch and streaming readers for the input tables in a data directory."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from dealsync.schema import INPUT_SCHEMAS, require_columns

BYTES_PER_BATCH = 64 << 30


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its inferred schema, for jobs that adapt to the available columns."""
    try:
        return spark.read.parquet(f"{data_dir}/{name}.parquet")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(
                f"there is no table {name} in {data_dir}"
            ) from error
        raise


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Missing columns raise instead of reading as null."""
    raw_df = read_raw_table(spark, data_dir, name)
    typed_df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )
    require_columns(raw_df, typed_df.columns, f"table {name}")
    return typed_df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a table's files with its declared schema, in micro-batches of bounded size."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    # Use a glob so the path can be either a single file or a directory.
    path = f"{data_dir}/{{{name}.parquet}}"
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(path)

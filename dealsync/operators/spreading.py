"""Repartitioning helpers that use all cores for CPU-intensive work on small inputs."""

from pyspark.sql import DataFrame

from dealsync.functions.expressions import ColumnOrName
from dealsync.session import count_input_files


def rebalance(df: DataFrame, *partition_cols: ColumnOrName) -> DataFrame:
    """Repartition by size, or into one partition per core if there are fewer files than cores."""
    if _has_few_files(df):
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *partition_cols
        )
    return df.repartition(*partition_cols)


def repartition_if_few_files(df: DataFrame, row_id: str) -> DataFrame:
    """Repartition an input with few files. Larger inputs are already parallel and not shuffled."""
    return rebalance(df, row_id) if _has_few_files(df) else df


def _has_few_files(df: DataFrame) -> bool:
    return 0 < count_input_files(df) < df.sparkSession.sparkContext.defaultParallelism

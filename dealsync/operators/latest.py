"""Per-key deduplication and top-N selection. Rows are reduced map-side, so hot keys are safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from dealsync.functions.expressions import ColumnOrName


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    version: ColumnOrName,
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the highest ``version`` per key, optionally with the key's row count."""
    value_cols = [name for name in df.columns if name not in keys]
    count_cols = [count_as] if count_as else []
    version = col(version) if isinstance(version, str) else version
    # Build the struct before aggregating so each row is copied whole rather than field by field.
    return (
        df.withColumns({"_row": struct(*value_cols), "_recency": version})
        .groupBy(*keys)
        .agg(
            max_by("_row", "_recency").alias("_latest"),
            *(count("*").alias(name) for name in count_cols),
        )
        .select(*keys, "_latest.*", *count_cols)
        .select(*df.columns, *count_cols)
    )


def drop_stale_records(
    latest_df: DataFrame, stored_df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Drop rows of ``latest_df`` (one per key) whose key is already stored at a higher version."""
    stored_versions = stored_df.select(*keys, col(version_col).alias("_stored"))
    return (
        latest_df.join(stored_versions, list(keys), "left")
        .where(f"_stored IS NULL OR {version_col} >= _stored")
        .drop("_stored")
    )


def keep_first_n(
    df: DataFrame, keys: Sequence[str], order: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, sorted by ``order``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return (
        df.withColumn("_place", row_number).where(f"_place <= {limit}").drop("_place")
    )

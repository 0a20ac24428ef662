"""Data skew handling: detect and split hot keys that are too large for one task.

A fleet order, a cumulative workbook or a backfill run can account for a third of a table. Joins
salt such keys. Order-dependent operators split them into slices, which are consecutive ranges of
the order column. Without hot keys the query plans are unchanged, and results never depend on which
keys are classified as hot.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from dealsync.functions.expressions import ColumnOrName
from dealsync.operators.broadcasting import fits_broadcast, estimate_row_bytes
from dealsync.session import checkpoint_with_metrics

HOT_KEY_ROWS_CONF = "spark.dealsync.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

SLICE_COLUMN = "_slice"

# Use more parts than tasks so that hash partitioning still balances the load.
_PARTS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """The hot values of ``keys``, expressed as a SQL ``condition``, and how to split them."""

    keys: tuple[str, ...]
    order: str | None = None
    condition: str | None = None
    parts: int = 1
    cuts: tuple[float, ...] = ()

    def __bool__(self) -> bool:
        return self.condition is not None

    @property
    def is_hot(self) -> Column:
        """Whether a row has one of the hot keys."""
        return expr(self.condition or "false")

    @property
    def groups(self) -> tuple[str, ...]:
        """The columns that partition ``sliced`` output into groups small enough for one task."""
        return (*self.keys, SLICE_COLUMN) if self else self.keys

    def sliced(self, df: DataFrame, leading_sort_col: str | None = None) -> DataFrame:
        """Add a slice number that ascends with the order column within each hot key.

        ``leading_sort_col`` names a small integer column that sorts before the order column.
        """
        if not self:
            return df
        splits = [-math.inf, *self.cuts, math.inf]
        bucketed_df = Bucketizer(
            splits=splits, inputCol=self.order, outputCol=SLICE_COLUMN
        ).transform(df)
        slice_no = (
            col(SLICE_COLUMN) + col(leading_sort_col) * len(splits)
            if leading_sort_col
            else col(SLICE_COLUMN)
        )
        return bucketed_df.withColumn(
            SLICE_COLUMN, when(self.is_hot, slice_no.cast("int")).otherwise(0)
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Inner, left or semi join ``df`` to a lookup with one row per key, salting hot keys."""
        if not self:
            return df.join(lookup_df, list(self.keys), how)
        salt = when(self.is_hot, spark_partition_id() % self.parts).otherwise(0)
        salts = sequence(lit(0), when(self.is_hot, self.parts - 1).otherwise(0))
        salted_lookup = lookup_df.withColumn("_salt", explode(salts))
        if how == "inner":
            # Force a sort-merge join: broadcasting df would put each hot key back in a single task.
            salted_lookup = salted_lookup.hint("merge")
        return (
            df.withColumn("_salt", salt)
            .join(salted_lookup, [*self.keys, "_salt"], how)
            .drop("_salt")
        )


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is split."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order: str | None = None,
    weight: ColumnOrName | None = None,
) -> HotKeys:
    """Find the keys whose row count exceeds ``spark.dealsync.hotKeyRows``.

    At most one key hash per shuffle partition is collected; any key beyond that cap is smaller than
    an average partition. ``order`` names the numeric column to slice by, if slices are needed.
    ``weight`` is the number of rows each input row will expand into.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_by_hash = dict(
        df.groupBy(xxhash64(*keys))
        .agg((count("*") if weight is None else F.sum(weight)).alias("size"))
        .where(f"size > {threshold}")
        .orderBy(desc("size"))
        .take(n_partitions)
    )
    if not counts_by_hash:
        return HotKeys(tuple(keys), order)
    n_parts = (
        min(math.ceil(sum(counts_by_hash.values()) / threshold), n_partitions)
        * _PARTS_PER_TASK
    )
    hash_literals = ", ".join(f"{key_hash}L" for key_hash in counts_by_hash)
    hot_keys = HotKeys(
        tuple(keys), order, f"xxhash64({', '.join(keys)}) IN ({hash_literals})", n_parts
    )
    if order is None:
        return hot_keys
    probabilities = [i / n_parts for i in range(1, n_parts)]
    boundaries = df.where(hot_keys.is_hot).approxQuantile(
        order, probabilities, 0.25 / n_parts
    )
    return replace(hot_keys, cuts=tuple(sorted(set(boundaries))))


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup with one row per key, salting any hot keys."""
    return find_hot_keys(df, keys).join(df, lookup_df, how)


def broadcast_or_skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` is small enough, otherwise ``skew_join``."""
    lookup_df, metrics = checkpoint_with_metrics(
        lookup_df, n_bytes=F.sum(estimate_row_bytes(lookup_df))
    )
    if fits_broadcast(df.sparkSession, metrics.n_bytes or 0):
        return df.join(broadcast(lookup_df), list(keys), how)
    return skew_join(df, lookup_df, keys, how)

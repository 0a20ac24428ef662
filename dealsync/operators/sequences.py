"""Skew-safe ordered window operations that process hot keys in slices.

Each operator evaluates its window within each slice, then uses one summary row per slice to carry
state forward from the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lit, max_by, struct, when

from dealsync.operators.skew import SLICE_COLUMN, HotKeys


def with_lag(
    df: DataFrame,
    hot_keys: HotKeys,
    value_col: str,
    name: str,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``value_col`` from the key's previous row as ``name``, or null for its first row.

    The keys and ``value_col`` must be non-null. The ``then_by`` columns break ordering ties.
    """
    sliced_df = hot_keys.sliced(df)
    slice_window = Window.partitionBy(*hot_keys.groups).orderBy(
        hot_keys.order, *then_by
    )
    result = sliced_df.withColumn(name, lag(value_col).over(slice_window))
    if not hot_keys:
        return result
    cross_slice_window = Window.partitionBy(*hot_keys.keys).orderBy(SLICE_COLUMN)
    previous_slice_values = (
        sliced_df.where(hot_keys.is_hot)
        .groupBy(*hot_keys.groups)
        .agg(max_by(value_col, struct(hot_keys.order, *then_by)).alias("_last"))
        .select(
            *hot_keys.groups, lag("_last").over(cross_slice_window).alias("_carried")
        )
    )
    return result.join(previous_slice_values, list(hot_keys.groups), "left").select(
        *df.columns, coalesce(name, "_carried").alias(name)
    )


def with_preceding_sum(
    sliced_df: DataFrame,
    hot_keys: HotKeys,
    order: Sequence[str],
    amount: Column,
    name: str,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum of ``amount`` per key and ``extra_keys``, excluding the current row.

    ``sliced_df`` must come from ``hot_keys.sliced``, with slice numbers that ascend with ``order``.
    """

    def sum_preceding(value: Column, window: WindowSpec) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(value).over(running_window) - value

    group_cols = [*hot_keys.groups, *extra_keys]
    result = sliced_df.withColumn(
        name, sum_preceding(amount, Window.partitionBy(*group_cols).orderBy(*order))
    )
    if not hot_keys:
        return result
    cross_slice_window = Window.partitionBy(*hot_keys.keys, *extra_keys).orderBy(
        SLICE_COLUMN
    )
    slice_offsets = (
        sliced_df.where(hot_keys.is_hot)
        .groupBy(*group_cols)
        .agg(F.sum(amount).alias("_total"))
        .select(
            *group_cols,
            sum_preceding(col("_total"), cross_slice_window).alias("_carried"),
        )
    )
    return result.join(slice_offsets, group_cols, "left").select(
        *sliced_df.columns, (col(name) + coalesce("_carried", lit(0))).alias(name)
    )


def sum_since_reset(
    df: DataFrame,
    hot_keys: HotKeys,
    is_reset: Column,
    amount: Column,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Sum ``amount`` per key and ``extra_keys``, starting at the last reset row (inclusive).

    Returns ``total``, ``n_rows``, and the order values of the last reset (``reset_at``, null if
    there is none) and of the last row (``last_at``).
    """

    def merge_partials(partials: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        is_since_reset = expr("reset_at IS NULL OR last_at >= reset_at")
        return (
            partials.withColumn(
                "reset_at", F.max("reset_at").over(Window.partitionBy(*group_cols))
            )
            .groupBy(*group_cols)
            .agg(
                F.sum(when(is_since_reset, col("total"))).alias("total"),
                F.sum("n_rows").alias("n_rows"),
                F.max("reset_at").alias("reset_at"),
                F.max("last_at").alias("last_at"),
            )
        )

    row_partials = hot_keys.sliced(df).select(
        *hot_keys.groups,
        *extra_keys,
        amount.alias("total"),
        lit(1).alias("n_rows"),
        when(is_reset, col(hot_keys.order)).alias("reset_at"),
        col(hot_keys.order).alias("last_at"),
    )
    # Row-level and slice-level partials share a schema, so the same aggregation merges the slices.
    slice_partials = merge_partials(row_partials, [*hot_keys.groups, *extra_keys])
    return (
        merge_partials(slice_partials, [*hot_keys.keys, *extra_keys])
        if hot_keys
        else slice_partials
    )

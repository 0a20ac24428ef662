"""Consecutive row numbering without a single-partition window."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    shiftright,
    spark_partition_id,
    when,
)

from dealsync.functions.expressions import ColumnOrName, collection_literal
from dealsync.session import checkpoint

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33

# Smaller ranges don't justify the overhead of a separate task and output file.
_MIN_RANGE_ROWS = 1024

# The quantile error of a range boundary is at most the range size divided by this value.
_QUANTILE_PRECISION = 20


def number_rows(
    rows: DataFrame, order: Sequence[ColumnOrName], name: str, start: int = 1
) -> DataFrame:
    """Prepend a row number column ``name`` that counts from ``start`` in the given order.

    The rows are range-partitioned, sorted and checkpointed, so the numbers are stable across later
    actions. Only one count per partition is collected. The result is sorted, as are any files
    written from it. Range partitioning scans its input twice, so checkpoint an expensive input
    first or use ``number_by_position``.
    """
    # Break ties by source partition ID so that a large group of equal rows can be split.
    order = [*order, "_origin"]
    partitioned_df = rows.withColumn(
        "_origin", spark_partition_id()
    ).repartitionByRange(*order)
    return _assign_row_numbers(
        partitioned_df.sortWithinPartitions(*order), name, start, lit(True)
    ).drop("_origin")


def number_by_position(
    rows: DataFrame,
    position: Column,
    proxy_df: DataFrame,
    name: str,
    only: Column | None = None,
) -> DataFrame:
    """Like ``number_rows``, but order by a unique integer ``position`` and evaluate ``rows`` once.

    Range boundaries are the quantiles of ``position`` in ``proxy_df``, a cheaper DataFrame with
    roughly the same positions, such as the one ``rows`` is derived from. An unrepresentative proxy
    skews the partitions but never affects the numbers. Rows where ``only`` is false or null are
    kept with a null row number.
    """
    condition = lit(True) if only is None else coalesce(only, lit(False))
    lower_bounds = _compute_range_bounds(proxy_df, position)
    bucketed_df = Bucketizer(
        splits=[-math.inf, *lower_bounds, math.inf],
        inputCol="_position",
        outputCol="_range",
    ).transform(rows.withColumn("_position", position))
    sorted_df = (
        bucketed_df.repartitionById(
            len(lower_bounds), greatest(col("_range").cast("int") - 1, lit(0))
        )
        .sortWithinPartitions(~condition, "_position")
        .drop("_position", "_range")
    )
    return _assign_row_numbers(sorted_df, name, 1, condition)


def with_preceding_count(
    rows: DataFrame, order: Sequence[ColumnOrName], condition: Column, name: str
) -> DataFrame:
    """Add the count of preceding rows that match ``condition``. Scans the input twice."""
    partitioned_df = rows.repartitionByRange(*order)
    partitioned_df = checkpoint(
        partitioned_df.withColumn("_range", spark_partition_id())
    )
    range_window = Window.partitionBy("_range").orderBy(*order)
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    count = _range_offset(partitioned_df, col("_range"), condition) + count_if(
        condition
    ).over(preceding_window)
    return partitioned_df.withColumn(name, count).drop("_range")


def _compute_range_bounds(rows: DataFrame, position: Column) -> list[float]:
    """Return the lower bounds of roughly equal-sized ranges, at most one per shuffle partition."""
    n_ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probabilities = [i / n_ranges for i in range(n_ranges)]
    n_rows, quantiles = rows.agg(
        F.count("*"),
        percentile_approx(position, probabilities, _QUANTILE_PRECISION * n_ranges),
    ).first()
    if not quantiles:
        return [0.0]
    step = math.ceil(n_ranges * _MIN_RANGE_ROWS / n_rows)
    return sorted(set(map(float, quantiles[::step])))


def _assign_row_numbers(
    sorted_df: DataFrame, name: str, start: int, condition: Column
) -> DataFrame:
    """Number the rows matching ``condition``, which must be sorted and first in each partition."""
    checkpointed_df = checkpoint(
        sorted_df.withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _ROW_OFFSET_BITS).cast("int")
    row_offset = col("_id").bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    row_number = (
        _range_offset(checkpointed_df, partition_id, condition) + row_offset + start
    )
    return checkpointed_df.select(
        when(condition, row_number).alias(name), *sorted_df.columns
    )


def _range_offset(
    checkpointed_df: DataFrame, range_id: Column, condition: Column
) -> Column:
    """Count the rows matching ``condition`` in all earlier ranges. Collects one count per range."""
    counts = dict(checkpointed_df.groupBy(range_id).agg(count_if(condition)).collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=0
    )
    return get(collection_literal(list(offsets), "array<bigint>"), range_id)

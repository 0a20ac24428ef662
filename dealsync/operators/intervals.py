"""Point-in-interval range joins whose cost scales with the output size.

Spark plans ``value BETWEEN low AND high`` as a nested loop join. Here, a single sort ranks the
distinct values together with the interval endpoints, turning each interval into a range of ranks
that is matched to its values with an equi-join. Values may be of any orderable type, including
strings. Neither side needs to be small.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit, struct, xxhash64

from dealsync.operators.numbering import with_preceding_count
from dealsync.operators.skew import broadcast_or_skew_join

# On ties, an interval's start sorts before the value and its end after it, so both are inclusive.
_OPENS, _VALUE, _CLOSES = range(3)

# The join key is a block of ranks, so only an interval's first and last block can hold non-matches.
_RANKS_PER_BLOCK = 64


def interval_join(
    df: DataFrame, column: str, intervals: DataFrame, low: str, high: str
) -> DataFrame:
    """Join each row to every interval ``[low, high]`` that contains it, dropping the bound columns.

    Only the distinct values of ``column`` are sorted, and any of them may be a hot key.
    """
    matches = values_in_intervals(df.select(column), intervals, low, high)
    return broadcast_or_skew_join(df, matches.drop(low, high), [column])


def values_in_intervals(
    values: DataFrame, intervals: DataFrame, low: str, high: str
) -> DataFrame:
    """Pair each distinct value of a one-column DataFrame with every distinct interval containing it.

    Both bounds are inclusive. Null values never match, nor do intervals with a null bound or with
    ``low`` greater than ``high``.
    """
    (value_column,) = values.columns
    endpoints = intervals.where(col(low) <= col(high)).select(
        explode(create_map(lit(_OPENS), low, lit(_CLOSES), high)).alias(
            "kind", "value"
        ),
        struct("*").alias("interval"),
    )
    points = values.toDF("value").dropna().distinct().withColumn("kind", lit(_VALUE))
    is_value = col("kind") == _VALUE
    # Include a hash in the sort key to avoid skew when many intervals share an endpoint.
    sort_keys = ["value", "kind", xxhash64("interval")]
    events = endpoints.unionByName(points, allowMissingColumns=True)
    ranked = with_preceding_count(events, sort_keys, is_value, "rank")

    rank_ranges = (
        ranked.where(~is_value)
        .groupBy("interval")
        .agg(F.min("rank").alias("first"), (F.max("rank") - 1).alias("last"))
        .where("first <= last")
        .selectExpr(
            "*",
            f"explode(sequence(first DIV {_RANKS_PER_BLOCK}, last DIV {_RANKS_PER_BLOCK})) block",
        )
    )
    return (
        ranked.where(is_value)
        .selectExpr("value", "rank", f"rank DIV {_RANKS_PER_BLOCK} AS block")
        .join(rank_ranges, "block")
        .where("rank BETWEEN first AND last")
        .select(col("value").alias(value_column), "interval.*")
    )

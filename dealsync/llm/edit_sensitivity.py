"""Measure fingerprint sensitivity to a known edit of real texts to tune a similarity threshold."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    desc,
    floor,
    get,
    lead,
    left,
    length,
    lit,
    pmod,
    posexplode,
    when,
)

from dealsync.functions.expressions import collection_literal
from dealsync.llm.fingerprints import Fingerprinter

_RANGES_PER_PARTITION = 16


def compare_with_edits(
    docs: DataFrame,
    fingerprinter: Fingerprinter = Fingerprinter(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Compute each row's fingerprint similarity to an ``edited`` copy and to the next document.

    The next document is the one with the next lower integer id, wrapping around from the lowest to
    the highest. The edit replaces the second half of the text with the start of the next document.
    Texts are not truncated, and null is treated as empty. Rows with the same id are ordered by
    text, and null ids sort last. No other columns are read, and empty input gives empty output.
    """
    text = coalesce(text_column, lit(""))
    texts = docs.select(col(id_column).alias("id"), text.alias("text"))
    id_desc_window = Window.partitionBy("range").orderBy("borrowed", desc("id"), "text")
    lead_columns = {
        f"next_{name}": coalesce(lead(name).over(id_desc_window), name)
        for name in ("text", "fingerprint")
    }
    half_length = floor(length("text") / 2).cast("int")
    edited = concat(
        left("text", length("text") - half_length), left("next_text", half_length)
    )
    return (
        fingerprinter.add_fingerprints(_partition_by_id_range(texts))
        .withColumns(lead_columns)
        .where("not borrowed")
        .withColumn("edited", edited)
        .withColumn("edited_fingerprint", fingerprinter.fingerprint("edited"))
        .select(
            col("id").alias(id_column),
            col("text").alias(text_column),
            "edited",
            "fingerprint",
            "edited_fingerprint",
            fingerprinter.similarity("fingerprint", "edited_fingerprint").alias(
                "near_edited"
            ),
            fingerprinter.similarity("fingerprint", "next_fingerprint").alias(
                "near_next"
            ),
        )
    )


def _partition_by_id_range(texts: DataFrame) -> DataFrame:
    """Partition by id range, replicating each range's upper boundary row into the range above.

    The upper bounds are a random sample of the ids plus the maximum id. The highest range wraps
    around to the lowest, and replicas are flagged as ``borrowed``. Rows with a null id go to the
    lowest range.
    """
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = texts.select("id").dropna()
    fraction = min(_RANGES_PER_PARTITION * n_partitions / max(ids.count(), 1), 1.0)
    sample = ids.sample(fraction, seed=0).collect() + ids.orderBy(desc("id")).take(1)
    upper_bounds = sorted({row.id for row in sample}) or [0]
    bounds_array = collection_literal(upper_bounds, "array<bigint>")

    def binary_search_step(n_below: Column, step: Column) -> Column:
        is_below = get(bounds_array, n_below + step - 1) < col("id")
        return when(is_below, n_below + step).otherwise(n_below)

    steps = collection_literal(
        [1 << bit for bit in reversed(range(len(upper_bounds).bit_length()))],
        "array<int>",
    )
    range_id = col("own")
    is_boundary = get(bounds_array, range_id) == col("id")
    ranges = when(
        is_boundary, array(range_id, pmod(range_id + 1, len(upper_bounds)))
    ).otherwise(array(range_id))
    return (
        texts.withColumn("own", aggregate(steps, lit(0), binary_search_step))
        .select("id", "text", posexplode(ranges).alias("place", "range"))
        .select("id", "text", "range", (col("place") > 0).alias("borrowed"))
        .repartition("range")
    )

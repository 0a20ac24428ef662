"""Tracks the latest row per key across micro-batches in Spark's state store.

The state store is RocksDB, so state isn't bounded by executor memory, and a batch reads only the
entries for its own keys. The stateful operator is an aggregation that emits only previous state.
The batch's own rows bypass it and are compared downstream, where a hot key can be split.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    from_json,
    get,
    lit,
    pmod,
    struct,
    to_json,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.internal import InternalFunction
from pyspark.sql.types import StructType

_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only the entries that a batch changed, not the files that contain them.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # For up to one Arrow batch of keys, hash aggregation uses less memory than a sort's pages.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "10000",
}

# The UDF is called per bucket of keys, not per key, and holds one bucket of a partition at a time.
_BUCKETS_PER_PARTITION = 64


def with_previous_state(
    stream_df: DataFrame, key_column: str, order_column: str
) -> DataFrame:
    """Union each micro-batch with the latest row from earlier batches for each of its keys.

    ``arrived`` is true for the batch's own rows and false for rows from state. ``order_column``
    must be a non-null integer; a late row doesn't overwrite a newer one. State never expires. Each
    batch must be computed once, in ``update`` output mode.
    """
    serialized_df = stream_df.select(
        to_json(struct(key_column)).alias("key"),
        col(order_column).cast("bigint").alias("recency"),
        to_json(struct("*")).alias("row"),
    )
    # In a stream this is the batch timestamp, even on replay. Negated so earlier batches win ties.
    current_batch = -unix_micros(current_timestamp())
    # A batch adds one row per key, so the previous latest version is one of the key's top two.
    previous_version = when(
        col("newest.batch") == current_batch, get("top", 1)
    ).otherwise(col("newest"))
    state_df = (
        _latest_per_key_in_batch(serialized_df)
        .select(
            "key",
            struct("recency", current_batch.alias("batch"), "row").alias("version"),
        )
        .groupBy("key")
        .agg(
            F.max("version").alias("newest"),
            InternalFunction.collect_top_k(col("version"), 2, reverse=False).alias(
                "top"
            ),
        )
        .select(previous_version["row"].alias("row"))
        .dropna()
    )
    previous_df = _parse_json_rows(state_df, stream_df.schema).withColumn(
        "arrived", lit(False)
    )
    return stream_df.withColumn("arrived", lit(True)).unionByName(previous_df)


def read_state(
    spark: SparkSession, checkpoint_dir: str, schema: StructType | str
) -> DataFrame:
    """Read a query's state from ``checkpoint_dir`` as of its last completed batch."""
    state_df = spark.read.format("statestore").load(checkpoint_dir)
    return _parse_json_rows(state_df.select("value.max.row"), schema)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, unless the session sets a state store."""
    unset_keys = [
        key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _latest_per_key_in_batch(serialized_df: DataFrame) -> DataFrame:
    """Return the latest row per key within a batch; built-in stream aggregations span batches."""
    n_partitions = int(
        serialized_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = pmod(xxhash64("key"), lit(n_partitions * _BUCKETS_PER_PARTITION))
    preaggregated_df = serialized_df.mapInArrow(
        _deduplicate_chunks, serialized_df.schema
    )
    return preaggregated_df.groupBy(bucket).applyInArrow(
        _latest_per_key, serialized_df.schema
    )


def _deduplicate_chunks(chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the latest row per key in each Arrow batch, to reduce shuffle skew from hot keys."""
    for chunk in chunks:
        yield from _latest_per_key(pa.Table.from_batches([chunk])).to_batches()


def _latest_per_key(rows: pa.Table) -> pa.Table:
    sorted_rows = rows.sort_by([("recency", "descending"), ("row", "descending")])
    keys = sorted_rows["key"]
    return sorted_rows.take(pc.index_in(keys.unique(), keys))


def _parse_json_rows(rows: DataFrame, schema: StructType | str) -> DataFrame:
    return rows.select(from_json("row", schema).alias("row")).select("row.*")

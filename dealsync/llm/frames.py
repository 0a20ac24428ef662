"""DataFrame helpers shared by the corpus operators: checkpointing and skew-tolerant joins."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    unhex,
    zeroifnull,
)

from dealsync.operators.broadcasting import fits_broadcast
from dealsync.session import checkpoint

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Estimated size of one field in a row, excluding string and binary payloads.
_FIELD_BYTES = 16


def checkpoint_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and let Spark delete its upstream shuffle files.

    Those files are never read again, so a long job only needs disk space for its largest step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        cleanup_enabled_df = df.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return checkpoint(cleanup_enabled_df)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes unless the session already sets a size.

    Executors and their Python workers retain several times the memory of their largest batch.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "3m")


def total(df: DataFrame, value: Column) -> int:
    """Return the sum of ``value`` over all rows, or 0 if ``df`` is empty."""
    return df.agg(F.sum(value)).first()[0] or 0


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Prepare a flat DataFrame with one row per key for use as the right side of a join.

    The data is broadcast if its estimated size is small enough. Otherwise a sort-merge join is
    hinted so both sides read directly from a shuffle, which lets AQE split skewed keys across tasks.
    """
    df = checkpoint_and_release_shuffle(df)
    payload_sizes = [
        octet_length(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    row_bytes = sum(map(zeroifnull, payload_sizes), lit(_FIELD_BYTES * len(df.columns)))
    if fits_broadcast(df.sparkSession, total(df, row_bytes)):
        return broadcast(df)
    return df.hint("merge")


def unused_name(purpose: str) -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"{purpose}_{uuid.uuid4().hex}"


def filter_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame, *, keep: bool
) -> DataFrame:
    """Keep (semi join) or drop (anti join) rows whose ``key`` is in single-column ``keys_df``."""
    key_name = unused_name("key")
    return df.join(
        prepare_lookup(keys_df.toDF(key_name)),
        key == col(key_name),
        "semi" if keep else "anti",
    )


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as the empty string."""
    return coalesce(text, lit("")).cast("binary")


def select_id_and_bytes(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Project documents to the schema Python tasks expect: long ``id`` and binary ``text``."""
    set_default_arrow_batch_size(docs.sparkSession)
    doc_id = col(id_column).cast("long")
    return docs.select(doc_id.alias("id"), to_utf8_bytes(text_column).alias("text"))


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the text, treating null as the empty string."""
    return unhex(sha2(to_utf8_bytes(text), 256))

"""The shared size check applied before every broadcast."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array_size, lit, octet_length, zeroifnull

BROADCAST_BYTES_CONF = "spark.dealsync.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

# Size of a row that holds a single 64-bit key.
KEY_BYTES = 16


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether a measured size of ``n_bytes`` is below the broadcast threshold."""
    return n_bytes < int(
        spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the broadcast size of a row of numeric, string, binary and numeric array columns."""
    string_sizes = [
        octet_length(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    array_sizes = [
        array_size(name) * KEY_BYTES
        for name, dtype in df.dtypes
        if dtype[:6] == "array<"
    ]
    return sum(
        map(zeroifnull, string_sizes + array_sizes), lit(KEY_BYTES * len(df.columns))
    )


def collect_settings(df: DataFrame, description: str) -> list[Row]:
    """Collect a settings table. Its rows become plan literals, so they must fit in a broadcast.

    A threshold below the default only affects join strategies, so it does not apply here.
    """
    rows, n_bytes = [], 0
    for row in df.toLocalIterator():
        rows.append(row)
        n_bytes += len(repr(row))
        if n_bytes > DEFAULT_BROADCAST_BYTES and not fits_broadcast(
            df.sparkSession, n_bytes
        ):
            raise ValueError(
                f"{description} takes more bytes than {BROADCAST_BYTES_CONF} allows"
            )
    return rows

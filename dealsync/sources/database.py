"""Read and write external database tables through Spark's JDBC source."""

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession

# Default JDBC options. numPartitions limits the number of concurrent connections.
DEFAULT_OPTIONS = {"numpartitions": "16", "fetchsize": "10000", "batchsize": "10000"}

# Smaller id ranges don't justify the overhead of another connection.
_IDS_PER_CONNECTION = 100_000

# SQLSTATE codes that different databases return for a missing table.
_TABLE_NOT_FOUND_STATES = {"42S02", "42S04", "42P01", "42X05", "42704", "S0002"}


class DatabaseTable:
    """A JDBC table configured by ``options`` (url, dbtable, user, password, ...)."""

    def __init__(self, spark: SparkSession, options: Mapping[str, str]) -> None:
        self._spark = spark
        self._options = DEFAULT_OPTIONS | {
            name.lower(): options[name] for name in options
        }
        if missing := {"url", "dbtable"} - self._options.keys():
            raise ValueError(f"the JDBC options lack {' and '.join(sorted(missing))}")
        self.name = self._options.pop("dbtable")

    def exists(self) -> bool:
        """Return whether the table exists. Other errors, such as connection failures, propagate."""
        try:
            self.scan()
        except Py4JJavaError as error:
            if _get_sql_states(error) & _TABLE_NOT_FOUND_STATES:
                return False
            raise
        return True

    def ask(self, aggregates: str) -> Row:
        """Evaluate SQL ``aggregates`` over the table in the database and return the result row."""
        return self._load(query=f"SELECT {aggregates} FROM {self.name}").first()

    def scan(self) -> DataFrame:
        """Read the table over one connection, with predicate pushdown and column pruning."""
        return self._load(dbtable=self.name)

    def scan_in_ranges(
        self, column: str, lower_bound: int, upper_bound: int
    ) -> DataFrame:
        """Read the table in parallel, range-partitioned on ``column`` using the given bounds."""
        upper_bound = max(lower_bound, upper_bound)
        num_partitions = (upper_bound - lower_bound) // _IDS_PER_CONNECTION + 1
        return self._load(
            dbtable=self.name,
            partitioncolumn=column,
            lowerbound=str(lower_bound),
            upperbound=str(upper_bound + 1),
            numpartitions=str(min(num_partitions, int(self._options["numpartitions"]))),
        )

    def append(self, df: DataFrame) -> None:
        """Insert the rows in batches, creating the table if it doesn't exist."""
        df.write.save(format="jdbc", mode="append", **self._options, dbtable=self.name)

    def replace(self, df: DataFrame) -> None:
        """Truncate or create the table and insert the rows, preserving its keys and grants."""
        options = self._options | {"dbtable": self.name, "truncate": "true"}
        df.write.save(format="jdbc", mode="overwrite", **options)

    def _load(self, **options: str) -> DataFrame:
        return self._spark.read.load(format="jdbc", **self._options | options)


def _get_sql_states(error: Py4JJavaError) -> set[str]:
    states, cause = set(), error.java_exception
    while cause is not None:
        if "getSQLState" in dir(cause):
            states.add(cause.getSQLState())
        cause = cause.getCause()
    return states

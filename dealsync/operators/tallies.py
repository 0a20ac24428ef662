"""Row counts collected as observed metrics during another job, avoiding a separate scan."""

from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr


class ObservedCounts:
    """Row counts per value of a non-null ``column`` with at most ``max_distinct`` distinct values.

    The counts are collected during the first action on ``observed``.
    """

    def __init__(self, rows: DataFrame, column: str, max_distinct: int) -> None:
        self._exact = rows.groupBy(column).count()
        self._observation = Observation()
        # Observations don't support grouping, but a top-k sketch that tracks every value is exact.
        counts = expr(f"approx_top_k({column}, {max_distinct}, {2 * max_distinct + 8})")
        self.observed = rows.observe(self._observation, counts.alias("counts"))

    def counts(self, expected_total: int) -> dict[Any, int]:
        """Return the counts, once the action has finished and reported ``expected_total`` rows.

        Tasks rerun after an executor loss are double-counted. If the observed counts don't add up
        to ``expected_total``, they are recomputed with a separate aggregation.
        """
        observed_counts = (
            dict(self._observation.get["counts"]) if expected_total else {}
        )
        return (
            observed_counts
            if sum(observed_counts.values()) == expected_total
            else dict(self._exact.collect())
        )

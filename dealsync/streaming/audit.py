"""Streaming aggregation of audit calls for monitoring running jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from dealsync.plans.audit_log import COUNT_COLUMNS, aggregate_run_counts
from dealsync.schema import build_ddl
from dealsync.session import checkpoint
from dealsync.storage.store import Table, TableStore, TableWrite
from dealsync.streaming.batches import start_foreach_batch

RUN_COUNTS_TABLE = Table(
    "run_counts",
    "run_id bigint, n_calls bigint, last_called_at timestamp, "
    f"{build_ddl(COUNT_COLUMNS, dict.fromkeys(COUNT_COLUMNS, 'bigint'))}, estado string",
    ("run_id",),
)


def follow_runs(
    calls: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain each run's event counts and status in ``RUN_COUNTS_TABLE``.

    The streaming aggregation keeps a few values of state per run and has no watermark, so late
    calls are always counted. Each micro-batch upserts only the runs that it updated.
    """

    def upsert_run_counts(updated_runs_df: DataFrame) -> list[TableWrite]:
        return [store.upsert(RUN_COUNTS_TABLE, checkpoint(updated_runs_df))]

    activity_aggs = count("*").alias("n_calls"), F.max("called_at").alias(
        "last_called_at"
    )
    return start_foreach_batch(
        aggregate_run_counts(calls, *activity_aggs), store, upsert_run_counts, every
    )

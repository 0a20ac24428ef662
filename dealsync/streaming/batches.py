"""Exactly-once writes of streaming micro-batches to stored tables."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dealsync.storage.store import TableStore, TableWrite

BatchHandler = Callable[[DataFrame], Iterable[TableWrite]]

_CHECKPOINTS_DIR = "_progress"


def start_foreach_batch(
    stream_df: DataFrame,
    store: TableStore,
    handler: BatchHandler,
    trigger_interval: str | None = None,
    reset: bool = False,
) -> StreamingQuery:
    """Start a query that commits the writes returned by ``handler`` for each micro-batch.

    Spark checkpoints its progress after a batch completes, and replays the batch if the query stops
    before that. Each commit is labelled with its batch id, so replaying a committed batch writes
    nothing.

    The query runs every ``trigger_interval``; without one it processes the available data and
    stops. ``reset`` starts a new checkpoint, so the stream is reprocessed from the beginning.
    """
    pass_number = _get_pass_number(store, reset)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"pass-{pass_number}-batch-{batch_id}"
        if store.has_committed(label):
            # Spark saves the state of a streaming aggregation only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            store.commit(*handler(batch_df), label=label)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .trigger(**trigger)
        .start(checkpointLocation=get_checkpoint_dir(store, pass_number))
    )


def get_checkpoint_dir(store: TableStore, pass_number: int | None = None) -> str:
    """Return the checkpoint directory of a pass over the stream, defaulting to the latest pass."""
    return (
        f"{store.path}/{_CHECKPOINTS_DIR}/{pass_number or _get_pass_number(store):06d}"
    )


def _get_pass_number(store: TableStore, reset: bool = False) -> int:
    return max(len(store.folder(_CHECKPOINTS_DIR).names()) + reset, 1)

"""Streaming jobs over the staging feed: a per-version change log and deal counts by stage."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, when
from pyspark.sql.streaming import StreamingQuery

from dealsync.functions.text import legacy_clean
from dealsync.operators.latest import keep_latest
from dealsync.plans.feed import cast_key_to_string, with_cells, with_changes
from dealsync.schema import LEGACY_COLUMNS
from dealsync.session import checkpoint, checkpoint_with_metrics, create_small_df
from dealsync.storage.store import Table, TableStore, TableWrite
from dealsync.streaming.batches import get_checkpoint_dir, start_foreach_batch
from dealsync.streaming.state import read_state, state_on_disk, with_previous_state

CHANGE_LOG_TABLE = Table(
    "change_log",
    "id bigint, prereserva string, expected_action string, changed_columns array<string>",
)
LAST_LOGGED_TABLE = Table("last_logged", "id bigint")
DEAL_STAGES_TABLE = Table(
    "deal_stages", "prereserva bigint, id bigint, estadoavance string", ("prereserva",)
)
STAGE_COUNTS_TABLE = Table(
    "stage_counts", "estadoavance string, n_versions bigint, n_current bigint"
)

_VERSION_SCHEMA = "prereserva string, id bigint, cells array<string>"


def log_changes(
    feed: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append each staging row's diff against its deal's previous version to ``CHANGE_LOG_TABLE``.

    Batches must arrive in id order; the order within a batch doesn't matter. A batch with an id at
    or below the last logged id fails the query before writing anything. Each deal's latest version
    is kept in Spark's state store, and a batch reads only the state of its own deals.
    """

    def compute_changes(batch_df: DataFrame) -> list[TableWrite]:
        new_id = when(col("arrived"), col("id"))
        versions_df, id_range = checkpoint_with_metrics(
            batch_df, first=F.min(new_id), last=F.max(new_id)
        )
        if id_range.first is None:
            return []
        last_logged = store.read(LAST_LOGGED_TABLE).first()
        if last_logged and id_range.first <= last_logged.id:
            raise ValueError(
                f"id {id_range.first} arrived after id {last_logged.id} was logged"
            )
        changes_df = (
            with_changes(versions_df)
            .where("arrived")
            .selectExpr(
                "id",
                "prereserva",
                "expected_action",
                "changes.field AS changed_columns",
            )
        )
        last_id_df = create_small_df(
            store.spark, [{"id": id_range.last}], LAST_LOGGED_TABLE.schema
        )
        return [
            store.append(CHANGE_LOG_TABLE, changes_df),
            store.replace(LAST_LOGGED_TABLE, last_id_df),
        ]

    stream_df = with_cells(cast_key_to_string(feed)).select("prereserva", "id", "cells")
    with state_on_disk(feed.sparkSession):
        return start_foreach_batch(
            with_previous_state(stream_df, "prereserva", "id"),
            store,
            compute_changes,
            every,
        )


def read_last_versions(store: TableStore) -> DataFrame:
    """Return the ``id`` and cleaned string columns of each version in the ``log_changes`` state."""
    versions_df = read_state(store.spark, get_checkpoint_dir(store), _VERSION_SCHEMA)
    cleaned_columns = (
        legacy_clean(get("cells", i)).alias(name)
        for i, name in enumerate(LEGACY_COLUMNS)
    )
    return versions_df.select("id", *cleaned_columns)


def count_stages(
    feed: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain per-stage counts of all versions and of current deals in ``STAGE_COUNTS_TABLE``.

    Counts are updated incrementally: each batch adds its deltas instead of recounting the deals.
    """

    def update_stage_counts(batch_df: DataFrame) -> list[TableWrite]:
        latest_df = checkpoint(
            keep_latest(batch_df.dropna(subset="prereserva"), ["prereserva"], "id")
        )
        existing_df = store.look_up(DEAL_STAGES_TABLE, latest_df.select("prereserva"))
        transitions_df = latest_df.join(
            existing_df.toDF("prereserva", "known_id", "left_stage"),
            "prereserva",
            "left",
        ).where("known_id IS NULL OR id > known_id")
        partial_counts = [
            store.read(STAGE_COUNTS_TABLE),
            batch_df.selectExpr("estadoavance", "1", "0"),
            transitions_df.selectExpr("estadoavance", "0", "1"),
            transitions_df.where("known_id IS NOT NULL").selectExpr(
                "left_stage", "0", "-1"
            ),
        ]
        counts_df = (
            reduce(DataFrame.union, partial_counts)
            .groupBy("estadoavance")
            .agg(
                F.sum("n_versions").alias("n_versions"),
                F.sum("n_current").alias("n_current"),
            )
        )
        stages_df = transitions_df.select("prereserva", "id", "estadoavance")
        return [
            store.replace(STAGE_COUNTS_TABLE, counts_df),
            store.upsert(DEAL_STAGES_TABLE, stages_df),
        ]

    stream_df = feed.select(
        "prereserva", "id", legacy_clean("estadoavance").alias("estadoavance")
    )
    return start_foreach_batch(stream_df, store, update_stage_counts, every)

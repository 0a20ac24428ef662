"""Tests for rows persisted in Spark's state store across micro-batches."""

from itertools import count

import pyarrow.parquet as pq
import pytest

from dealsync.schema import STAGING_SCHEMA
from dealsync.sources.tables import stream_table
from dealsync.storage.store import Table, TableStore
from dealsync.streaming import feed
from dealsync.streaming.batches import start_foreach_batch
from dealsync.streaming.state import with_previous_state
from tests.support import make_arrow_table, assert_same_rows, settings


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, f"{tmp_path}/store")


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that writes a file of (id, deal number, color) staging rows and returns the stream."""
    input_dir = tmp_path / "staging_operations.parquet"
    file_counter = count()
    input_dir.mkdir()

    def add_file(versions):
        rows = [
            dict(zip(("id", "prereserva", "color"), version)) for version in versions
        ]
        pq.write_table(
            make_arrow_table(rows, STAGING_SCHEMA),
            input_dir / f"{next(file_counter)}.parquet",
        )
        return stream_table(spark, str(tmp_path), "staging_operations")

    return add_file


def get_state_metrics(query):
    query.awaitTermination()
    (operator,) = query.recentProgress[0].stateOperators
    return (
        operator.numRowsTotal,
        operator.numRowsUpdated,
        operator.customMetrics["rocksdbGetCount"],
    )


def test_state_reads_per_batch_are_independent_of_state_size(store, land):
    def run_batch(deals, first_id, color="rojo"):
        versions = [
            (row_id, deal, color) for row_id, deal in enumerate(deals, first_id)
        ]
        return get_state_metrics(feed.log_changes(land(versions), store))

    run_batch(range(10), 1)
    n_state_rows, n_updated, n_reads = run_batch([3, 7], 100)
    assert (n_state_rows, n_updated) == (10, 2)
    run_batch(range(10, 5_000), 1_000)
    assert run_batch([3, 7], 10_000, "azul") == (5_000, 2, n_reads)
    changes_df = (
        store.read(feed.CHANGE_LOG_TABLE).where("prereserva = '3'").drop("prereserva")
    )
    assert_same_rows(
        changes_df,
        [(4, "append", []), (100, "noop", []), (10_000, "update", ["color"])],
    )
    state_df = (
        feed.read_last_versions(store)
        .where("color = 'azul'")
        .select("id", "prereserva")
    )
    assert_same_rows(state_df, [(10_000, "3"), (10_001, "7")])


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_state_persists_across_batches(store, land):
    versions = [(i, 1 if i % 3 else i, f"tone {i // 100}") for i in range(1, 3_001)]
    for batch in (versions[:1_450], versions[1_450:]):
        feed.log_changes(land(batch), store).awaitTermination()
    grouped_by_action = (
        store.read(feed.CHANGE_LOG_TABLE)
        .where("prereserva = '1'")
        .groupBy("expected_action")
    )
    assert_same_rows(
        grouped_by_action.count(), [("append", 1), ("update", 29), ("noop", 1_970)]
    )


def test_late_row_does_not_overwrite_newer_state(store, land):
    state_log_table = Table(
        "seen", "id bigint, prereserva bigint, color string, arrived boolean"
    )

    def append_state_rows(batch_df):
        return [
            store.append(state_log_table, batch_df.checkpoint().where("NOT arrived"))
        ]

    batches = (
        [(5, 1, ' "a"\n🏠'), (6, None, None)],
        [(2, 1, "late")],
        [(9, 1, ""), (8, None, "")],
    )
    for versions in batches:
        stream = land(versions).select("id", "prereserva", "color")
        stateful_stream = with_previous_state(stream, "prereserva", "id")
        start_foreach_batch(
            stateful_stream, store, append_state_rows
        ).awaitTermination()
    expected = [(5, 1, ' "a"\n🏠', False)] * 2 + [(6, None, None, False)]
    assert_same_rows(store.read(state_log_table), expected)


def test_aggregation_state_handles_null_keys_duplicates_and_unordered_versions(
    spark, store, land
):
    first_batch = [
        (1, 7, "rojo"),
        (2, None, None),
        (3, 7, "azul"),
        (3, 7, "azul"),
        (4, 8, ""),
    ]
    last_batch = [
        (9, 7, "gris"),
        (6, None, " "),
        (5, 7, "azul"),
        (7, 9, None),
        (8, 7, "gris"),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        for versions in (first_batch, [], last_batch):
            query = feed.log_changes(land(versions), store)
            query.awaitTermination()
    (operator,) = query.recentProgress[0].stateOperators
    assert (operator.operatorName, operator.numRowsTotal) == ("stateStoreSave", 4)
    ids_by_action = {"append": [1, 2, 4, 7], "update": [3, 8], "noop": [3, 5, 6, 9]}
    expected = [
        (row_id, action) for action, ids in ids_by_action.items() for row_id in ids
    ]
    assert_same_rows(
        store.read(feed.CHANGE_LOG_TABLE).select("id", "expected_action"), expected
    )
    state_df = feed.read_last_versions(store).select("prereserva", "id")
    assert_same_rows(state_df, [("7", 9), ("", 6), ("8", 4), ("9", 7)])

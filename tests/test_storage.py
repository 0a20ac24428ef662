"""Tests for the table store, leases, CSV exports and the shared directory."""

import os
import time
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error

from dealsync.session import CHECKPOINT_DIR_KEY, new_work_dir, get_shared_dir
from dealsync.storage.exports import read_csv, write_csv
from dealsync.storage.folders import HadoopFolder
from dealsync.storage.lease import AlreadyRunningError, lease
from dealsync.storage.store import MAX_LIVE_FOLDERS, Table, TableStore
from tests.support import assert_same_rows, frame

SCHEMA = "key bigint, value string"
KEYED_TABLE = Table("keyed", SCHEMA, ("key",))
LOG_TABLE = Table("log", SCHEMA)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def count_rows_on_disk(folder):
    return sum(
        pq.read_metadata(part_file).num_rows
        for part_file in Path(folder).glob("*/part-*")
    )


def test_small_upserts_do_not_rewrite_large_table(spark, store):
    store.commit(
        store.upsert(
            KEYED_TABLE, spark.range(30_000).selectExpr("id AS key", "'' AS value")
        )
    )
    expected = dict.fromkeys(range(30_000), "")
    for step in range(20):
        changes = {0: f"version {step}", 1_000 * step + 1: None, -step - 1: "new"}
        store.commit(
            store.upsert(
                KEYED_TABLE, frame(spark, changes.items(), SCHEMA), len(changes)
            )
        )
        expected |= changes
    assert_same_rows(store.read(KEYED_TABLE), expected.items())
    assert count_rows_on_disk(f"{store.path}/keyed") < 30_000 + 200

    matched_df = store.look_up(
        KEYED_TABLE, frame(spark, [(0,), (7,), (-20,), (-99,), (None,)], "key bigint")
    )
    assert_same_rows(matched_df, [(0, "version 19"), (7, ""), (-20, "new")])


def test_appends_are_compacted_and_superseded_folders_are_skipped(
    spark, store, monkeypatch
):
    monkeypatch.setattr("dealsync.storage.store.WRITES_PER_SHELF", 7)
    for step in range(50):
        store.commit(store.append(LOG_TABLE, frame(spark, [(step, "a")], SCHEMA)))
    assert_same_rows(store.read(LOG_TABLE), [(step, "a") for step in range(50)])
    live_folders = {Path(uri).parent.name for uri in store.read(LOG_TABLE).inputFiles()}
    superseded_folders = {Path(folder).name for folder in store.superseded(LOG_TABLE)}
    assert len(live_folders) <= MAX_LIVE_FOLDERS
    assert (
        len(superseded_folders) == 50 - len(live_folders)
        and not live_folders & superseded_folders
    )


def test_read_lists_only_required_directories(spark, store, monkeypatch):
    monkeypatch.setattr("dealsync.storage.store.WRITES_PER_SHELF", 2)
    for step in range(7):
        store.commit(store.replace(LOG_TABLE, frame(spark, [(step, "a")], SCHEMA)))
    original_names = HadoopFolder.names
    listed_paths = []
    monkeypatch.setattr(
        HadoopFolder,
        "names",
        lambda folder: listed_paths.append(folder.path) or original_names(folder),
    )
    assert_same_rows(store.read(LOG_TABLE), [(6, "a")])
    assert [Path(path).name for path in listed_paths] == ["log", "from-000000006"]


def test_table_is_seeded_with_initial_data_and_reads_are_snapshots(spark, store):
    table = Table("copy", SCHEMA, ("key",), frame(spark, [(1, "a"), (2, "b")], SCHEMA))
    snapshot_df = store.read(table)
    store.commit(store.upsert(table, frame(spark, [(2, "c")], SCHEMA)))
    assert_same_rows(snapshot_df, [(1, "a"), (2, "b")])
    assert_same_rows(store.read(Table("copy", SCHEMA, ("key",))), [(1, "a"), (2, "c")])


def test_failed_commit_leaves_tables_unchanged(spark, store):
    valid_df = frame(spark, [(1, "a")], SCHEMA)
    failing_df = spark.range(1).select(
        col("id").alias("key"), raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        store.commit(
            store.append(LOG_TABLE, valid_df),
            store.replace(KEYED_TABLE, failing_df),
            label="first",
        )
    assert not store.has_committed("first")
    assert store.read(LOG_TABLE).isEmpty()

    store.commit(store.append(LOG_TABLE, valid_df), label="first")
    store.commit(store.append(LOG_TABLE, valid_df))
    store.compact(LOG_TABLE)
    assert store.has_committed("first")
    assert_same_rows(store.read(LOG_TABLE), [(1, "a")] * 2)


def test_lease_is_exclusive_until_released(spark, tmp_path):
    folder = HadoopFolder(spark, str(tmp_path))
    with lease(folder, lease_seconds=1.5):
        time.sleep(2)
        with pytest.raises(AlreadyRunningError), lease(folder, lease_seconds=1.5):
            pass
    with lease(folder):
        assert len(folder.names()) == 1
    assert folder.names() == []


def test_stale_lease_expires(spark, tmp_path):
    (tmp_path / "killed").touch()
    os.utime(tmp_path / "killed", (0, time.time() - 3600))
    with lease(HadoopFolder(spark, str(tmp_path))):
        pass


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    fragments = [
        "",
        " ",
        '"',
        "\\",
        ",",
        "\r",
        "\n",
        "\0",
        "#",
        "\ufeff",
        "\x85",
        "0",
        "🏠",
    ]
    cells = ["".join(parts) for parts in product(fragments, repeat=3)]
    rows = [(cell, str(i), cell) for i, cell in enumerate(cells)]
    write_csv(frame(spark, rows, "a string, b string, c string"), f"{tmp_path}/out")
    assert_same_rows(read_csv(spark, f"{tmp_path}/out"), rows)


def test_empty_csv_has_header_and_is_not_overwritten(spark, tmp_path):
    empty_df = frame(spark, [], SCHEMA)
    write_csv(empty_df, f"{tmp_path}/out")
    assert read_csv(spark, f"{tmp_path}/out").columns == ["key", "value"]
    with pytest.raises(Exception, match="already exists"):
        write_csv(empty_df, f"{tmp_path}/out")


def test_work_dir_is_resolved_from_session_config():
    mock_spark = Mock(sparkContext=Mock(master="yarn"))
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf = {CHECKPOINT_DIR_KEY: "hdfs://cluster/shared/"}
    assert new_work_dir(mock_spark, "job").startswith("hdfs://cluster/shared/job-")

    mock_spark.conf = {}
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(mock_spark)
    mock_spark.sparkContext.master = "local[2]"
    assert Path(get_shared_dir(mock_spark)).is_dir()

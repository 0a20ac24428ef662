"""Tests for key lookup results and file pruning in large stored tables."""

import random
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from dealsync.jobs.incremental_sync import run_incremental_sync
from dealsync.jobs.record_sync import StoredState, sync_records, build_table_extractors
from dealsync.operators.broadcasting import BROADCAST_BYTES_CONF
from dealsync.schema import INPUT_SCHEMAS, STAGING_SCHEMA
from dealsync.storage.audit_store import Audits, AuditStore
from dealsync.storage.recorder import RunRecorder
from dealsync.storage.staging import FolderStagingTable
from dealsync.storage.store import (
    ROWS_PER_FILE_KEY,
    INDEX_MIN_BYTES_KEY,
    Table,
    TableStore,
)
from dealsync.storage.target import HighWaterMark, SheetTarget
from tests.support import assert_same_rows, frame, settings

pytestmark = pytest.mark.usefixtures("indexed")

SCHEMA = "key bigint, value string"
KEYED_TABLE = Table("keyed", SCHEMA, ("key",))


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def upsert_keys(store, keys, value):
    df = store.spark.range(keys.start, keys.stop, keys.step)
    store.commit(
        store.upsert(KEYED_TABLE, df.selectExpr("id AS key", f"'{value}' AS value"))
    )


def look_up(store, keys):
    return store.look_up(
        KEYED_TABLE, frame(store.spark, [(key,) for key in keys], "key int")
    )


def read_keys_by_file(table_dir, column="key"):
    paths = Path(table_dir).glob("*/part-*")
    return {
        path: set(pq.ParquetFile(path).read([column])[0].to_pylist()) for path in paths
    }


def get_input_files(df):
    return {Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()}


def uses_broadcast(df):
    return "Broadcast" in df._jdf.queryExecution().executedPlan().toString()


def corrupt_files(paths):
    # Deliberately corrupt these files so that any job that opens one fails.
    for path in paths:
        path.write_bytes(b"not parquet")


def test_scattered_key_lookup_reads_only_matching_files(store):
    upsert_keys(store, range(40_000), "old")
    lookup_keys = set(random.Random(1).sample(range(40_000), 1_000))
    keys_by_file = read_keys_by_file(f"{store.path}/keyed")
    matching_files = {path for path, keys in keys_by_file.items() if keys & lookup_keys}
    assert len(keys_by_file) >= 2_000 > 2 * len(matching_files)
    corrupt_files(keys_by_file.keys() - matching_files)

    result_df = look_up(store, lookup_keys)
    assert get_input_files(result_df) == matching_files
    assert_same_rows(result_df, [(key, "old") for key in lookup_keys])


def test_skips_files_with_overlapping_range_but_no_matching_key(store):
    upsert_keys(store, range(0, 2_000, 2), "old")
    upsert_keys(store, range(0, 2_000, 14), "newer")
    upsert_keys(store, range(0, 2_000, 35), "newest")
    lookup_keys = {None, -1, 2, 3, 28, 35, 70, 999, 1_001, 5_000}
    result_df = look_up(store, [*lookup_keys, *lookup_keys])
    assert_same_rows(
        result_df, [(2, "old"), (28, "newer"), (35, "newest"), (70, "newest")]
    )
    keys_by_file = read_keys_by_file(f"{store.path}/keyed")
    assert get_input_files(result_df) == {
        path for path, keys in keys_by_file.items() if keys & lookup_keys
    }
    for unmatched_keys in ([], [None], [3]):
        assert get_input_files(look_up(store, unmatched_keys)) == set()


def test_small_directories_are_indexed_only_on_demand(spark, store):
    upsert_keys(store, range(200), "old")
    with settings(spark, {INDEX_MIN_BYTES_KEY: str(1 << 20)}):
        upsert_keys(store, range(0, 200, 3), "new")
    expected = [(3, "new"), (4, "old")]
    assert_same_rows(before_df := look_up(store, [3, 4]), expected)
    store.index(KEYED_TABLE)
    assert_same_rows(after_df := look_up(store, [3, 4]), expected)
    assert len(get_input_files(after_df)) == 2 < len(get_input_files(before_df))


def test_keys_above_threshold_are_not_broadcast(spark, store):
    upsert_keys(store, range(400), "old")
    with settings(spark, {BROADCAST_BYTES_CONF: "64"}):
        small_lookup_df = look_up(store, [0, 1, *[2] * 500])
        large_lookup_df = look_up(store, range(5))
    assert (small_lookup_df.count(), large_lookup_df.count()) == (3, 5)
    assert (uses_broadcast(small_lookup_df), uses_broadcast(large_lookup_df)) == (
        True,
        False,
    )


def test_large_lookup_prunes_files_by_key_range(store, as_if_large):
    upsert_keys(store, range(2_000), "old")
    upsert_keys(store, range(0, 2_000, 7), "new")
    lookup_keys = {*range(100, 200), *range(1_700, 2_100, 3)}
    keys_by_file = read_keys_by_file(f"{store.path}/keyed")
    overlapping_files = {
        f
        for f, keys in keys_by_file.items()
        if lookup_keys & set(range(min(keys), max(keys) + 1))
    }
    assert len(overlapping_files) < len(keys_by_file) / 3
    corrupt_files(keys_by_file.keys() - overlapping_files)

    result_df = look_up(store, [None, *lookup_keys])
    assert get_input_files(result_df) == overlapping_files
    assert_same_rows(
        result_df,
        [(key, "old" if key % 7 else "new") for key in lookup_keys if key < 2_000],
    )


def test_large_lookup_matching_most_files_returns_full_table(store, as_if_large):
    upsert_keys(store, range(400), "old")
    upsert_keys(store, range(0, 400, 7), "new")
    result_df = look_up(store, range(0, 400, 5))
    assert_same_rows(
        result_df, [(key, "old" if key % 7 else "new") for key in range(400)]
    )


def test_lookup_keys_are_evaluated_once(spark, store):
    upsert_keys(store, range(100), "old")
    evaluation_count = spark.sparkContext.accumulator(0)

    def count_evaluations(batches):
        evaluation_count.add(1)
        return batches

    keys_df = spark.range(0, 3, 1, 1).mapInArrow(count_evaluations, "id bigint")
    assert (store.look_up(KEYED_TABLE, keys_df).count(), evaluation_count.value) == (
        3,
        1,
    )


def test_lookup_returns_all_rows_for_key_spanning_multiple_files(spark, store):
    log_table = Table("log", "name string, no bigint", sorted_by="name")
    names = ["ñandú", "a", "🏠", "\uffff", None, "", "a"]
    rows = [(names[i % 7], i) for i in range(300)]
    store.commit(store.append(log_table, frame(spark, rows, log_table.schema)))
    result_df = store.look_up(
        log_table, frame(spark, [("a",), ("🏠",), ("",)], "name string")
    )
    assert_same_rows(result_df, [row for row in rows if row[0] in ("a", "🏠", "")])


def test_incremental_sync_reads_only_files_with_changed_deals(spark, tmp_path):
    target = SheetTarget(spark, f"{tmp_path}/target")
    high_water_mark = HighWaterMark(spark, f"{tmp_path}/mark")
    audit_store = AuditStore(spark, f"{tmp_path}/audit")
    stores = target, high_water_mark, audit_store
    schema = "id bigint, prereserva bigint, color string"
    run_incremental_sync(
        frame(spark, [(i, i, "rojo") for i in range(1, 1_001)], schema), *stores
    )

    changed_ids = [5, 250, 251, 777, 1_000]
    deal_keys = {f"{i}|TEST|{len(str(i))}" for i in changed_ids}
    keys_by_file = read_keys_by_file(f"{tmp_path}/target/sheet", "deal")
    corrupt_files(path for path, keys in keys_by_file.items() if not keys & deal_keys)
    versions_df = frame(spark, [(2_000 + i, i, "azul") for i in changed_ids], schema)
    result = run_incremental_sync(versions_df, *stores)
    assert (len(keys_by_file), result.count("UPDATE"), result.count("INSERT")) == (
        50,
        5,
        0,
    )
    updated_df = target.find(result.plan.actions).select("sheet_row", "color")
    assert_same_rows(updated_df, [(i + 1, "azul") for i in changed_ids])


def test_skips_staging_files_below_high_water_mark(spark, tmp_path):
    staging = FolderStagingTable(spark, str(tmp_path))
    df = frame(spark, [{"id": i} for i in range(1, 201)], STAGING_SCHEMA)
    staging.insert(df.withColumnRenamed("id", "seq"))
    corrupt_files(
        path
        for path, ids in read_keys_by_file(tmp_path / "staging", "id").items()
        if max(ids) <= 190
    )
    staging.insert(df.withColumnRenamed("id", "seq"))
    stats = staging.describe()
    assert (stats.n_rows, stats.first_id, stats.last_id) == (400, 1, 400)
    assert_same_rows(staging.read_above(190, stats).select("id"), zip(range(191, 401)))
    assert get_input_files(staging.read_above(400, stats)) == set()


def test_record_sync_reads_only_files_with_matching_entities(spark, tmp_path):
    state_loader = StoredState(spark, str(tmp_path))
    entities = [(f"L{i}", [("phone", "1")]) for i in range(300)]
    state_loader.apply(frame(spark, entities, INPUT_SCHEMAS["prospect_state"]))
    keys_by_file = read_keys_by_file(tmp_path / "state", "entity_id")
    corrupt_files(path for path, keys in keys_by_file.items() if "L77" not in keys)
    record = 1, "web", " L77", "sur", [("phone", "2")]
    extractors = build_table_extractors(
        frame(spark, [record], INPUT_SCHEMAS["prospect_records"])
    )
    result = sync_records(
        extractors, state_loader, Audits(spark, f"{tmp_path}/audit"), "PROD"
    )
    assert (result.metrics["updates"], result.metrics["inserts"]) == (1, 0)


def test_persist_run_finds_existing_run_without_reading_other_runs(spark, tmp_path):
    audit_store = AuditStore(spark, str(tmp_path))
    runs = [RunRecorder(spark, "SYNC") for _ in range(4)]
    with settings(spark, {ROWS_PER_FILE_KEY: "1"}):
        assert [audit_store.persist_run(run) for run in runs[:3]] == [1, 2, 3]
        keys_by_file = read_keys_by_file(tmp_path / "ejecucion", "run_id")
        corrupt_files(
            path for path, keys in keys_by_file.items() if runs[1].run_id not in keys
        )
        assert [audit_store.persist_run(run) for run in runs[1::2]] == [2, 4]

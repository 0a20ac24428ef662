"""Tests that each stream matches its batch query when restarted between input batches."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dealsync.functions.cells import COMPARISON_RULES, build_cleaning_exprs
from dealsync.plans.sheet import get_latest_rows
from dealsync.queries import feed_sql, inputs, streams, streams_sql
from dealsync.schema import INPUT_SCHEMAS, SHEET_COLUMNS
from dealsync.sources.delimited import stream_folder
from dealsync.sources.tables import stream_table
from dealsync.storage.store import TableStore
from dealsync.streaming import audit, feed, intake, sync
from tests.plain import exports
from tests.plain.cells import clean
from tests.result_types import run_with_type_check
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    table_rows,
)


class CrashingStore(TableStore):
    """Store that fails the query right after its second commit, before Spark checkpoints the batch."""

    commits = 0

    def commit(self, *writes, label=""):
        super().commit(*writes, label=label)
        self.commits += 1
        if self.commits == 2:
            raise InterruptedError("stopped after the commit")


@pytest.fixture
def store(spark, tmp_path):
    return CrashingStore(spark, f"{tmp_path}/store")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows in three batches and restarts the query after each.

    The query is expected to crash on the second batch and is then retried.
    """

    def run_in_batches(table_name, rows, start_query):
        input_dir = Path(tmp_path, f"{table_name}.parquet")
        input_dir.mkdir()
        for batch_no in range(3):
            batch_rows = rows[
                batch_no * len(rows) // 3 : (batch_no + 1) * len(rows) // 3
            ]
            pq.write_table(
                make_arrow_table(batch_rows, INPUT_SCHEMAS[table_name]),
                input_dir / f"{batch_no}.parquet",
            )
            stream = stream_table(spark, str(tmp_path), table_name)
            if batch_no == 1:
                with pytest.raises(
                    StreamingQueryException, match="stopped after the commit"
                ):
                    start_query(stream).awaitTermination()
            start_query(stream).awaitTermination()
        return stream

    return run_in_batches


def test_staging_feed_syncs_to_sheet(spark, odd_dir, store, deliver):
    target = inputs.create_sheet_copy(spark, odd_dir)
    rows = table_rows(odd_dir, "staging_operations")
    stream = deliver(
        "staging_operations", rows, lambda s: sync.sync_staging_feed(s, target, store)
    )
    synced_df = target.read()
    deals_df = get_latest_rows(synced_df).withColumns(
        build_cleaning_exprs(SHEET_COLUMNS, COMPARISON_RULES)
    )
    assert_matches_sql(
        deals_df.drop("sheet_row"), odd_dir, streams_sql.STREAM_INCREMENTAL_SYNC
    )

    audit_store = inputs.create_audit_store(spark)
    replay_query = sync.sync_staging_feed(
        stream, target, store, reset=True, audit=audit_store
    )
    replay_query.awaitTermination()
    assert replay_query.recentProgress[0].numInputRows == len(rows)
    assert_same_rows(target.read(), synced_df)
    assert "inserts=0, updates=0" in audit_store.runs().first().resumen


@pytest.mark.usefixtures("indexed")
def test_latest_branch_rows(spark, odd_dir, store, deliver):
    sources = inputs.catalog(spark, odd_dir)
    rows = table_rows(odd_dir, "branch_operations")
    deliver(
        "branch_operations", rows, lambda s: sync.track_branch_rows(s, sources, store)
    )
    latest_df = store.read(sync.LATEST_DEALS_TABLE).drop("deal", "recency")
    assert_matches_sql(latest_df, odd_dir, streams_sql.STREAM_BRANCH_SYNC)

    valid_dbs = {
        source.source_db for source in sources if clean(source.sucursal_origen)
    }
    n_skipped = sum(
        not (row["source_db"] in valid_dbs and clean(row["prereserva"])) for row in rows
    )
    assert (
        sum(row.n_rows for row in store.read(sync.SKIPPED_ROWS_TABLE).collect())
        == n_skipped
    )


@pytest.mark.usefixtures("as_if_large")
def test_change_log(odd_dir, store, deliver):
    rows = sorted(table_rows(odd_dir, "staging_operations"), key=lambda row: row["id"])
    deliver("staging_operations", rows, lambda stream: feed.log_changes(stream, store))
    expected = [
        (row_id, deal, action, [change["field"] for change in changes])
        for row_id, _, deal, action, _, changes in run_sql(
            odd_dir, feed_sql.EXPECTED_CHANGES
        )[1]
    ]
    assert_same_rows(store.read(feed.CHANGE_LOG_TABLE), expected)


def test_change_log_fails_on_out_of_order_batch(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/store")
    input_dir = tmp_path / "staging_operations.parquet"
    input_dir.mkdir()

    def run_batch(*ids):
        arrow_table = make_arrow_table(
            [{"id": i} for i in ids], INPUT_SCHEMAS["staging_operations"]
        )
        pq.write_table(arrow_table, input_dir / f"{ids[0]}.parquet")
        stream = stream_table(spark, str(tmp_path), "staging_operations")
        feed.log_changes(stream, store).awaitTermination()

    run_batch(1, 5)
    with pytest.raises(StreamingQueryException, match="id 3 arrived after id 5"):
        run_batch(6, 3)
    assert_same_rows(store.read(feed.CHANGE_LOG_TABLE).select("id"), [(1,), (5,)])


@pytest.mark.usefixtures("indexed")
def test_stage_counts(odd_dir, store, deliver):
    rows = table_rows(odd_dir, "staging_operations")
    deliver("staging_operations", rows, lambda stream: feed.count_stages(stream, store))
    assert_matches_sql(
        store.read(feed.STAGE_COUNTS_TABLE), odd_dir, streams_sql.STREAM_STATUS_COUNTS
    )


def test_run_counts(odd_dir, store, deliver):
    rows = table_rows(odd_dir, "audit_calls")
    deliver("audit_calls", rows, lambda stream: audit.follow_runs(stream, store))
    assert_matches_sql(
        store.read(audit.RUN_COUNTS_TABLE), odd_dir, streams_sql.STREAM_AUDIT_COUNTS
    )


def build_expected_ledger(files):
    counts = {
        name: (len(export.body), len(export.with_verdict("accepted")))
        for name, export in exports.parse_raw_exports(files).items()
    }
    return [(name, n_in, n_out, n_in - n_out) for name, (n_in, n_out) in counts.items()]


def test_intake_deduplicates_files(odd_dir, store, deliver):
    files = [
        file for file in table_rows(odd_dir, "legacy_files") if file["folder"] == "raw"
    ]
    files_with_duplicates = files[:2] + files + files[:5]
    deliver(
        "legacy_files",
        files_with_duplicates,
        lambda stream: intake.take_in_exports(stream, store),
    )
    expected_ledger = build_expected_ledger(files)
    assert_same_rows(store.read(intake.LEDGER_TABLE), expected_ledger)
    assert store.read(intake.HISTORY_TABLE).count() == sum(
        row[2] for row in expected_ledger
    )
    assert store.read(intake.QUARANTINE_TABLE).count() == sum(
        row[3] for row in expected_ledger
    )


def test_intake_ingests_entire_folder(spark, sample_dir):
    expected_ledger = build_expected_ledger(table_rows(sample_dir, "legacy_files"))
    assert_same_rows(
        run_with_type_check(streams.stream_legacy_intake, spark, sample_dir),
        expected_ledger,
    )


def test_intake_ingests_files_added_while_running(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    store = TableStore(spark, f"{tmp_path}/store")
    query = intake.take_in_exports(
        stream_folder(spark, f"{tmp_path}/inbox"), store, "1 second"
    )
    try:
        (tmp_path / "a.csv").write_text("Prereserva;Cliente\n31.001;Ana\n;Eva")
        (tmp_path / "inbox/a.csv").hardlink_to(tmp_path / "a.csv")
        # Wait twice: the first call may return after a listing that began before the file existed.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(store.read(intake.LEDGER_TABLE), [("a.csv", 2, 1, 1)])

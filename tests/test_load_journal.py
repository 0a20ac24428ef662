"""Tests for partially failed staging loads: their visibility to syncs and their recovery."""

import uuid
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from dealsync.cli import main
from dealsync.jobs.incremental_sync import run_incremental_sync
from dealsync.schema import STAGING_SCHEMA
from dealsync.storage.audit_store import AuditStore
from dealsync.storage.staging import CatalogStagingTable, JdbcStagingTable
from dealsync.storage.target import HighWaterMark, SheetTarget
from tests.support import assert_same_rows, frame, read_json_lines


class RowsInMemory:
    """In-memory fake of a database table."""

    name = "Seguros"

    def __init__(self, spark, _):
        self.spark = spark
        self.rows = None
        self.n_written = 0

    def exists(self):
        return self.rows is not None

    def ask(self, aggregates):
        return self.scan().selectExpr(*aggregates.split(", ")).first()

    def scan(self, *_):
        return frame(self.spark, self.rows, STAGING_SCHEMA)

    scan_in_ranges = scan

    def append(self, df):
        self.rows += (new_rows := df.collect())
        self.n_written += len(new_rows)

    def replace(self, df):
        self.rows = []
        self.append(df)


def create_deals_df(spark, *deal_keys):
    rows = [
        {"id": seq, "prereserva": deal_key} for seq, deal_key in enumerate(deal_keys, 1)
    ]
    return frame(spark, rows, STAGING_SCHEMA).withColumnRenamed("id", "seq")


def assert_staging_contains(staging, *deal_keys):
    assert_same_rows(staging.read().select("id", "prereserva"), enumerate(deal_keys, 1))
    assert not staging.describe().has_unfinished_load


@contextmanager
def dying(staging, written, step="_append"):
    """Simulate a partial write: ``step`` writes only rows matching the ``written`` filter, then fails."""
    original_write = getattr(staging, step)

    def write_partial_and_fail(df):
        original_write(df.where(written))
        raise ConnectionError

    with patch.object(staging, step, write_partial_and_fail), pytest.raises(
        ConnectionError
    ):
        yield


@pytest.fixture
def in_catalog(spark, tmp_path):
    name = f"staging_{uuid.uuid4().hex}"
    return CatalogStagingTable(spark, f"{tmp_path}/staging-{name}", name)


@pytest.fixture
def in_database(spark, tmp_path):
    with patch("dealsync.storage.staging.DatabaseTable", RowsInMemory):
        return JdbcStagingTable(spark, f"{tmp_path}/staging", {})


@pytest.fixture(params=["in_catalog", "in_database"])
def staging(spark, request):
    table = request.getfixturevalue(request.param)
    table.insert(create_deals_df(spark, 10))
    return table


def test_high_water_mark_does_not_skip_id_gaps_from_failed_load(
    spark, staging, tmp_path
):
    store_classes = SheetTarget, HighWaterMark, AuditStore
    target, high_water_mark, audit = (
        cls(spark, f"{tmp_path}/{cls.__name__}") for cls in store_classes
    )
    with dying(staging, "prereserva = 40"):
        staging.insert(create_deals_df(spark, 20, 30, 40))

    before_resume = run_incremental_sync(staging, target, high_water_mark, audit)
    assert (
        before_resume.extracted,
        high_water_mark.read(),
        before_resume.report.state,
    ) == (1, 1, "ADVERTENCIA")
    assert "the ids above 1 wait" in audit.blocks().first().detalle

    assert [staging.resume(), staging.resume()] == [True, False]
    after_resume = run_incremental_sync(staging, target, high_water_mark, audit)
    assert (
        after_resume.extracted,
        high_water_mark.read(),
        after_resume.report.state,
    ) == (3, 4, "EXITO")
    assert_same_rows(target.read().select("prereserva"), zip(["10", "20", "30", "40"]))


def test_change_log_excludes_failed_load_until_resumed(spark, in_catalog, tmp_path):
    def run_change_log_summary(output_dir):
        table_args = ["--state", str(tmp_path), "--staging-table", in_catalog.name]
        assert (
            main(["change-log", *table_args, "--output", f"{tmp_path}/{output_dir}"])
            == 0
        )
        return read_json_lines(tmp_path / output_dir / "summary")

    in_catalog.insert(create_deals_df(spark, 10))
    with dying(in_catalog, "id = 3"):
        in_catalog.insert(create_deals_df(spark, 20, 20))
    assert run_change_log_summary("before") == [
        {"total": 1, "append": 1, "update": 0, "noop": 0}
    ]
    in_catalog.resume()
    assert run_change_log_summary("after") == [
        {"total": 3, "append": 2, "update": 0, "noop": 1}
    ]


@pytest.mark.parametrize("written", ["false", "id = 3", "true"])
def test_retry_completes_failed_load_without_duplicating_rows(spark, staging, written):
    with dying(staging, written):
        staging.insert(create_deals_df(spark, 20, None, 20))
    staging.insert(create_deals_df(spark, 20, None, 20))
    assert_staging_contains(staging, 10, 20, None, 20)


def test_new_load_is_appended_after_completing_failed_load(spark, staging):
    with dying(staging, "id = 3"):
        staging.insert(create_deals_df(spark, 20, 30))
    staging.insert(create_deals_df(spark, 20, 30, 40))
    assert_staging_contains(staging, 10, 20, 30, 20, 30, 40)


def test_reset_discards_failed_load(spark, staging):
    with dying(staging, "id = 3"):
        staging.insert(create_deals_df(spark, 20, 30))
    staging.reset()
    assert_staging_contains(staging)


def test_jdbc_resume_writes_only_missing_rows(spark, in_database):
    with dying(in_database, "id = 2", "_replace"):
        in_database.insert(create_deals_df(spark, 10, 20))
    assert in_database.describe().last_id == 0
    with dying(in_database, "id IN (3, 6)"):
        in_database.insert(create_deals_df(spark, 30, 40, 50, 60))
    with dying(in_database, "id = 5"):
        in_database.resume()
    in_database.resume()
    assert_staging_contains(in_database, 10, 20, 30, 40, 50, 60)
    assert in_database._table.n_written == 7


def test_orphaned_files_from_failed_append_are_never_committed(
    spark, in_catalog, tmp_path, capsys
):
    in_catalog.insert(create_deals_df(spark, 10))
    with dying(in_catalog, "id = 2"):
        in_catalog.insert(create_deals_df(spark, 20, 30))
    # Simulate orphaned output from a task whose job never committed.
    orphaned_df = frame(spark, [{"id": 3, "prereserva": 30}], STAGING_SCHEMA)
    orphaned_df.write.parquet(
        f"{in_catalog._location()}/_temporary/0/task_1_0001_m_000000"
    )

    for command in ("check-staging", "resume-load"):
        assert (
            main(
                [command, "--state", str(tmp_path), "--staging-table", in_catalog.name]
            )
            == 0
        )
    assert capsys.readouterr().out.endswith(
        "above 1 wait for it\nThe load is finished\n"
    )
    in_catalog.insert(create_deals_df(spark, 40))
    assert_staging_contains(in_catalog, 10, 20, 30, 40)

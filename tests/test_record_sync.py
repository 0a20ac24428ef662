"""Tests for the generic record sync job's safeguards and pluggable components."""

import pytest
from pyspark.sql.functions import lower

from dealsync.jobs.record_sync import (
    Extractor,
    StoredState,
    sync_records,
    build_table_extractors,
)
from dealsync.plans.records import tidy_records
from dealsync.queries.records import audit_by_environment
from dealsync.schema import INPUT_SCHEMAS
from dealsync.storage.audit_store import Audits
from dealsync.storage.lease import AlreadyRunningError
from tests.result_types import run_with_type_check
from tests.support import assert_same_rows, frame, write_tables

INITIAL_STATE = [("L1", [("phone", "1"), ("owner", "x")])]


@pytest.fixture
def records(spark):
    rows = [
        (1, "web", "L1", "norte", [("phone", "2")]),
        (2, "fair", " L2", "sur", [("phone", "3 ")]),
    ]
    return frame(spark, rows, INPUT_SCHEMAS["prospect_records"])


@pytest.fixture
def state(spark, tmp_path):
    initial_df = frame(spark, INITIAL_STATE, INPUT_SCHEMAS["prospect_state"])
    return StoredState(spark, f"{tmp_path}/state", initial_df)


@pytest.fixture
def audits(spark, tmp_path):
    return Audits(spark, f"{tmp_path}/audit")


@pytest.mark.parametrize(("environment", "dry_run"), [("TEST", False), ("PROD", True)])
def test_non_production_and_dry_runs_leave_state_unchanged(
    records, state, audits, environment, dry_run
):
    result = sync_records(
        build_table_extractors(records), state, audits, environment, dry_run
    )
    assert result.report.state == "ADVERTENCIA"
    assert_same_rows(state.load(), INITIAL_STATE)
    lines = audits.of(environment).blocks().first().detalle.split("\n")
    assert "[INSERT] L2" in lines
    assert "- L1.phone: '1' -> '2'" in lines
    assert "[SOURCE_SUMMARY] source=web extraidos=1" in lines


def test_sync_is_idempotent(records, state, audits):
    expected = [("L1", [("owner", "x"), ("phone", "2")]), ("L2", [("phone", "3")])]
    for expected_noops in (0, 2):
        result = sync_records(build_table_extractors(records), state, audits, "PROD")
        assert (result.report.state, result.metrics["noop"]) == (
            "EXITO",
            expected_noops,
        )
        assert_same_rows(state.load(), expected)


def test_concurrent_run_is_rejected(records, state, audits):
    with state.exclusively(), pytest.raises(AlreadyRunningError):
        sync_records(build_table_extractors(records), state, audits, "PROD")


def test_loader_error_is_audited_and_reraised(records, state, audits):
    class FailingLoader:
        exclusively, load = state.exclusively, state.load

        def apply(self, entities_df):
            assert [row.entity_id for row in entities_df.collect()] == ["l1"]
            raise OSError("disk full")

    def lowercase_ids(df):
        return tidy_records(df).withColumn("entity_id", lower("entity_id"))

    extractors = [Extractor("web", lambda: records)]
    with pytest.raises(OSError, match="disk full"):
        sync_records(
            extractors, FailingLoader(), audits, "PROD", transformer=lowercase_ids
        )
    run = audits.production.runs().first()
    assert run.estado == "ERROR"
    expected_metrics = (
        "deletes=0, errors=1, extraidos=1, inserts=1, noop=0, procesados=1"
    )
    assert run.resumen.startswith(expected_metrics)


def test_test_and_production_runs_are_audited_separately(spark, records, tmp_path):
    tables = {
        "prospect_records": records.toArrow().to_pylist(),
        "prospect_state": INITIAL_STATE,
    }
    assert_same_rows(
        run_with_type_check(
            audit_by_environment, spark, write_tables(tmp_path, tables)
        ),
        [
            (1, "TEST", "ADVERTENCIA", 2, 1, 1, 0, 0, 1, 1),
            (2, "PROD", "ADVERTENCIA", 2, 1, 1, 0, 1, 1, 1),
            (3, "PROD", "EXITO", 2, 1, 1, 0, 2, 1, 2),
            (4, "TEST", "ADVERTENCIA", 2, 0, 0, 2, 2, 2, 2),
        ],
    )


def test_every_source_gets_a_summary_line_at_high_cardinality(spark, state, audits):
    rows = [(i, f"source {i}", "L1", None, None) for i in range(10_001)]
    records_df = frame(spark, rows, INPUT_SCHEMAS["prospect_records"])
    extractors = [
        *build_table_extractors(records_df),
        Extractor("silent", lambda: records_df),
    ]
    assert sync_records(extractors, state, audits).metrics["extraidos"] == 10_001
    lines = [
        line
        for block in audits.test.blocks().collect()
        for line in block.detalle.split("\n")
    ]
    assert sum(line.startswith("[SOURCE_SUMMARY]") for line in lines) == 10_002
    assert "[SOURCE_SUMMARY] source=silent extraidos=0" in lines
    assert audits.production.runs().isEmpty()

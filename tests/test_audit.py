"""Tests for audit log blocks, the process registry and audit persistence."""

from collections import defaultdict
from datetime import UTC, datetime
from zoneinfo import ZoneInfo

import pytest

from dealsync.functions.dates import BUSINESS_TIMEZONE
from dealsync.queries import audit, audit_sql
from dealsync.schema import INPUT_SCHEMAS
from dealsync.sources.tables import read_table
from dealsync.storage.audit_store import AuditStore
from dealsync.storage.recorder import RunRecorder
from tests.plain.blocks import pack
from tests.result_types import run_with_type_check
from tests.support import assert_same_rows, frame, run_sql, table_rows


def expected_log_blocks(data_dir, limit=10_000):
    lines_by_run = defaultdict(list)
    for run_id, _, line in sorted(run_sql(data_dir, audit_sql.AUDIT_DETAIL_LINES)[1]):
        lines_by_run[run_id].append(line)
    return {run_id: pack(lines_by_run[run_id], limit) for run_id in lines_by_run}


def expected_process_resolutions(data_dir):
    """Yield each run's expected process resolution, as if runs were persisted sequentially."""
    registry = sorted(
        table_rows(data_dir, "audit_processes"), key=lambda row: -row["id_proceso"]
    )
    ids_by_name = {row["nombre_proceso"]: row["id_proceso"] for row in registry}
    created = {}
    for run in sorted(
        table_rows(data_dir, "audit_runs"), key=lambda run: run["run_id"]
    ):
        run_id = run["run_id"]
        name = run["process_name"]
        explicit_id = run["id_proceso"]
        if explicit_id is not None:
            yield run_id, "GIVEN", explicit_id, explicit_id, None
        elif name and name in ids_by_name:
            yield run_id, "FOUND", ids_by_name[name], ids_by_name[name], None
        elif name in created:
            yield run_id, "REUSED", None, *created[name]
        elif name and run["create_if_missing"]:
            new_id = registry[0]["id_proceso"] + len(created) + 1
            created[name] = new_id, run["process_description"] or ""
            yield run_id, "CREATED", None, *created[name]
        else:
            yield run_id, "UNRESOLVED", None, None, None


@pytest.mark.parametrize("limit", [500, 10_000])
def test_audit_blocks_match_reference(spark, data_dir, limit):
    expected = [
        (run_id, block_no, block, len(block))
        for run_id, blocks in expected_log_blocks(data_dir, limit).items()
        for block_no, block in enumerate(blocks, 1)
    ]
    assert_same_rows(
        run_with_type_check(audit.audit_blocks, spark, data_dir, limit), expected
    )


def test_rejects_block_size_below_minimum(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="at least 500"):
        run_with_type_check(audit.audit_blocks, spark, odd_dir, 499)
    with pytest.raises(ValueError, match="at least 500"):
        AuditStore(spark, str(tmp_path), block_chars=499)


def test_process_resolution(spark, data_dir):
    assert_same_rows(
        run_with_type_check(audit.process_resolve, spark, data_dir),
        expected_process_resolutions(data_dir),
    )


def test_persisted_runs_match_reference(spark, data_dir):
    def format_local_time(timestamp):
        return (
            timestamp
            and f"{timestamp.astimezone(ZoneInfo(BUSINESS_TIMEZONE)):%Y-%m-%d %H:%M:%S}"
        )

    runs = {run["run_id"]: run for run in table_rows(data_dir, "audit_runs")}
    summaries = {
        row[0]: row[-1] for row in run_sql(data_dir, audit_sql.AUDIT_SUMMARY)[1]
    }
    states = {
        row[0]: row[1:] for row in run_sql(data_dir, audit_sql.AUDIT_RUN_STATE)[1]
    }
    blocks = expected_log_blocks(data_dir)
    resolved = [
        row for row in expected_process_resolutions(data_dir) if row[1] != "UNRESOLVED"
    ]
    expected = [
        (
            run_id,
            execution_id,
            process_id,
            format_local_time(runs[run_id]["started_at"]),
            format_local_time(runs[run_id]["ended_at"]),
            summaries[run_id],
            states[run_id][0],
            len(blocks[run_id]) * states[run_id][1],
        )
        for execution_id, (run_id, _, _, process_id, _) in enumerate(resolved, 1)
    ]
    assert_same_rows(
        run_with_type_check(audit.audit_persist, spark, data_dir), expected
    )


def test_persist_is_idempotent(spark, odd_dir, tmp_path):
    runs_df, calls_df = (
        read_table(spark, odd_dir, name) for name in ("audit_runs", "audit_calls")
    )
    store = AuditStore(
        spark, str(tmp_path), read_table(spark, odd_dir, "audit_processes")
    )
    store.persist(runs_df, calls_df)
    readers = (store.processes, store.runs, store.blocks, store.unresolved)
    snapshots = [read() for read in readers]
    assert store.unresolved().count() == sum(
        r[1] == "UNRESOLVED" for r in expected_process_resolutions(odd_dir)
    )

    store.persist(runs_df, calls_df)
    store.register_processes(runs_df)
    store.compact()
    for read, snapshot_df in zip(readers, snapshots):
        assert_same_rows(read(), snapshot_df)

    # Runs that arrived before their process was created are resolved on retry.
    store.retry_unresolved()
    store.persist(runs_df, calls_df)
    execution_ids = sorted(run.id_ejecucion for run in store.runs().collect())
    assert (
        execution_ids == list(range(1, len(execution_ids) + 1))
        and len(execution_ids) > snapshots[1].count()
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_run_is_persisted_in_full_exactly_once(spark, tmp_path):
    entities_df = spark.range(1, 401).selectExpr("id AS seq", "'E' || id AS entity_id")
    recorder = RunRecorder(spark, "NIGHTLY")
    recorder.add_metric("rows")
    recorder.add_metric("rows", 4)
    recorder.error("one\nbad row")
    recorder.deleted(entities_df, 400)
    recorder.deleted(
        entities_df.where("seq = 7").selectExpr("1 AS seq", "entity_id"), 1
    )
    recorder.updated(entities_df.selectExpr("*", "array('a: x', ' ') AS changes"), 400)

    store = AuditStore(spark, str(tmp_path), block_chars=500)
    assert store.persist_run(recorder) == store.persist_run(recorder) == 1
    (stored_run,) = store.runs().collect()
    entity_ids = [f"E{i}" for i in range(1, 401)]
    expected_lines = [
        f"[INICIO] {stored_run.fecha_inicio}",
        "[RESUMEN] rows=5, inserts=0, updates=400, deletes=401, warnings=0, errors=1",
        "[UPDATE] " + ", ".join(f"{entity_id} (1 cambios)" for entity_id in entity_ids),
        *(f"- {entity_id}.a: x" for entity_id in entity_ids),
        "[DELETE] " + ", ".join([*entity_ids, "E7"]),
        "[ERROR] one bad row",
        f"[FIN] ADVERTENCIA | {stored_run.fecha_fin}",
    ]
    assert_same_rows(
        store.blocks(),
        [(1, *block) for block in enumerate(pack(expected_lines, 500), 1)],
    )


def test_persist_run_resolves_process_or_raises(spark, odd_dir, tmp_path):
    store = AuditStore(
        spark, str(tmp_path), read_table(spark, odd_dir, "audit_processes")
    )
    store.persist_run(RunRecorder(spark, "SYNC"), may_register=False)
    store.persist_run(RunRecorder(spark, "UNKNOWN"), process_id=77)
    with pytest.raises(LookupError, match="UNKNOWN"):
        store.persist_run(RunRecorder(spark, "UNKNOWN"), may_register=False)

    # The first run persisted the registry, so it does not need to be passed in again.
    AuditStore(spark, str(tmp_path)).persist_run(RunRecorder(spark, "UNKNOWN"))
    assert_same_rows(
        store.runs().select("id_ejecucion", "id_proceso"), [(1, 4), (2, 77), (3, 10)]
    )


def test_timestamps_use_store_timezone(spark, tmp_path):
    run = {
        "run_id": 1,
        "id_proceso": 1,
        "started_at": datetime(2026, 1, 1, 20, tzinfo=UTC),
    }
    call = {"call_id": 1, "run_id": 1, "kind": "mark_warning"}
    store = AuditStore(spark, str(tmp_path), zone="Asia/Tokyo")
    store.persist(
        frame(spark, [run], INPUT_SCHEMAS["audit_runs"]),
        frame(spark, [call], INPUT_SCHEMAS["audit_calls"]),
    )
    assert store.runs().first().fecha_inicio == "2026-01-02 05:00:00"
    assert store.blocks().first().detalle.startswith("[INICIO] 2026-01-02 05:00:00\n")

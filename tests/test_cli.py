"""End-to-end tests that run CLI commands in the order an operator would."""

import pyarrow.parquet as pq
import pytest

from dealsync.cli import main
from dealsync.jobs.publish import read_export
from dealsync.schema import STAGING_SCHEMA
from dealsync.storage.audit_store import Audits
from dealsync.storage.exports import read_csv
from dealsync.storage.lease import AlreadyRunningError
from dealsync.storage.staging import MissingTableError
from dealsync.storage.store import TableStore
from dealsync.storage.target import SheetTarget
from tests.support import make_arrow_table, read_json_lines, write_tables


def test_pipeline_from_raw_exports_to_published_sheet(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    raw_csv = "Prereserva;Precio;Cliente;Domicilio\n31.001;1.500,50;Ana;Sol\n31001;2.000,00;Ana;Muñoz"
    (tmp_path / "raw/a.csv").write_text(raw_csv, "cp1252")
    for command in (
        "normalize --input @/raw --output @/clean",
        "load-history --input @/clean/history --state @/state --output @/loaded",
        "sync-staging --state @/state",
        "compact-audit --state @/state",
        "change-log --state @/state --output @/log",
        "export --state @/state --output @/for-editing",
        "import-sheet --input @/for-editing --state @/elsewhere",
        "export --state @/elsewhere --output @/sheet",
    ):
        assert main(command.replace("@", str(tmp_path)).split()) == 0
    (row,) = read_export(spark, f"{tmp_path}/sheet").collect()
    assert (row.sheet_row, row.prereserva, row.precioventa) == (2, "31001", "2000")
    assert row.domicilio == "Muñoz"
    (summary,) = read_json_lines(tmp_path / "log/summary")
    assert summary == {"total": 2, "append": 1, "update": 1, "noop": 0}


def test_exit_code_reflects_sync_outcome(spark, tmp_path):
    source = {
        "source_db": "db",
        "sucursal_origen": "SUR",
        "host_group": 1,
        "view_name": "v",
    }
    row = {
        "arrival_no": 1,
        "source_db": "db",
        "prereserva": "7",
        "fechaprereserva": "20260110",
    }
    input_dir = write_tables(
        tmp_path, {"branch_sources": [source], "branch_operations": [row]}
    )
    sync_args = [
        "sync",
        "--data",
        input_dir,
        "--state",
        f"{tmp_path}/state",
        "--start-date",
        "20260101",
    ]
    assert main([*sync_args, "--view-folder", f"{tmp_path}/missing"]) == 1
    assert (
        main([*sync_args, "--end-date", "20260131", "--batches", f"{tmp_path}/batches"])
        == 0
    )
    assert (
        read_json_lines(tmp_path / "batches")[0]["rows"][0]["fechaprereserva"]
        == "10/01/2026"
    )
    assert (
        main(["sync-records", "--data", input_dir, "--state", f"{tmp_path}/state"]) == 0
    )
    assert (
        main(["sync-staging", "--data", input_dir, "--state", f"{tmp_path}/state"]) == 0
    )
    assert (
        main(["sync-grids", "--data", input_dir, "--state", f"{tmp_path}/state"]) == 0
    )
    audit_stores = Audits(spark, f"{tmp_path}/state/audit")
    assert (
        audit_stores.production.runs().count(),
        audit_stores.test.runs().count(),
    ) == (2, 2)


def test_resumes_delivery_and_reports_missed_deals(spark, tmp_path):
    source = {
        "source_db": "db",
        "sucursal_origen": "SUR",
        "host_group": 1,
        "view_name": "v",
    }
    rows = [
        {
            "arrival_no": i,
            "source_db": "db",
            "prereserva": str(i),
            "fechaprereserva": date_str,
        }
        for i, date_str in enumerate(["20260110", "10/01/2026"])
    ]
    write_tables(tmp_path, {"branch_sources": [source], "branch_operations": rows})
    for command in (
        "deliver --data @ --state @/state --start-date 20260101 --pause 0 --abandon",
        "resume-delivery --state @/state",
        "missed-deals --data @ --state @/state --start-date 20260101 --output @/missed",
        "export --state @/state --output @/sheet",
    ):
        assert main(command.replace("@", str(tmp_path)).split()) == 0
    assert [
        row.prereserva for row in read_export(spark, f"{tmp_path}/sheet").collect()
    ] == ["0"]
    (missed_deal,) = read_csv(spark, f"{tmp_path}/missed").collect()
    assert (missed_deal.prereserva, missed_deal.target_state) == ("1", "MISSING")


def test_staging_commands_accept_table_name(spark, tmp_path, capsys):
    table_args = ["--state", str(tmp_path), "--staging-table", "staged_by_command"]
    with pytest.raises(MissingTableError):
        main(["check-staging", *table_args])
    for command in ("reset-staging", "check-staging", "sync-staging"):
        assert main([command, *table_args]) == 0
    assert "staged_by_command exists, with 0 rows" in capsys.readouterr().out


def test_follow_changes_resumes_across_runs_and_rejects_concurrent_runs(
    spark, tmp_path
):
    source_dir = tmp_path / "staging_operations.parquet"
    source_dir.mkdir()
    follow_args = [
        "follow-changes",
        "--data",
        str(tmp_path),
        "--state",
        f"{tmp_path}/state",
    ]
    for version_id, color in enumerate(["rojo", "azul"], 1):
        version = {"id": version_id, "prereserva": 7, "color": color}
        pq.write_table(
            make_arrow_table([version], STAGING_SCHEMA),
            source_dir / f"{version_id}.parquet",
        )
        assert main([*follow_args, "--output", f"{tmp_path}/{color}"]) == 0
    change_log = read_json_lines(tmp_path / "azul/change_log")
    assert {row["id"]: row["expected_action"] for row in change_log} == {
        1: "append",
        2: "update",
    }
    assert len(change_log) == 2
    stream_store = TableStore(spark, f"{tmp_path}/state/streams/changes")
    with stream_store.exclusively(), pytest.raises(AlreadyRunningError):
        main(follow_args)


def test_other_streaming_commands_write_expected_output(spark, tmp_path):
    source = {
        "source_db": "db",
        "sucursal_origen": "SUR",
        "host_group": 1,
        "view_name": "v",
    }
    tables = {
        "branch_sources": [source],
        "branch_operations": [{"arrival_no": 1, "source_db": "db", "prereserva": "5"}],
        "staging_operations": [{"id": 1, "prereserva": 7, "estadoavance": "Asignado"}],
        "audit_calls": [{"call_id": 1, "run_id": 9, "kind": "mark_error"}],
    }
    write_tables(tmp_path, tables)
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/a.csv").write_text("Prereserva;Cliente\n31.001;Ana\n;Eva")
    for command, table, column, expected in (
        ("follow-stages --data @", "stage_counts", "n_current", 1),
        ("follow-branches --data @", "latest_deals", "sucursal_origen", "SUR"),
        ("follow-audit --data @", "run_counts", "estado", "ERROR"),
        ("follow-exports --input @/raw", "ledger", "rows_rejected", 1),
    ):
        command += " --state @/state --output @/out"
        assert main(command.replace("@", str(tmp_path)).split()) == 0
        assert [row[column] for row in read_json_lines(tmp_path / "out" / table)] == [
            expected
        ]
    assert (
        main(
            ["follow-staging", "--data", str(tmp_path), "--state", f"{tmp_path}/state"]
        )
        == 0
    )
    assert (
        SheetTarget(spark, f"{tmp_path}/state/target").read().first().prereserva == "7"
    )


@pytest.mark.parametrize(
    "line",
    [
        "sync-staging --state s --start-date 20260101",
        "sync --data d --state s --reset-mark",
        "sync --data d --state s --batch-size 0",
        "follow-changes --data d --state s --every 1minute --output o",
    ],
)
def test_rejects_invalid_options(line):
    with pytest.raises(SystemExit):
        main(line.split())

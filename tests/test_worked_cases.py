"""Query tests on small datasets with manually calculated expected results."""

from datetime import UTC, date, datetime

import pytest

from dealsync.queries import audit, feed, sync
from tests.result_types import run_with_type_check
from tests.support import assert_same_rows, write_tables

CATALOG = [
    {"source_db": "db", "sucursal_origen": "SUR", "host_group": 1, "view_name": "v"}
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: run_with_type_check(
        query, spark, write_tables(tmp_path, tables)
    )


def rows(columns, *values, **constants):
    """Build row dicts, filling the first column with sequential numbers starting at 2."""
    return [
        dict(zip(columns.split(), (i, *row))) | constants
        for i, row in enumerate(values, 2)
    ]


def test_expected_vs_synced(run):
    staging = rows(
        "id prereserva color estadoavance",
        (1, "rojo", "Asignado"),
        (1, "azul", "Asignado"),
        (2, "rojo", "Asignado"),
        (2, "rojo", "Facturada"),
        (3, "rojo", None),
        (3, "gris", None),
        (4, "rojo", None),
        (None, "rojo", None),
    )
    sheet_values = ("1", "azul"), (" 1", "rojo"), ("2", "rojo"), ("3", "verde")
    sheet = rows("sheet_row prereserva color", *sheet_values, sucursal_origen="TEST")
    assert_same_rows(
        run(feed.expected_vs_synced, staging_operations=staging, target_sheet=sheet),
        [
            (1, 2, 2, "BEHIND", 1),
            (2, 2, 5, "CURRENT", 0),
            (3, 2, None, "DIVERGED", 1),
            (4, 1, None, "MISSING", 0),
        ],
    )


def test_status_transitions(run):
    staging = rows(
        "id prereserva estadoavance fechaproceso",
        (1, "Asignado", "30/01/2026"),
        (2, "Asignado", "10/01/2026"),
        (1, " Autorizado", "04/02/2026"),
        (2, "Autorizado", "08/01/2026"),
        (1, "Autorizado", "05/02/2026"),
        (1, None, "6/2/2026"),
        (None, "Entregada", None),
        (None, "Asignado", None),
    )
    assert_same_rows(
        run(feed.status_transitions, staging_operations=staging),
        [
            ("Asignado", "Autorizado", 2, 2, True, 1.5),
            ("Autorizado", "", 1, 1, False, None),
        ],
    )


def test_target_only_rows(run):
    source_values = ("1", "20260430"), ("2", "20260501"), ("3", None)
    operations = rows(
        "arrival_no prereserva fechaprereserva", *source_values, source_db="db"
    )
    sheet = rows(
        "sheet_row prereserva sucursal_origen vendido",
        *((prereserva, "SUR", "null") for prereserva in "123"),
        ("4", "SUR", "hidden note"),
        ("4 ", "SUR", ""),
        ("1", "sur", "Vendido"),
        ("", "SUR", ""),
    )
    tables = {
        "branch_sources": CATALOG,
        "branch_operations": operations,
        "target_sheet": sheet,
    }
    assert_same_rows(
        run(sync.target_only_rows, **tables),
        [
            ("2", "SUR", 3, "OUT_OF_RANGE", False),
            ("3", "SUR", 4, "OUT_OF_RANGE", False),
            ("4", "SUR", 6, "GONE", False),
            ("1", "sur", 7, "UNKNOWN_BRANCH", True),
        ],
    )


def test_format_only_differences(run):
    source_fields = {
        "source_db": "db",
        "fechaprereserva": "20260110",
        "precioventa": "1.000,00",
    }
    operations = rows("arrival_no prereserva", "1", "2", "3", "4", **source_fields)
    prices = ("1", " 1.000,00"), ("2", "$ 1.000"), ("3", "1001")
    sheet_fields = {"sucursal_origen": "SUR", "fechaprereserva": "10/01/2026"}
    sheet = rows("sheet_row prereserva precioventa", *prices, **sheet_fields)
    tables = {
        "branch_sources": CATALOG,
        "branch_operations": operations,
        "target_sheet": sheet,
    }
    counts = {
        row[1]: row[2:] for row in run(sync.format_only_differences, **tables).collect()
    }
    assert (counts.pop("precioventa"), counts.pop("fechaprereserva")) == (
        (1, 1, 1),
        (0, 3, 0),
    )
    assert list(counts.values()) == [(3, 0, 0)] * 22


def test_entity_audit_history(run):
    calls = rows(
        "call_id run_id kind body entries",
        (1, "insert", None, ["a  b", " a b", "", "A B"]),
        (2, "update", "a b ", ["x", " ", "y"]),
        (2, "update", " ", ["z"]),
        (1, "delete", "a b", ["A B"]),
    )
    assert_same_rows(
        run(audit.entity_audit_history, audit_calls=calls),
        [("a b", 2, 1, 0, 2, 2, "update", 2), ("A B", 1, 0, 1, 0, 1, "delete", 1)],
    )


def test_process_daily_health(run):
    # The business day begins at 03:00 UTC.
    before_cutoff, at_cutoff = (
        datetime(2026, 3, 2, hour, tzinfo=UTC) for hour in (2, 3)
    )
    run_starts = (
        ("P", before_cutoff),
        ("P", at_cutoff),
        ("P", at_cutoff),
        (None, at_cutoff),
    )
    calls = rows(
        "call_id run_id kind body entries",
        (2, "warning", "", None),
        (3, "insert", None, ["a", "b"]),
        (4, "update", "a", None),
        (4, "mark_error", None, None),
    )
    runs = rows("run_id process_name started_at", *run_starts)
    assert_same_rows(
        run(audit.process_daily_health, audit_runs=runs, audit_calls=calls),
        [
            ("P", date(2026, 3, 1), 1, 0, 1, 0, 0, 0, "ADVERTENCIA"),
            ("P", date(2026, 3, 2), 2, 1, 0, 1, 2, 1, "ERROR"),
            ("", date(2026, 3, 2), 1, 1, 0, 0, 0, 0, "EXITO"),
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_audit_field_history(run):
    hot_key_entries = [
        [f"n: '{2 * i}' -> '{2 * i + 1}'", f"n: '{2 * i + 1}' -> '{2 * i + 2}'"]
        for i in range(60)
    ]
    calls = rows(
        "call_id run_id body entries",
        (1, "e", ["f: 'a' -> 'b'", None, "f:  'b' -> 'c'", "f: ' -> '", "f: 'a' -> '"]),
        (2, " e", ["f: 'b' -> 'c'", "f: 'C' -> 'd'", ": ': 'x' -> 'y' -> ''"]),
        (2, "", ["f: 'd' -> 'e'"]),
        *((3, "hot", entries) for entries in hot_key_entries),
        kind="update",
    )
    expected_hot_key_rows = [
        (5 + i // 2, 2 + i % 2, 3, "hot", "n", str(i), str(i + 1), i + 1, link_status)
        for i, link_status in enumerate(["FIRST", *["CONTINUED"] * 119])
    ]
    assert_same_rows(
        run(audit.audit_field_history, audit_calls=calls),
        [
            (2, 2, 1, "e", "f", "a", "b", 1, "FIRST"),
            (2, 3, 1, "e", "f", "b", "c", 2, "CONTINUED"),
            (2, 4, 1, "e", None, None, None, None, "UNPARSED"),
            (2, 5, 1, "e", None, None, None, None, "UNPARSED"),
            (3, 2, 2, "e", "f", "b", "c", 3, "REPEATED"),
            (3, 3, 2, "e", "f", "C", "d", 4, "BROKEN"),
            (3, 4, 2, "e", "", ": 'x", "y' -> '", 1, "FIRST"),
            *expected_hot_key_rows,
        ],
    )

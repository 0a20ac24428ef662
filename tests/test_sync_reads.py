"""Tests for the scans and shuffles a range sync performs on the source views and the sheet."""

import re
from unittest.mock import Mock

import pytest

from dealsync.jobs import sheet_sync
from dealsync.jobs.range_sync import plan_range
from dealsync.jobs.sheet_sync import PROCESS, SyncOptions
from dealsync.plans.sheet import SheetSize
from dealsync.plans.sync import get_stored_rows
from dealsync.queries import inputs
from dealsync.schema import INPUT_SCHEMAS, SHEET_COLUMNS, SHEET_SCHEMA
from dealsync.sources.branches import BranchSource, DateRange, make_table_view_reader
from dealsync.storage.recorder import RunRecorder
from dealsync.storage.target import SheetTarget
from tests.support import assert_same_rows, frame, write_tables


def sheet_rows(spark, *rows):
    columns = "sheet_row", "prereserva", "color"
    defaults = {"sucursal_origen": "SUR", "fechaprereserva": "28/04/2026"}
    return frame(
        spark, [defaults | dict(zip(columns, row)) for row in rows], SHEET_SCHEMA
    )


def create_sheet_with_duplicates(spark, path):
    """Create a sheet target with duplicate keys and multiple row versions.

    Deal 1 is updated twice, deal 2 is updated only in its superseded duplicate row,
    and two rows have no key.
    """
    target = SheetTarget(spark, path)
    initial_rows = [
        (2, "1", "rojo"),
        (3, "2", "rojo"),
        (4, " 2", "gris"),
        (5, None, None),
        (6, "", ""),
    ]
    initial_rows += [(row_no, str(row_no), None) for row_no in range(7, 22)]
    for rows in (
        initial_rows,
        [(2, "1", "azul"), (5, None, "x")],
        [(2, "1", None), (3, "2", "")],
    ):
        target.write(sheet_rows(spark, *rows), len(rows), SheetSize(20, 21, 1))
    return target


def test_each_sheet_folder_is_scanned_and_shuffled_once(spark, tmp_path, capsys):
    target = create_sheet_with_duplicates(spark, str(tmp_path))
    stored_df = get_stored_rows(target.rows_for(target.read(), all_versions=True))
    stored_df.explain("formatted")
    plan_nodes = re.findall(r"^\(\d+\) (\w+)", capsys.readouterr().out, re.MULTILINE)
    assert (plan_nodes.count("Scan"), plan_nodes.count("Exchange")) == (3, 1)
    assert_same_rows(stored_df, get_stored_rows(target.read()))


@pytest.mark.usefixtures("indexed")
def test_single_day_sync_scans_views_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    versions = [
        (1, "1", None),
        (1, "1", None),
        (2, "2", "rojo"),
        (3, None, None),
        (4, "99", ""),
    ]
    defaults = {"source_db": "sur", "fechaprereserva": "20260428"}
    rows = [
        defaults | dict(zip(("arrival_no", "prereserva", "color"), row))
        for row in versions
    ]
    operations_df = inputs.operations(
        spark, write_tables(tmp_path, {"branch_operations": rows})
    )
    view_reader = make_table_view_reader(
        operations_df.mapInArrow(count_rows_read, operations_df.schema)
    )
    target = create_sheet_with_duplicates(spark, f"{tmp_path}/target")

    def plan_day(day):
        recorder = RunRecorder(spark, PROCESS)
        sources = [BranchSource("sur", "SUR", 1, "view")]
        return plan_range(
            recorder,
            sources,
            view_reader,
            DateRange(day, day),
            target,
            SyncOptions(day, day),
        )

    extracted_counts, plan = plan_day("20260428")
    assert (extracted_counts, rows_read.value) == ({"sur": 5}, 5)
    expected = [
        ("1", 2, "NOOP"),
        ("2", 4, "UPDATE"),
        ("", None, "SKIP"),
        ("99", None, "INSERT"),
    ]
    assert_same_rows(
        plan.actions.select("prereserva", "sheet_row", "sync_action"), expected
    )
    extracted_counts, plan = plan_day("20260429")
    assert (extracted_counts, plan.counts.total(), rows_read.value) == (
        {"sur": 0},
        0,
        10,
    )


def test_other_branches_and_unused_columns_are_pruned_before_shuffle(
    spark, tmp_path, monkeypatch
):
    for name in ("plan_sync", "number_rows"):
        monkeypatch.setattr(sheet_sync, name, Mock(wraps=getattr(sheet_sync, name)))
    branches = enumerate(["SUR", "\u00a0SUR ", "sur", "TEST", None, "", "null"], 2)
    existing_rows = [
        {"sheet_row": row_no, "prereserva": "1", "sucursal_origen": name}
        for row_no, name in branches
    ]
    target = SheetTarget(
        spark, str(tmp_path), frame(spark, existing_rows, SHEET_SCHEMA)
    )
    defaults = {"source_db": "sur", "fechaprereserva": "20260428", "arrival_no": 1}
    rows = [defaults | {"prereserva": deal} for deal in ("1", "1", "0", None)]
    view_reader = make_table_view_reader(
        frame(spark, rows, INPUT_SCHEMAS["branch_operations"])
    )

    recorder = RunRecorder(spark, PROCESS)
    sources = [BranchSource("sur", " SUR\t", 1, "view")]
    _, plan = plan_range(
        recorder, sources, view_reader, inputs.SEASON, target, SyncOptions()
    )
    assert_same_rows(
        sheet_sync.plan_sync.call_args.args[1].select("sheet_row"), [(2,), (3,)]
    )
    numbering_input_df = sheet_sync.number_rows.call_args.args[0]
    assert numbering_input_df.columns == ["sheet_row", "changes", *SHEET_COLUMNS]
    changed_df = plan.sheet_rows().select(
        "seq", "sync_action", "sheet_row", "prereserva"
    )
    assert_same_rows(changed_df, [(1, "UPDATE", 3, "1"), (2, "INSERT", 9, "0")])

    unchanged_df = target.read().where("sheet_row != 3")
    plan.write_to(target)
    assert_same_rows(target.read().where("sheet_row NOT IN (3, 9)"), unchanged_df)

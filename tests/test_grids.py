"""Tests for syncing raw grids and merging edited sheet copies against a pure-Python reference."""

from collections import defaultdict

import pytest

from dealsync.jobs import grid_sync
from dealsync.jobs.incremental_sync import run_incremental_sync
from dealsync.jobs.publish import export_sheet, read_edited_export
from dealsync.jobs.sheet_edits import (
    REJECTED_COPIES,
    SKIPPED_EDITS,
    EditMergeResult,
    merge_edits,
)
from dealsync.plans.sheet import compute_sheet_size
from dealsync.queries import sync
from dealsync.queries.sheet import sheet_edit_conflicts
from dealsync.schema import (
    INPUT_SCHEMAS,
    SHEET_COLUMNS,
    STAGING_SCHEMA,
    SYNC_COLUMNS,
    USER_COLUMNS,
    build_ddl,
)
from dealsync.storage.audit_store import AuditStore
from dealsync.storage.target import HighWaterMark, SheetTarget
from tests.plain import sync as plain
from tests.plain.cells import clean
from tests.plain.headers import DISPLAY_HEADER, repair_header
from tests.result_types import run_with_type_check
from tests.support import assert_same_rows, frame, table_rows


def grids_by_sheet(data_dir):
    by_sheet = defaultdict(dict)
    for row in table_rows(data_dir, "grid_rows"):
        by_sheet[row["sheet_id"]][row["sheet_row"]] = row["cells"]
    return by_sheet


def named(row_number, cells):
    return {"sheet_row": row_number, **dict(zip(SHEET_COLUMNS, [*cells, *[None] * 27]))}


def to_sheet_cells(**values):
    return [values.get(column) for column in SHEET_COLUMNS]


def get_cleaned_rows_by_precedence(data_dir):
    """Yield the cleaned rows of sheet copies with a valid header, lowest precedence first."""
    for sheet_id, grid in sorted(grids_by_sheet(data_dir).items()):
        for row_number in (
            sorted(grid)[1:] if repair_header(grid.get(1, []))[0] == "KEPT" else []
        ):
            row = named(row_number, grid[row_number])
            yield sheet_id, row_number, {
                column: clean(row[column]) for column in SHEET_COLUMNS
            }


def test_syncs_each_grid_using_its_header_and_date_range(spark, data_dir):
    operations, sources = (
        table_rows(data_dir, n) for n in ("branch_operations", "branch_sources")
    )
    expected, stored_grids = [], grids_by_sheet(data_dir)
    for sheet_id, start_date, end_date in map(
        dict.values, table_rows(data_dir, "grid_sheets")
    ):
        grid = {1: []} | stored_grids[sheet_id]
        outcome, added_headers = repair_header(grid[1])
        grid[1] = added_headers if outcome == "CREATED" else grid[1] + added_headers
        had_header = outcome != "CREATED"
        existing_rows = {
            i: named(i, cells if had_header and i > 1 else [])
            for i, cells in grid.items()
        }
        latest_deals = plain.latest_branch_deals(
            plain.extract_branch_rows(operations, sources, start_date, end_date)
        )
        for row in plain.upsert(
            existing_rows.values(), [] if outcome == "REFUSED" else latest_deals
        )[0]:
            if row is not existing_rows.get(row_number := row["sheet_row"]):
                grid[row_number] = to_sheet_cells(**row) + grid.get(row_number, [])[27:]
        expected += [
            (sheet_id, row_number, outcome, cells) for row_number, cells in grid.items()
        ]
    assert {row[2] for row in expected} == {"CREATED", "EXTENDED", "KEPT", "REFUSED"}
    assert_same_rows(
        run_with_type_check(sync.sheet_grid_sync, spark, data_dir), expected
    )


def test_grid_sync_writes_audit_and_reports_per_grid_and_is_idempotent(spark, tmp_path):
    deal = {"prereserva": "7", "sucursal_origen": "SUR", "fechaprereserva": "20260110"}
    rows = [
        (1, 1, DISPLAY_HEADER[:25]),
        (1, 2, to_sheet_cells(**deal)),
        (1, 5, to_sheet_cells(**deal)),
        (2, 1, ["Vin"]),
    ]
    initial_df = frame(spark, rows, INPUT_SCHEMAS["grid_rows"])
    targets = grid_sync.GridTargets(spark, f"{tmp_path}/grids", initial_df)
    audit_store = AuditStore(spark, f"{tmp_path}/audit")
    source_row = {**deal, "arrival_no": 1, "fechaventa": "20260230"}
    extract_df = frame(
        spark, [source_row], f"arrival_no bigint, {build_ddl(SYNC_COLUMNS)}"
    )
    sheet_ranges = [(sheet_id, "20260101", "20260131") for sheet_id in (1, 2, 3)]
    sheets_df = frame(spark, sheet_ranges, INPUT_SCHEMAS["grid_sheets"])

    assert grid_sync.sync_grids(sheets_df, extract_df, targets, audit_store) == 1
    expected_warnings = [(sheet_id, "fechaventa", "20260230", 1) for sheet_id in (1, 3)]
    assert_same_rows(targets.store.read(grid_sync.DATE_WARNINGS), expected_warnings)
    assert_same_rows(
        targets.store.read(grid_sync.DUPLICATE_KEYS), [(1, "7", "SUR", 5, 1)]
    )
    details = [
        block.detalle
        for block in audit_store.blocks().orderBy("id_ejecucion").collect()
    ]
    assert (
        "- 7|SUR.fechaventa: '' -> '20260230'" in details[0]
        and "[INSERT] 7|SUR" in details[2]
    )
    assert "The header is wrong at the positions [1]" in details[1]

    first_sync_df = targets.read()
    grid_sync.sync_grids(sheets_df, extract_df, targets, audit_store)
    assert_same_rows(targets.read(), first_sync_df)
    with pytest.raises(Exception, match="fechaprereserva"):
        grid_sync.sync_grids(
            sheets_df.limit(1), extract_df.drop("fechaprereserva"), targets, audit_store
        )
    states = [
        run.estado for run in audit_store.runs().orderBy("id_ejecucion").collect()
    ]
    assert states == ["EXITO", "ERROR", "EXITO"] * 2 + ["ERROR"]


def test_syncs_thousands_of_sheets_in_one_batch(spark, tmp_path):
    date_expr = "date_format(DATE '2000-01-01' + int({}), 'yyyyMMdd')"
    sheets_df = spark.range(3_000).selectExpr(
        "id AS sheet_id",
        f"{date_expr.format('id')} AS start_date",
        f"{date_expr.format('id + 1')} AS end_date",
    )
    column_exprs = {
        "prereserva": "id",
        "sucursal_origen": "'SUR'",
        "fechaprereserva": date_expr.format("id"),
    }
    extract_df = spark.range(3_001).selectExpr(
        "id AS arrival_no",
        *(
            f"string({column_exprs.get(column, 'NULL')}) {column}"
            for column in SYNC_COLUMNS
        ),
    )
    targets = grid_sync.GridTargets(spark, f"{tmp_path}/grids")
    audit_store = AuditStore(spark, f"{tmp_path}/audit")
    assert grid_sync.sync_grids(sheets_df, extract_df, targets, audit_store) == 0
    deals_df = (
        targets.read()
        .where("sheet_row > 1")
        .selectExpr("sheet_id", "sheet_row", "cells[2]")
    )
    assert_same_rows(
        deals_df,
        [
            (sheet_id, 2 + i, str(sheet_id + i))
            for sheet_id in range(3_000)
            for i in (0, 1)
        ],
    )
    assert (
        audit_store.runs()
        .where("estado = 'EXITO' AND resumen LIKE '%inserts=2,%'")
        .count()
        == 3_000
    )


def test_merges_edited_copies_into_synced_sheet(spark, data_dir):
    staged_deals = plain.latest_staged_deals(table_rows(data_dir, "staging_operations"))
    synced_rows, _ = plain.upsert(table_rows(data_dir, "target_sheet"), staged_deals)
    sheet = {row["sheet_row"]: row for row in synced_rows}
    row_number_by_key = {
        plain.deal_key(sheet[row_number]): row_number for row_number in sorted(sheet)
    }
    latest_edits = {}
    for _, _, row in get_cleaned_rows_by_precedence(data_dir):
        latest_edits.pop(plain.deal_key(row), None)
        latest_edits[plain.deal_key(row)] = row
    for key, row in latest_edits.items():
        if all(key) and key in row_number_by_key:
            user_values = {column: row[column] for column in USER_COLUMNS}
            sheet[row_number_by_key[key]] = sheet[row_number_by_key[key]] | user_values
        elif all(key):
            sheet[max(sheet) + 1] = {"sheet_row": max(sheet) + 1, **row}
    assert_same_rows(
        run_with_type_check(sync.sheet_edits_merge, spark, data_dir), sheet.values()
    )


def test_reports_overridden_edits_as_conflicts(spark, data_dir):
    rows = [
        (plain.deal_key(row), *location, row)
        for *location, row in get_cleaned_rows_by_precedence(data_dir)
    ]
    latest_edits = {key: (sheet_id, row) for key, sheet_id, _, row in rows}
    expected = [
        (
            *key,
            sheet_id,
            row_number,
            latest_edits[key][0],
            column,
            row[column],
            latest_edits[key][1][column],
        )
        for key, sheet_id, row_number, row in rows
        for column in USER_COLUMNS
        if all(key) and row[column] not in ("", latest_edits[key][1][column])
    ]
    assert expected
    assert_same_rows(
        run_with_type_check(sheet_edit_conflicts, spark, data_dir), expected
    )


def test_import_preserves_user_edits_and_deals_synced_since_export(spark, tmp_path):
    target = SheetTarget(spark, f"{tmp_path}/target")
    high_water_mark = HighWaterMark(spark, f"{tmp_path}/mark")
    audit_store = AuditStore(spark, f"{tmp_path}/audit")
    versions = [{"id": i, "prereserva": i, "color": "rojo"} for i in range(1, 10)]
    run_incremental_sync(
        frame(spark, versions[:2], STAGING_SCHEMA), target, high_water_mark, audit_store
    )
    export_sheet(target.read().coalesce(1), f"{tmp_path}/export")
    versions.append({"id": 10, "prereserva": 1, "color": "azul"})
    run_incremental_sync(
        frame(spark, versions, STAGING_SCHEMA), target, high_water_mark, audit_store
    )

    header, *lines = next((tmp_path / "export").glob("part-*")).read_text().splitlines()
    added_line = "," + ",".join(
        cell or "" for cell in to_sheet_cells(prereserva="x", sucursal_origen="SUR")
    )
    edited_line = min(lines).removesuffix('""') + "Vendido"
    (tmp_path / "edited.csv").write_text(
        "\n".join([header, edited_line, added_line, "," * 27])
    )
    edited_df = read_edited_export(spark, f"{tmp_path}/edited.csv")
    copies_df = edited_df.union(
        frame(spark, [(2, 4, ["no header"])], INPUT_SCHEMAS["grid_rows"])
    )
    assert merge_edits(copies_df, target) == EditMergeResult(1, 1, 1, 1)
    assert merge_edits(copies_df, target) == EditMergeResult(0, 0, 1, 1)
    assert_same_rows(target.store.read(REJECTED_COPIES), [(2, "CREATED", 1)])
    assert target.store.read(SKIPPED_EDITS).first().sheet_id == 1

    versions.append({"id": 11, "prereserva": 1, "color": "gris"})
    run_incremental_sync(
        frame(spark, versions, STAGING_SCHEMA), target, high_water_mark, audit_store
    )
    unedited_rows = [(i + 1, str(i), "rojo", "") for i in range(2, 10)]
    assert_same_rows(
        target.read().select("sheet_row", "prereserva", "color", "vendido"),
        [(2, "1", "gris", "Vendido"), *unedited_rows, (11, "x", "", "")],
    )
    assert target.size() == compute_sheet_size(target.read())

"""Tests for sheet header validation, repair and column lookup."""

import pytest

from dealsync.plans.sheet_header import LOOKUP_COLUMNS, conform_sheet
from dealsync.queries import sheet
from dealsync.schema import SHEET_COLUMNS, SHEET_SCHEMA, USER_COLUMNS, SchemaError
from tests.plain.cells import clean, strip_accents
from tests.plain.headers import DISPLAY_HEADER, bad_positions
from tests.result_types import run_with_type_check
from tests.support import assert_same_rows, frame, table_rows


def headers(data_dir):
    return [
        (row["read_id"], row["cells"]) for row in table_rows(data_dir, "sheet_headers")
    ]


def test_header_validation_and_repair(spark, data_dir):
    expected_checks, expected_repairs = [], []
    for read_id, raw_cells in headers(data_dir):
        cells = [clean(cell) for cell in raw_cells]
        if not any(cells):
            expected_checks.append((read_id, "BLANK", [], None, None))
            expected_repairs.append(
                (read_id, "CREATED", DISPLAY_HEADER, DISPLAY_HEADER)
            )
        elif invalid := bad_positions(cells):
            expected_checks.append(
                (
                    read_id,
                    "INVALID",
                    invalid,
                    DISPLAY_HEADER[invalid[0] - 1],
                    cells[invalid[0] - 1],
                )
            )
            expected_repairs.append((read_id, "REFUSED", cells, []))
        else:
            added = [name for name in DISPLAY_HEADER[24:] if name not in cells]
            expected_checks.append((read_id, "VALID", [], None, None))
            expected_repairs.append(
                (read_id, "EXTENDED" if added else "KEPT", cells + added, added)
            )
    assert_same_rows(
        run_with_type_check(sheet.sheet_header_check, spark, data_dir), expected_checks
    )
    assert_same_rows(
        run_with_type_check(sheet.sheet_header_repair, spark, data_dir),
        expected_repairs,
    )


def test_column_lookup(spark, data_dir):
    expected = []
    for read_id, cells in headers(data_dir):
        names = list(
            enumerate(
                (" ".join(strip_accents((c or "").lower()).split()) for c in cells), 1
            )
        )
        positions = [
            next((pos for pos, name in names if name in aliases), 0)
            for aliases in LOOKUP_COLUMNS.values()
        ]
        last_used_position = max(
            (pos for pos, cell in enumerate(cells, 1) if (cell or "").strip()),
            default=1,
        )
        expected.append((read_id, *positions, last_used_position))
    assert_same_rows(
        run_with_type_check(sheet.sheet_column_lookup, spark, data_dir), expected
    )


@pytest.fixture
def one_row(spark):
    return frame(spark, [(2, *SHEET_COLUMNS)], SHEET_SCHEMA)


def test_conform_sheet_maps_old_header_by_position_and_adds_user_columns(one_row):
    old_header = [name.upper() for name in DISPLAY_HEADER[:24]]
    old_header[13:15] = "Sucursal Origen", "Marca"
    conformed_df = conform_sheet(
        one_row.drop(*USER_COLUMNS).toDF("sheet_row", *old_header)
    )
    assert conformed_df.columns == one_row.columns
    assert_same_rows(conformed_df, [(2, *SHEET_COLUMNS[:24], "", "", "")])


def test_conform_sheet_rejects_misordered_or_missing_columns(one_row):
    swapped_header = [DISPLAY_HEADER[1], DISPLAY_HEADER[0], *DISPLAY_HEADER[2:]]
    with pytest.raises(SchemaError, match=r"positions \[1, 2\]"):
        conform_sheet(one_row.toDF("sheet_row", *swapped_header))
    for missing_columns in (["sheet_row"], ["vin"], ["vin", *USER_COLUMNS]):
        with pytest.raises(SchemaError):
            conform_sheet(one_row.drop(*missing_columns))

"""Tests for deals missed by the date filter, using hand-computed expected results."""

from dealsync.plans.completeness import missed_deals
from dealsync.schema import SHEET_SCHEMA, SYNC_COLUMNS, build_ddl
from dealsync.sources.branches import DateRange
from tests.support import assert_same_rows, frame


def make_deal(deal_number, date_str, **fields):
    return {
        "prereserva": deal_number,
        "sucursal_origen": "SUR",
        "fechaprereserva": date_str,
        **fields,
    }


def test_missed_deals_reports_each_reason_and_target_state(spark):
    versions = [
        make_deal("1", "2026-01-05"),
        make_deal(" 1", None, color="azul"),
        make_deal("1", "20260107"),
        make_deal("2", "31/01/2026"),
        make_deal("3", "5/1/2026"),
        make_deal("4", " 20260101"),
        make_deal("5", "20251301"),
        make_deal("6", "01/02/2026"),
        make_deal("7", "20260101x"),
        make_deal("null", ""),
    ]
    history_rows = [{"arrival_no": i, **row} for i, row in enumerate(versions)]
    history_df = frame(
        spark, history_rows, f"arrival_no bigint, {build_ddl(SYNC_COLUMNS)}"
    )
    sheet_values = [("1", ""), ("2", ""), ("2", "20260131")]
    sheet_rows = [
        make_deal(*values, sheet_row=row_number)
        for row_number, values in enumerate(sheet_values, 2)
    ]
    assert_same_rows(
        missed_deals(
            history_df,
            frame(spark, sheet_rows, SHEET_SCHEMA),
            DateRange("20260101", "20260131"),
        ),
        [
            ("1", "SUR", 2, 1, None, "NO_DATE", True, 2, "DIFFERS"),
            ("2", "SUR", 1, 3, "31/01/2026", "OTHER_SPELLING", False, 4, "SAME"),
            ("3", "SUR", 1, 4, "5/1/2026", "UNREADABLE", False, None, "MISSING"),
            ("4", "SUR", 1, 5, " 20260101", "OTHER_SPELLING", False, None, "MISSING"),
            ("5", "SUR", 1, 6, "20251301", "UNREADABLE", False, None, "MISSING"),
        ],
    )

"""Tests each step of converting workbook cells to legacy rows against a pure-Python reference."""

from collections import Counter
from functools import cache

from dealsync.queries import workbooks
from dealsync.schema import LEGACY_COLUMNS
from tests.plain import exports
from tests.plain.cells import legacy_clean
from tests.result_types import run_with_type_check
from tests.support import assert_same_rows, table_rows


@cache
def books(data_dir):
    return list(exports.workbooks(table_rows(data_dir, "workbook_rows")).items())


def columns(data_dir):
    return [
        (name, book, column)
        for name, book in books(data_dir)
        for column in book.columns
    ]


def test_header_tokens(spark, data_dir):
    rows = table_rows(data_dir, "workbook_rows")
    counts = Counter(
        filter(None, (legacy_clean(cell) for row in rows for cell in row["cells"]))
    )
    expected = [
        (
            cell,
            exports.token(cell),
            exports.HEADER_TO_COLUMN.get(exports.token(cell)),
            count,
        )
        for cell, count in counts.items()
    ]
    assert_same_rows(
        run_with_type_check(workbooks.header_tokens, spark, data_dir), expected
    )


def test_header_row_detection(spark, data_dir):
    expected = [
        (name, b.header_no, b.header_score(b.header_no)) for name, b in books(data_dir)
    ]
    assert_same_rows(
        run_with_type_check(workbooks.header_row_detect, spark, data_dir), expected
    )


def test_header_promotion(spark, data_dir):
    expected = [
        (name, c.number, c.name, c.named, len(b.body))
        for name, b, c in columns(data_dir)
    ]
    assert_same_rows(
        run_with_type_check(workbooks.header_promote, spark, data_dir), expected
    )


def test_column_profiles(spark, data_dir):
    expected = [
        (name, c.number, len(c.sample), *c.shares.values())
        for name, _, c in columns(data_dir)
    ]
    assert_same_rows(
        run_with_type_check(workbooks.column_profile, spark, data_dir), expected
    )


def test_column_scores(spark, data_dir):
    expected = [
        (name, column.number, target, *scores)
        for name, _, column in columns(data_dir)
        for target, scores in column.scores.items()
    ]
    assert_same_rows(
        run_with_type_check(workbooks.column_scores, spark, data_dir), expected
    )


def test_column_matching(spark, data_dir):
    def get_match_fields(column, target):
        return (
            (column.number, column.name, column.scores[target][1])
            if column
            else (None,) * 3
        )

    expected = [
        (name, target, *get_match_fields(book.matched.get(target), target))
        for name, book in books(data_dir)
        for target in LEGACY_COLUMNS
    ]
    assert_same_rows(
        run_with_type_check(workbooks.column_match, spark, data_dir), expected
    )


def test_row_classification(spark, data_dir):
    expected = [
        (name, row_no, *counts, status)
        for name, book in books(data_dir)
        for row_no, _, counts, status in book.triaged
    ]
    assert len({row[-1] for row in expected}) == 3
    assert_same_rows(
        run_with_type_check(workbooks.row_triage, spark, data_dir), expected
    )


def test_mapping_warnings(spark, data_dir):
    expected = [
        (name, warning_no, *warning)
        for name, book in books(data_dir)
        for warning_no, warning in enumerate(book.warnings, 1)
    ]
    assert len({row[2] for row in expected}) == 3
    assert_same_rows(
        run_with_type_check(workbooks.mapping_warnings, spark, data_dir), expected
    )


def test_accepted_rows(spark, data_dir):
    expected = [
        (name, row_no, *values)
        for name, book in books(data_dir)
        for row_no, values in book.with_verdict("accepted")
    ]
    assert_same_rows(
        run_with_type_check(workbooks.workbook_normalize, spark, data_dir), expected
    )

"""Tests that the optimizations for large syncs skip work without changing results."""

import random
from itertools import product

import pytest
from pyspark.sql.functions import array, col, isnotnull, lit, raise_error, size, when

from dealsync.functions.cells import COMPARISON_RULES, is_in_sync, sync_changes
from dealsync.plans.sheet import SheetSize
from dealsync.plans.sync import latest_per_deal, plan_sync, sync_cells
from dealsync.schema import SHEET_COLUMNS, SYNC_COLUMNS
from dealsync.storage.key_index import KeyIndex
from dealsync.storage.target import SheetTarget
from tests.support import assert_same_rows, frame


def create_sheet_df(spark, n_rows):
    key_exprs = {"prereserva": "string(id)", "sucursal_origen": "'SUR'"}
    columns = (
        f"{key_exprs.get(name, 'string(NULL)')} AS {name}" for name in SHEET_COLUMNS
    )
    return spark.range(n_rows).selectExpr("id + 2 AS sheet_row", *columns)


def matched(spark, pairs):
    """Build one matched row per ``(old, new)`` pair.

    Each column with a comparison rule holds ``new``, and its element in the ``stored``
    array holds ``old``.
    """

    def build_cell_exprs(value_column):
        return {
            name: col(value_column) if name in COMPARISON_RULES else lit("")
            for name in SYNC_COLUMNS
        }

    pairs_df = frame(spark, pairs, "old string, new string").repartition(4)
    return pairs_df.withColumns(
        {"stored": array(*build_cell_exprs("old").values()), **build_cell_exprs("new")}
    )


def test_column_diff_is_skipped_for_unchanged_deals(spark, monkeypatch):
    def fail_on_matched_row(old, new):
        return when(isnotnull(old), raise_error("listed")).otherwise(
            sync_changes(old, new)
        )

    def with_cells(df, *values):
        columns = "precioventa", "fechaventa", "fechaentrega", "marcamodelo", "color"
        return df.withColumns(dict(zip(columns, map(lit, values))))

    monkeypatch.setattr("dealsync.plans.sync.sync_changes", fail_on_matched_row)
    sheet_df = with_cells(
        create_sheet_df(spark, 2), "$ 17.870", "29/02/2024", "2024-03-01", "421", "None"
    )
    source_df = with_cells(
        create_sheet_df(spark, 3), "17870.00", "20240229", "20240301", "0421", ""
    )
    actions_df = plan_sync(
        latest_per_deal(source_df.select(*SYNC_COLUMNS), "fechaventa"), sheet_df
    )
    assert_same_rows(
        actions_df.select("sync_action"), [("NOOP",), ("NOOP",), ("INSERT",)]
    )


def test_fast_comparison_matches_full_diff_across_value_formats(spark):
    numbers = [
        "1",
        "0",
        "01",
        "-1",
        "1234",
        "1.234",
        "1,234",
        "$ 1.234",
        "1234.567",
        "1.234,567",
    ]
    suffixes = ["", ".", ",4", ".49", ",5", ".50", ",51", ".400", ",400", " ", "\n"]
    texts = [
        None,
        "",
        "00",
        "0x",
        "x",
        "0 1",
        " 1",
        "0null",
        "null",
        "1234400",
        "1234567",
        "1235",
    ]
    texts += [
        "20260228",
        "28/02/2026",
        "20260230",
        "30/02/2026",
        "2026-02-28",
        "20260228\n",
    ]
    pairs = list(product([*texts, *map("".join, product(numbers, suffixes))], repeat=2))
    rng = random.Random(1)
    random_texts = (
        "".join(rng.choices("0011245.,-$ ", k=rng.randrange(9))) for _ in range(3_000)
    )
    pairs += [
        (text[:end].replace(".", "").lstrip("0"), text)
        for text in random_texts
        for end in (-2, 9)
    ]
    fast_check = is_in_sync("stored")
    full_check = size(sync_changes("stored", sync_cells())) == 0
    assert_same_rows(
        matched(spark, pairs)
        .where(~fast_check.eqNullSafe(full_check))
        .select("old", "new"),
        [],
    )


def test_small_lookup_returns_only_matching_rows_of_large_initial_sheet(
    spark, tmp_path
):
    target = SheetTarget(spark, str(tmp_path), create_sheet_df(spark, 100_000))
    assert_same_rows(
        target.rows_for(create_sheet_df(spark, 3)).select("sheet_row"),
        [(2,), (3,), (4,)],
    )


@pytest.mark.usefixtures("indexed")
def test_lookup_of_most_deals_bypasses_key_index(spark, tmp_path, monkeypatch):
    target = SheetTarget(spark, str(tmp_path))
    target.write(create_sheet_df(spark, 100), 100, SheetSize(100, 101, 0))
    assert target.rows_for(create_sheet_df(spark, 5)).count() == 5
    monkeypatch.setattr(
        KeyIndex, "read", lambda *_: pytest.fail("the index was searched")
    )
    assert target.rows_for(create_sheet_df(spark, 80)).count() == 100

"""Tests that approximate aggregates are within tolerance of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from dealsync.plans import estimates
from dealsync.queries import branches, sync, sync_sql
from tests.plain.cells import normalize_amount, clean, extract_digits
from tests.result_types import run_with_type_check
from tests.support import assert_same_rows, run_sql, table_rows


def test_distinct_counts_are_exact_at_low_cardinality(spark, data_dir):
    groups = defaultdict(list)
    for row in table_rows(data_dir, "branch_operations"):
        day = clean(row["fechaprereserva"])
        groups[
            row["source_db"],
            day[:6] if len(day) == len(extract_digits(day)) == 8 else "",
        ].append(row)

    def count_distinct(rows, column):
        return len({clean(row[column]) for row in rows} - {""})

    expected = [
        (
            *group_key,
            len(rows),
            count_distinct(rows, "prereserva"),
            count_distinct(rows, "cuitcuil"),
        )
        for group_key, rows in groups.items()
    ]
    assert_same_rows(
        run_with_type_check(branches.approx_extract_size, spark, data_dir), expected
    )


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(0, 300_000, 1, 1).selectExpr(
        "'db' AS source_db",
        "'20260101' AS fechaprereserva",
        "string(id) AS prereserva",
        "string(id DIV 6) AS cuitcuil",
    )
    baseline = estimates.estimate_monthly_counts(df).first()
    with_duplicates = estimates.estimate_monthly_counts(
        df.union(df).repartition(7)
    ).first()
    assert (
        baseline[3:]
        == with_duplicates[3:]
        == pytest.approx((300_000, 50_000), rel=0.03)
    )


def assert_quantile_ranks_close(quantile_rows, prices_by_group):
    assert len(quantile_rows) == len(prices_by_group)
    for source_db, brand, count, *quantiles in quantile_rows:
        prices = sorted(prices_by_group[source_db, brand])
        assert count == len(prices)
        for probability, price in zip((0.01, 0.5, 0.99), quantiles):
            min_rank = bisect_left(prices, price) + 1
            max_rank = bisect_right(prices, price)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_price_quantiles(spark, data_dir):
    prices_by_group = defaultdict(list)
    for row in table_rows(data_dir, "branch_operations"):
        price = normalize_amount(clean(row["precioventa"]))
        if price.isdigit() and 0 < int(price) < 10**18:
            prices_by_group[row["source_db"], clean(row["marca"])].append(int(price))
    assert_quantile_ranks_close(
        run_with_type_check(branches.approx_price_quantiles, spark, data_dir).collect(),
        prices_by_group,
    )


def test_price_quantiles_beyond_double_precision(spark):
    prices = range(10**17 + 1, 10**17 + 400_001, 2)
    df = spark.range(prices.start, prices.stop, prices.step).selectExpr(
        "'db' AS source_db", "'' AS marca", "string(id) AS precioventa"
    )
    assert_quantile_ranks_close(
        estimates.estimate_price_quantiles(df).collect(), {("db", ""): prices}
    )


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir"])
def test_finds_heavy_hitters(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = table_rows(data_dir, "branch_operations")
    exact_counts = Counter(
        (c, clean(row[c])) for row in rows for c in estimates.IDENTIFYING_COLUMNS
    )
    heavy_hitters_df = run_with_type_check(branches.approx_heavy_keys, spark, data_dir)
    approx_counts = {(c, value): n for c, value, n in heavy_hitters_df.collect()}
    assert approx_counts
    assert {
        key for key, n in exact_counts.items() if key[1] and n >= 0.01 * len(rows)
    } <= set(approx_counts)
    for key, estimate in approx_counts.items():
        assert key[1] and exact_counts[key] >= 0.005 * len(rows) >= abs(
            estimate - exact_counts[key]
        )


def compute_exact_action_shares(data_dir):
    action_counts = Counter(
        row[5] for row in run_sql(data_dir, sync_sql.RANGE_SYNC_DRY_RUN)[1]
    )
    return {
        action: action_counts[action] / action_counts.total()
        for action in ("INSERT", "UPDATE", "NOOP")
    }


def test_action_shares_match_full_sync_plan(spark, data_dir):
    shares_df = run_with_type_check(sync.approx_plan_shares, spark, data_dir)
    assert_same_rows(shares_df, compute_exact_action_shares(data_dir).items())

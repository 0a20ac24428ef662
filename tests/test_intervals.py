"""Tests for the interval join against a brute-force nested-loop reference."""

import random

import pytest
from pyspark.sql.functions import expr

from dealsync.operators.intervals import interval_join, values_in_intervals
from dealsync.operators.numbering import with_preceding_count
from tests.support import assert_same_rows, frame

ROWS = "no int, day string"
INTERVALS = "name int, low string, high string"


@pytest.mark.parametrize("is_large", [False, True])
def test_joins_rows_to_containing_intervals(spark, request, capsys, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(1)
    days = [None, "", "ñ", "\uffff", "🏠", *map(str, range(400))]
    rows = [(i, rng.choice([rng.choice(days), "150"])) for i in range(600)]
    intervals = [(i, rng.choice(days), rng.choice(days)) for i in range(60)]
    intervals += [(i, "150", "150") for i in range(60, 70)] + [(70, "", "🏠")]
    expected = [
        (day, row_id, interval_id)
        for row_id, day in rows
        for interval_id, low, high in intervals
        if None not in (day, low, high) and low <= day <= high
    ]
    join_args = (
        frame(spark, rows, ROWS).repartition(3),
        "day",
        frame(spark, intervals, INTERVALS),
    )
    joined_df = interval_join(*join_args, "low", "high")
    assert_same_rows(joined_df, expected)
    for result_df in (
        joined_df,
        values_in_intervals(join_args[0].select("day"), join_args[2], "low", "high"),
    ):
        result_df.explain()
    plans = capsys.readouterr().out
    assert "Join" in plans and "NestedLoop" not in plans and "Cartesian" not in plans


def test_scales_with_output_size_not_cartesian_product(spark):
    intervals_df = spark.range(0, 1_000_000, 2).selectExpr(
        "id AS low", "id + 2 AS high"
    )
    pairs_df = values_in_intervals(spark.range(1_000_000), intervals_df, "low", "high")
    assert pairs_df.count() == 1_499_999


def test_returns_no_rows_when_either_side_is_empty(spark):
    rows_df = frame(spark, [(1, "5")], ROWS)
    intervals_df = frame(spark, [(1, "1", "9")], INTERVALS)
    assert interval_join(rows_df.limit(0), "day", intervals_df, "low", "high").isEmpty()
    assert interval_join(rows_df, "day", intervals_df.limit(0), "low", "high").isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_preceding_count_carries_across_partitions_without_matches(spark):
    counts_df = with_preceding_count(
        spark.range(1_000), ["id"], expr("id % 3 = 0 AND id < 300"), "n"
    )
    assert_same_rows(counts_df, [(i, min(-(-i // 3), 100)) for i in range(1_000)])

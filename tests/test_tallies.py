"""Tests for counts collected as observed metrics during other Spark actions."""

import pytest
from pyspark.sql.functions import count

from dealsync.jobs.sheet_sync import compute_plan
from dealsync.operators.tallies import ObservedCounts
from dealsync.plans.sheet import SheetSize
from dealsync.schema import SHEET_SCHEMA
from dealsync.session import checkpoint_with_metrics
from dealsync.sources.staging import to_sync_rows
from tests.support import frame


@pytest.mark.parametrize("n_values", [1, 5, 3_000])
def test_observed_counts_are_exact_without_extra_job(spark, monkeypatch, n_values):
    counter = ObservedCounts(
        spark.range(9_000).selectExpr(f"string(id % {n_values}) AS db"), "db", n_values
    )
    total = len(counter.observed.collect())
    monkeypatch.setattr(
        type(counter.observed), "collect", lambda _: pytest.fail("counted again")
    )
    assert counter.counts(total) == {str(i): 9_000 // n_values for i in range(n_values)}


def test_counts_are_recomputed_when_rows_are_observed_twice(spark):
    counter = ObservedCounts(
        spark.range(100).selectExpr("string(id % 2) AS db"), "db", 2
    )
    assert len(counter.observed.collect()) == 100
    counter._observation = type(
        "Doubled", (), {"get": {"counts": [("0", 100), ("1", 50)]}}
    )
    assert counter.counts(100) == {"0": 50, "1": 50}


def test_metrics_are_zero_for_empty_relation(spark):
    counter = ObservedCounts(
        spark.range(9).where("id * 2 < 0").selectExpr("string(id) AS db"), "db", 9
    )
    checkpointed_df, metrics = checkpoint_with_metrics(
        counter.observed.distinct(), n=count("*")
    )
    assert (checkpointed_df.count(), metrics.n, counter.counts(metrics.n)) == (0, 0, {})


def test_plan_and_counts_are_computed_in_single_source_scan(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    versions = [
        (1, 7, "20260230"),
        (2, 7, "20260231"),
        (3, 8, None),
        (4, None, ""),
        (9, None, ""),
    ]
    sync_df = to_sync_rows(
        frame(spark, versions, "id bigint, prereserva bigint, fechaventa string")
    )
    source_df = sync_df.mapInArrow(count_rows_read, sync_df.schema)
    sheet_df = frame(spark, [], SHEET_SCHEMA)
    plan = compute_plan(source_df, sheet_df, lambda: SheetSize(0, 1, 0), "id", ["id"])
    assert (plan.n_rows, plan.newest, +plan.counts) == (5, 9, {"INSERT": 2, "SKIP": 1})
    assert plan.date_warnings.count() == 1
    assert rows_read.value == 5

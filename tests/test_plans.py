"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id

from dealsync.operators.skew import skew_join
from dealsync.plans import feed as feed_plans
from dealsync.plans import sync as sync_plans
from dealsync.queries import branches, feed, inputs, sheet, sync, workbooks
from dealsync.sources.staging import to_sync_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_date_range_and_high_water_mark_filters_are_pushed_down(
    spark, sample_dir, plan_of
):
    plan = plan_of(branches.branch_extract(spark, sample_dir))
    assert "GreaterThanOrEqual(fechaprereserva,20260101)" in plan
    assert extract_plan_operators(plan).count("Scan") == 1 and "Exchange" not in plan
    assert "GreaterThan(id,77)" in plan_of(
        feed.incremental_extract(spark, sample_dir, mark=77)
    )


def test_reports_prune_unused_columns(spark, sample_dir, plan_of):
    for query in (
        branches.source_summary,
        sheet.follow_up_summary,
        sync.target_only_rows,
    ):
        assert "domicilio" not in plan_of(query(spark, sample_dir))


def test_sync_shuffles_each_side_once_without_python_udfs(spark, sample_dir, plan_of):
    staged_df = sync_plans.latest_per_deal(
        to_sync_rows(inputs.staging(spark, sample_dir)), "id"
    )
    incremental_df = sync_plans.plan_sync(staged_df, inputs.sheet(spark, sample_dir))
    for df in (sync.sync_field_changes(spark, sample_dir), incremental_df):
        plan = plan_of(df)
        operators = extract_plan_operators(plan)
        assert operators.count("Exchange") == plan.count("partial_max_by") == 2
        assert [op for op in operators if "Join" in op or "Python" in op] == [
            "SortMergeJoin"
        ]


@pytest.mark.usefixtures("indexed")
def test_small_sync_does_not_shuffle_or_clean_stored_sheet(spark, sample_dir, plan_of):
    target = inputs.create_sheet_copy(spark, sample_dir)
    size = target.size()
    batch_df = target.read().limit(3).checkpoint()
    for _ in range(3):
        target.write(batch_df, 3, size)
    plan = plan_of(target.rows_for(batch_df))
    scans = re.findall(r"(?s)Location: [^\n]*/sheet/.*?ReadSchema", plan)
    assert scans and all("GreaterThanOrEqual(deal," in scan for scan in scans)
    # Every scan is semi-joined with the broadcast deal keys before any shuffle.
    assert len(re.findall("BroadcastHashJoin LeftSemi", plan)) >= len(scans)


def test_per_file_row_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert "60, Partial" in plan_of(workbooks.header_row_detect(spark, sample_dir))


@pytest.mark.usefixtures("as_if_large")
def test_change_detection_spreads_hot_key_across_partitions(spark):
    versions_df = spark.range(6_000).selectExpr(
        "id",
        "string(IF(id % 2 = 0, 0, id)) AS prereserva",
        "array(string(id)) AS cells",
    )
    changes_df = feed_plans.with_changes(versions_df).withColumn(
        "task", spark_partition_id()
    )
    update_counts = (
        changes_df.where("expected_action = 'update'").groupBy("task").count().collect()
    )
    assert sum(count for _, count in update_counts) == 2_999
    assert max(count for _, count in update_counts) < 1_000


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_spreads_hot_key_across_partitions(spark, how):
    skewed_df = spark.range(0, 6_000, 1, 32).selectExpr("IF(id % 2 = 0, 0, id) AS key")
    non_broadcastable_df = spark.range(2_000_000).toDF("key")
    joined_df = skew_join(skewed_df, non_broadcastable_df, ["key"], how)
    hot_key_counts = (
        joined_df.groupBy(spark_partition_id()).agg(count_if(col("key") == 0)).collect()
    )
    assert sum(count for _, count in hot_key_counts) == 3_000
    assert max(count for _, count in hot_key_counts) < 1_000

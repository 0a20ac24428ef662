"""Queries that run the generic record sync on prospect data."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit, regexp_extract

from dealsync.jobs.record_sync import (
    RecordSyncResult,
    StoredState,
    sync_records,
    build_table_extractors,
)
from dealsync.operators.spreading import repartition_if_few_files
from dealsync.plans.records import plan_records, with_sync_actions, tidy_records
from dealsync.queries import inputs
from dealsync.session import run_concurrently, new_work_dir, create_small_df
from dealsync.sources.tables import read_table
from dealsync.storage.audit_store import PRODUCTION, TEST

# Rollout steps as (environment, dry_run) pairs: a test run, a production dry run,
# the production run, and a test run against the updated state.
ROLLOUT_SCENARIOS = ((None, False), (" prod ", True), ("PROD", False), ("qa", False))


def record_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from all sources with normalized ids, branches and payloads."""
    return tidy_records(_read_records(spark, data_dir))


def record_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each record's sync action by comparing the fields it provides with the stored state."""
    state_df = read_table(spark, data_dir, "prospect_state")
    return plan_records(record_clean(spark, data_dir), state_df).drop("payload")


def record_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job in production mode on a copy of the state and return the updated state."""
    state_loader, result = _run_sync(spark, data_dir, PRODUCTION)
    return with_sync_actions(state_loader.load(), result.plan)


def record_sync_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job outside production, which forces a dry run, and return its metrics."""
    _, result = _run_sync(spark, data_dir, TEST)
    rows = (
        {"metric": name, "metric_value": value, "run_state": result.report.state}
        for name, value in result.metrics.items()
    )
    return create_small_df(
        spark, rows, "metric string, metric_value bigint, run_state string"
    )


def audit_by_environment(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[tuple[str | None, bool]] = ROLLOUT_SCENARIOS,
) -> DataFrame:
    """Run the rollout steps on a shared copy of the state and return each run's audit record.

    Each row also includes the run counts of the production and test audit stores and the number
    of entities in the state after that run.
    """
    extractors = build_table_extractors(_read_records(spark, data_dir))
    state_loader = _create_state_copy(spark, data_dir)
    audit_stores = inputs.create_audits(spark)
    metric_cols = [
        regexp_extract("resumen", f"{name}=([0-9]+)", 1).cast("bigint").alias(name)
        for name in ("extraidos", "inserts", "updates", "noop")
    ]
    run_dfs = []
    for run_no, (environment, dry_run) in enumerate(runs, 1):
        sync_records(extractors, state_loader, audit_stores, environment, dry_run)
        audit_store = audit_stores.of(environment)
        tables = {
            "prod_runs": audit_stores.production.runs(),
            "test_runs": audit_stores.test.runs(),
            "state_rows": state_loader.load(),
        }
        row_counts = run_concurrently(
            spark, *(table.count for table in tables.values())
        )
        latest_run_df = audit_store.runs().orderBy(desc("id_ejecucion")).limit(1)
        run_dfs.append(
            latest_run_df.select(
                lit(run_no).alias("run_no"),
                lit(
                    PRODUCTION if audit_store is audit_stores.production else TEST
                ).alias("audit_env"),
                "estado",
                *metric_cols,
                *(
                    lit(count).cast("bigint").alias(name)
                    for name, count in zip(tables, row_counts)
                ),
            )
        )
    return reduce(DataFrame.union, run_dfs)


def _create_state_copy(spark: SparkSession, data_dir: str) -> StoredState:
    initial_df = read_table(spark, data_dir, "prospect_state")
    return StoredState(spark, new_work_dir(spark, "state"), initial_df)


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_few_files(
        read_table(spark, data_dir, "prospect_records"), "record_no"
    )


def _run_sync(
    spark: SparkSession, data_dir: str, environment: str
) -> tuple[StoredState, RecordSyncResult]:
    extractors = build_table_extractors(_read_records(spark, data_dir))
    state_loader = _create_state_copy(spark, data_dir)
    return state_loader, sync_records(
        extractors, state_loader, inputs.create_audits(spark), environment
    )

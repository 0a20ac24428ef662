"""Audit queries across runs, built from the recorded audit calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from dealsync.operators.skew import HotKeys
from dealsync.operators.spreading import repartition_if_few_files
from dealsync.plans import audit_detail, audit_log
from dealsync.plans.field_history import build_field_history
from dealsync.queries import inputs
from dealsync.session import checkpoint, new_work_dir
from dealsync.sources.tables import read_table


def audit_persist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist all runs to new audit tables and return the run table with its block counts."""
    store = inputs.create_audit_store(
        spark, read_table(spark, data_dir, "audit_processes")
    )
    store.persist(
        _read_runs(spark, data_dir), _read_repartitioned_calls(spark, data_dir)
    )
    return store.runs_with_block_counts()


def process_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run's process, adding missing ones to a copy of the registry where allowed."""
    store = inputs.create_audit_store(
        spark, read_table(spark, data_dir, "audit_processes")
    )
    return store.register_processes(_read_runs(spark, data_dir)).select(
        "run_id", "resolution", "known_id", "id_proceso", "new_description"
    )


def audit_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the calls into one entry per message, entity id and changed field."""
    return audit_log.entries(_read_repartitioned_calls(spark, data_dir))


def audit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's final metrics, always including the mandatory ones."""
    calls_df = _read_calls(spark, data_dir)
    return audit_log.metrics(
        _read_runs(spark, data_dir), calls_df, audit_log.find_hot_runs(calls_df)
    )


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's event counts and one-line summary."""
    calls_df = _read_calls(spark, data_dir)
    summaries_df = audit_log.summarize_runs(
        _read_runs(spark, data_dir), calls_df, audit_log.find_hot_runs(calls_df)
    )
    return summaries_df.select("run_id", *audit_log.COUNT_COLUMNS, "resumen")


def audit_run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's final state and whether its detail should be stored."""
    states_df = audit_log.with_run_states(
        _read_runs(spark, data_dir), _read_calls(spark, data_dir)
    )
    return states_df.select("run_id", "estado", "keep_detail")


def audit_detail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each run's audit log as tagged lines, from start to end."""
    return audit_detail.lines(*_load_run_entries(spark, data_dir))


def audit_blocks(
    spark: SparkSession, data_dir: str, block_chars: int = audit_detail.BLOCK_CHARS
) -> DataFrame:
    """Pack the audit detail lines into blocks that fit in a database column."""
    blocks_df = audit_detail.blocks(*_load_run_entries(spark, data_dir), block_chars)
    return blocks_df.withColumn("n_chars", length("detalle"))


def source_error_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a short message for operators for each run with source errors."""
    return audit_log.summarize_source_errors(_read_calls(spark, data_dir))


def entity_audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each entity's inserts, updates and deletes across all runs."""
    return audit_log.summarize_entity_history(
        _read_repartitioned_calls(spark, data_dir)
    )


def audit_field_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every recorded field change, linked to the previous one, and return the written table."""
    history_df = build_field_history(_read_repartitioned_calls(spark, data_dir))
    path = new_work_dir(spark, "fields")
    history_df.write.parquet(path)
    return spark.read.schema(history_df.schema).parquet(path)


def process_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run outcomes per process and day."""
    return audit_log.summarize_daily_health(
        _read_runs(spark, data_dir), _read_calls(spark, data_dir)
    )


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audit_runs")


def _read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audit_calls")


def _read_repartitioned_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_few_files(_read_calls(spark, data_dir), "call_id")


def _load_run_entries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, HotKeys]:
    calls_df = _read_calls(spark, data_dir)
    hot_keys = audit_log.find_hot_runs(calls_df)
    summaries_df = checkpoint(
        audit_log.summarize_runs(_read_runs(spark, data_dir), calls_df, hot_keys)
    )
    return (
        audit_detail.build_run_entries(
            summaries_df, repartition_if_few_files(calls_df, "call_id"), hot_keys
        ),
        hot_keys,
    )

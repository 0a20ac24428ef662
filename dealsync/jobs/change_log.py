"""Write the staging feed's change log, which can be used to reconcile a sync's audit log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, map_from_arrays, transform

from dealsync.functions.expressions import texts
from dealsync.functions.text import legacy_clean
from dealsync.operators.numbering import number_by_position
from dealsync.plans.feed import (
    APPEND,
    NOOP,
    UPDATE,
    count_action,
    compute_staging_changes,
)
from dealsync.schema import LEGACY_COLUMNS
from dealsync.session import run_concurrently
from dealsync.storage.exports import write_json


def write_change_log(staging_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the expected sheet action for each deal version as JSON and return the change log.

    There are three outputs: ``changes`` is the log itself, ``summary`` has counts per action, and
    ``history`` is the log plus each version's data.
    """
    diff_df = compute_staging_changes(staging_df).selectExpr(
        "id",
        "prereserva",
        "expected_action",
        "size(changes) AS n_changes",
        "changes",
        "cells",
    )
    numbered_df = number_by_position(diff_df, col("id"), staging_df, "seq")

    changes_df = numbered_df.select(
        "id", "seq", "prereserva", "expected_action", "n_changes", "changes"
    )
    summary_df = numbered_df.agg(
        count("*").alias("total"),
        *(count_action(a).alias(a) for a in (APPEND, UPDATE, NOOP)),
    )
    data_map = map_from_arrays(
        texts(LEGACY_COLUMNS), transform("cells", lambda c: legacy_clean(c))
    )
    is_repeat = col("expected_action") != APPEND
    history_df = numbered_df.select(
        *changes_df.columns, is_repeat.alias("is_repeat"), data_map.alias("data")
    )
    run_concurrently(
        staging_df.sparkSession,
        lambda: write_json(changes_df, f"{output_dir}/changes"),
        lambda: write_json(summary_df, f"{output_dir}/summary"),
        lambda: write_json(history_df, f"{output_dir}/history"),
    )
    return changes_df

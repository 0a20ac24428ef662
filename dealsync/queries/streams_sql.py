"""DuckDB SQL for the expected output of the streaming jobs once all input is processed."""

from dealsync.queries.audit_sql import with_run_states
from dealsync.queries.branches_sql import (
    BRANCH_HISTORY,
    select_display_values,
    select_latest,
)
from dealsync.queries.cells_sql import comparable, count_if, select_list, legacy_clean
from dealsync.queries.sheet_sql import select_snapshot
from dealsync.queries.sync_sql import INCREMENTAL_SYNC
from dealsync.schema import LEGACY_COLUMNS, SHEET_COLUMNS, SYNC_COLUMNS

STREAM_INCREMENTAL_SYNC = f"""
    SELECT {select_list(SHEET_COLUMNS, comparable)} FROM ({select_snapshot(f"({INCREMENTAL_SYNC})")})"""

STREAM_BRANCH_SYNC = f"""
    SELECT arrival_no, {", ".join(SYNC_COLUMNS)} FROM ({select_display_values(select_latest(BRANCH_HISTORY))})"""

STREAM_STATUS_COUNTS = f"""
    SELECT stage AS estadoavance, count(*) AS n_versions, {count_if("is_current")} AS n_current
    FROM (SELECT {legacy_clean("estadoavance")} AS stage,
                 prereserva IS NOT NULL AND id = max(id) OVER (PARTITION BY prereserva)
                     AS is_current
          FROM staging_operations)
    GROUP BY stage"""

STREAM_LAST_VERSIONS = f"""
    SELECT id, {select_list(LEGACY_COLUMNS, legacy_clean)}
    FROM (FROM staging_operations QUALIFY id = max(id) OVER (PARTITION BY prereserva))"""

STREAM_AUDIT_COUNTS = with_run_states(
    """(SELECT run_id, count(*) AS n_calls, max(called_at) AS last_called_at
        FROM audit_calls GROUP BY run_id)"""
)

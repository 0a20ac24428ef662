"""Reference implementations of the audit queries in DuckDB SQL."""

from dealsync.queries.cells_sql import count_if, normalize_whitespace


def _local_timestamp(timestamp_expr: str) -> str:
    return f"timezone('America/Argentina/Buenos_Aires', {timestamp_expr})"


def _format_local_timestamp(timestamp_expr: str) -> str:
    return f"strftime({_local_timestamp(timestamp_expr)}, '%Y-%m-%d %H:%M:%S')"


_NORMALIZED_CALLS = f"""
    SELECT call_id, run_id, kind, {normalize_whitespace("body")} AS body,
           list_filter(list_transform(coalesce(entries, []), lambda e: {normalize_whitespace("e")}),
                       lambda e: e <> '') AS elements
    FROM audit_calls"""

AUDIT_ENTRIES = f"""
    SELECT call_id, item_no, run_id,
           CASE WHEN kind = 'update' AND item_no > 1 THEN 'CHANGE'
                WHEN kind = 'detail' THEN 'CUSTOM' WHEN kind = 'mark_error' THEN 'ERROR'
                ELSE upper(kind) END AS section,
           entry
    FROM (
        SELECT *, unnest(items) AS entry, generate_subscripts(items, 1)::INT AS item_no
        FROM (
            SELECT call_id, run_id, kind, CASE
                WHEN kind IN ('info', 'warning', 'error', 'mark_error') THEN [body]
                WHEN kind = 'detail' AND body <> '' THEN [body]
                WHEN kind IN ('insert', 'delete') THEN elements
                WHEN kind = 'update' AND body <> '' THEN
                    list_prepend(body || ' (' || len(elements) || ' cambios)',
                                 list_transform(elements, lambda e: '- ' || body || '.' || e))
                END AS items
            FROM ({_NORMALIZED_CALLS})))"""

_RECORDED_METRICS = """
    SELECT run_id, body AS metric, sum(coalesce(amount, 1))::BIGINT AS metric_value
    FROM (
        SELECT *,
               max(call_id) FILTER (kind = 'set_metric') OVER (PARTITION BY run_id, body) AS set_at
        FROM audit_calls SEMI JOIN audit_runs USING (run_id)
        WHERE body IS NOT NULL
          AND (kind = 'add_metric' OR kind = 'set_metric' AND amount IS NOT NULL))
    WHERE set_at IS NULL OR call_id >= set_at
    GROUP BY run_id, body"""

AUDIT_METRICS = f"""
    SELECT run_id, metric, coalesce(replayed.metric_value, 0) AS metric_value,
           replayed.metric_value IS NOT NULL AS recorded
    FROM ({_RECORDED_METRICS}) replayed
    FULL JOIN (
        SELECT run_id, unnest(['extraidos', 'procesados', 'noop', 'inserts', 'updates', 'deletes',
                               'warnings', 'errors']) AS metric
        FROM audit_runs
    ) USING (run_id, metric)"""


def with_run_states(runs_table: str) -> str:
    """Build a query that adds event counts and the final state to each row of ``runs_table``."""
    return f"""
    SELECT * EXCLUDE (last_mark),
           CASE WHEN last_mark = 'mark_error' THEN 'ERROR'
                WHEN last_mark = 'mark_warning' OR last_mark IS NULL AND warnings + errors > 0
                    THEN 'ADVERTENCIA'
                ELSE 'EXITO' END AS estado
    FROM (
        SELECT runs.*, {count_if("section = 'INSERT'")} AS inserts,
               {count_if("section = 'UPDATE'")} AS updates,
               {count_if("section = 'DELETE'")} AS deletes,
               {count_if("section = 'WARNING'")} AS warnings,
               {count_if("section = 'ERROR'")} AS errors
        FROM {runs_table} runs LEFT JOIN ({AUDIT_ENTRIES}) USING (run_id)
        GROUP BY ALL)
    LEFT JOIN (
        SELECT run_id, arg_max(kind, call_id) AS last_mark FROM audit_calls
        WHERE kind IN ('mark_success', 'mark_warning', 'mark_error')
        GROUP BY run_id
    ) USING (run_id)"""


_RUN_SUMMARIES = f"""
    SELECT *, concat_ws(', ', metrics, 'inserts=' || inserts, 'updates=' || updates,
                        'deletes=' || deletes, 'warnings=' || warnings, 'errors=' || errors)
                  AS resumen
    FROM ({with_run_states("audit_runs")})
    LEFT JOIN (
        SELECT run_id, string_agg(metric || '=' || metric_value, ', ' ORDER BY metric) AS metrics
        FROM ({_RECORDED_METRICS})
        GROUP BY run_id
    ) USING (run_id)"""

AUDIT_SUMMARY = f"""
    SELECT run_id, inserts, updates, deletes, warnings, errors, resumen FROM ({_RUN_SUMMARIES})"""

AUDIT_RUN_STATE = f"""
    SELECT run_id, estado,
           estado <> 'EXITO' OR inserts + updates + deletes + warnings + errors > 0 AS keep_detail
    FROM ({with_run_states("audit_runs")})"""

AUDIT_DETAIL_LINES = f"""
    WITH outcomes AS ({_RUN_SUMMARIES}),
    items AS (SELECT * FROM ({AUDIT_ENTRIES}) SEMI JOIN audit_runs USING (run_id)),
    parts(run_id, section, call_id, item_no, line) AS (
        SELECT run_id, 'INICIO', 0, 0, '[INICIO] ' || {_format_local_timestamp("started_at")} FROM outcomes
        UNION ALL
        SELECT run_id, 'RESUMEN', 0, 0, '[RESUMEN] ' || resumen FROM outcomes
        UNION ALL
        SELECT run_id, section, 0, 0, '[' || section || '] '
               || coalesce(string_agg(nullif(entry, ''), ', ' ORDER BY call_id, item_no), '')
        FROM items WHERE section NOT IN ('CHANGE', 'CUSTOM') GROUP BY run_id, section
        UNION ALL
        SELECT run_id, section, call_id, item_no, entry
        FROM items WHERE section IN ('CHANGE', 'CUSTOM')
        UNION ALL
        SELECT run_id, 'FIN', 0, 0,
               '[FIN] ' || estado || ' | ' || coalesce({_format_local_timestamp("ended_at")}, 'N/D')
        FROM outcomes
    )
    SELECT run_id,
           row_number() OVER (PARTITION BY run_id ORDER BY list_position(
               ['INICIO', 'RESUMEN', 'INFO', 'INSERT', 'UPDATE', 'CHANGE', 'DELETE', 'WARNING',
                'ERROR', 'CUSTOM', 'FIN'], section), call_id, item_no) AS line_no,
           line
    FROM parts"""

SOURCE_ERROR_DIGEST = f"""
    SELECT run_id, count(*) AS n_errors,
           array_to_string(list(body ORDER BY call_id)[1:2], ' | ')
           || CASE WHEN count(*) > 2 THEN ' ... (+' || (count(*) - 2) || ' mas)' ELSE '' END
               AS digest
    FROM ({_NORMALIZED_CALLS})
    WHERE kind = 'detail' AND starts_with(body, '[SOURCE_ERROR]')
    GROUP BY run_id"""

ENTITY_AUDIT_HISTORY = f"""
    WITH touches AS (
        SELECT call_id, run_id, kind, unnest(elements) AS entity_id, 0 AS changes
        FROM ({_NORMALIZED_CALLS}) WHERE kind IN ('insert', 'delete')
        UNION ALL
        SELECT call_id, run_id, kind, body, len(elements)
        FROM ({_NORMALIZED_CALLS}) WHERE kind = 'update' AND body <> ''
    )
    SELECT entity_id, {count_if("kind = 'insert'")} AS n_inserts,
           {count_if("kind = 'update'")} AS n_updates,
           {count_if("kind = 'delete'")} AS n_deletes, sum(changes)::BIGINT AS n_changes,
           count(DISTINCT run_id) AS n_runs, arg_max(kind, call_id) AS last_kind,
           arg_max(run_id, call_id) AS last_run_id
    FROM touches
    GROUP BY entity_id"""

PROCESS_DAILY_HEALTH = f"""
    SELECT coalesce(process_name, '') AS process_name, {_local_timestamp("started_at")}::DATE AS run_day,
           count(*) AS n_runs, {count_if("estado = 'EXITO'")} AS n_success,
           {count_if("estado = 'ADVERTENCIA'")} AS n_warning,
           {count_if("estado = 'ERROR'")} AS n_error, sum(inserts)::BIGINT AS inserts,
           sum(updates)::BIGINT AS updates, last(estado ORDER BY started_at, run_id) AS last_estado
    FROM ({with_run_states("audit_runs")})
    GROUP BY 1, 2"""

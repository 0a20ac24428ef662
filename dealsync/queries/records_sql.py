"""DuckDB SQL equivalents of the generic record queries."""

from dealsync.queries.cells_sql import count_if, strip


def _last_value(payload: str, field: str) -> str:
    return f"list_filter({payload}, lambda held: held.field = {field})[-1].val"


def _deduplicate_payload_fields(value_expr: str) -> str:
    """Build one entry per distinct ``payload`` field; ``value_expr`` sees its name as ``label``."""
    fields = "list_filter(list_transform(payload, lambda e: e.field), lambda f: f IS NOT NULL)"
    distinct_fields = (
        f"list_filter({fields}, lambda label, i: list_position({fields}, label) = i)"
    )
    entry = f"{{'field': label, 'val': {value_expr}}}"
    return f"coalesce(list_transform({distinct_fields}, lambda label: {entry}), [])"


RECORD_CLEAN = f"""
    SELECT record_no, source_name, {strip("entity_id")} AS entity_id,
           upper({strip("sucursal_origen")}) AS sucursal_origen,
           {_deduplicate_payload_fields(strip(_last_value("payload", "label")))} AS payload
    FROM prospect_records"""

_STORED = f"""
    SELECT entity_id, {_deduplicate_payload_fields(_last_value("payload", "label"))} AS known FROM prospect_state"""

_OLD_VALUE = strip(_last_value("known", "item.field"))

_PLANNED = f"""
    SELECT *, CASE WHEN known IS NULL THEN 'INSERT' WHEN len(changes) > 0 THEN 'UPDATE'
                   ELSE 'NOOP' END AS sync_action
    FROM (
        SELECT *, list_transform(
            list_filter(payload, lambda item: known IS NOT NULL AND {_OLD_VALUE} <> item.val),
            lambda item: item.field || ': ''' || {_OLD_VALUE} || ''' -> ''' || item.val || ''''
        ) AS changes
        FROM ({RECORD_CLEAN}) LEFT JOIN ({_STORED}) USING (entity_id))"""

RECORD_PLAN = f"SELECT record_no, entity_id, sync_action, changes FROM ({_PLANNED})"

RECORD_SYNC = f"""
    WITH applied AS (
        SELECT entity_id, sync_action, payload FROM ({_PLANNED})
        QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY record_no DESC) = 1
    )
    SELECT entity_id, coalesce(sync_action, 'KEPT') AS sync_action,
           list_sort(CASE sync_action
               WHEN 'INSERT' THEN payload
               WHEN 'UPDATE' THEN list_concat(payload, list_filter(
                   known, lambda item: {_last_value("payload", "item.field")} IS NULL))
               ELSE known END) AS payload
    FROM applied FULL JOIN ({_STORED}) USING (entity_id)"""

RECORD_SYNC_DRY_RUN = f"""
    SELECT unnest(['extraidos', 'procesados', 'inserts', 'updates', 'noop', 'deletes', 'warnings',
                   'errors']) AS metric,
           unnest(counts) AS metric_value, 'ADVERTENCIA' AS run_state
    FROM (SELECT [count(*), count(*), {count_if("sync_action = 'INSERT'")},
                  {count_if("sync_action = 'UPDATE'")}, {count_if("sync_action = 'NOOP'")},
                  0, 1, 0] AS counts
          FROM ({_PLANNED}))"""

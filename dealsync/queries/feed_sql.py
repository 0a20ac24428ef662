"""DuckDB SQL equivalents of the staging feed queries."""

from dealsync.queries.cells_sql import (
    clean,
    comparable,
    count_if,
    parse_day_first_date,
    select_list,
    legacy_clean,
)
from dealsync.queries.feed import REPLAY_REPEATS
from dealsync.queries.sheet_sql import TARGET_SNAPSHOT
from dealsync.schema import LEGACY_COLUMNS, SYNC_COLUMNS

_SOURCE_BY_SYNC_COLUMN = {name: name for name in SYNC_COLUMNS if name in LEGACY_COLUMNS}
_SOURCE_BY_SYNC_COLUMN |= {"nrosucursal": "sucursal", "sucursal_origen": "'TEST'"}
_SYNC_LITERAL_BY_SOURCE = {
    source: f"'{name}'" for name, source in _SOURCE_BY_SYNC_COLUMN.items()
}

STAGED_SYNC_ROWS = f"""
    SELECT id, {select_list(SYNC_COLUMNS, lambda name: _SOURCE_BY_SYNC_COLUMN.get(name, "NULL") + "::VARCHAR")}
    FROM staging_operations"""

STAGING_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {position} AS column_no, count(*) AS n_rows,
           count(cell) AS n_filled, count(DISTINCT cell) AS n_distinct,
           {_SYNC_LITERAL_BY_SOURCE.get(name, "NULL")}::VARCHAR AS sync_column, {name == "id"} AS is_mark
    FROM (SELECT nullif({clean(f"{name}::VARCHAR")}, '') AS cell FROM staging_operations)"""
    for position, name in enumerate(("id", *LEGACY_COLUMNS), 1)
)

INCREMENTAL_EXTRACT = f"""
    SELECT id, max(id) OVER () AS new_mark, * EXCLUDE (id)
    FROM ({STAGED_SYNC_ROWS})
    QUALIFY 2 * id::HUGEINT > min(id::HUGEINT) OVER () + max(id) OVER ()"""

LATEST_STAGING = f"""
    SELECT id, {", ".join(LEGACY_COLUMNS)}, count(*) OVER (PARTITION BY prereserva) AS n_versions
    FROM staging_operations
    WHERE prereserva IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY prereserva)"""

_CLEANED = (
    f"SELECT id, {select_list(LEGACY_COLUMNS, legacy_clean)} FROM staging_operations"
)

_LAGGED_VALUE_STRUCTS = ", ".join(
    f"{{'field': '{name}', 'old_value': lag({name}) OVER deal, 'new_value': {name}}}"
    for name in LEGACY_COLUMNS
)

_COMPARED = f"""
    SELECT *, CASE WHEN is_first THEN 'append' WHEN len(changes) > 0 THEN 'update' ELSE 'noop' END
              AS expected_action
    FROM (
        SELECT *, list_filter(pairs, lambda pair: pair.old_value <> pair.new_value) AS changes
        FROM (
            SELECT *, row_number() OVER deal = 1 AS is_first, [{_LAGGED_VALUE_STRUCTS}] AS pairs
            FROM ({_CLEANED})
            WINDOW deal AS (PARTITION BY prereserva ORDER BY id)))"""

EXPECTED_CHANGES = f"""
    SELECT id, row_number() OVER (ORDER BY id) AS seq, prereserva, expected_action,
           len(changes)::INT AS n_changes, changes
    FROM ({_COMPARED})"""

CHANGE_REPORT = f"""
    SELECT row_number() OVER (ORDER BY prereserva, id, place) AS line_no, prereserva, id, cliente,
           item.field, item.old_value, item.new_value,
           row_number() OVER (PARTITION BY prereserva ORDER BY id, place) = 1 AS starts_group
    FROM (SELECT prereserva, id, cliente, unnest(changes) AS item,
                 generate_subscripts(changes, 1) AS place
          FROM ({_COMPARED}))"""

INSERT_REPORT = f"""
    SELECT prereserva, id, cliente,
           CASE WHEN base <> '' AND anio <> '' THEN base || ' (' || anio || ')'
                ELSE base || anio END AS unit_label
    FROM (SELECT *, concat_ws(' ', nullif(marca, ''), nullif(marcamodelo, '')) AS base
          FROM ({_CLEANED}))
    QUALIFY id = min(id) OVER (PARTITION BY prereserva)"""

STATUS_DISTRIBUTION = f"""
    SELECT estadoavance, count(*) AS n_total, {count_if("is_first")} AS n_new,
           {count_if("NOT is_first")} AS n_repeat,
           {count_if("expected_action = 'update'")} AS n_update,
           {count_if("expected_action = 'noop'")} AS n_noop
    FROM ({_COMPARED})
    GROUP BY estadoavance"""

STATUS_TRANSITIONS = f"""
    WITH pairs AS (
        SELECT prereserva, lag(estadoavance) OVER deal AS from_stage, estadoavance AS to_stage,
               processed - lag(processed) OVER deal AS n_days
        FROM (SELECT *, {parse_day_first_date("fechaproceso")} AS processed FROM ({_CLEANED}))
        WHERE prereserva <> ''
        WINDOW deal AS (PARTITION BY prereserva ORDER BY id)
    )
    SELECT from_stage, to_stage, count(*) AS n_moves, count(DISTINCT prereserva) AS n_deals,
           [from_stage, to_stage] IN (['Asignado', 'Autorizado'], ['Autorizado', 'Facturada'],
               ['Facturada', 'Turno Entrega'], ['Turno Entrega', 'Entregada']) AS is_next_step,
           avg(n_days) AS mean_days
    FROM pairs
    WHERE from_stage <> to_stage
    GROUP BY from_stage, to_stage"""

_COMPARABLE_VALUES = f"[{', '.join(comparable(name) for name in SYNC_COLUMNS)}]"

EXPECTED_VS_SYNCED = f"""
    WITH versions AS (
        SELECT id, prereserva, {_COMPARABLE_VALUES} AS forms
        FROM (SELECT id, {select_list(SYNC_COLUMNS, clean)} FROM ({STAGED_SYNC_ROWS}))
        WHERE prereserva <> ''
    ), shown AS (
        SELECT prereserva, {_COMPARABLE_VALUES} AS forms FROM ({TARGET_SNAPSHOT}) WHERE sucursal_origen = 'TEST'
    ), deals AS (
        SELECT prereserva, count(*) AS n_versions, max(id) AS newest_id,
               count(shown.forms) AS found,
               max(id) FILTER (versions.forms = shown.forms) AS synced_id
        FROM versions LEFT JOIN shown USING (prereserva)
        GROUP BY prereserva
    )
    SELECT prereserva::BIGINT AS prereserva, n_versions, synced_id,
           CASE WHEN found = 0 THEN 'MISSING' WHEN synced_id IS NULL THEN 'DIVERGED'
                WHEN synced_id = newest_id THEN 'CURRENT' ELSE 'BEHIND' END AS sync_state,
           {count_if("expected_action = 'update' AND (synced_id IS NULL OR id > synced_id)")}
               AS pending_updates
    FROM deals JOIN ({_COMPARED}) USING (prereserva)
    GROUP BY ALL"""

FIRST_SEEN_KEYS = """
    SELECT prereserva, row_number() OVER (ORDER BY min(id)) AS key_no, min(id) AS first_id,
           max(id) AS last_id, count(*) - 1 AS n_repeats
    FROM staging_operations
    WHERE prereserva IS NOT NULL
    GROUP BY prereserva"""

CAPPED_REPEATS = f"""
    WITH flagged AS (
        SELECT id, prereserva, id > min(id) OVER (PARTITION BY prereserva) AS is_repeat
        FROM staging_operations
        WHERE prereserva IS NOT NULL
    ), kept AS (
        SELECT * FROM flagged
        QUALIFY NOT is_repeat
             OR row_number() OVER (PARTITION BY is_repeat ORDER BY id) <= {REPLAY_REPEATS}
    )
    SELECT id, row_number() OVER (ORDER BY id) AS seq, prereserva, is_repeat FROM kept"""

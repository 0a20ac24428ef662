"""DuckDB SQL equivalents of the sync queries."""

from dealsync.queries.branches_sql import (
    BRANCH_EXTRACT,
    BRANCH_HISTORY,
    HAS_COMPLETE_KEY,
    IN_SEASON,
    select_display_values,
    select_latest,
    with_clean_keys,
)
from dealsync.queries.cells_sql import (
    clean,
    parse_compact_date,
    comparable,
    count_if,
    select_list,
    normalize_whitespace,
)
from dealsync.queries.feed_sql import STAGED_SYNC_ROWS
from dealsync.queries.inputs import SEASON
from dealsync.queries.sheet_sql import TARGET_SNAPSHOT
from dealsync.schema import SHEET_COLUMNS, SYNC_COLUMNS, USER_COLUMNS

_SYNC_VALUES_ARRAY = f"[{', '.join(SYNC_COLUMNS)}]"
_NORMALIZED_VALUES_ARRAY = f"[{', '.join(comparable(name) for name in SYNC_COLUMNS)}]"
_COLUMN_NAMES_ARRAY = str(list(SYNC_COLUMNS))
_COLUMN_NUMBERS_ARRAY = f"generate_series(1, {len(SYNC_COLUMNS)})"


def _latest_branch_deals_sql(source_sql: str) -> str:
    return f"""
        SELECT *, row_number() OVER (ORDER BY fechaprereserva, prereserva, sucursal_origen) AS place
        FROM ({select_latest(source_sql)})"""


def _build_plan_ctes(latest_deals_sql: str) -> str:
    """Build the CTEs ending in ``planned``: each deal's latest record with its sync action."""
    return f"""
    WITH incoming AS (
        SELECT *, {_SYNC_VALUES_ARRAY} AS new_cells, {_NORMALIZED_VALUES_ARRAY} AS new_forms FROM ({select_display_values(latest_deals_sql)})
    ), existing AS (
        SELECT prereserva, sucursal_origen, sheet_row, {", ".join(USER_COLUMNS)},
               {_SYNC_VALUES_ARRAY} AS old_cells, {_NORMALIZED_VALUES_ARRAY} AS old_forms
        FROM ({TARGET_SNAPSHOT})
    ), compared AS (
        SELECT *, list_filter({_COLUMN_NUMBERS_ARRAY}, lambda i: old_forms[i] <> new_forms[i]) AS changed
        FROM incoming LEFT JOIN existing USING (prereserva, sucursal_origen)
    ), planned AS (
        SELECT *, prereserva || '|' || sucursal_origen AS entity_key,
               CASE WHEN sheet_row IS NULL THEN 'INSERT' WHEN len(changed) > 0 THEN 'UPDATE'
                    ELSE 'NOOP' END AS sync_action
        FROM compared
    )"""


_SEASON_PLAN_CTES = _build_plan_ctes(_latest_branch_deals_sql(BRANCH_EXTRACT))

_UPSERTED_SHEET = f"""
    SELECT sheet_row, {", ".join(SHEET_COLUMNS)} FROM target_sheet
    WHERE sheet_row NOT IN (SELECT sheet_row FROM planned WHERE sync_action = 'UPDATE')
    UNION ALL
    SELECT sheet_row, {", ".join(SHEET_COLUMNS)} FROM planned WHERE sync_action = 'UPDATE'
    UNION ALL
    SELECT (SELECT coalesce(max(sheet_row), 1) FROM target_sheet)
               + row_number() OVER (ORDER BY place),
           {", ".join(SYNC_COLUMNS)}, '', '', ''
    FROM planned WHERE sync_action = 'INSERT'"""

_CHANGED_CELLS = f"""
    SELECT *, {_COLUMN_NAMES_ARRAY}[column_no] AS column_name, old_cells[column_no] AS old_value,
           new_cells[column_no] AS new_value
    FROM (SELECT *, unnest(changed)::INT AS column_no FROM planned)"""

RANGE_SYNC = _SEASON_PLAN_CTES + _UPSERTED_SHEET

RANGE_SYNC_DRY_RUN = f"""{_SEASON_PLAN_CTES}
    SELECT prereserva, sucursal_origen, entity_key, arrival_no, sheet_row, sync_action,
           list_transform(changed, lambda i: {_COLUMN_NAMES_ARRAY}[i]) AS changed_columns
    FROM planned"""

RANGE_SYNC_AUDIT = f"""{_SEASON_PLAN_CTES}, entries(tag, place, column_no, entry) AS (
        SELECT 'INSERT', place, 0, entity_key FROM planned WHERE sync_action = 'INSERT'
        UNION ALL
        SELECT 'UPDATE', place, 0, format('{{}} ({{}} cambios)', entity_key, len(changed))
        FROM planned WHERE sync_action = 'UPDATE'
        UNION ALL
        SELECT 'CHANGE', place, column_no,
               '- ' || entity_key || '.' || column_name
                    || ': ''' || old_value || ''' -> ''' || new_value || ''''
        FROM ({_CHANGED_CELLS})
        UNION ALL
        SELECT 'RESUMEN', 0, 0,
               (SELECT format('deduplicados={{}}, extraidos={{}}, ',
                              count(DISTINCT [prereserva, sucursal_origen]), count(*))
                FROM ({with_clean_keys(BRANCH_EXTRACT)}))
               || format('noop={{}}, inserts={{}}, updates={{}}, deletes=0, warnings=0, errors=0',
                         {count_if("sync_action = 'NOOP'")},
                         {count_if("sync_action = 'INSERT'")},
                         {count_if("sync_action = 'UPDATE'")})
        FROM planned
        UNION ALL
        SELECT 'FIN', 0, 0, 'EXITO'
    )
    SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY place, column_no) AS entry_no,
           {normalize_whitespace("entry")} AS entry
    FROM entries"""

_ALL_TIME_EXTRACT = (
    f"{BRANCH_HISTORY} WHERE fechaprereserva BETWEEN '20000101' AND '20991231'"
)

INITIAL_LOAD = f"""
    SELECT place + 1 AS sheet_row, {", ".join(SYNC_COLUMNS)}, {select_list(USER_COLUMNS, lambda _: "''")}
    FROM ({select_display_values(_latest_branch_deals_sql(_ALL_TIME_EXTRACT))})"""

_LATEST_STAGED_DEALS = f"""
    SELECT *, id AS place FROM ({STAGED_SYNC_ROWS})
    WHERE prereserva IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY prereserva)"""

INCREMENTAL_SYNC = _build_plan_ctes(_LATEST_STAGED_DEALS) + _UPSERTED_SHEET

WRITE_BATCHES = f"""{_SEASON_PLAN_CTES}
    SELECT prereserva, sucursal_origen, sync_action,
           (row_number() OVER sending - 1) // 2000 + 1 AS batch_no,
           ((row_number() OVER sending - 1) % 2000 + 1)::INT AS item_no,
           (count(*) OVER (PARTITION BY sync_action) + 1999) // 2000 AS n_batches
    FROM planned
    WHERE sync_action <> 'NOOP'
    WINDOW sending AS (PARTITION BY sync_action ORDER BY place)"""

BRANCH_ACTION_COUNTS = f"""{_SEASON_PLAN_CTES}
    SELECT sucursal_origen, sync_action, count(*) AS n_deals,
           sum(n_versions)::BIGINT AS n_source_rows, sum(len(changed))::BIGINT AS n_changed_cells
    FROM planned
    GROUP BY sucursal_origen, sync_action"""

SYNC_FIELD_CHANGES = f"""{_SEASON_PLAN_CTES}
    SELECT prereserva, sucursal_origen, sheet_row, column_no, column_name, old_value, new_value
    FROM ({_CHANGED_CELLS})"""

FORMAT_ONLY_DIFFERENCES = f"""
    WITH incoming AS (
        SELECT prereserva, sucursal_origen, {_SYNC_VALUES_ARRAY} AS cells, {_NORMALIZED_VALUES_ARRAY} AS forms
        FROM (SELECT {select_list(SYNC_COLUMNS, clean)} FROM ({select_latest(BRANCH_EXTRACT)}))
    ), existing AS (
        SELECT prereserva, sucursal_origen, {_SYNC_VALUES_ARRAY} AS cells, {_NORMALIZED_VALUES_ARRAY} AS forms
        FROM ({TARGET_SNAPSHOT})
    ), pairs AS (
        SELECT sucursal_origen, unnest({_COLUMN_NAMES_ARRAY}) AS column_name,
               unnest(incoming.cells) = unnest(existing.cells) AS same_text,
               unnest(incoming.forms) = unnest(existing.forms) AS same_form
        FROM incoming JOIN existing USING (prereserva, sucursal_origen)
    )
    SELECT sucursal_origen, column_name, {count_if("same_text")} AS n_same,
           {count_if("same_form AND NOT same_text")} AS n_format_only,
           {count_if("NOT same_form")} AS n_changed
    FROM pairs
    GROUP BY sucursal_origen, column_name"""

TARGET_ONLY_ROWS = f"""
    SELECT prereserva, sucursal_origen, sheet_row,
           CASE WHEN sucursal_origen NOT IN (SELECT {clean("sucursal_origen")} FROM branch_sources)
                    THEN 'UNKNOWN_BRANCH'
                WHEN is_known THEN 'OUT_OF_RANGE' ELSE 'GONE' END AS reason,
           primer_contacto || segundo_contacto || vendido <> '' AS has_notes
    FROM ({TARGET_SNAPSHOT})
    ANTI JOIN ({with_clean_keys(BRANCH_EXTRACT)}) USING (prereserva, sucursal_origen)
    LEFT JOIN (SELECT DISTINCT prereserva, sucursal_origen, true AS is_known
               FROM ({with_clean_keys(BRANCH_HISTORY)})) USING (prereserva, sucursal_origen)"""

SHEET_DEAL_LOOKUP = f"""
    SELECT sheet_row, {", ".join(SHEET_COLUMNS)} FROM target_sheet
    WHERE [{clean("prereserva")}, {clean("sucursal_origen")}] IN (
        SELECT [prereserva, sucursal_origen] FROM ({with_clean_keys(BRANCH_HISTORY)})
        WHERE fechaprereserva = '{SEASON.end}' AND {HAS_COMPLETE_KEY})"""

_EXCLUDED_ROWS = f"""
    SELECT * EXCLUDE (raw_date) REPLACE (raw_date AS fechaprereserva),
           {comparable("fechaprereserva")} AS day
    FROM (SELECT * REPLACE ({clean("fechaprereserva")} AS fechaprereserva),
                 fechaprereserva AS raw_date
          FROM ({with_clean_keys(f"{BRANCH_HISTORY} WHERE ({IN_SEASON}) IS NOT TRUE")}))
    WHERE {HAS_COMPLETE_KEY}"""

_LATEST_MISSED_DEALS = f"""
    SELECT *, count(*) OVER deal AS n_missed, fechaprereserva AS raw_date
    FROM (SELECT *, CASE WHEN day = '' THEN 'NO_DATE'
                         WHEN ({parse_compact_date("day")}) IS NULL THEN 'UNREADABLE'
                         WHEN day BETWEEN '{SEASON.start}' AND '{SEASON.end}' THEN 'OTHER_SPELLING'
                    END AS reason
          FROM ({_EXCLUDED_ROWS}))
    WHERE reason IS NOT NULL
    WINDOW deal AS (PARTITION BY prereserva, sucursal_origen)
    QUALIFY row_number() OVER (deal ORDER BY arrival_no DESC) = 1"""

RANGE_MISSED_DEALS = f"""{_build_plan_ctes(_LATEST_MISSED_DEALS)}
    SELECT prereserva, sucursal_origen, n_missed, arrival_no, raw_date AS fechaprereserva, reason,
           [prereserva, sucursal_origen] IN (
               SELECT [prereserva, sucursal_origen] FROM ({with_clean_keys(BRANCH_EXTRACT)})
           ) AS in_extract,
           sheet_row,
           CASE sync_action WHEN 'INSERT' THEN 'MISSING' WHEN 'UPDATE' THEN 'DIFFERS' ELSE 'SAME'
           END AS target_state
    FROM planned"""

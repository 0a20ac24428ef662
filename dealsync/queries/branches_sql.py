"""Reference implementations of the branch queries in DuckDB SQL."""

from dealsync.queries.cells_sql import (
    clean,
    parse_compact_date,
    comparable,
    count_if,
    displayed,
    select_list,
    parse_integer_amount,
)
from dealsync.queries.inputs import SEASON
from dealsync.schema import DATE_COLUMNS, DEAL_KEY_COLUMNS, SYNC_COLUMNS, VIEW_COLUMNS

IN_SEASON = f"fechaprereserva BETWEEN '{SEASON.start}' AND '{SEASON.end}'"
HAS_COMPLETE_KEY = "prereserva <> '' AND sucursal_origen <> ''"

BRANCH_HISTORY = f"""
    SELECT arrival_no, source_db, host_group, {", ".join(SYNC_COLUMNS)}
    FROM (SELECT *, NULL::VARCHAR AS nrosucursal FROM branch_operations)
    JOIN branch_sources USING (source_db)"""

BRANCH_EXTRACT = f"{BRANCH_HISTORY} WHERE {IN_SEASON}"

CHRONOLOGICAL_EXTRACT = f"""
    SELECT row_number() OVER (
               ORDER BY fechaprereserva, prereserva NULLS LAST, sucursal_origen, arrival_no) AS seq,
           fechaprereserva, prereserva, sucursal_origen, arrival_no
    FROM ({BRANCH_EXTRACT})"""


def with_clean_keys(subquery: str) -> str:
    return (
        f"SELECT * REPLACE ({select_list(DEAL_KEY_COLUMNS, clean)}) FROM ({subquery})"
    )


def select_latest(subquery: str) -> str:
    return f"""
        SELECT *, count(*) OVER (PARTITION BY prereserva, sucursal_origen) AS n_versions
        FROM ({with_clean_keys(subquery)})
        WHERE {HAS_COMPLETE_KEY}
        QUALIFY row_number() OVER (
            PARTITION BY prereserva, sucursal_origen
            ORDER BY fechaprereserva DESC NULLS FIRST, arrival_no DESC) = 1"""


def select_display_values(subquery: str) -> str:
    return f"""
        SELECT * REPLACE ({select_list(SYNC_COLUMNS, displayed)})
        FROM (SELECT * REPLACE ({select_list(SYNC_COLUMNS, clean)}) FROM ({subquery}))"""


SOURCE_SUMMARY = f"""
    WITH counts AS (
        SELECT source_db, count(*) AS n, {count_if(f"NOT ({HAS_COMPLETE_KEY})")} AS n_keyless,
               count(DISTINCT prereserva) FILTER ({HAS_COMPLETE_KEY}) AS n_deals
        FROM ({with_clean_keys(BRANCH_EXTRACT)})
        GROUP BY source_db
    ), sources AS (
        SELECT source_db, sucursal_origen, host_group, coalesce(n, 0) AS extracted,
               coalesce(n_keyless, 0) AS keyless, coalesce(n_deals, 0) AS deals
        FROM branch_sources LEFT JOIN counts USING (source_db)
    ), hosts AS (
        SELECT host_group, sum(extracted)::BIGINT AS host_extracted,
               string_agg(sucursal_origen, ',' ORDER BY sucursal_origen) AS host_branches
        FROM sources GROUP BY host_group
    )
    SELECT sources.*, extracted - keyless - deals AS duplicates, host_branches, host_extracted
    FROM sources JOIN hosts USING (host_group)"""

LATEST_OPERATIONS = f"""
    SELECT arrival_no, sucursal_origen, {", ".join(VIEW_COLUMNS)}, n_versions
    FROM ({select_latest(BRANCH_HISTORY)})"""

_CLEANED = f"SELECT arrival_no, source_db, {select_list(VIEW_COLUMNS, clean)} FROM branch_operations"

CLEAN_CELLS = f"SELECT * EXCLUDE (source_db) FROM ({_CLEANED})"

NORMALIZE_PRICES = f"SELECT arrival_no, {parse_integer_amount('precioventa')} AS price FROM ({_CLEANED})"

CANONICAL_DATES = (
    f"SELECT arrival_no, {select_list(DATE_COLUMNS, comparable)} FROM ({_CLEANED})"
)

DISPLAY_ROWS = f"SELECT * EXCLUDE (source_db, host_group) FROM ({select_display_values(BRANCH_HISTORY)})"

INVALID_DATE_WARNINGS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {name} AS bad_value, count(*) AS n_rows,
           min(arrival_no) AS first_arrival_no
    FROM (SELECT arrival_no, {select_list([name], clean)} FROM branch_operations)
    WHERE regexp_full_match({name}, '[0-9]{{8}}') AND ({parse_compact_date(name)}) IS NULL
    GROUP BY {name}""" for name in DATE_COLUMNS)

_PATTERN_CONDITIONS = {
    "prereserva": "regexp_full_match(cell, '[0-9.-]{5,20}')",
    "rubro": "regexp_full_match(cell, '[0-9]{1,4}')",
    "precioventa": "regexp_full_match(cell, '[0-9.,]+') AND regexp_matches(cell, '[.,]')",
    "cuitcuil": "regexp_full_match(replace(cell, ' ', ''), '[0-9]{2}-?[0-9]{8}-?[0-9]')",
    "email": "contains(cell, '@') AND contains(string_split(cell, '@')[-1], '.')",
    "telefono": "length(regexp_replace(cell, '[^0-9]', '', 'g')) BETWEEN 8 AND 18",
    "codigounidad": "regexp_full_match(cell, '[0-9.-]{1,15}')",
    "anio": "regexp_full_match(cell, '[0-9.-]{1,15}')",
    "vin": "regexp_full_match(replace(cell, ' ', ''), '[A-Za-z0-9]{10,20}')",
    "patente": "regexp_full_match(replace(cell, ' ', ''), '[A-Za-z0-9]{6,8}')",
}

SOURCE_VALUE_PATTERNS = " UNION ALL ".join(f"""
    SELECT source_db, '{name}' AS column_name, {count_if("cell = ''")} AS n_empty,
           {count_if(condition)} AS n_match, {count_if(f"cell <> '' AND NOT ({condition})")} AS n_other,
           coalesce(avg(({condition})::INT) FILTER (cell <> ''), 0) AS match_share
    FROM (SELECT source_db, {clean(name)} AS cell FROM branch_operations)
    GROUP BY source_db""" for name, condition in _PATTERN_CONDITIONS.items())

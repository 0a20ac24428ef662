"""DuckDB SQL equivalents of the sheet queries."""

from dealsync.queries.branches_sql import HAS_COMPLETE_KEY
from dealsync.queries.cells_sql import (
    clean,
    comparable,
    count_if,
    select_list,
    parse_iso_date,
    parse_date,
)
from dealsync.schema import SHEET_COLUMNS, SYNC_COLUMNS, USER_COLUMNS

_CLEANED = f"SELECT sheet_row, {select_list(SHEET_COLUMNS, clean)} FROM target_sheet"


def select_snapshot(relation: str) -> str:
    return f"""
        SELECT * FROM (SELECT sheet_row, {select_list(SHEET_COLUMNS, clean)} FROM {relation})
        WHERE {HAS_COMPLETE_KEY}
        QUALIFY sheet_row = max(sheet_row) OVER (PARTITION BY prereserva, sucursal_origen)"""


def _is_date_or_empty(name: str) -> str:
    day_first_date = parse_date(name, r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y")
    return f"({name} = '' OR coalesce({day_first_date}, {parse_iso_date(name)}) IS NOT NULL)"


TARGET_SNAPSHOT = select_snapshot("target_sheet")

_HAS_LOST_NOTE = " OR ".join(
    f"hidden.{name} NOT IN ('', kept.{name})" for name in USER_COLUMNS
)

TARGET_DUPLICATE_KEYS = f"""
    SELECT prereserva, sucursal_origen, kept.sheet_row AS kept_row,
           min(hidden.sheet_row) AS first_row, count(*) AS n_hidden,
           {count_if(_HAS_LOST_NOTE)} AS n_hidden_notes
    FROM ({TARGET_SNAPSHOT}) kept JOIN ({_CLEANED}) hidden USING (prereserva, sucursal_origen)
    WHERE hidden.sheet_row < kept.sheet_row
    GROUP BY ALL"""

COMPARISON_VALUES = (
    f"SELECT sheet_row, {select_list(SYNC_COLUMNS, comparable)} FROM ({_CLEANED})"
)

_VALIDATION_FLAGS = f"""
    {_is_date_or_empty("primer_contacto")} AS first_contact_ok,
    {_is_date_or_empty("segundo_contacto")} AS second_contact_ok,
    vendido IN ('', 'Vendido', 'No vendido', 'Pendiente') AS status_ok,
    CASE WHEN upper(vendido) IN ('VENDIDO', 'NO VENDIDO', 'PENDIENTE') THEN upper(vendido) END
        AS status_class"""

FOLLOW_UP_CHECK = f"SELECT sheet_row, {_VALIDATION_FLAGS} FROM ({_CLEANED})"

FOLLOW_UP_SUMMARY = f"""
    SELECT sucursal_origen, vendedor, count(*) AS n_deals,
           {count_if("status_class = 'VENDIDO'")} AS n_sold,
           {count_if("status_class = 'NO VENDIDO'")} AS n_not_sold,
           {count_if("status_class = 'PENDIENTE'")} AS n_pending,
           {count_if("primer_contacto || segundo_contacto || vendido = ''")} AS n_untouched,
           {count_if("NOT (first_contact_ok AND second_contact_ok AND status_ok)")} AS n_flagged,
           n_sold / nullif(n_sold + n_not_sold, 0) AS sold_share
    FROM (SELECT *, {_VALIDATION_FLAGS} FROM ({TARGET_SNAPSHOT}))
    GROUP BY sucursal_origen, vendedor"""

VISIBLE_EXPORT = f"""
    SELECT * FROM ({_CLEANED}) AS export(
        sheet_row, tipo_de_venta, fecha_de_entrega, prereserva, rubro, precioventa,
        cliente_razon_social, cuit_cuil, email, telefono, domicilio, localidad, provincia,
        codigounidad, marca, modelo, marcamodelo, ano, color, vin, patente, vendedor, nrosucursal,
        fechaprereserva, fechaventa, primer_contacto, segundo_contacto, vendido_no_vendido)"""

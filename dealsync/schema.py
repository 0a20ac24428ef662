"""Column names and table schemas shared by all jobs."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

# The 27 columns of the follow-up sheet, in order, mapped to their display headers.
# Note that the branch is displayed as "Marca", and the model line (marca) as "Modelo".
DISPLAY_NAMES = {
    "tipoventa": "Tipo de Venta",
    "fechaentrega": "Fecha de Entrega",
    "prereserva": "Prereserva",
    "rubro": "Rubro",
    "precioventa": "PrecioVenta",
    "clienterazonsocial": "Cliente - Razón Social",
    "cuitcuil": "CUIT - CUIL",
    "email": "Email",
    "telefono": "Telefono",
    "domicilio": "Domicilio",
    "localidad": "Localidad",
    "provincia": "Provincia",
    "codigounidad": "CodigoUnidad",
    "sucursal_origen": "Marca",
    "marca": "Modelo",
    "marcamodelo": "MarcaModelo",
    "anio": "Año",
    "color": "Color",
    "vin": "Vin",
    "patente": "Patente",
    "vendedor": "Vendedor",
    "nrosucursal": "NroSucursal",
    "fechaprereserva": "FechaPrereserva",
    "fechaventa": "FechaVenta",
    "primer_contacto": "Primer contacto",
    "segundo_contacto": "Segundo contacto",
    "vendido": "Vendido / No vendido",
}
SHEET_COLUMNS = tuple(DISPLAY_NAMES)

# User columns are edited manually; the sync manages all other columns.
USER_COLUMNS = ("primer_contacto", "segundo_contacto", "vendido")
SYNC_COLUMNS = tuple(name for name in SHEET_COLUMNS if name not in USER_COLUMNS)

# Branch views don't include the branch or outlet columns.
VIEW_COLUMNS = tuple(
    name for name in SYNC_COLUMNS if name not in ("sucursal_origen", "nrosucursal")
)

DATE_COLUMNS = ("fechaentrega", "fechaprereserva", "fechaventa")

# Deal numbers aren't unique across branches, so the composite key includes the branch.
DEAL_KEY_COLUMNS = ("prereserva", "sucursal_origen")

# Version column: when a read returns several versions of a row, the highest value is current.
WRITE_NO_COLUMN = "write_no"

# The columns of legacy exports, history files and the staging table, in order.
LEGACY_COLUMNS = (
    "prereserva",
    "rubro",
    "precioventa",
    "cliente",
    "cuitcliente",
    "email",
    "telefono",
    "domicilio",
    "localidad",
    "provincia",
    "codigounidad",
    "marca",
    "marcamodelo",
    "anio",
    "color",
    "vin",
    "patente",
    "vendedor",
    "sucursal",
    "origen",
    "estado",
    "estadoavance",
    "fechaprereserva",
    "fechaventa",
    "fechaentrega",
    "fechapatentamiento",
    "fechaproceso",
)

# The numeric columns of the staging table; all other columns are strings.
STAGING_NUMERIC_TYPES = {
    "prereserva": "bigint",
    "rubro": "int",
    "telefono": "bigint",
    "codigounidad": "bigint",
    "anio": "int",
    "sucursal": "int",
    "origen": "int",
}

PAYLOAD_TYPE = "array<struct<field:string,val:string>>"


class SchemaError(ValueError):
    """Raised when a table's required columns are missing or in the wrong positions."""


def build_ddl(columns: Iterable[str], types: Mapping[str, str] | None = None) -> str:
    """Build a DDL schema string. Columns not listed in ``types`` default to string."""
    return ", ".join(f"{name} {(types or {}).get(name, 'string')}" for name in columns)


def require_columns(df: DataFrame, columns: Iterable[str], table_label: str) -> None:
    """Raise ``SchemaError`` if ``df`` is missing any of ``columns`` (case-insensitive)."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise SchemaError(f"{table_label} lacks the columns {', '.join(missing)}")


VIEW_SCHEMA = f"arrival_no bigint, {build_ddl(VIEW_COLUMNS)}"
SHEET_SCHEMA = f"sheet_row bigint, {build_ddl(SHEET_COLUMNS)}"
STAGING_SCHEMA = f"id bigint, {build_ddl(LEGACY_COLUMNS, STAGING_NUMERIC_TYPES)}"

# Schemas of the input tables, each stored in the data directory as <name>.parquet.
INPUT_SCHEMAS = {
    "branch_sources": "source_db string, sucursal_origen string, host_group int, view_name string",
    "branch_operations": f"source_db string, {VIEW_SCHEMA}",
    "target_sheet": SHEET_SCHEMA,
    "sheet_headers": "read_id bigint, cells array<string>",
    "grid_sheets": "sheet_id bigint, start_date string, end_date string",
    "grid_rows": "sheet_id bigint, sheet_row bigint, cells array<string>",
    "staging_operations": STAGING_SCHEMA,
    "legacy_files": "file_name string, folder string, modified_at timestamp, content binary",
    "workbook_rows": "file_name string, row_no bigint, cells array<string>",
    "prospect_records": (
        "record_no bigint, source_name string, entity_id string, sucursal_origen string, "
        f"payload {PAYLOAD_TYPE}"
    ),
    "prospect_state": f"entity_id string, payload {PAYLOAD_TYPE}",
    "audit_processes": "id_proceso bigint, nombre_proceso string, descripcion_proceso string",
    "audit_runs": (
        "run_id bigint, id_proceso bigint, process_name string, process_description string, "
        "create_if_missing boolean, started_at timestamp, ended_at timestamp"
    ),
    "audit_calls": (
        "call_id bigint, run_id bigint, called_at timestamp, kind string, body string, "
        "amount bigint, entries array<string>"
    ),
}

"""End-to-end tests for the sync jobs: options, reruns, failure handling and audit logging."""

from collections import Counter
from datetime import datetime
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest

from dealsync.functions.dates import BUSINESS_TIMEZONE
from dealsync.jobs.incremental_sync import run_incremental_sync
from dealsync.jobs.publish import write_batches
from dealsync.jobs.range_sync import summarize_by_source, sync_range
from dealsync.jobs.sheet_sync import DATE_WARNINGS, SyncOptions
from dealsync.plans.sheet import SheetSize, compute_sheet_size
from dealsync.queries.sync import scheduled_sync
from dealsync.schema import (
    INPUT_SCHEMAS,
    SHEET_COLUMNS,
    SHEET_SCHEMA,
    VIEW_SCHEMA,
    SchemaError,
)
from dealsync.sources.branches import (
    BranchSource,
    DateRange,
    make_parquet_view_reader,
    make_jdbc_view_reader,
    load_catalog,
)
from dealsync.storage.audit_store import AuditStore
from dealsync.storage.lease import AlreadyRunningError
from dealsync.storage.target import HighWaterMark, SheetTarget
from tests.plain import sync as plain
from tests.result_types import run_with_type_check
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    frame,
    read_json_lines,
    table_rows,
)

SOURCES = [
    BranchSource("db_a", "NORTE", 1, "v"),
    BranchSource("db_b", "SUR", 2, "v"),
    BranchSource("db_c", "ESTE", 2, "v"),
]
JANUARY_OPTIONS = SyncOptions("20260101", "20260131")


def make_deal(deal_number, deal_date="20260110", **fields):
    return {"prereserva": deal_number, "fechaprereserva": deal_date, **fields}


VIEWS = {
    "db_a": [
        make_deal("1", color="rojo"),
        make_deal("1 ", "20260111", color="azul"),
        make_deal("2", precioventa="1,000.00", codigounidad="007"),
        make_deal("3", fechaventa="20260230"),
        make_deal(None),
        make_deal("4", "20260201"),
    ],
    "db_b": [make_deal("1", "20260105")],
    "db_c": [make_deal("9", "20260120")],
}
SHEET = [
    make_deal(
        "1", "11/01/2026", sheet_row=2, sucursal_origen="NORTE", vendido="hidden"
    ),
    make_deal(
        "1", "11/01/2026", sheet_row=3, sucursal_origen="NORTE", vendido=" Vendido"
    ),
    make_deal(
        "2",
        sheet_row=7,
        sucursal_origen="NORTE",
        precioventa="$ 1.000",
        codigounidad="7",
    ),
]


@pytest.fixture
def views(spark, tmp_path):
    for database, rows in VIEWS.items():
        (tmp_path / database).mkdir()
        numbered_rows = [{"arrival_no": i, **row} for i, row in enumerate(rows)]
        pq.write_table(
            make_arrow_table(numbered_rows, VIEW_SCHEMA), tmp_path / database / "v"
        )
    return make_parquet_view_reader(spark, str(tmp_path))


@pytest.fixture
def target(spark, tmp_path):
    return SheetTarget(spark, f"{tmp_path}/target", frame(spark, SHEET, SHEET_SCHEMA))


@pytest.fixture
def audit(spark, tmp_path):
    return AuditStore(spark, f"{tmp_path}/audit")


@pytest.fixture
def mark(spark, tmp_path):
    return HighWaterMark(spark, f"{tmp_path}/mark")


def get_run_statuses(audit):
    return [run.estado for run in audit.runs().orderBy("id_ejecucion").collect()]


def get_detail_lines(audit, execution_id):
    blocks_df = (
        audit.blocks().where(f"id_ejecucion = {execution_id}").orderBy("orden_bloque")
    )
    return [line for block in blocks_df.collect() for line in block.detalle.split("\n")]


def test_range_sync_is_audited_and_idempotent(views, target, audit, caplog):
    sync_range(SOURCES, views, target, audit, JANUARY_OPTIONS)
    first_run_df = target.read()
    assert_same_rows(
        first_run_df.select(
            "sheet_row", "prereserva", "sucursal_origen", "color", "vendido"
        ),
        [
            (2, "1", "NORTE", None, "hidden"),
            (3, "1", "NORTE", "azul", "Vendido"),
            (7, "2", "NORTE", None, None),
            (8, "1", "SUR", "", ""),
            (9, "3", "NORTE", "", ""),
            (10, "9", "ESTE", "", ""),
        ],
    )
    assert target.size() == compute_sheet_size(first_run_df) == SheetSize(6, 10, 1)
    for warning in (
        "skipped 1 source rows",
        "1 sheet rows are hidden",
        "such as 20260230",
    ):
        assert warning in caplog.text
    assert_same_rows(target.store.read(DATE_WARNINGS), [("fechaventa", "20260230", 1)])
    first_line, *body_lines, last_line = get_detail_lines(audit, 1)
    assert first_line.startswith("[INICIO] 20") and last_line.startswith(
        "[FIN] EXITO | 20"
    )
    assert body_lines == [
        "[RESUMEN] deduplicados=6, extraidos=7, noop=1, inserts=3, updates=1, deletes=0, "
        "warnings=0, errors=0",
        "[INFO] Range sync",
        "[INSERT] 1|SUR, 3|NORTE, 9|ESTE",
        "[UPDATE] 1|NORTE (1 cambios)",
        "- 1|NORTE.color: '' -> 'azul'",
        "[RANGO_CARGA] campo=fechaprereserva desde=20260101 hasta=20260131 origen=PARAMETROS",
        "[SOURCE_START] host_group=1 sucursales=NORTE databases=db_a",
        "[SOURCE_START] host_group=2 sucursales=SUR,ESTE databases=db_b,db_c",
        "[SOURCE_SUMMARY] host_group=1 sucursal=NORTE database=db_a extraidos=5",
        "[SOURCE_SUMMARY] host_group=2 sucursal=SUR database=db_b extraidos=1",
        "[SOURCE_SUMMARY] host_group=2 sucursal=ESTE database=db_c extraidos=1",
    ]

    rerun_result = sync_range(SOURCES, views, target, audit, JANUARY_OPTIONS)
    assert rerun_result.plan.count("NOOP") == 5
    assert_same_rows(target.read(), first_run_df)
    assert get_run_statuses(audit) == ["EXITO", "EXITO"]
    assert get_detail_lines(audit, 2) == []
    assert audit.processes().count() == 1


@pytest.mark.usefixtures("as_if_large")
def test_dry_run_writes_only_audit_and_plan_can_be_exported_in_batches(
    views, target, audit, tmp_path
):
    options = SyncOptions("20260101", "20260131", dry_run=True)
    plan = sync_range(SOURCES, views, target, audit, options).plan
    assert not target.store.holds(target.table)
    assert "[INSERT] 1|SUR, 3|NORTE, 9|ESTE" in get_detail_lines(audit, 1)

    with pytest.raises(ValueError, match="at least one row"):
        write_batches(plan, f"{tmp_path}/batches", 0)
    write_batches(plan, f"{tmp_path}/batches", 2)
    batches = read_json_lines(tmp_path / "batches")
    assert [
        (b["sync_action"], [row["sheet_row"] for row in b["rows"]]) for b in batches
    ] == [
        ("UPDATE", [3]),
        ("INSERT", [8, 9]),
        ("INSERT", [10]),
    ]
    assert list(batches[0]["rows"][0]) == ["item_no", "sheet_row", *SHEET_COLUMNS]


def test_source_read_failure_is_isolated_to_its_host_group(
    spark, views, target, audit, tmp_path
):
    # Leave the Parquet footer intact so the corruption only surfaces when tasks read the rows.
    corrupted_bytes = bytearray((tmp_path / "db_c/v").read_bytes())
    corrupted_bytes[4:40] = bytes(36)
    (tmp_path / "db_c/v").write_bytes(corrupted_bytes)

    result = sync_range(SOURCES, views, target, audit, JANUARY_OPTIONS)
    assert_same_rows(
        summarize_by_source(spark, SOURCES, result),
        [
            ("db_a", 1, "OK", 5, 1, 1, 1, "ADVERTENCIA"),
            ("db_b", 2, "FAILED", 0, 0, 0, 0, "ADVERTENCIA"),
            ("db_c", 2, "FAILED", 0, 0, 0, 0, "ADVERTENCIA"),
        ],
    )
    assert target.read().count() == 4
    lines = get_detail_lines(audit, 1)
    tag_counts = Counter(line.split()[0] for line in lines)
    assert tag_counts["[SOURCE_SUMMARY]"] == tag_counts["[SOURCE_ERROR]"] == 1
    warning = "[WARNING] [SOURCE_ERROR] host_group=2 sucursales=SUR,ESTE"
    assert any(line.startswith(warning) for line in lines)


def test_run_reports_error_when_no_source_is_readable(spark, target, audit):
    failing_reader = make_jdbc_view_reader(
        spark, dict.fromkeys([1, 2], {"url": "jdbc:unknown:"})
    )
    for sources in (SOURCES, []):
        assert (
            sync_range(
                sources, failing_reader, target, audit, JANUARY_OPTIONS
            ).report.state
            == "ERROR"
        )
    assert get_run_statuses(audit) == ["ERROR", "ERROR"]
    assert not target.store.holds(target.table)


def test_sheet_schema_error_is_audited_and_prevents_write(
    spark, views, audit, tmp_path
):
    invalid_df = frame(spark, SHEET, SHEET_SCHEMA).drop("vin")
    with pytest.raises(SchemaError):
        sync_range(
            SOURCES,
            views,
            SheetTarget(spark, f"{tmp_path}/t", invalid_df),
            audit,
            JANUARY_OPTIONS,
        )
    assert get_run_statuses(audit) == ["ERROR"]
    assert any("SchemaError" in line for line in get_detail_lines(audit, 1))
    assert not (tmp_path / "t/sheet").exists()


def test_rejects_concurrent_run_on_same_target(spark, views, target, audit, tmp_path):
    with SheetTarget(spark, f"{tmp_path}/target").exclusively(), pytest.raises(
        AlreadyRunningError
    ):
        sync_range(SOURCES, views, target, audit, JANUARY_OPTIONS)


@pytest.mark.parametrize(
    "options",
    [
        SyncOptions("20260230", "20260301"),
        SyncOptions("2026-01-01", "20260301"),
        SyncOptions("", "20260301"),
        SyncOptions("20260302", "20260301"),
        SyncOptions(end_date="20260301"),
        SyncOptions(reset_mark=True),
    ],
)
def test_rejects_invalid_options(views, target, audit, options):
    with pytest.raises(ValueError):
        sync_range(SOURCES, views, target, audit, options)


def test_dates_default_to_today():
    days = [f"{datetime.now(ZoneInfo(BUSINESS_TIMEZONE)):%Y%m%d}"]
    ranges = DateRange.until_today(), DateRange.until_today("20200101")
    days.append(f"{datetime.now(ZoneInfo(BUSINESS_TIMEZONE)):%Y%m%d}")
    assert {ranges[0].start, ranges[0].end, ranges[1].end} <= set(days)


def test_scheduled_runs_upsert_into_previous_output(spark, odd_dir):
    days = ["20260427", "20260429"]
    sheet = table_rows(odd_dir, "target_sheet")
    expected = []
    tables = table_rows(odd_dir, "branch_operations"), table_rows(
        odd_dir, "branch_sources"
    )
    for start, end in ((start, day) for day in days for start in (day, "20260101")):
        rows = plain.extract_branch_rows(*tables, start, end)
        sheet, actions = plain.upsert(sheet, plain.latest_branch_deals(rows))
        counts = actions["inserts"], actions["updates"], actions["noops"]
        expected.append((len(expected) + 1, start, end, len(rows), *counts, len(sheet)))
    assert_same_rows(
        run_with_type_check(scheduled_sync, spark, odd_dir, days), expected
    )


def create_staging_df(spark, n_rows):
    versions = [(10, 1, "rojo"), (20, 2, "gris"), (30, 1, "azul"), (40, None, "")]
    return frame(
        spark, versions[:n_rows], "id_interno bigint, Prereserva bigint, Color string"
    )


def test_high_water_mark_advances_only_after_sheet_write(
    spark, target, mark, audit, monkeypatch
):
    def run_sync(n_rows, **options):
        result = run_incremental_sync(
            create_staging_df(spark, n_rows),
            target,
            mark,
            audit,
            SyncOptions(**options),
        )
        n_changes = result.plan.count("INSERT", "UPDATE") if result.plan else 0
        return result.mark_used, result.extracted, n_changes, mark.read()

    def fail_write(*_):
        raise InterruptedError

    assert run_sync(1) == (0, 1, 1, 10)
    assert run_sync(4, dry_run=True, reset_mark=True) == (0, 4, 2, 10)
    for failing_sink in (target, mark):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(failing_sink, "write", fail_write)
            run_sync(4)
    assert run_sync(4) == (10, 3, 0, 40)
    assert run_sync(4) == (40, 0, 0, 40)
    assert run_sync(4, reset_mark=True) == (0, 4, 0, 40)

    staged_deals_df = target.read().where("sucursal_origen = 'TEST'")
    assert_same_rows(
        staged_deals_df.select("sheet_row", "color"), [(8, "azul"), (9, "gris")]
    )
    assert get_run_statuses(audit) == ["EXITO"] * 2 + ["ERROR"] * 2 + ["EXITO"] * 3


def test_incremental_sync_requires_id_column_and_rejects_dates(
    spark, target, mark, audit
):
    with pytest.raises(ValueError, match="no dates"):
        run_incremental_sync(
            create_staging_df(spark, 4), target, mark, audit, JANUARY_OPTIONS
        )
    with pytest.raises(SchemaError, match="id_interno"):
        run_incremental_sync(
            create_staging_df(spark, 4).drop("id_interno"), target, mark, audit
        )
    assert get_run_statuses(audit) == ["ERROR"]


def test_catalog_is_limited_by_byte_size_not_row_count(spark):
    rows = [(f"db{i}", "SUR", 1, "v") for i in range(5_000)]
    catalog_df = frame(spark, rows, INPUT_SCHEMAS["branch_sources"])
    assert len(load_catalog(catalog_df)) == 5_000
    with pytest.raises(ValueError, match="the catalog takes"):
        load_catalog(
            catalog_df.selectExpr(
                "* EXCEPT (view_name)", "repeat('v', 9000) AS view_name"
            )
        )

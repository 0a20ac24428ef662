"""Tests for ingesting raw exports and manually saved history files, from parsing to sheet backfill."""

from collections import Counter, defaultdict
from functools import cache
from itertools import product

import pytest

from dealsync.jobs.normalize import OutputNames, normalize_files
from dealsync.jobs.staging_load import load_history
from dealsync.queries import legacy
from dealsync.schema import LEGACY_COLUMNS
from dealsync.sources.delimited import read_folder, stream_folder
from dealsync.sources.legacy_files import HISTORY_HEADER, parse_export_grid
from dealsync.sources.read_attempts import detect_read_strategies
from dealsync.storage.exports import read_csv
from dealsync.storage.staging import FolderStagingTable
from tests.plain import exports, sync
from tests.result_types import run_with_type_check
from tests.support import assert_same_rows, frame, read_json_lines, table_rows

REJECTION_REASONS = ("sin_prereserva_o_fila_vacia", "encabezado_repetido_en_filas")


def files(data_dir):
    return table_rows(data_dir, "legacy_files")


@cache
def raw_exports(data_dir):
    return list(exports.parse_raw_exports(files(data_dir)).items())


def history(data_dir):
    return [
        (name, row_no, values)
        for name, export in raw_exports(data_dir)
        for row_no, values in export.with_verdict("accepted")
    ]


def create_files_df(spark, contents):
    return frame(spark, contents.items(), "file_name string, content binary")


def test_file_order(spark, data_dir):
    expected = [
        (file["file_name"], file_no, *exports.get_file_timestamp(file))
        for file_no, file in enumerate(exports.sort_raw_files(files(data_dir)), 1)
    ]
    assert_same_rows(
        run_with_type_check(legacy.legacy_file_order, spark, data_dir), expected
    )


def build_expected_grid(contents):
    parsed = {name: exports.parse_export(content) for name, content in contents.items()}
    return [
        (name, row_no, encoding, separator, cells)
        for name, (encoding, separator, records) in parsed.items()
        for row_no, cells in enumerate(records)
    ]


def test_read_grid(spark, data_dir):
    contents = {
        f["file_name"]: f["content"] for f in exports.sort_raw_files(files(data_dir))
    }
    assert_same_rows(
        run_with_type_check(legacy.legacy_read_grid, spark, data_dir),
        build_expected_grid(contents),
    )


def test_parser_matches_python_reference_on_exhaustive_short_inputs(spark):
    short_inputs = (
        bytes(content)
        for size in range(7)
        for content in product(b'a"|,\r\n', repeat=size)
    )
    byte_cases = (bytes([byte, 0xE9]) for byte in range(256))
    long_cell = b'a;"' + b'x""\n' * 200_000 + b'";b' + b";" * 50_000
    contents = {
        str(i): content
        for i, content in enumerate([*short_inputs, *byte_cases, long_cell])
    }
    assert_same_rows(
        parse_export_grid(create_files_df(spark, contents).repartition(8)),
        build_expected_grid(contents),
    )


def test_consolidated_history(spark, data_dir):
    rows = enumerate(history(data_dir), 1)
    expected = [(seq, name, row_no, *values) for seq, (name, row_no, values) in rows]
    assert_same_rows(
        run_with_type_check(legacy.legacy_normalize, spark, data_dir), expected
    )


def test_quarantine(spark, data_dir):
    expected = [
        (name, row_no, reason, *values)
        for name, export in raw_exports(data_dir)
        for reason in REJECTION_REASONS
        for row_no, values in export.with_verdict(reason)
    ]
    assert_same_rows(
        run_with_type_check(legacy.legacy_quarantine, spark, data_dir), expected
    )


def test_file_report(spark, data_dir):
    expected = [
        (
            name,
            file_no,
            len(export.body),
            *(
                len(export.with_verdict(status))
                for status in ("accepted", *REJECTION_REASONS)
            ),
            [column.name for column in export.columns],
            [
                export.matched[target].name if target in export.matched else ""
                for target in LEGACY_COLUMNS
            ],
            len(export.warnings),
        )
        for file_no, (name, export) in enumerate(raw_exports(data_dir), 1)
    ]
    assert_same_rows(
        run_with_type_check(legacy.legacy_file_report, spark, data_dir), expected
    )


def test_version_changes(spark, data_dir):
    latest_by_key, counts = {}, defaultdict(Counter)
    for name, _, values in history(data_dir):
        n_changed = sum(
            old != new for old, new in zip(latest_by_key.get(values[0], []), values)
        )
        action = (
            "update"
            if n_changed
            else "noop" if values[0] in latest_by_key else "append"
        )
        counts[name].update({action: 1, "fields": n_changed})
        latest_by_key[values[0]] = values
    expected = [
        (name, c["append"], c["update"], c["noop"], c["fields"])
        for name, c in counts.items()
    ]
    assert_same_rows(
        run_with_type_check(legacy.legacy_version_changes, spark, data_dir), expected
    )


def test_backfill(spark, data_dir):
    staging_rows = [
        {"id": i, **exports.cast_to_staging_types(row[2])}
        for i, row in enumerate(history(data_dir), 1)
    ]
    expected, _ = sync.upsert([], sync.latest_staged_deals(staging_rows))
    assert_same_rows(
        run_with_type_check(legacy.legacy_backfill, spark, data_dir), expected
    )


def test_history_rows_and_file_report(spark, data_dir):
    rows = list(exports.parse_history_rows(files(data_dir)))
    assert_same_rows(
        run_with_type_check(legacy.history_read, spark, data_dir),
        [(name, row_no, *values) for name, row_no, values in rows],
    )

    expected = []
    for file in (file for file in files(data_dir) if file["folder"] == "history"):
        encoding, separator, records = exports.parse_history(file["content"])
        n_read = sum(name == file["file_name"] for name, _, _ in rows)
        n_too_wide = sum(len(record) > len(records[0]) for record in records)
        n_missing_key = len(records[1:]) - n_read - n_too_wide
        expected.append(
            (file["file_name"], encoding, separator, n_read, n_too_wide, n_missing_key)
        )
    assert_same_rows(
        run_with_type_check(legacy.history_file_report, spark, data_dir), expected
    )


def test_staging_load(spark, data_dir):
    rows = enumerate(exports.parse_history_rows(files(data_dir)), 1)
    expected = [
        {"id": row_id, **exports.cast_to_staging_types(values)}
        for row_id, (_, _, values) in rows
    ]
    assert_same_rows(
        run_with_type_check(legacy.history_staging_load, spark, data_dir), expected
    )


def test_detect_read_strategies(spark):
    contents = {
        "comma": b"Prereserva,Color\n1,\x80",
        "semicolon": b"Color;Prereserva\n1,5;2",
        "misleading": b"a,b,c|Prereserva\nx|1\ny|2",
        "too wide": b"Prereserva\tColor\n1\ta\n2\tb\tc",
        "latin1": b"Prereserva,Color\n1,\x81",
        "marked": "Prereserva;Color\n1;marrón".encode("utf-8-sig"),
        "no key": b"Color\nrojo",
        "empty": b"",
    }
    assert_same_rows(
        detect_read_strategies(create_files_df(spark, contents)),
        [
            ("comma", True, 1, "cp1252", "comma", ",", 1, 0),
            ("semicolon", True, 2, "cp1252", "sniffed", ";", 1, 0),
            ("misleading", True, 4, "cp1252", "bar", "|", 2, 0),
            ("too wide", True, 5, "cp1252", "sniffed, skipping bad lines", "\t", 1, 1),
            ("latin1", True, 6, "latin1", "comma", ",", 1, 0),
            ("marked", True, 12, "utf-8", "sniffed", ";", 1, 0),
            ("no key", False, 15, None, None, None, None, None),
            ("empty", False, 15, None, None, None, None, None),
        ],
    )


def test_read_strategy_is_found_for_every_history_file_with_rows(spark, sample_dir):
    readable_files = (
        run_with_type_check(legacy.history_read_attempts, spark, sample_dir)
        .where("readable")
        .collect()
    )
    files_with_rows = {
        name for name, _, _ in exports.parse_history_rows(files(sample_dir))
    }
    assert files_with_rows <= {row.file_name for row in readable_files}


def test_normalize_output_can_be_loaded_into_staging(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "b 100%_20260101_090000.csv").write_text(
        "Prereserva;Cliente\n31.001;Ñu", "cp1252"
    )
    (raw_dir / "a_20260102_090000.txt").write_bytes(
        b"Cliente,Prereserva\nAna,31.002\nEva,"
    )
    (raw_dir / "empty.csv").touch()
    (raw_dir / "notes.md").write_bytes(b"Prereserva\n31.003")
    dir_names = OutputNames("ok", "bad", "log")
    normalize_files(read_folder(spark, str(raw_dir)), f"{tmp_path}/out", dir_names)

    accepted_df = read_csv(spark, f"{tmp_path}/out/ok")
    assert accepted_df.columns == ["seq", "file_name", "row_no", *HISTORY_HEADER]
    rejected_df = read_csv(spark, f"{tmp_path}/out/bad")
    assert_same_rows(
        rejected_df.select("source_file", "reject_reason", "Cliente"),
        [("a_20260102_090000.txt", REJECTION_REASONS[0], "Eva")],
    )
    assert read_json_lines(tmp_path / "out/log/totals") == [
        {"files_processed": 3, "rows_output": 2, "rows_rejected": 1}
    ]
    reports = {
        report["file_name"]: report
        for report in read_json_lines(tmp_path / "out/log/files")
    }
    assert len(reports["empty.csv"]["warnings"]) == 27
    assert reports["b 100%_20260101_090000.csv"]["column_mapping"][0] == "Prereserva"

    staging = FolderStagingTable(spark, f"{tmp_path}/staging")
    consolidated_df = read_folder(spark, f"{tmp_path}/out/ok")
    loaded_once = [(1, 31001, "Ñu"), (2, 31002, "Ana")]
    loaded_twice = [*loaded_once, (3, 31001, "Ñu"), (4, 31002, "Ana")]
    for load_no, (reset, expected) in enumerate(
        [(False, loaded_once), (False, loaded_twice), (True, loaded_once)]
    ):
        report_dir = f"{tmp_path}/load-{load_no}"
        assert (
            load_history(consolidated_df, staging, report_dir, reset, detect_utf8=True)
            == 2
        )
        assert_same_rows(staging.read().select("id", "prereserva", "cliente"), expected)
    assert read_json_lines(tmp_path / "load-2/stages") == [
        {"estadoavance": "", "rows_inserted": 2}
    ]
    staging.reset()
    assert staging.read().isEmpty()


def test_normalize_fails_without_export_files(spark, tmp_path):
    (tmp_path / "notes.md").write_text("nothing to do")
    with pytest.raises(FileNotFoundError):
        normalize_files(read_folder(spark, str(tmp_path)), f"{tmp_path}/out")


def test_hidden_export_file_raises_in_batch_and_is_logged_in_streaming(
    spark, tmp_path, caplog
):
    for name in ("_a.csv", "b.csv", "_SUCCESS"):
        (tmp_path / name).write_text("Prereserva\n1")
    with pytest.raises(ValueError, match="rename _a.csv$"):
        read_folder(spark, str(tmp_path))
    assert stream_folder(spark, str(tmp_path)).isStreaming
    assert "rename _a.csv" in caplog.text


def test_read_folder_includes_empty_files_and_preserves_names(spark, tmp_path):
    contents = {"ñ 1+1%20.csv": b"", "ñ 2+2%20.csv": b"x"}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    assert_same_rows(
        read_folder(spark, str(tmp_path)).drop("modified_at"), contents.items()
    )

"""Tests for parallel reads of large files, compared with a sequential parser and the whole-file reader."""

import random
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from dealsync.jobs.normalize import normalize_files
from dealsync.sources.delimited import WHOLE_FILE_BYTES_KEY, read_folder, stream_folder
from dealsync.sources.large_files import LargeFileReader, read_large_file
from dealsync.sources.legacy_files import (
    HistoryReader,
    parse_export_grid,
    filter_export_files,
)
from dealsync.storage.store import TableStore
from dealsync.streaming import intake
from tests.plain import exports
from tests.support import assert_same_rows, settings, table_rows

UTF8_BOM = "".encode("utf-8-sig")

# Synthetic file contents that cover edge cases of the delimited format.
EDGE_CASES = [
    b"a",
    b"\r\n\n",
    UTF8_BOM + b"a;b\r\n",
    UTF8_BOM + b"\n\n\n\n\n\n\n\n\n\na|b\n" + UTF8_BOM + b"c",
    UTF8_BOM + b'"a\n\xe9",b\n\x80',
    b"plain,text\n" * 9 + b"\x81 only at the end",
    b'a,"never closed\r\n\r\nb,c\r\n' + b"d,e\r\n" * 9,
    b'a,"never closed\n' + b"d,e\n" * 9 + b"f",
    b'"' + b"\n" * 60 + b'"x"y,""""\n"\n',
    b'a\tb\r"c\r\r\rd"\te\r\rf\t"\r',
    b'5" pipe,"a\n",b"\n' * 9,
]


def override_max_partition_bytes(spark, n_bytes):
    return settings(spark, {"spark.sql.files.maxPartitionBytes": str(n_bytes)})


def get_record_offsets(content, encoding, separator):
    state, offsets = "between records", []
    start = len(UTF8_BOM) if encoding == "utf-8" and content.startswith(UTF8_BOM) else 0
    for offset, character in enumerate(content[start:].decode("latin1"), start):
        if state == "between records" and character not in "\r\n":
            offsets.append(offset)
        if state == "quoted":
            state = "after a quote" if character == '"' else state
        elif character in "\r\n":
            state = "between records"
        elif character == separator:
            state = "between cells"
        else:
            state = "quoted" if character == '"' and state != "plain" else "plain"
    return offsets


def build_reference_grid(content):
    encoding, separator, records = exports.parse_export(content)
    indexed_records = enumerate(
        zip(get_record_offsets(content, encoding, separator), records, strict=True)
    )
    return [
        (row_no, offset, encoding, separator, cells)
        for row_no, (offset, cells) in indexed_records
    ]


@pytest.mark.parametrize("block_bytes", [1, 24])
def test_parallel_read_matches_sequential_parser(spark, tmp_path, request, block_bytes):
    if block_bytes == 1:
        request.getfixturevalue("as_if_large")
    rng = random.Random(block_bytes)
    tokens = [text.encode() for text in [*'"",,;\n\r\\', '""', "\r\n", "ab", "ñ🏠"]]
    fuzz_cases = [
        b"".join(rng.choices([*tokens, *[b"\x80"] * (i % 2)], k=150)) for i in range(20)
    ]
    files = {
        f"{i} [a]{{b,c}}*?+%20ñ.csv": content
        for i, content in enumerate(EDGE_CASES + fuzz_cases)
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    with override_max_partition_bytes(spark, 70):
        reader = LargeFileReader(
            spark, [f"{tmp_path}/{name}" for name in files], block_bytes=block_bytes
        )
    expected = [
        (name, *row)
        for name, content in files.items()
        for row in build_reference_grid(content)
    ]
    assert_same_rows(reader.grid(), expected)
    assert_same_rows(reader.headers(), [row for row in expected if row[1] == 0])


def test_file_with_quoted_newlines_is_split_across_partitions(spark, tmp_path):
    record_template = b'%d,"Calle ""Sol""\r\n%d,piso",x\r\n'
    content = UTF8_BOM + b"".join(record_template % (i, i) for i in range(20_000))
    (tmp_path / "all.csv").write_bytes(content)
    with override_max_partition_bytes(spark, 50_000):
        grid_df = read_large_file(spark, f"{tmp_path}/all.csv", block_bytes=10_000)
    assert_same_rows(grid_df, build_reference_grid(content))
    assert (
        max(n for _, n in grid_df.groupBy(spark_partition_id()).count().collect())
        < 2_000
    )


@pytest.mark.parametrize("content", [b"", UTF8_BOM])
def test_empty_or_bom_only_file_has_no_rows(spark, tmp_path, content):
    (tmp_path / "none.csv").write_bytes(content)
    assert read_large_file(spark, f"{tmp_path}/none.csv").isEmpty()


@pytest.fixture
def read_both_ways(spark, odd_dir, tmp_path):
    """Return a function that writes a folder's files to disk and reads them twice.

    The first read uses the default whole-file size limit. The second lowers the limit to the
    median file size, so the larger half is treated as large files.
    """

    def write_and_read(folder):
        (tmp_path / folder).mkdir()
        files = [
            file
            for file in table_rows(odd_dir, "legacy_files")
            if file["folder"] == folder
        ]
        for i, file in enumerate(files):
            name = re.sub("[/:]", "-", f"{i} {file['file_name']}")
            (tmp_path / folder / name).write_bytes(file["content"])
        whole_file_df = read_folder(spark, f"{tmp_path}/{folder}")
        median_size = sorted(len(file["content"]) for file in files)[len(files) // 2]
        with settings(spark, {WHOLE_FILE_BYTES_KEY: str(median_size)}):
            mixed_df = read_folder(spark, f"{tmp_path}/{folder}")
        assert 0 < mixed_df.where("content IS NULL").count() < len(files)
        return whole_file_df, mixed_df

    return write_and_read


def test_large_export_normalization_matches_whole_file_read(read_both_ways, tmp_path):
    whole_file_df, mixed_df = read_both_ways("raw")
    assert_same_rows(
        parse_export_grid(filter_export_files(mixed_df)),
        parse_export_grid(filter_export_files(whole_file_df)),
    )
    actual = normalize_files(mixed_df, f"{tmp_path}/a")
    expected = normalize_files(whole_file_df, f"{tmp_path}/b")
    assert_same_rows(actual.history, expected.history)
    assert_same_rows(actual.reports, expected.reports)


def test_large_history_read_matches_whole_file_read(read_both_ways):
    whole_file_reader, mixed_reader = map(HistoryReader, read_both_ways("history"))
    assert_same_rows(mixed_reader.lines(), whole_file_reader.lines())
    assert_same_rows(
        mixed_reader.report(mixed_reader.lines()),
        whole_file_reader.report(whole_file_reader.lines()),
    )


def test_file_over_binary_max_length_is_read_in_batch_and_streaming(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name, n_rows in (("small.csv", 2), ("large.csv", 900)):
        (tmp_path / "inbox" / name).write_text(
            "Prereserva;Cliente" + '\n31.001;"A\nna"' * n_rows
        )
    store = TableStore(spark, f"{tmp_path}/store")
    inbox = f"{tmp_path}/inbox"
    limits = dict.fromkeys(
        [WHOLE_FILE_BYTES_KEY, "spark.sql.sources.binaryFile.maxLength"], "1000"
    )
    with settings(spark, limits):
        assert parse_export_grid(read_folder(spark, inbox)).count() == 904
        intake.take_in_exports(stream_folder(spark, inbox), store).awaitTermination()
    ledger_df = store.read(intake.LEDGER_TABLE)
    assert_same_rows(ledger_df, [("small.csv", 2, 2, 0), ("large.csv", 900, 900, 0)])

"""Test WARC archives on synthetic pages: round trips, on-disk format and corruption handling."""

import io
import random
import re
import struct
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard

from dealsync.llm import queries
from dealsync.llm.seekable import CorruptBundle, FrameReader, FrameWriter
from dealsync.llm.warc import BundleLayout, WarcArchive
from dealsync.storage.store import TableStore
from tests.llm.support import make_docs_df, make_text
from tests.support import assert_same_rows, frame, table_rows

SCHEMA = "page_id long, url string, html string"
SMALL_LAYOUT = BundleLayout(frame_bytes=3_000, bundle_bytes=3_000)

PAGES = [(i, f"https://example.com/{i}", make_text(60, i % 50)) for i in range(10, 90)]
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "", ""),
    (3, "https://example.com/a b\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\r\n\0"),
    (4, "https://example.com/ñ🏠%20", "ñ🏠" * 400_000),
    (5, "about:blank", "tied"),
    (5, "https://example.com/tie", "tied"),
    *[(6, "https://example.com/again", "repeated")] * 2,
    (7, "https://example.com/7", "repeated"),
    (None, "https://example.com/none", "repeated"),
    (None, "https://example.com/none", "without an id"),
    *((i, "https://example.com/hot", "hot") for i in range(100, 200)),
]


def reference_contents(pages, min_revisit_bytes=0):
    originals = {}
    for page_id, url, html in sorted(
        pages, key=lambda p: (p[0] is None, p[0], p[1] or "")
    ):
        payload = (html or "").encode()
        original = originals.setdefault(payload, (page_id, url))
        is_revisit = original != (page_id, url) and len(payload) >= min_revisit_bytes
        type_and_ref = ("revisit", original[0]) if is_revisit else ("response", None)
        yield page_id, len(payload), b32encode(
            sha1(payload).digest()
        ).decode(), *type_and_ref


def parse_frame_ranges(bundle):
    """Return each frame's (start, end) offsets, parsing the seek table per the Zstandard spec."""
    n_frames, flags, magic = struct.unpack("<IBI", bundle[-9:])
    seek_table = bundle[-(17 + 12 * n_frames) :]
    assert (flags, magic) == (0x80, 0x8F92EAB1)
    assert struct.unpack("<II", seek_table[:8]) == (0x184D2A5E, len(seek_table) - 8)
    sizes = [size for size, _, _ in struct.iter_unpack("<III", seek_table[8:-9])]
    assert sum(sizes) + len(seek_table) == len(bundle)
    return [(sum(sizes[:i]), sum(sizes[: i + 1])) for i in range(n_frames)]


@pytest.fixture
def archive(spark, tmp_path):
    return WarcArchive(spark, f"{tmp_path}/my archive 100%")


@pytest.fixture
def bundles(tmp_path):
    return tmp_path / "my archive 100%/bundles"


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_edge_case_pages_round_trip(spark, archive, request, min_revisit_bytes):
    if not min_revisit_bytes:
        request.getfixturevalue("as_if_large")
    pages = PAGES + EDGE_CASE_PAGES
    rows_with_colliding_cols = [(*page, "old", "old") for page in pages]
    pages_df = make_docs_df(
        spark, rows_with_colliding_cols, f"{SCHEMA}, payload string, record_id string"
    )
    archive.write(pages_df, SMALL_LAYOUT, min_revisit_bytes=min_revisit_bytes)
    assert_same_rows(
        archive.pages(), [(page_id, url, html or "") for page_id, url, html in pages]
    )
    assert_same_rows(
        archive.contents().drop("record_id"),
        reference_contents(pages, min_revisit_bytes),
    )


def test_bundles_are_valid_zstandard_and_index_locates_records(spark, archive, bundles):
    capture_time = datetime(2026, 1, 2, tzinfo=UTC)
    archive.write(
        make_docs_df(spark, PAGES, SCHEMA), SMALL_LAYOUT, captured_at=capture_time
    )
    files = {path.name: path.read_bytes() for path in bundles.iterdir()}
    assert len(files) > 3
    for data in files.values():
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        assert decompressed.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        assert decompressed == b"".join(
            zstandard.decompress(data[a:b]) for a, b in parse_frame_ranges(data)
        )

    entries = archive.index().collect()
    assert len({entry.record_id for entry in entries}) == len(PAGES)
    assert len({(entry.bundle, entry.frame) for entry in entries}) < len(PAGES) / 2
    for entry in entries:
        data = files[entry.bundle]
        frame_data = zstandard.decompress(
            data[slice(*parse_frame_ranges(data)[entry.frame])]
        )
        header, _, body = frame_data[
            entry.offset : entry.offset + entry.length
        ].partition(b"\r\n\r\n")
        fields = dict(re.findall(r"\n(.+?): ([^\r]*)", header.decode()))
        assert len(body) == int(fields["Content-Length"]) + 4
        assert (
            fields["WARC-Block-Digest"]
            == f"sha1:{b32encode(sha1(body[:-4]).digest()).decode()}"
        )
        assert fields["WARC-Record-ID"] == f"<{entry.record_id}>"
        assert fields["WARC-Date"] == "2026-01-02T00:00:00Z"
        original_url = (
            f"https://example.com/{entry.page_id - 50}" if entry.page_id >= 60 else None
        )
        assert fields.get("WARC-Refers-To-Target-URI") == original_url
    assert_same_rows(
        archive.scan_bundles(frame(spark, zip(files), "name string")), entries
    )


def test_record_lookup_reads_only_its_frame(spark, archive, bundles):
    archive.write(make_docs_df(spark, PAGES, SCHEMA), SMALL_LAYOUT)
    response, revisit = (
        archive.index().where("page_id IN (20, 70)").orderBy("page_id").collect()
    )
    # Simulate corruption by zeroing all other frames, and add a failed task's orphan file.
    for path in bundles.iterdir():
        data = bytearray(path.read_bytes())
        for frame_idx, (start, end) in enumerate(parse_frame_ranges(data)):
            if (path.name, frame_idx) != (response.bundle, response.frame):
                data[start:end] = bytes(end - start)
        path.write_bytes(data)
    (bundles / "leftover.warc.zst").write_bytes(b"half a frame")

    ids_df = frame(spark, [(response.record_id,), ("unknown",), (None,)], "id string")
    (record,) = archive.records(ids_df).collect()
    assert (record.page_id, record.payload) == (20, make_text(60, 20).encode())
    ids_df = frame(spark, [(revisit.record_id,)] * 2, "id string")
    assert_same_rows(
        archive.pages(ids_df), [(70, "https://example.com/70", make_text(60, 20))]
    )
    with pytest.raises(Exception, match="CorruptBundle"):
        archive.contents()


def test_page_lookup_prunes_unrelated_index_files(spark, archive, bundles, indexed):
    archive.write(make_docs_df(spark, PAGES, SCHEMA))
    entries = archive.index().where("page_id IN (20, 70)").orderBy("page_id").collect()
    record_ids = [entry.record_id for entry in entries]
    index_files = list(bundles.parent.glob("index/*/part-*"))
    unrelated_files = [
        p
        for p in index_files
        if not {*pq.ParquetFile(p).read()[0].to_pylist()} & {*record_ids}
    ]
    assert len(unrelated_files) >= 2
    # Corrupt the unrelated files so that any job that opens one fails.
    for path in unrelated_files:
        path.write_bytes(b"not parquet")
    pages_df = archive.pages(frame(spark, [record_ids[1:]], "id string"))
    assert_same_rows(pages_df, [(70, "https://example.com/70", make_text(60, 20))])


def test_later_crawl_writes_revisit_records_for_archived_payloads(
    spark, archive, bundles
):
    old_pages = [(5, "a", "unchanged"), (6, "b", "before"), (7, "c", "unchanged")]
    new_pages = [
        (1, "d", "unchanged"),
        (5, "a", "unchanged"),
        (6, "b", "after"),
        (8, "e", "after"),
    ]
    archive.write(
        frame(spark, old_pages, SCHEMA), captured_at=datetime(2026, 1, 2, tzinfo=UTC)
    )
    # Simulate a crash after the bundles are written but before their index entries are committed.
    with patch.object(TableStore, "commit", side_effect=OSError), pytest.raises(
        OSError
    ):
        archive.write(frame(spark, new_pages, SCHEMA), crawl="2026-02")
    archive.write(frame(spark, new_pages, SCHEMA), crawl="2026-02")

    contents = archive.contents().collect()
    expected = [(5, None), (6, None), (7, 5), (1, 5), (5, 5), (6, None), (8, 6)]
    assert_same_rows([(row.page_id, row.refers_to) for row in contents], expected)
    assert len({row.record_id for row in contents}) == len(expected)
    assert_same_rows(archive.pages(), old_pages + new_pages)
    entry = archive.index().where("page_id = 1").first()
    data = (bundles / entry.bundle).read_bytes()
    frame_data = zstandard.decompress(
        data[slice(*parse_frame_ranges(data)[entry.frame])]
    )
    assert (
        b"WARC-Refers-To-Date: 2026-01-02T"
        in frame_data[entry.offset :][: entry.length]
    )
    with pytest.raises(ValueError, match="name"):
        archive.write(frame(spark, new_pages, SCHEMA), crawl="../other")


@pytest.mark.parametrize("problem", ["is damaged", "seek table", "is missing"])
def test_corrupt_records_are_reported_dropped_and_restored(
    spark, archive, bundles, request, problem
):
    if problem == "is damaged":
        request.getfixturevalue("as_if_large")
    archive.write(make_docs_df(spark, PAGES, SCHEMA), SMALL_LAYOUT)
    entries = archive.index().collect()
    target_entry = next(entry for entry in entries if entry.page_id == 20)
    affected_entries = [
        entry for entry in entries if entry.bundle == target_entry.bundle
    ]
    # Simulate corruption: zero a frame, truncate its bundle, or delete the bundle.
    path = bundles / target_entry.bundle
    data = path.read_bytes()
    if problem == "is damaged":
        start, end = parse_frame_ranges(data)[target_entry.frame]
        path.write_bytes(data[:start] + bytes(end - start) + data[end:])
        affected_entries = [
            entry for entry in affected_entries if entry.frame == target_entry.frame
        ]
    elif problem == "seek table":
        path.write_bytes(data[:-1])
    else:
        path.unlink()
    corrupt_record_ids = {entry.record_id for entry in affected_entries}
    lost_page_ids = {
        entry.page_id
        for entry in entries
        if {entry.record_id, entry.refers_to} & corrupt_record_ids
    }
    assert {20, 70} <= lost_page_ids and len(lost_page_ids) < len(PAGES)

    dropped_rows = archive.drop_damaged().collect()
    assert sorted(row.page_id for row in dropped_rows) == sorted(lost_page_ids)
    assert all(problem in row.problem for row in dropped_rows)
    archive.write(
        frame(spark, [page for page in PAGES if page[0] in lost_page_ids], SCHEMA),
        crawl="again",
    )
    assert_same_rows(archive.pages(), PAGES)
    assert archive.drop_damaged().isEmpty()


def test_corrupt_bundle_never_returns_wrong_data():
    stream = io.BytesIO()
    records = [random.Random(seed).randbytes(40) for seed in range(4)]
    writer = FrameWriter(stream, frame_bytes=100, level=3)
    assert [writer.add(record) for record in records] == [
        (0, 0),
        (0, 40),
        (1, 0),
        (1, 40),
    ]
    writer.finish()
    data = stream.getvalue()

    def try_read(content):
        try:
            reader = FrameReader(pa.BufferReader(content), "bundle")
            return b"".join(map(reader.frame, range(reader.n_frames)))
        except CorruptBundle:
            return None

    assert try_read(data) == b"".join(records)
    assert {try_read(data[:n]) for n in range(len(data))} == {None}
    bit_flipped = (
        data[:pos] + bytes([data[pos] ^ 1]) + data[pos + 1 :]
        for pos in range(len(data))
    )
    assert set(map(try_read, bit_flipped)) <= {None, b"".join(records)}


def test_empty_archive_is_valid_and_not_overwritten(spark, archive):
    archive.write(frame(spark, [], SCHEMA))
    assert archive.contents().collect() == archive.pages().collect() == []
    assert archive.damaged().isEmpty()
    with pytest.raises(Exception, match="already exists"):
        archive.write(frame(spark, PAGES, SCHEMA))


def test_sample_pages_table_round_trips(spark, sample_dir):
    pages = [
        (row["page_id"], row["url"], row["html"])
        for row in table_rows(sample_dir, "pages")
    ]
    result_df = queries.warc_round_trip(spark, sample_dir)
    assert_same_rows(result_df.drop("record_id"), reference_contents(pages))

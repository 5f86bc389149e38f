"""Round-trip tests for WARC archives. All pages are synthetic."""

import base64
import hashlib
import io
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark import TaskContext

from airside.llm import queries, warc
from airside.llm.seekable_zstd import SeekableReader, SeekableWriter
from airside.llm.warc import read_index, read_records, write_archive
from airside.llm.warc_records import format_record
from airside.sources.tables import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support import read_rows, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
SUMMARY_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
BODIES = [
    *EDGE_CASE_TEXTS,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
    *[random_text(seed % 40, 80) for seed in range(90)],
]


def expected_records(pages: list[tuple], min_bytes: int = 0) -> list[tuple]:
    first_id_by_payload, records = {}, []
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        fields = (
            ("response", None, payload)
            if original_id == page_id
            else ("revisit", original_id, None)
        )
        records.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *fields,
            )
        )
    return records


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    return [
        (500 - i, f"http://example.test/{i}", html) for i, html in enumerate(BODIES)
    ]


@pytest.mark.parametrize("min_bytes", [0, 1])
def test_round_trip_with_multiple_frames_and_bundles(spark, pages, tmp_path, min_bytes):
    archive_dir = tmp_path / "an archive"
    pages_df = with_conflicting_columns(
        create_small_df(spark, pages, PAGES_SCHEMA), "payload", "record_id"
    ).coalesce(1)

    index_df = write_archive(
        pages_df, str(archive_dir), min_bytes, frame_bytes=2000, bundle_bytes=5000
    )

    records_df = read_records(index_df, str(archive_dir))
    assert collect_sorted_rows(
        records_df, *SUMMARY_COLUMNS, "payload"
    ) == expected_records(pages, min_bytes)
    revisit_targets = collect_sorted_rows(
        records_df.dropna(subset="refers_to"), "refers_to", "response_id"
    )
    assert set(revisit_targets) <= set(
        collect_sorted_rows(index_df, "page_id", "record_id")
    )
    assert (
        len(list(archive_dir.glob("bundles/*"))) > 3
        and index_df.where("frame > 0 AND offset > 0").count() > 0
    )


def test_standard_zstd_decoder_reads_bundle_as_warc(spark, tmp_path):
    page_df = create_small_df(
        spark, [(7, "http://example.test/a b\r\nX: y", "é")], PAGES_SCHEMA
    )

    (entry,) = write_archive(
        page_df, str(tmp_path), captured_at=datetime(2020, 1, 2, tzinfo=UTC)
    ).collect()

    compressed = (tmp_path / "bundles" / entry.bundle).read_bytes()
    content = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    warc_header, http_header, body, rest = content.split(b"\r\n\r\n")
    assert warc_header.decode().splitlines()[:5] == [
        *[
            "WARC/1.1",
            "WARC-Type: response",
            f"WARC-Record-ID: <{entry.record_id}>",
            "WARC-Date: 2020-01-02T00:00:00Z",
        ],
        "WARC-Target-URI: http://example.test/a%20b%0D%0AX:%20y",
    ]
    assert warc_header.endswith(
        b"Content-Length: %d" % (len(http_header) + 4 + 2)
    ) and (body, rest) == ("é".encode(), b"")
    assert struct.unpack("<IBI", compressed[-9:]) == (1, 0x80, 0x8F92EAB1)


def test_reads_frames_independently_and_detects_corruption():
    sink = io.BytesIO()
    writer = SeekableWriter(sink, frame_bytes=10)
    positions = [
        writer.append(record) for record in (b"aaaaaa", b"bbbb", b"c" * 30, b"d")
    ]
    writer.finish()
    corrupted = bytearray(sink.getvalue())
    corrupted[12] ^= 1

    reader = SeekableReader(io.BytesIO(corrupted))

    assert (
        positions == [(0, 0), (0, 6), (1, 0), (2, 0)] and reader.frame(1) == b"c" * 30
    )
    with pytest.raises(ValueError, match="Frame 0 is damaged"):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(corrupted[:-1]))


def test_round_trip_with_null_ids_duplicates_and_empty_input(spark, tmp_path):
    def round_trip(rows: list[tuple]) -> list[tuple]:
        write_archive(create_small_df(spark, rows, PAGES_SCHEMA), str(tmp_path))
        return collect_sorted_rows(
            read_records(read_index(spark, str(tmp_path)), str(tmp_path)),
            "page_id",
            "url",
            "refers_to",
        )

    rows = [(None, None, "x"), (3, "", "x"), (3, "", "x"), (4, "u", "x"), (4, "u", "x")]
    assert round_trip(rows) == [
        (None, "about:blank", 3),
        *[(3, "about:blank", None)] * 2,
        *[(4, "u", 3)] * 2,
    ]
    assert round_trip([]) == []


def test_ignores_bundles_from_failed_task_attempts(spark, pages, tmp_path, monkeypatch):
    def fail_on_first_attempt(page, date):
        if page["page_id"] % 5 == 0 and TaskContext.get().attemptNumber() == 0:
            raise OSError("lost the executor")
        return format_record(page, date)

    monkeypatch.setattr(warc, "format_record", fail_on_first_attempt)

    index_df = write_archive(
        create_small_df(spark, pages, PAGES_SCHEMA), str(tmp_path), frame_bytes=500
    )

    assert collect_sorted_rows(
        read_records(index_df, str(tmp_path)), *SUMMARY_COLUMNS, "payload"
    ) == expected_records(pages)
    assert (
        len(list(tmp_path.glob("bundles/*")))
        > index_df.select("bundle").distinct().count()
    )


def test_pages_table_round_trip(spark, tiny_data):
    pages = [tuple(row.values()) for row in read_rows(tiny_data, "pages")]

    records_df = queries.archive_round_trip(spark, tiny_data)

    assert collect_sorted_rows(records_df, *SUMMARY_COLUMNS) == [
        row[:5] for row in expected_records(pages)
    ]

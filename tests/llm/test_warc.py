"""Test WARC reads and writes using round trips, a reference parser and handcrafted files."""

import base64
import gzip
import hashlib
import io
import re
import tracemalloc
import zlib
from pathlib import Path

import pytest
from pyspark import TaskContext

from tests.compare import assert_same_rows, rows_of
from tests.llm.conftest import with_conflicting_columns
from tests.llm.prose import generate_text
from worklens.llm.queries import round_trip_warc_pages, read
from worklens.llm.warc import ArchiveLayout, list_captures, read_chunks, write_archives
from worklens.llm.warc_format import read_records, write_record
from worklens.session import session_defaults

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURE_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_capture_row(
    page_id: int | None, html: str, record_type: str, refers_to: int | None = None
) -> tuple:
    return page_id, len(html.encode()), digest(html.encode()), record_type, refers_to


def read_gzip_members(archive_dir: Path) -> list[bytes]:
    members = []
    for path in archive_dir.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    return members


def make_warc_record(payload: bytes, *headers: str) -> bytes:
    lines = [
        "WARC/1.0",
        "warc-type: response",
        *headers,
        f"Content-Length: {len(payload)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + payload + b"\r\n\r\n"


def test_edge_case_pages_round_trip(spark, table, tmp_path, either_route):
    # Synthetic inputs: a payload that mimics a record start, and a URL with an injected header.
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"
    injected_url = "http://a/ ü\r\nPage-ID: 0"
    long_html = generate_text(3000, 1).replace("a", "ä")
    rows = [
        (7, "u", long_html),
        (None, "u", long_html),
        (3, None, long_html),
        (3, None, long_html),
        (2, "u", None),
    ]
    rows += [
        (1, "u", ""),
        (4, injected_url, warc_like_html),
        (4, "u", "same id"),
        (None, "u", "no id"),
    ]
    pages = with_conflicting_columns(table(PAGES_SCHEMA, rows))
    write_archives(pages, str(tmp_path), ArchiveLayout(chunk_bytes=999, file_bytes=500))

    captures = list_captures(read_chunks(spark, str(tmp_path), 1234))
    responses = [
        (3, long_html),
        (1, ""),
        (4, warc_like_html),
        (4, "same id"),
        (None, "no id"),
    ]
    revisits = [(7, long_html, 3), (None, long_html, 3), (3, long_html, 3), (2, "", 1)]
    assert_same_rows(
        captures.select(*CAPTURE_COLUMNS),
        [make_capture_row(*row, "response") for row in responses]
        + [
            make_capture_row(page_id, html, "revisit", refers_to)
            for page_id, html, refers_to in revisits
        ],
    )
    assert captures.filter("fault IS NULL").select(
        "record_id"
    ).distinct().count() == len(rows)
    urls = {row.url for row in captures.collect()}
    assert urls == {"u", "about:blank", "http://a/%20%C3%BC%0D%0APage-ID:%200"}

    payloads = []
    for member in read_gzip_members(tmp_path):
        header, block = member.split(b"\r\n\r\n", 1)
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(block) - 4
        payloads.append(block[:-4].split(b"\r\n\r\n", 1)[1].decode())
    assert sorted(payloads) == sorted(
        [html for _, html in responses] + [""] * len(revisits)
    )


def test_chunks_have_cumulative_payload_digest(spark, tmp_path):
    payload = bytes(range(256)) * 10
    (tmp_path / "plain.warc").write_bytes(
        make_warc_record(payload, "WARC-Record-ID: <a>", "X: one", " two")
    )
    (tmp_path / "notes.txt").write_text("no archive")
    chunks = read_chunks(spark, str(tmp_path), 1000).orderBy("chunk_no").collect()
    assert b"".join(chunk.data for chunk in chunks) == payload
    assert chunks[0].headers["x"] == "one two"
    assert [
        (c.record_id, c.payload_bytes, c.payload_digest, c.is_last) for c in chunks
    ] == [
        ("<a>", size, digest(payload[:size]), size == 2560)
        for size in (1000, 2000, 2560)
    ]


def test_streams_large_record_with_bounded_memory():
    block = b"0123456789abcdef" * 4096
    num_blocks = 1024
    buffer = io.BytesIO()
    tracemalloc.start()
    write_record(
        buffer,
        {"WARC-Record-ID": "<a>"},
        len(block) * num_blocks,
        [block] * num_blocks,
        level=1,
    )
    buffer.seek(0)
    sizes = [
        chunk.payload_bytes for chunk in read_records(gzip.open(buffer), len(block))
    ]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes[-1] == 2**26 and peak < 2**21


@pytest.mark.parametrize(
    "damaged, fault, read_on",
    [
        # All three are corrupted on purpose.
        (
            make_warc_record(b"x", f"WARC-Payload-Digest: sha1:{digest(b'y')}")
            + make_warc_record(b"z"),
            "digest",
            True,
        ),
        (make_warc_record(b"x" * 50)[:-30], "cut short", False),
        (b"garbage\r\n" + make_warc_record(b"z"), "version", False),
    ],
)
def test_corrupt_record_yields_error_row(damaged, fault, read_on):
    first, second, *rest = read_records(
        io.BytesIO(make_warc_record(b"fine") + damaged), 100
    )
    assert first.fault is None and fault in second.fault and second.is_last
    assert [chunk.data for chunk in rest] == [b"z"] * read_on


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a lost task")

    pages = spark.range(0, 3000, 1, 2).selectExpr(
        "id page_id", "'u' url", "string(id) html"
    )
    pages = pages.mapInArrow(fail_once, PAGES_SCHEMA)
    with session_defaults(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        write_archives(pages, str(tmp_path), ArchiveLayout(file_bytes=10**5))
    captures = list_captures(read_chunks(spark, str(tmp_path)))
    assert (
        len(list(tmp_path.glob("*.gz")))
        > spark.read.parquet(str(tmp_path / "manifest")).count()
    )
    assert_same_rows(
        captures[CAPTURE_COLUMNS],
        [make_capture_row(n, str(n), "response") for n in range(3000)],
    )


def test_empty_table_round_trips(spark, table, tmp_path):
    write_archives(table(PAGES_SCHEMA, []), str(tmp_path))
    assert list_captures(read_chunks(spark, str(tmp_path))).count() == 0


def test_round_trip_query_returns_every_page(spark, tiny_tables):
    pages = rows_of(read(spark, tiny_tables, "pages").select("page_id", "html"))
    expected = [make_capture_row(*page, "response") for page in pages]
    assert_same_rows(
        round_trip_warc_pages(spark, tiny_tables).select(*CAPTURE_COLUMNS), expected
    )

"""Read and write WARC archives as a table of chunks, so no record has to fit in a task's memory.

A payload of any size is split into rows with the same ``record_id`` and an increasing ``chunk_no``.
The writer consumes this format and the reader produces it, keeping a running digest across chunks.
Tasks stream the files through Arrow's file systems: local mounts, HDFS, S3 or GCS.
"""

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.llm.arrays import slice_by_bytes
from worklens.llm.frames import text_bytes, text_hash_key
from worklens.llm.warc_format import (
    IDENTICAL_PAYLOAD_PROFILE,
    Chunk,
    encode_base32,
    read_records,
    write_record,
)
from worklens.operators.joins import join_lookup
from worklens.sources.files import Files, join
from worklens.sources.scratch import materialise, with_row_ids

CHUNK_BYTES = 2**16
PAGE_ID_HEADER = "Page-ID"

_MANIFEST = "manifest"
_BATCH_BYTES = 2**22
_ROW_OVERHEAD_BYTES = 2**11
_MAX_READ_TASKS = 2**17

# Characters that RFC 3986 allows in a URI besides letters, digits and "-._~".
_URI_CHARACTERS = ":/?#[]@!$&'()*+,;=%"

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"

_CHUNK_TYPES = {
    "archive": ("string", pa.string()),
    "record_id": ("string", pa.string()),
    "chunk_no": ("long", pa.int64()),
    "headers": ("map<string, string>", pa.map_(pa.string(), pa.string())),
    "http_head": ("binary", pa.binary()),
    "data": ("binary", pa.binary()),
    "payload_bytes": ("long", pa.int64()),
    "payload_digest": ("string", pa.string()),
    "is_last": ("boolean", pa.bool_()),
    "fault": ("string", pa.string()),
}


@dataclass(frozen=True)
class ArchiveLayout:
    """Writer settings: chunk size, file rollover size and gzip compression level."""

    chunk_bytes: int = CHUNK_BYTES
    file_bytes: int = 2**28
    level: int = 3


def write_archives(
    pages: DataFrame,
    output_dir: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads are deduplicated: the page with
    the lowest id (nulls last) is written as a response and the rest as revisits. Duplicate rows also
    produce only one response. A null URL becomes ``about:blank``, and other columns are ignored.
    Records are timestamped with ``captured_at``, which defaults to the current time.

    Each task attempt writes uniquely named files, and Spark commits a manifest of the valid ones, so
    failed or retried attempts add no extra records. Empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    fs = Files(spark, output_dir)
    fs.make_folder(output_dir)
    output_uri = fs.qualified(output_dir)
    warc_date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    chunk_bytes = layout.chunk_bytes
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("payload"), F.lit(1)), F.lit(chunk_bytes)
    )
    payload_slices = F.transform(
        starts, lambda start: F.substring("payload", start, chunk_bytes)
    )
    chunks = _build_warc_records(pages).select(
        "*", F.posexplode(payload_slices).alias("chunk_no", "data")
    )
    manifest = chunks.drop("payload").mapInArrow(
        lambda batches: _write_files(batches, output_uri, warc_date, layout),
        "name string",
    )
    manifest.write.parquet(join(output_dir, _MANIFEST))


def read_chunks(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read archives into a chunk table with ``archive`` and the fields of ``warc_format.Chunk``.

    Without a ``write_archives`` manifest, searches recursively for ``.warc`` and ``.warc.gz`` files.
    """
    fs = Files(spark, input_dir)
    if fs.exists(join(input_dir, _MANIFEST)):
        manifest = spark.read.parquet(join(input_dir, _MANIFEST))
        paths = manifest.select(
            F.concat(F.lit(join(fs.qualified(input_dir), "")), "name")
        )
    else:
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        paths = reader.load(input_dir, pathGlobFilter="*.{warc,warc.gz}").select("path")
    num_partitions = min(max(paths.count(), 1), _MAX_READ_TASKS)
    schema = ", ".join(
        f"{name} {spark_type}" for name, (spark_type, _) in _CHUNK_TYPES.items()
    )
    return (
        paths.toDF("path")
        .repartitionByRange(num_partitions, "path")
        .mapInArrow(lambda batches: _read_files(batches, chunk_bytes), schema)
    )


def list_captures(chunks: DataFrame) -> DataFrame:
    """Return one row per response, revisit or corrupt record in a chunk table.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to``, ``url``, ``record_id`` and ``fault``. A revisit takes the computed size and digest
    of the response it references, and that response's page id as ``refers_to``. All three are null
    if the response is missing.
    """
    headers = F.col("headers")
    records = materialise(
        chunks.filter("is_last").select(
            headers[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            headers["warc-type"].alias("record_type"),
            F.lit(None).cast("long").alias("refers_to"),
            headers["warc-target-uri"].alias("url"),
            "record_id",
            "fault",
            headers["warc-refers-to"].alias("original"),
        )
    )
    is_response, is_revisit = (
        F.col("record_type").eqNullSafe(t) for t in ("response", "revisit")
    )
    payload_cols = ("payload_bytes", "payload_digest")
    revisits = records.filter(is_revisit).drop("refers_to", *payload_cols)
    originals = (
        records.filter(is_response)
        .selectExpr("record_id AS original", "page_id AS refers_to", *payload_cols)
        .join(revisits.select("original").distinct(), "original")
        .dropDuplicates(["original"])
    )
    revisits = join_lookup(revisits, materialise(originals), ["original"], "left")
    responses_and_faults = records.filter(
        is_response | F.isnotnull("fault") & ~is_revisit
    )
    return responses_and_faults.unionByName(revisits).drop("original")


def _build_warc_records(pages: DataFrame) -> DataFrame:
    """Convert each page to a response with its ``payload`` or a revisit of an ``original`` record."""
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("binary").alias("url"),
        text_hash_key("html"),
        F.unhex(F.sha1(text_bytes("html"))).alias("sha1"),
        F.length(text_bytes("html")).alias("size"),
        text_bytes("html").alias("payload"),
    )
    metadata = with_row_ids(pages.drop("payload"))
    first_page = F.min(
        F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "url", "row_id")
    )
    duplicate_keys = metadata.groupBy("key").agg(
        first_page.alias("first"), F.count("*").alias("rows")
    )
    duplicate_keys = materialise(duplicate_keys.filter("rows > 1").drop("rows"))

    originals = join_lookup(pages, duplicate_keys, ["key"])
    originals = originals.filter(
        "page_id <=> first.page_id AND url <=> first.url"
    ).drop("first")
    responses = join_lookup(pages, duplicate_keys.select("key"), ["key"], "left_anti")
    responses = responses.unionByName(originals.dropDuplicates(["key"]))
    revisits = join_lookup(metadata, duplicate_keys, ["key"]).filter(
        "row_id != first.row_id"
    )
    revisit_id = F.unhex(
        F.md5(F.concat_ws(":", F.hex("key"), "page_id", "row_id"))
    ).alias("record_id")
    revisits = revisits.select(revisit_id, "page_id", "url", "sha1", "size", "key")
    revisits = revisits.withColumnRenamed("key", "original").withColumn(
        "payload", F.lit(b"")
    )
    responses = responses.withColumnRenamed("key", "record_id")
    return responses.unionByName(revisits, allowMissingColumns=True)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )


def _write_files(
    batches: Iterable[pa.RecordBatch],
    output_uri: str,
    warc_date: str,
    layout: ArchiveLayout,
) -> Iterator[pa.RecordBatch]:
    """Stream a task's chunks into archive files and yield the file names."""
    fs, path = _resolve_filesystem(output_uri)
    slices = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["data"])
    )
    rows = chain.from_iterable(batch_slice.to_pylist() for batch_slice in slices)
    records = (chunks for _, chunks in groupby(rows, itemgetter("record_id")))
    for first_record in records:
        file_name = f"part-{uuid.uuid4().hex}.warc.gz"
        with fs.open_output_stream(join(path, file_name), None, _BATCH_BYTES) as file:
            for chunks in chain([first_record], records):
                _write_page_record(file, chunks, warc_date, layout.level)
                if file.tell() >= layout.file_bytes:
                    break
        yield pa.record_batch({"name": [file_name]})


def _write_page_record(
    file: pa.NativeFile, chunks: Iterator[dict], warc_date: str, level: int
) -> None:
    page = next(chunks)
    headers = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": _format_urn(page["record_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_CHARACTERS),
        "WARC-Payload-Digest": f"sha1:{encode_base32(page['sha1'])}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers[PAGE_ID_HEADER] = page["page_id"]
    http_head = _HTTP_HEAD.format(page["size"]).encode()
    if page["original"]:
        headers |= {
            "WARC-Refers-To": _format_urn(page["original"]),
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        }
        write_record(file, headers, len(http_head), [http_head], level)
    else:
        block = chain(
            [http_head], _verify_payload_digest(chain([page], chunks), page["sha1"])
        )
        write_record(file, headers, len(http_head) + page["size"], block, level)


def _verify_payload_digest(
    chunks: Iterable[dict], expected_digest: bytes
) -> Iterator[bytes]:
    """Yield each chunk's data, then raise if the payload's SHA-1 is not ``expected_digest``."""
    digest = hashlib.sha1()
    for chunk in chunks:
        digest.update(chunk["data"])
        yield chunk["data"]
    if digest.digest() != expected_digest:
        raise ValueError("The chunks of a record did not arrive whole and in order")


def _format_urn(key: bytes) -> str:
    return f"<{uuid.UUID(bytes=key, version=4).urn}>"


def _read_files(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        fs, path = _resolve_filesystem(uri)
        with ExitStack() as stack:
            stream = stack.enter_context(fs.open_input_stream(path, compression=None))
            stream = (
                gzip.open(stream) if path.endswith(".gz") else io.BufferedReader(stream)
            )
            buffer, buffered_bytes = [], 0
            for chunk in read_records(stack.enter_context(stream), chunk_bytes):
                buffer.append(chunk)
                buffered_bytes += (
                    len(chunk.data) + len(chunk.http_head) + _ROW_OVERHEAD_BYTES
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield _to_record_batch(uri, buffer)
                    buffer, buffered_bytes = [], 0
            if buffer:
                yield _to_record_batch(uri, buffer)


def _to_record_batch(archive_uri: str, chunks: list[Chunk]) -> pa.RecordBatch:
    columns = zip(
        _CHUNK_TYPES.items(), [[archive_uri] * len(chunks), *zip(*chunks)], strict=True
    )
    return pa.record_batch(
        {
            name: pa.array(values, arrow_type)
            for (name, (_, arrow_type)), values in columns
        }
    )

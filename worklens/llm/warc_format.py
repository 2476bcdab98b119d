"""Streaming writer and parser for WARC 1.1 records, processing one payload chunk at a time."""

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

# The profile of a revisit record whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# These headers mark a record that contains only part of the payload its digest covers.
_PARTIAL_RECORD_HEADERS = {"warc-truncated", "warc-segment-number"}

_LINE_END = b"\r\n"
_MAX_HEAD_BYTES = 2**22
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Chunk(NamedTuple):
    """A slice of a record's payload, with the cumulative size and digest including this slice.

    Names in ``headers`` are lowercased. The last chunk of a corrupt record has the error in ``fault``.
    """

    record_id: str | None
    chunk_no: int
    headers: dict[str, str]
    http_head: bytes
    data: bytes
    payload_bytes: int
    payload_digest: str
    is_last: bool
    fault: str | None


def encode_base32(digest: bytes) -> str:
    """Encode a digest in Base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def write_record(
    file: BinaryIO,
    headers: Mapping[str, str],
    size: int,
    block: Iterable[bytes],
    level: int,
) -> None:
    """Append a record as one gzip member, streaming a ``block`` that must total ``size`` bytes."""
    fields = {**headers, "Content-Length": size}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        "",
        "",
    ]
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    file.write(compressor.compress("\r\n".join(lines).encode()))
    for part in block:
        size -= len(part)
        file.write(compressor.compress(part))
    if size:
        raise ValueError(
            f"The parts of {headers['WARC-Record-ID']} do not have its stated size"
        )
    file.write(compressor.compress(2 * _LINE_END) + compressor.flush())


def read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of every record in an uncompressed stream, at least one per record.

    A digest mismatch affects only its own record. After any other corruption the next record
    boundary is unknown, so parsing stops with a final chunk that reports the error.
    """
    while True:
        reader = _RecordReader(stream)
        try:
            if not reader.open():
                return
            yield from reader.chunks(chunk_bytes)
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            yield reader.chunk(
                b"", is_last=True, fault=f"unreadable from here on: {error}"
            )
            return


class _RecordReader:
    """Reads a single record from the current position of a stream."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._headers = {}
        self._http_head = b""
        self._digest = hashlib.sha1()
        self._unread = self._payload_bytes = self._chunks = 0

    def open(self) -> bool:
        """Read the headers up to the payload. Return False if the stream has no more records."""
        while (version := self._stream.readline(_MAX_HEAD_BYTES)).isspace():
            pass
        if not version:
            return False
        if not version.startswith(b"WARC/"):
            raise ValueError("no WARC version line")
        name = ""
        for line in (
            self._read_head(_MAX_HEAD_BYTES).decode(errors="replace").split("\n")[:-2]
        ):
            if name and line[:1] in " \t":
                self._headers[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                name = name.strip().lower()
                self._headers[name] = value.strip()

        if not self._headers.get("content-length", "").isdecimal():
            raise ValueError("no content length")
        self._unread = int(self._headers["content-length"])
        if self._headers.get("content-type", "").lower().startswith("application/http"):
            self._http_head = self._read_head(min(self._unread, _MAX_HEAD_BYTES))
            self._unread -= len(self._http_head)
        return True

    def chunks(self, chunk_bytes: int) -> Iterator[Chunk]:
        """Yield the payload in chunks, flagging a SHA-1 digest mismatch on the last one."""
        while self._unread > chunk_bytes:
            yield self.chunk(self._read(chunk_bytes), is_last=False)
        last = self.chunk(self._read(self._unread), is_last=True)
        algorithm, _, expected_digest = (
            self._headers.get("warc-payload-digest", "").upper().partition(":")
        )
        has_full_payload = (
            last.headers.get("warc-type") != "revisit"
            and not _PARTIAL_RECORD_HEADERS & last.headers.keys()
        )
        digest_matches = expected_digest in (
            last.payload_digest,
            self._digest.hexdigest().upper(),
        )
        is_corrupt = algorithm == "SHA1" and has_full_payload and not digest_matches
        yield last._replace(fault="wrong payload digest") if is_corrupt else last

    def chunk(self, data: bytes, is_last: bool, fault: str | None = None) -> Chunk:
        """Update the running size and digest with ``data`` and return the next chunk."""
        self._digest.update(data)
        self._payload_bytes += len(data)
        self._chunks += 1
        chunk_key = self._headers.get("warc-record-id"), self._chunks - 1
        size_and_digest = self._payload_bytes, encode_base32(self._digest.digest())
        return Chunk(
            *chunk_key,
            self._headers,
            self._http_head,
            data,
            *size_and_digest,
            is_last,
            fault,
        )

    def _read(self, size: int) -> bytes:
        data = self._stream.read(size)
        if len(data) < size:
            raise EOFError("the payload is cut short")
        self._unread -= size
        return data

    def _read_head(self, max_bytes: int) -> bytes:
        """Read header lines up to and including the first blank line, or up to ``max_bytes``."""
        head, line = bytearray(), b""
        while line not in (_LINE_END, b"\n") and len(head) < max_bytes:
            if not (line := self._stream.readline(max_bytes - len(head))):
                raise EOFError("the headers are cut short")
            head += line
        if len(head) == _MAX_HEAD_BYTES:
            raise ValueError("the headers do not end")
        return bytes(head)

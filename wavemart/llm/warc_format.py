"""Read and write WARC 1.1 records, framed per the "Zstandard Compression for WARC Files" spec.

A file starts with a skippable frame containing its compression dictionary. Each record is stored in
a separate frame, so it can be read independently given its offset and the dictionary.
"""

import base64
import hashlib
import re
import string
import struct
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import zstandard

# Zstandard magic numbers. All 16 values starting at _SKIPPABLE mark a skippable frame.
_SKIPPABLE, _DICTIONARY = 0x184D2A50, 0x184D2A5D
_MAGIC_AND_SIZE, FRAME_HEADER_BYTES = "<II", 8

# An empty skippable frame: readers must ignore it, and it is also valid ASCII text.
EMPTY_FRAME = struct.pack(_MAGIC_AND_SIZE, _SKIPPABLE, 0).decode("ascii")

# Standard WARC profile for revisit records with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HTTP_CONTENT_TYPE = "application/http; msgtype=response"
_DOUBLE_CRLF = b"\r\n\r\n"
_READ_BYTES = 16 * 1024
_FRAME_START = re.compile(re.escape(zstandard.FRAME_HEADER))
_CORRUPTION_ERRORS = (ValueError, KeyError, struct.error, zstandard.ZstdError)


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or fails checksum validation."""


class Capture(NamedTuple):
    """A page to archive. A revisit has no ``payload`` and references the original page instead.

    If the original is from an earlier crawl, the revisit also carries its record ID and date.
    """

    page_id: int | None
    url: str | None
    sha1: bytes
    size: int
    payload: bytes | None
    original_id: int | None
    original_url: str | None
    original_record: str | None = None
    original_date: str | None = None


class Record(NamedTuple):
    """A parsed WARC record. For a revisit, the size and digest describe the original payload."""

    record_id: str
    record_type: str
    date: str
    url: str | None
    page_id: int | None
    refers_to: int | None
    payload_digest: str | None
    payload_bytes: int | None
    payload: bytes | None


_CORRUPT_RECORD = Record(**dict.fromkeys(Record._fields) | {"record_type": "damaged"})


def build_info_record(date: str, file_key: str) -> bytes:
    block = b"software: wavemart\r\nformat: WARC File Format 1.1\r\n"
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_key, date),
    }
    return _serialize_record(
        fields | {"WARC-Date": date, "Content-Type": "application/warc-fields"}, block
    )


def build_page_record(page: Capture, date: str) -> bytes:
    """Build a response record, or a revisit record (HTTP headers only) if there is no payload."""
    fields = {
        "WARC-Type": "revisit" if page.payload is None else "response",
        "WARC-Record-ID": _make_record_id(page.page_id, page.url, page.sha1, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page.url),
        "WARC-Payload-Digest": f"sha1:{_base32(page.sha1)}",
        "Page-ID": page.page_id,
        "Content-Type": _HTTP_CONTENT_TYPE,
    }
    if page.payload is None:
        same_crawl_record_id = _make_record_id(
            page.original_id, page.original_url, page.sha1, date
        )
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Truncated": "length",
            "WARC-Refers-To": page.original_record or same_crawl_record_id,
            "WARC-Refers-To-Target-URI": _escape_uri(page.original_url),
            "WARC-Refers-To-Date": page.original_date or date,
            "Refers-To-Page-ID": page.original_id,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page.size,
    }
    return _serialize_record(
        fields,
        _serialize_header("HTTP/1.1 200 OK", http_headers) + (page.payload or b""),
    )


def parse_record(data: bytes) -> Record:
    """Parse a decompressed frame into a record, validating its length and payload SHA-1."""
    fields, body = _parse_header(data)
    if len(body) != int(fields["content-length"]) + len(_DOUBLE_CRLF):
        raise CorruptArchiveError("the record is not as long as its header says")
    http_headers = {}
    payload = body[: -len(_DOUBLE_CRLF)]
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, payload = _parse_header(payload)
    algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(":")
    expected_digest = expected_digest.upper() if algorithm == "sha1" else None
    if fields["warc-type"] == "revisit":
        digest = expected_digest
        size = _number(http_headers.get("content-length"))
        payload = None
    else:
        digest = _base32(hashlib.sha1(payload).digest())
        size = len(payload)
        if expected_digest not in (None, digest):
            raise CorruptArchiveError(
                "the payload does not have the digest that its header says"
            )
    return Record(
        fields["warc-record-id"],
        fields["warc-type"],
        fields["warc-date"],
        fields.get("warc-target-uri"),
        _number(fields.get("page-id")),
        _number(fields.get("refers-to-page-id")),
        digest,
        size,
        payload,
    )


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build a file's leading frame, which stores the dictionary in compressed form."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack(_MAGIC_AND_SIZE, _DICTIONARY, len(compressed)) + compressed


def get_dictionary_end(file_prefix: bytes) -> int:
    """Return the end offset of the file's dictionary frame, or 0 if it has none."""
    magic, size = (
        struct.unpack_from(_MAGIC_AND_SIZE, file_prefix) if file_prefix else (None, 0)
    )
    return FRAME_HEADER_BYTES + size if magic == _DICTIONARY else 0


def create_decompressor(file_prefix: bytes) -> zstandard.ZstdDecompressor:
    """Create a record decompressor from a file's bytes up to at least ``get_dictionary_end``."""
    if len(file_prefix) < get_dictionary_end(file_prefix):
        raise CorruptArchiveError("the file ends within its dictionary")
    dictionary = bytes(
        file_prefix[FRAME_HEADER_BYTES : get_dictionary_end(file_prefix)]
    )
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.ZstdDecompressor().decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def read_records(content: memoryview, path: str) -> Iterator[tuple[int, int, Record]]:
    """Yield ``(offset, compressed length, record)`` for each record in a file."""
    offset = 0
    try:
        decompressor = create_decompressor(content)
        while offset != len(content):
            magic, size = struct.unpack_from(_MAGIC_AND_SIZE, content, offset)
            if magic & ~0xF == _SKIPPABLE:
                offset += FRAME_HEADER_BYTES + size
                continue
            data, length = _decompress_first_frame(content[offset:], decompressor)
            yield offset, length, parse_record(data)
            offset += length
    except _CORRUPTION_ERRORS as error:
        raise CorruptArchiveError(
            f"{path} is damaged at byte {offset}: {error}"
        ) from error


def salvage_records(content: memoryview) -> Iterator[tuple[int, int, Record]]:
    """Yield every valid record in a file, plus a ``damaged`` record for each corrupt byte range.

    After a corrupt range, reading resumes at the next magic number that starts a valid record. A
    file whose dictionary is lost is reported as a single corrupt range.
    """
    try:
        decompressor, last_valid_end = create_decompressor(content), get_dictionary_end(
            content
        )
    except _CORRUPTION_ERRORS:
        decompressor, last_valid_end = zstandard.ZstdDecompressor(), 0
    search_from = last_valid_end
    while frame_match := _FRAME_START.search(content, search_from):
        start, search_from = frame_match.span()
        try:
            data, length = _decompress_first_frame(content[start:], decompressor)
            record = parse_record(data)
        except _CORRUPTION_ERRORS:
            continue
        yield from _report_corrupt_range(content, last_valid_end, start)
        yield start, length, record
        last_valid_end = search_from = start + length
    yield from _report_corrupt_range(content, last_valid_end, len(content))


def _report_corrupt_range(
    content: memoryview, start: int, end: int
) -> Iterator[tuple[int, int, Record]]:
    if bytes(content[start:end]) not in (b"", EMPTY_FRAME.encode()):
        yield start, end - start, _CORRUPT_RECORD


def _decompress_first_frame(
    data: memoryview, decompressor: zstandard.ZstdDecompressor
) -> tuple[bytes, int]:
    stream = decompressor.decompressobj()
    parts = []
    bytes_read = 0
    while not stream.eof:
        if bytes_read == len(data):
            raise CorruptArchiveError("the file ends within a record")
        chunk = data[bytes_read : bytes_read + _READ_BYTES]
        parts.append(stream.decompress(chunk))
        bytes_read += len(chunk)
    return b"".join(parts), bytes_read - len(stream.unused_data)


def _serialize_record(fields: dict, block: bytes) -> bytes:
    return b"".join(
        [
            _serialize_header("WARC/1.1", fields | {"Content-Length": len(block)}),
            block,
            _DOUBLE_CRLF,
        ]
    )


def _serialize_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _DOUBLE_CRLF


def _parse_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(_DOUBLE_CRLF)
    pairs = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in pairs}, body


def _make_record_id(*key_parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _escape_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters so the URL is header-safe."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _number(text: str | None) -> int | None:
    return None if text is None else int(text)

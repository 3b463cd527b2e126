"""Serialisation and parsing of WARC records (ISO 28500) and their CDXJ index lines."""

import base64
import hashlib
import json
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

# Selects the gzip container format in zlib.
GZIP_WBITS = 16 + zlib.MAX_WBITS

_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_SCAN_BYTES = 64 << 10
_CHUNKED = re.compile(rb"^transfer-encoding:.*chunked", re.IGNORECASE | re.MULTILINE)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r\n")
_URL_PATTERN = re.compile(r"\w+://(?:www\.)?([^/?#:]*)(:\d+)?/?([^#]*)")


class Record(NamedTuple):
    """A parsed record: header fields keyed by lowercase name, and payload without HTTP headers."""

    fields: dict[str, str]
    payload: bytes


def sha1_base32(payload: bytes) -> str:
    """Return the Base32 SHA-1 payload digest used in web archives, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pack_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialise a record as a standalone gzip member, omitting fields that are ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        header + _DOUBLE_CRLF + block + _DOUBLE_CRLF, level, GZIP_WBITS
    )


def _parse_header(data: bytes) -> tuple[dict[str, str], int, int]:
    """Return an uncompressed record's header fields and the start and end offsets of its block."""
    end = data.find(_DOUBLE_CRLF)
    if end < 0 or not data.startswith(b"WARC/"):
        raise ValueError("no WARC header")
    lines = re.sub(r"\r\n[ \t]+", " ", data[:end].decode(errors="replace")).split(
        "\r\n"
    )
    pairs = (line.partition(":") for line in lines[1:])
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    return (
        fields,
        end + len(_DOUBLE_CRLF),
        end + len(_DOUBLE_CRLF) + int(fields["content-length"]),
    )


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if the crawler already decoded it."""
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE.match(body, offset):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        chunks.append(body[size_line.end() : size_line.end() + size])
        offset = min(size_line.end() + size + 2, len(body))
    return body


def unpack_record(data: bytes) -> Record:
    """Parse one record, gzipped or plain. Raises ``ValueError`` or ``zlib.error`` if corrupt."""
    if data.startswith(_GZIP_MAGIC):
        data = zlib.decompress(data, GZIP_WBITS)
    fields, start, end = _parse_header(data)
    if end > len(data) or data[end:].strip(b"\r\n"):
        raise ValueError("the record doesn't have its stated length")
    if not fields.get("content-type", "").startswith("application/http"):
        return Record(fields, data[start:end])
    http_headers, _, body = data[start:end].partition(_DOUBLE_CRLF)
    return Record(
        fields, _decode_chunked(body) if _CHUNKED.search(http_headers) else body
    )


def scan_records(
    file: pa.NativeFile, start: int, end: int
) -> Iterator[tuple[int, int]]:
    """Yield the offset and length of each record in a byte range, for files without an index."""
    while start < end:
        data = file.read_at(min(_SCAN_BYTES, end - start), start)
        if data.startswith(_GZIP_MAGIC):
            decompressor = zlib.decompressobj(GZIP_WBITS)
            stop = start
            while data and not decompressor.eof:
                decompressor.decompress(data)
                stop += len(data) - len(decompressor.unused_data)
                data = (
                    b""
                    if decompressor.eof
                    else file.read_at(min(_SCAN_BYTES, end - stop), stop)
                )
        else:
            stop = min(start + _parse_header(data)[2] + len(_DOUBLE_CRLF), end)
        yield start, stop - start
        start = stop


def format_index_line(
    url: str, date: str, filename: str, offset: int, length: int
) -> bytes:
    """Format a CDXJ index line: the SURT URL key, the timestamp and the record location as JSON."""
    key = url.lower()
    if url_match := _URL_PATTERN.match(key):
        key = f"{','.join(reversed(url_match[1].split('.')))}{url_match[2] or ''})/{url_match[3]}"
    location = {"url": url, "filename": filename, "offset": offset, "length": length}
    return f"{key} {re.sub(r'[^0-9]', '', date)} {json.dumps(location)}\n".encode()


def parse_index_line(line: bytes) -> tuple[str, int, int]:
    """Parse a CDXJ line into (filename, offset, length). Raises ``ValueError`` if malformed."""
    try:
        location = json.loads(line[line.index(b" {") :])
        return (
            str(location["filename"]),
            int(location["offset"]),
            int(location["length"]),
        )
    except (KeyError, TypeError, ValueError):
        raise ValueError("an index line is damaged") from None

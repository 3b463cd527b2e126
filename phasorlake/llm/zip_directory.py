"""Read the central directory of a ZIP or ZIP64 file using a few range requests."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
CHUNK_BYTES = 1 << 20


class _Record(NamedTuple):
    """A ZIP record type: its signature and the ``struct`` format of the fields to read."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def fields(self, data: bytes, pos: int = 0) -> tuple:
        if not data.startswith(self.signature, pos) or len(data) < pos + self.size:
            raise ValueError("the ZIP directory is damaged")
        return struct.unpack_from(self.layout, data, pos)


_END = _Record(b"PK\x05\x06", "<4xH4xHIIH")
_LOCATOR_64 = _Record(b"PK\x06\x07", "<8xQ4x")
_END_64 = _Record(b"PK\x06\x06", "<16xI12xQQQ")
_CENTRAL = _Record(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL = _Record(b"PK\x03\x04", "<26xHH")
_MAX_COMMENT_BYTES = 0xFFFF
_SEE_ZIP64, _ZIP64_FIELD = 0xFFFFFFFF, 1
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11


class Member(NamedTuple):
    """An archive member's name, compression method, compressed size and local header offset."""

    name: str
    method: int
    size: int
    header_offset: int


def _read_central_directory(file: pa.NativeFile) -> bytes:
    tail_length = min(file.size(), _LOCATOR_64.size + _END.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_length, file.size() - tail_length)
    # The signature can also appear inside a comment. The real end record's comment ends at EOF.
    pos = max(tail_length - _END.size + 1, 0)
    while True:
        pos = tail.rfind(_END.signature, 0, pos + len(_END.signature) - 1)
        if pos < 0:
            raise ValueError("not a ZIP file")
        disk_number, _, size, offset, comment_length = _END.fields(tail, pos)
        if pos + _END.size + comment_length == tail_length:
            break
    locator_pos = pos - _LOCATOR_64.size
    if locator_pos >= 0 and tail.startswith(_LOCATOR_64.signature, locator_pos):
        (zip64_end_offset,) = _LOCATOR_64.fields(tail, locator_pos)
        record = file.read_at(_END_64.size, min(zip64_end_offset, file.size()))
        disk_number, _, size, offset = _END_64.fields(record)
    if disk_number or offset + size > file.size():
        raise ValueError("the ZIP file is incomplete")
    return file.read_at(size, offset)


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field, in order."""
    zip64_data = b""
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_FIELD:
            zip64_data = extra[4 : 4 + length]
        extra = extra[4 + length :]
    if len(zip64_data) < 8 * values.count(_SEE_ZIP64):
        raise ValueError("a ZIP64 field is missing")
    zip64_values = iter(struct.unpack_from(f"<{len(zip64_data) // 8}Q", zip64_data))
    return [next(zip64_values) if value == _SEE_ZIP64 else value for value in values]


def read_members(file: pa.NativeFile) -> list[Member]:
    """Return the members in the central directory. Raise ``ValueError`` if it is unreadable."""
    directory = _read_central_directory(file)
    pos = 0
    members = []
    while pos < len(directory):
        flags, method, size, uncompressed_size, *lengths, offset = _CENTRAL.fields(
            directory, pos
        )
        name_pos = pos + _CENTRAL.size
        extra_pos = name_pos + lengths[0]
        pos = name_pos + sum(lengths)
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        extra = directory[extra_pos : extra_pos + lengths[1]]
        _, size, offset = _apply_zip64_extra((uncompressed_size, size, offset), extra)
        if flags & _ENCRYPTED or offset + size > file.size():
            raise ValueError(f"{name} is encrypted or incomplete")
        members.append(Member(name, method, size, offset))
    return members


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of a member's data, which requires reading its local header."""
    lengths = _LOCAL.fields(file.read_at(_LOCAL.size, member.header_offset))
    return member.header_offset + _LOCAL.size + sum(lengths)


def member_chunks(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield the uncompressed content of a stored or deflated member in chunks of bounded size."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} has the unknown compression method {member.method}"
        )
    start = data_offset(file, member)
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    for bytes_read in range(0, member.size, CHUNK_BYTES):
        chunk = file.read_at(
            min(CHUNK_BYTES, member.size - bytes_read), start + bytes_read
        )
        if member.method == STORED:
            yield chunk
            continue
        while decompressed := decompressor.decompress(chunk, CHUNK_BYTES):
            yield decompressed
            chunk = decompressor.unconsumed_tail

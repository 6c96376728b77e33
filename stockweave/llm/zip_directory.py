"""Locate the members of a ZIP or ZIP64 file with a few range reads, without extracting them."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    signature: bytes
    format: str

    @property
    def size(self) -> int:
        return len(self.signature) + struct.calcsize(self.format)

    def fields(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if len(data) < offset + self.size or not data.startswith(
            self.signature, offset
        ):
            raise ValueError("the ZIP directory is damaged")
        return struct.unpack_from(self.format, data, offset + len(self.signature))


# Record layouts from the ZIP specification; unused fields are skipped.
_EOCD = _RecordLayout(b"PK\x05\x06", "<8xIIH")
_ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<36xQQ")
_CENTRAL_HEADER = _RecordLayout(b"PK\x01\x02", "<4xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<22xHH")
_ZIP64_FIELD = 0x0001
_SEE_ZIP64_FIELD = 0xFFFFFFFF
_UTF8_NAME_FLAG = 0x0800
_LONGEST_COMMENT = 0xFFFF

_READ_BYTES = 1024**2


class Member(NamedTuple):
    """A central directory entry; ``size`` is the compressed size in bytes."""

    name: str
    method: int
    size: int
    header_offset: int


def list_members(file: pa.NativeFile) -> list[Member]:
    """Return the central directory entries. Raises ``ValueError`` unless the input is a complete ZIP file."""
    directory = file.read_at(*_locate_central_directory(file))
    pos = 0
    members = []
    while pos < len(directory):
        fields = _CENTRAL_HEADER.fields(directory, pos)
        (
            flags,
            method,
            size,
            uncompressed_size,
            name_length,
            extra_length,
            comment_length,
            header_offset,
        ) = fields
        extra_pos = pos + _CENTRAL_HEADER.size + name_length
        name = directory[pos + _CENTRAL_HEADER.size : extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME_FLAG else "cp437"
        )
        extra = directory[extra_pos : extra_pos + extra_length]
        _, size, header_offset = _resolve_zip64_values(
            [uncompressed_size, size, header_offset], extra
        )
        members.append(Member(name, method, size, header_offset))
        pos = extra_pos + extra_length + comment_length
    return members


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of the member's data. This requires the local header, which has its own extra fields."""
    lengths = _LOCAL_HEADER.fields(
        file.read_at(_LOCAL_HEADER.size, member.header_offset)
    )
    return member.header_offset + _LOCAL_HEADER.size + sum(lengths)


def content(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield the uncompressed content of a stored or deflated member in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} is compressed by the unsupported method {member.method}"
        )
    start = data_offset(file, member)
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    for bytes_read in range(0, member.size, _READ_BYTES):
        chunk = file.read_at(
            min(_READ_BYTES, member.size - bytes_read), start + bytes_read
        )
        yield chunk if member.method == STORED else decompressor.decompress(chunk)


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the length and offset of the central directory."""
    tail_length = min(
        file.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _LONGEST_COMMENT
    )
    tail = file.read_at(tail_length, file.size() - tail_length)
    # The archive comment may also contain the EOCD signature, so only accept a match whose comment ends at EOF.
    pos = len(tail) - _EOCD.size + 1
    while (
        pos > 0
        and (pos := tail.rfind(_EOCD.signature, 0, pos + len(_EOCD.signature) - 1)) >= 0
    ):
        length, offset, comment_length = _EOCD.fields(tail, pos)
        if pos + _EOCD.size + comment_length != len(tail):
            continue
        locator = tail[max(pos - _ZIP64_EOCD_LOCATOR.size, 0) : pos]
        if not locator.startswith(_ZIP64_EOCD_LOCATOR.signature):
            return length, offset
        (zip64_eocd_offset,) = _ZIP64_EOCD_LOCATOR.fields(locator)
        return _ZIP64_EOCD.fields(file.read_at(_ZIP64_EOCD.size, zip64_eocd_offset))
    raise ValueError("the file does not end with a ZIP directory")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels in ``values``, in order, with values from the ZIP64 extra field."""
    while _SEE_ZIP64_FIELD in values and len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_FIELD:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64_FIELD)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64_FIELD else value
                for value in values
            ]
        extra = extra[4 + length :]
    return values

"""Locate the members of a ZIP file using a few range reads (PKWARE APPNOTE, sections 4.3 to 4.5)."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class RecordLayout(NamedTuple):
    """A ZIP record's signature and a ``struct`` format that skips unused fields."""

    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)


END_OF_CENTRAL_DIR = RecordLayout(b"PK\x05\x06", "<4xH6xIIH")
ZIP64_LOCATOR = RecordLayout(b"PK\x06\x07", "<8xQ4x")
ZIP64_END_OF_CENTRAL_DIR = RecordLayout(b"PK\x06\x06", "<16xI20xQQ")
CENTRAL_HEADER = RecordLayout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
LOCAL_HEADER = RecordLayout(b"PK\x03\x04", "<26xHH")

ZIP64_EXTRA_ID = 1
ZIP64_SENTINEL = 0xFFFFFFFF
MAX_COMMENT_BYTES = 0xFFFF
ENCRYPTED_FLAG, UTF8_FLAG = 1, 1 << 11


class ZipMember(NamedTuple):
    """A ZIP member's name, compression ``method``, data offset (``start``) and compressed ``size``."""

    name: str
    method: int
    start: int
    size: int


def _unpack_fields(
    layout: RecordLayout, data: bytes, offset: int = 0
) -> tuple[int, ...]:
    if len(data) < offset + layout.size or not data.startswith(
        layout.signature, offset
    ):
        raise ValueError(
            f"damaged ZIP file: expected a record with the signature {layout.signature!r}"
        )
    return struct.unpack_from(layout.fields, data, offset)


def _read_fields(
    layout: RecordLayout, file: pa.NativeFile, offset: int
) -> tuple[int, ...]:
    return _unpack_fields(layout, file.read_at(layout.size, offset))


def _read_central_directory(file: pa.NativeFile) -> bytes:
    tail_size = min(
        file.size(), ZIP64_LOCATOR.size + END_OF_CENTRAL_DIR.size + MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may also contain the signature, so look for the record whose comment ends at EOF.
    eocd_offset = max(
        0, len(tail) - END_OF_CENTRAL_DIR.size + len(END_OF_CENTRAL_DIR.signature)
    )
    while (
        eocd_offset := tail.rfind(END_OF_CENTRAL_DIR.signature, 0, eocd_offset)
    ) >= 0:
        disk_number, size, offset, comment_size = _unpack_fields(
            END_OF_CENTRAL_DIR, tail, eocd_offset
        )
        if eocd_offset + END_OF_CENTRAL_DIR.size + comment_size == len(tail):
            break
    else:
        raise ValueError("not a ZIP file, or one that is cut short")
    if (locator_offset := eocd_offset - ZIP64_LOCATOR.size) >= 0 and tail.startswith(
        ZIP64_LOCATOR.signature, locator_offset
    ):
        disk_number, size, offset = _read_fields(
            ZIP64_END_OF_CENTRAL_DIR,
            file,
            *_unpack_fields(ZIP64_LOCATOR, tail, locator_offset),
        )
    if disk_number:
        raise ValueError("ZIP files that span several disks are not supported")
    return file.read_at(size, offset)


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with the corresponding values from the ZIP64 extra field, in order."""
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == ZIP64_EXTRA_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(ZIP64_SENTINEL)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + size :]
    return values


def members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members listed in the central directory without reading their contents."""
    directory = _read_central_directory(file)
    offset = 0
    while offset < len(directory):
        flags, method, size, uncompressed_size, *field_lengths, header_offset = (
            _unpack_fields(CENTRAL_HEADER, directory, offset)
        )
        name_start = offset + CENTRAL_HEADER.size
        extra_start = name_start + field_lengths[0]
        offset = name_start + sum(field_lengths)
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & UTF8_FLAG else "cp437"
        )
        if flags & ENCRYPTED_FLAG:
            raise ValueError(f"the member {name} is encrypted")
        _, size, header_offset = _apply_zip64_extra(
            [uncompressed_size, size, header_offset],
            directory[extra_start : extra_start + field_lengths[1]],
        )
        yield ZipMember(
            name,
            method,
            header_offset
            + LOCAL_HEADER.size
            + sum(_read_fields(LOCAL_HEADER, file, header_offset)),
            size,
        )

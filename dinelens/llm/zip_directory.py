"""Locate the members of a ZIP or ZIP64 archive using range reads, without extracting it."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
RAW_DEFLATE = -zlib.MAX_WBITS
GZIP = 16 + zlib.MAX_WBITS

_BLOCK_BYTES = 1 << 20
_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_EXTRA_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1 << 0, 1 << 11


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or uses a format that does not support range reads."""


class _RecordLayout(NamedTuple):
    """Layout of a fixed-size ZIP record: its signature and a ``struct`` format that skips unused fields."""

    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return len(self.signature) + struct.calcsize(self.fields)

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ArchiveError(
                f"expected a ZIP structure with the signature {self.signature!r}"
            )
        return struct.unpack_from(self.fields, data, offset + len(self.signature))


_END = _RecordLayout(b"PK\x05\x06", "<8xIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4xQ4x")
_ZIP64_END = _RecordLayout(b"PK\x06\x06", "<36xQQ")
_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<4xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<22xHH")


class Member(NamedTuple):
    """An archive member whose compressed data occupies ``size`` bytes at offset ``start``."""

    name: str
    method: int
    start: int
    size: int


def list_members(file: pa.NativeFile) -> list[Member]:
    """Return the archive's members in central directory order."""
    directory = file.read_at(*_locate_directory(file))
    members, pos = [], 0
    while pos < len(directory):
        (
            flags,
            method,
            compress_size,
            file_size,
            name_len,
            extra_len,
            comment_len,
            header_pos,
        ) = _DIRECTORY_ENTRY.unpack(directory, pos)
        name_pos = pos + _DIRECTORY_ENTRY.size
        extra_pos = name_pos + name_len
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name} is encrypted")
        _, compress_size, header_pos = _resolve_zip64_values(
            (file_size, compress_size, header_pos),
            directory[extra_pos : extra_pos + extra_len],
        )
        local_fields_len = sum(
            _LOCAL_HEADER.unpack(file.read_at(_LOCAL_HEADER.size, header_pos))
        )
        members.append(
            Member(
                name,
                method,
                header_pos + _LOCAL_HEADER.size + local_fields_len,
                compress_size,
            )
        )
        pos = extra_pos + extra_len + comment_len
    return members


def read_member_lines(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield the non-blank lines of a stored or deflated member, also gunzipping it if its name ends in ``.gz``."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(
            f"{member.name} uses the unsupported compression method {member.method}"
        )
    end = member.start + member.size
    blocks = (
        file.read_at(min(_BLOCK_BYTES, end - pos), pos)
        for pos in range(member.start, end, _BLOCK_BYTES)
    )
    if member.method == DEFLATED:
        blocks = _inflate(blocks, RAW_DEFLATE)
    if member.name.endswith(".gz"):
        blocks = _inflate(blocks, GZIP)
    partial_line = b""
    for block in blocks:
        *lines, partial_line = (partial_line + block).split(b"\n")
        yield from filter(bytes.strip, lines)
    if partial_line.strip():
        yield partial_line


def _locate_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    tail_len = min(file.size(), _ZIP64_LOCATOR.size + _END.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_len, file.size() - tail_len)
    pos = max(0, len(tail) - _END.size + len(_END.signature))
    # The signature may also appear in the archive comment, so only accept a record whose comment ends at EOF.
    while (pos := tail.rfind(_END.signature, 0, pos)) >= 0:
        size, offset, comment_len = _END.unpack(tail, pos)
        if pos + _END.size + comment_len != len(tail):
            continue
        locator_pos = pos - _ZIP64_LOCATOR.size
        if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR.signature, locator_pos):
            (zip64_end_pos,) = _ZIP64_LOCATOR.unpack(tail, locator_pos)
            size, offset = _ZIP64_END.unpack(
                file.read_at(_ZIP64_END.size, zip64_end_pos)
            )
        return size, offset
    raise ArchiveError("no ZIP directory at the end of the file")


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Replace each value that overflowed 32 bits with the next value from the ZIP64 extra field."""
    overflow_count = values.count(_ZIP64_SENTINEL)
    pos = 0
    while overflow_count and pos + 4 <= len(extra):
        field_id, size = struct.unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_EXTRA_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{overflow_count}Q", extra, pos + 4)
            )
            return tuple(
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            )
        pos += 4 + size
    return values


def _inflate(blocks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(wbits)
    for block in blocks:
        while block:
            yield decompressor.decompress(block)
            block = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits)

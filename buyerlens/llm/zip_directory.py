"""Locate the members of a ZIP file with a few range reads, so that they can be read without extraction."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

_ZIP64_EXTRA_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x1, 0x800
_MAX_COMMENT_BYTES = 0xFFFF

_CHUNK_BYTES = 2**20


class ArchiveError(ValueError):
    """Raised when a file is corrupt or its layout does not allow records to be read in place."""


class ZipMember(NamedTuple):
    """A member's name, compression method, and the offset and size of its data in the file."""

    name: str
    method: int
    start: int
    size: int


class _RecordLayout(NamedTuple):
    """A ZIP record type: its signature and the ``struct`` format of the fields that follow."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return len(self.signature) + struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise ArchiveError("The ZIP directory is damaged")
        return struct.unpack_from(self.layout, data, offset + len(self.signature))


# ZIP record layouts. Unused fields are skipped as pad bytes.
_EOCD = _RecordLayout(b"PK\x05\x06", "<6xHIIH")
_ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<28xQQQ")
_CENTRAL_DIRECTORY_HEADER = _RecordLayout(b"PK\x01\x02", "<4xHH8xIIHHH8xI")
_LOCAL_FILE_HEADER = _RecordLayout(b"PK\x03\x04", "<22xHH")


def read_range(file: pa.NativeFile, start: int, size: int) -> bytes:
    if start < 0 or size < 0 or start + size > file.size():
        raise ArchiveError(f"Bytes {start} to {start + size} lie outside the file")
    return file.read_at(size, start)


def _read_central_directory(file: pa.NativeFile) -> tuple[int, bytes]:
    """Return the central directory's entry count and raw bytes."""
    tail_size = min(
        file.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES
    )
    tail = read_range(file, file.size() - tail_size, tail_size)
    offset = max(len(tail) - _EOCD.size + len(_EOCD.signature), 0)
    # The archive comment may also contain the signature. The real EOCD record is the one whose comment ends at EOF.
    while (offset := tail.rfind(_EOCD.signature, 0, offset)) >= 0:
        count, size, start, comment_size = _EOCD.unpack(tail, offset)
        if offset + _EOCD.size + comment_size != len(tail):
            continue
        if offset >= _ZIP64_EOCD_LOCATOR.size and tail.startswith(
            _ZIP64_EOCD_LOCATOR.signature, offset - _ZIP64_EOCD_LOCATOR.size
        ):
            (zip64_eocd_offset,) = _ZIP64_EOCD_LOCATOR.unpack(
                tail, offset - _ZIP64_EOCD_LOCATOR.size
            )
            count, size, start = _ZIP64_EOCD.unpack(
                read_range(file, zip64_eocd_offset, _ZIP64_EOCD.size)
            )
        return count, read_range(file, start, size)
    raise ArchiveError("The file does not end in a ZIP directory")


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field, which lists them in order."""
    zip64_values = []
    while len(extra) >= 4:
        tag, size = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_EXTRA_ID:
            zip64_values = list(struct.unpack_from(f"<{size // 8}Q", extra, 4))
        extra = extra[4 + size :]
    if len(zip64_values) < values.count(_ZIP64_SENTINEL):
        raise ArchiveError("A ZIP64 entry lacks its sizes")
    return [
        zip64_values.pop(0) if value == _ZIP64_SENTINEL else value for value in values
    ]


def list_members(file: pa.NativeFile) -> list[ZipMember]:
    """List the members in the central directory of a ZIP or ZIP64 file."""
    count, directory = _read_central_directory(file)
    members, offset = [], 0
    for _ in range(count):
        entry = _CENTRAL_DIRECTORY_HEADER.unpack(directory, offset)
        (
            flags,
            method,
            size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = entry
        name_end = offset + _CENTRAL_DIRECTORY_HEADER.size + name_size
        name = directory[offset + _CENTRAL_DIRECTORY_HEADER.size : name_end].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ArchiveError(f"The member {name} is encrypted")
        _, size, header_offset = _apply_zip64_extra(
            (uncompressed_size, size, header_offset),
            directory[name_end : name_end + extra_size],
        )
        # The local header has its own name and extra field, whose sizes may differ from the central directory's.
        local_field_sizes = _LOCAL_FILE_HEADER.unpack(
            read_range(file, header_offset, _LOCAL_FILE_HEADER.size)
        )
        members.append(
            ZipMember(
                name,
                method,
                header_offset + _LOCAL_FILE_HEADER.size + sum(local_field_sizes),
                size,
            )
        )
        offset = name_end + extra_size + comment_size
    return members


def _decompress_chunks(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)


def iter_member_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream the non-empty lines of a text member, handling both ZIP deflate compression and gzipped content."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(
            f"The member {member.name} has the unknown compression method {member.method}"
        )
    end = member.start + member.size
    chunks = (
        read_range(file, offset, min(_CHUNK_BYTES, end - offset))
        for offset in range(member.start, end, _CHUNK_BYTES)
    )
    if member.method == DEFLATED:
        chunks = _decompress_chunks(chunks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        chunks = _decompress_chunks(chunks, 16 + zlib.MAX_WBITS)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from filter(None, lines)
    if partial_line:
        yield partial_line

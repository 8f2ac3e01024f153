"""Locate the members of a ZIP file with a few range reads, following PKWARE's APPNOTE."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyarrow import NativeFile

STORED, DEFLATED = 0, 8

# ZIP record types as (signature, layout) pairs. Each layout unpacks only the fields needed here.
_EOCD_RECORD = b"PK\x05\x06", struct.Struct("<4x H 4x H I I H")
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", struct.Struct("<4x 4x Q 4x")
_ZIP64_EOCD_RECORD = b"PK\x06\x06", struct.Struct("<4x 12x I 12x Q Q Q")
_DIRECTORY_ENTRY = b"PK\x01\x02", struct.Struct("<4x 4x H H 8x I I H H H 8x I")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<4x 22x H H")

_MAX_COMMENT_BYTES = 0xFFFF
_SEE_ZIP64, _ZIP64_FIELD = 0xFFFFFFFF, 1
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_CHUNK_BYTES = 1 << 20


class ZipMember(NamedTuple):
    """A file inside a ZIP archive, and the byte range of its data."""

    name: str
    method: int
    offset: int
    length: int


def read_members(file: NativeFile) -> Iterator[ZipMember]:
    """Yield the members in the central directory. Raises ValueError for a corrupt, encrypted or multi-part archive."""
    count, size, offset = _locate_directory(file)
    directory, pos = file.read_at(size, offset), 0
    for _ in range(count):
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            *field_lengths,
            header_offset,
        ) = _unpack(_DIRECTORY_ENTRY, directory, pos)
        name_pos = pos + _DIRECTORY_ENTRY[1].size
        extra_pos = name_pos + field_lengths[0]
        pos = name_pos + sum(field_lengths)
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        _, compressed_size, header_offset = _apply_zip64_extra(
            [uncompressed_size, compressed_size, header_offset],
            directory[extra_pos : extra_pos + field_lengths[1]],
        )
        # The local header repeats the name, and has an extra field of its own.
        header_size = _LOCAL_HEADER[1].size
        yield ZipMember(
            name,
            method,
            header_offset
            + header_size
            + sum(_unpack(_LOCAL_HEADER, file.read_at(header_size, header_offset))),
            compressed_size,
        )


def read_chunks(file: NativeFile, start: int, stop: int) -> Iterator[bytes]:
    """Read a byte range in chunks."""
    return (
        file.read_at(min(_CHUNK_BYTES, stop - pos), pos)
        for pos in range(start, stop, _CHUNK_BYTES)
    )


def inflate(chunks: Iterable[bytes], *, gzip: bool) -> Iterator[bytes]:
    """Decompress a deflated member, or concatenated gzip members, in chunks of bounded size."""
    wbits = zlib.MAX_WBITS | 16 if gzip else -zlib.MAX_WBITS
    stream = None
    for chunk in chunks:
        while chunk:
            stream = stream or zlib.decompressobj(wbits)
            yield stream.decompress(chunk, _CHUNK_BYTES)
            chunk, stream = (
                (stream.unused_data, None)
                if stream.eof
                else (stream.unconsumed_tail, stream)
            )
    if stream:
        yield stream.flush()
        if not stream.eof:
            raise ValueError("compressed data ends early")


def _locate_directory(file: NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    eocd_size = _EOCD_RECORD[1].size
    locator_size = _ZIP64_EOCD_LOCATOR[1].size
    tail_size = min(file.size(), locator_size + eocd_size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may also contain the signature. The real EOCD record is the one whose comment ends at EOF.
    pos = tail.rfind(_EOCD_RECORD[0], 0, max(len(tail) - eocd_size + 4, 0))
    while pos >= 0 and pos + eocd_size + _unpack(_EOCD_RECORD, tail, pos)[-1] != len(
        tail
    ):
        pos = tail.rfind(_EOCD_RECORD[0], 0, pos)
    if pos < 0:
        raise ValueError("there is no end of a ZIP directory")
    disk, count, size, offset, _ = _unpack(_EOCD_RECORD, tail, pos)
    if pos >= locator_size and tail.startswith(
        _ZIP64_EOCD_LOCATOR[0], pos - locator_size
    ):
        (eocd64_offset,) = _unpack(_ZIP64_EOCD_LOCATOR, tail, pos - locator_size)
        disk, count, size, offset = _unpack(
            _ZIP64_EOCD_RECORD, file.read_at(_ZIP64_EOCD_RECORD[1].size, eocd64_offset)
        )
    if disk or offset + size > file.size():
        raise ValueError("the ZIP directory lies outside the file")
    return count, size, offset


def _unpack(
    record: tuple[bytes, struct.Struct], content: bytes, pos: int = 0
) -> tuple[int, ...]:
    signature, layout = record
    if not content.startswith(signature, pos) or len(content) - pos < layout.size:
        raise ValueError(f"a ZIP record {signature!r} is missing")
    return layout.unpack_from(content, pos)


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with values from the ZIP64 extra field, which stores only those values."""
    pos = 0
    while _SEE_ZIP64 in values and pos + 4 <= len(extra):
        field_id, size = struct.unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_FIELD and size >= 8 * values.count(_SEE_ZIP64):
            zip64_values = iter(struct.unpack_from(f"<{size // 8}Q", extra, pos + 4))
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        pos += 4 + size
    return values

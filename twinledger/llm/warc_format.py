"""Encode WARC records as gzip members and read them starting from an arbitrary file offset."""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
COMPRESSION_LEVEL = 4
READ_BYTES = 1 << 13
# Maximum size of a stored (uncompressed) deflate block; longer data is interrupted by another block header.
STORED_BLOCK_BYTES = 65_535

_BLANK_LINE = b"\r\n\r\n"
_VERSION_PATTERN = re.compile(rb"WARC/\d+\.\d+\r\n")


class CorruptArchiveError(ValueError):
    """Raised when an expected WARC record is missing, truncated or malformed."""


class WarcRecord(NamedTuple):
    """A WARC record whose gzip member spans the byte range ``[offset, end)``. Header names are lowercase."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers stripped."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def encode_record(
    headers: Mapping[str, object], block: bytes, level: int = COMPRESSION_LEVEL
) -> bytes:
    """Encode one record as a gzip member, omitting headers whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    ]
    raw_header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}"
    return gzip.compress(
        b"".join([raw_header.encode(), _BLANK_LINE, block, _BLANK_LINE]), level, mtime=0
    )


def read_records_in_range(
    file: BinaryIO, file_size: int, start: int, end: int
) -> Iterator[WarcRecord]:
    """Yield the records whose gzip members start in ``[start, end)``, even if they extend past ``end``.

    Ranges that partition a file yield each record exactly once, or one of them raises `CorruptArchiveError`.
    """
    offset = 0
    if start:
        offset = next(
            (
                pos
                for pos in _find_magic_offsets(file, start, end)
                if _is_record_boundary(file, file_size, pos)
            ),
            None,
        )
        if offset is None:
            return
    while offset < end:
        record = _read_record_at(file, offset)
        yield record
        offset = record.end
    # Fail here, or the next range would treat valid records just before a corrupt one as false positives and
    # silently skip them.
    if not _is_record_boundary(file, file_size, offset):
        raise CorruptArchiveError(
            f"a record at or soon after offset {offset} is damaged"
        )


def _find_magic_offsets(file: BinaryIO, start: int, end: int) -> Iterator[int]:
    for chunk_start in range(start, end, READ_BYTES):
        file.seek(chunk_start)
        data = file.read(min(READ_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1)
        yield from (
            chunk_start + match.start() for match in re.finditer(GZIP_MAGIC, data)
        )


def _is_record_boundary(file: BinaryIO, file_size: int, offset: int) -> bool:
    """Return whether consecutive valid records run from ``offset`` to EOF or span more than a stored deflate block.

    One valid record is not enough, because a payload can itself be an archive that deflate stored uncompressed.
    """
    lookahead_end = min(file_size, offset + STORED_BLOCK_BYTES + 1)
    try:
        while offset < lookahead_end:
            offset = _read_record_at(file, offset).end
    except CorruptArchiveError:
        return False
    return True


def _read_record_at(file: BinaryIO, offset: int) -> WarcRecord:
    content, end = _decompress_member(file, offset)
    raw_header, _, body = content.partition(_BLANK_LINE)
    headers: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    length = headers.get("content-length", "")
    if not (
        _VERSION_PATTERN.match(raw_header)
        and length.isdecimal()
        and body[int(length) :] == _BLANK_LINE
    ):
        raise CorruptArchiveError(
            f"the gzip member at offset {offset} is not exactly one WARC record"
        )
    return WarcRecord(offset, end, headers, body[: int(length)])


def _decompress_member(file: BinaryIO, offset: int) -> tuple[bytes, int]:
    """Decompress the gzip member at ``offset``, verify its checksum, and return its content and end offset."""
    file.seek(offset)
    decompressor = zlib.decompressobj(wbits=31)
    chunks = []
    end = offset
    while not decompressor.eof:
        if not (data := file.read(READ_BYTES)):
            raise CorruptArchiveError(f"the gzip member at offset {offset} is cut off")
        try:
            chunks.append(decompressor.decompress(data))
        except zlib.error as error:
            raise CorruptArchiveError(
                f"there is no valid gzip member at offset {offset}"
            ) from error
        end += len(data)
    return b"".join(chunks), end - len(decompressor.unused_data)

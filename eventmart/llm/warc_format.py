"""Encode WARC 1.1 (ISO 28500) records, one per gzip member, and read them from any byte offset."""

import gzip
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

from eventmart.llm.task_files import CorruptFileError

# A gzip member starts with two magic bytes followed by the compression method (8 = deflate).
GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_PREFIX = b"WARC/1."
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_HEADER_TERMINATOR = b"\r\n\r\n"

# Deflate stores incompressible data verbatim, in blocks of at most this size.
_MAX_STORED_BLOCK_BYTES = 65_535
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 4
_READ_BYTES = 2**13
_SCAN_BYTES = 2**16


@dataclass(frozen=True)
class Record:
    """A WARC record and the byte range of its gzip member. Header field names are lowercase."""

    offset: int
    end: int
    fields: dict[str, str]
    block: bytes


def head(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is None."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR


def split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its header fields, keyed by lowercase name, and body."""
    header, _, body = message.partition(_HEADER_TERMINATOR)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def encode_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a standalone gzip member."""
    record = (
        head("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _HEADER_TERMINATOR
    )
    return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)


def read_records_in_range(
    stream: BinaryIO, file_size: int, start: int, end: int
) -> Iterator[Record]:
    """Yield the records whose gzip members begin in the byte range ``[start, end)``.

    Ranges that partition a file therefore yield each record exactly once. Corruption is never
    silently skipped: each range also validates the offset where the next range must resume.
    """
    offset = 0
    if start:
        candidates = _find_magic_offsets(stream, start, end)
        offset = next(
            (pos for pos in candidates if _is_record_boundary(stream, file_size, pos)),
            file_size,
        )
    while offset < end and (record := _read_record_at(stream, offset)):
        yield record
        offset = record.end
    if not _is_record_boundary(stream, file_size, offset):
        raise CorruptFileError(
            f"a WARC record at or shortly after byte {offset} is damaged"
        )


def _find_magic_offsets(stream: BinaryIO, start: int, end: int) -> Iterator[int]:
    for chunk_start in range(start, end, _SCAN_BYTES):
        stream.seek(chunk_start)
        chunk = stream.read(min(_SCAN_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1)
        pos = -1
        while (pos := chunk.find(GZIP_MAGIC, pos + 1)) >= 0:
            yield chunk_start + pos


def _is_record_boundary(stream: BinaryIO, file_size: int, offset: int) -> bool:
    """Check that valid records run from ``offset`` to EOF or past the maximum stored block size.

    A single valid record may be a false positive: a payload can itself be a compressed archive,
    which deflate stores verbatim. Such nested records cannot continue past their stored block.
    """
    lookahead_end = min(file_size, offset + _MAX_STORED_BLOCK_BYTES + 1)
    while offset < lookahead_end and (record := _read_record_at(stream, offset)):
        offset = record.end
    return offset >= lookahead_end


def _read_record_at(stream: BinaryIO, offset: int) -> Record | None:
    """Return the record at ``offset``, or None if its gzip header, CRC or WARC header is invalid."""
    stream.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    try:
        while not decompressor.eof and (compressed := stream.read(_READ_BYTES)):
            content += decompressor.decompress(compressed)
            if not _VERSION_PREFIX.startswith(content[: len(_VERSION_PREFIX)]):
                return None
    except zlib.error:
        return None
    fields, body = split_header(bytes(content))
    block = body.removesuffix(_HEADER_TERMINATOR)
    if not (decompressor.eof and _MANDATORY_FIELDS <= fields.keys()):
        return None
    if not fields["content-length"].isdecimal() or int(fields["content-length"]) != len(
        block
    ):
        return None
    return Record(offset, stream.tell() - len(decompressor.unused_data), fields, block)

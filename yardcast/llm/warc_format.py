"""Serialize and parse individual WARC records, uncompressed or as one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
HTTP_CONTENT = "application/http; msgtype=response"

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 2**13
_MAX_HEADER_BYTES = 2**24


class WarcRecord(NamedTuple):
    """A record's header fields keyed by lowercase name, its block, and the next record's offset."""

    fields: Mapping[str, str]
    block: bytes
    successor: int

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_HEADER_TERMINATOR)[2] if is_http else self.block


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record from its header fields and block, adding ``Content-Length``."""
    headers = {**fields, "Content-Length": len(block)}.items()
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers)]
    record = b"".join(
        ("\r\n".join(lines).encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR)
    )
    if not compress:
        return record
    compressor = zlib.compressobj(1, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and the path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    if not rest.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)


class ArchiveRange:
    """A byte range of an archive. Records that start in the range may extend past its end."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._start = start
        self._end = end
        self._compressed = file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC
        self._held = file.read_at(end - start + len(PLAIN_MAGIC), start)

    def candidates(self) -> dict[int, int]:
        """Map each offset that parses as a record to its successor, including false positives."""
        magic = GZIP_MAGIC if self._compressed else PLAIN_MAGIC
        successors = {}
        position = self._held.find(magic)
        while 0 <= position < self._end - self._start:
            if record := self.record(self._start + position, with_block=False):
                successors[self._start + position] = record.successor
            position = self._held.find(magic, position + 1)
        return successors

    def record(self, offset: int, with_block: bool = True) -> WarcRecord | None:
        """Parse the record at ``offset``, or return None if it is truncated or malformed."""
        if self._compressed:
            data, successor = self._inflate(offset)
        else:
            data = self._read(offset, _READ_BYTES)
            while _HEADER_TERMINATOR not in data and len(data) < _MAX_HEADER_BYTES:
                if not (chunk := self._read(offset + len(data), len(data))):
                    break
                data += chunk
        fields, block_start = _parse_header(data)
        length = fields.get("content-length", "")
        if not (length.isascii() and length.isdigit() and len(length) < 19):
            return None
        block_end = block_start + int(length)
        if self._compressed:
            is_complete = data[block_end:] == _HEADER_TERMINATOR
            return (
                WarcRecord(fields, data[block_start:block_end], successor)
                if is_complete
                else None
            )
        if (
            self._read(offset + block_end, len(_HEADER_TERMINATOR))
            != _HEADER_TERMINATOR
        ):
            return None
        block = self._read(offset + block_start, int(length)) if with_block else b""
        return WarcRecord(fields, block, offset + block_end + len(_HEADER_TERMINATOR))

    def _read(self, offset: int, size: int) -> bytes:
        position = offset - self._start
        if position + size <= len(self._held):
            return self._held[position : position + size]
        return self._file.read_at(size, offset) if offset < self._file.size() else b""

    def _inflate(self, offset: int) -> tuple[bytes, int]:
        """Decompress the gzip member at ``offset`` and return its content and end offset.

        The content is empty if the member is corrupt or not a WARC record. A payload may itself be
        a gzip file of any decompressed size, so the magic bytes are checked first to reject it.
        """
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        try:
            prefix = decompressor.copy().decompress(
                self._read(offset, _READ_BYTES), len(PLAIN_MAGIC)
            )
            if not PLAIN_MAGIC.startswith(prefix):
                return b"", offset
            while not decompressor.eof and (data := self._read(offset, _READ_BYTES)):
                chunks.append(decompressor.decompress(data))
                offset += len(data)
        except zlib.error:
            return b"", offset
        return b"".join(chunks) if decompressor.eof else b"", offset - len(
            decompressor.unused_data
        )


def _parse_header(data: bytes) -> tuple[dict[str, str], int]:
    end = data.find(_HEADER_TERMINATOR)
    if end < 0 or not data.startswith(PLAIN_MAGIC):
        return {}, 0
    lines = (
        line.partition(":")
        for line in data[:end].decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, end + len(
        _HEADER_TERMINATOR
    )

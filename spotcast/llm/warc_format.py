"""Serialisation and corruption-tolerant parsing of WARC 1.1 (ISO 28500) records."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import pyarrow as pa

# Records and gzip members larger than this are quarantined instead of loaded.
MAX_RECORD_BYTES = 1 << 30

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE_PATTERN.pattern)
_HEADER_END_PATTERN = re.compile(_BLANK_LINE)
_MAX_MARKER_BYTES = 10
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_GZIP_WBITS = 31
_BUFFER_BYTES, _STEP_BYTES = 1 << 20, 1 << 13


@dataclass(frozen=True)
class Record:
    """A validated record, with lowercase header field names and its byte range in the file."""

    start: int
    end: int
    fields: Mapping[str, str]
    block: bytes


@dataclass(frozen=True)
class Gap:
    """A byte range with no valid record, and the first validation error found in it."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def pack_record(
    fields: Mapping[str, object], block: bytes, compress: bool = True
) -> bytes:
    """Serialise a record, as its own gzip member if ``compress``. Fields set to None are omitted."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    record = b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )
    return zlib.compress(record, 3, _GZIP_WBITS) if compress else record


def salvage_records(file: pa.NativeFile) -> Iterator[Record | Gap]:
    """Yield the valid records and gaps of a plain or gzipped archive, in file order.

    After a validation error, parsing resumes at the next gzip member or version line that starts a
    valid record. Only one member is held in memory at a time.
    """
    return _scan_records(_BufferedReader(file), _RECORD_START_PATTERN)


class _BufferedReader:
    """Random-access file reader backed by a single buffer."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.size = file.size()
        self._file = file
        self._start = 0
        self._buffer = b""

    def read(self, position: int, count: int) -> bytes:
        count = min(count, self.size - position)
        if count <= 0:
            return b""
        if not self._start <= position <= self._start + len(self._buffer) - count:
            read_size = min(max(count, _BUFFER_BYTES), self.size - position)
            self._start, self._buffer = position, self._file.read_at(
                read_size, position
            )
        return self._buffer[position - self._start : position - self._start + count]

    def find(self, pattern: re.Pattern, position: int) -> int:
        """Return the offset of the next match from ``position``, or the file size if not found."""
        for start in range(position, self.size, _STEP_BYTES):
            if match := pattern.search(
                self.read(start, _STEP_BYTES + _MAX_MARKER_BYTES)
            ):
                return start + match.start()
        return self.size


def _scan_records(
    window: _BufferedReader, start_pattern: re.Pattern
) -> Iterator[Record | Gap]:
    position, gap = 0, None
    while position < window.size:
        try:
            marker = start_pattern.match(window.read(position, _MAX_MARKER_BYTES))
            if not marker:
                raise _CorruptRecordError("no gzip member or version line")
            read_entries = (
                _read_gzip_member if marker[0] == _GZIP_MAGIC else _read_record
            )
            entries, end = read_entries(window, position)
        except _CorruptRecordError as error:
            gap = gap or Gap(position, window.size, str(error))
            position = window.find(start_pattern, position + 1)
            continue
        if gap:
            yield replace(gap, end=position)
        yield from entries
        position, gap = end, None
    if gap:
        yield gap


def _read_gzip_member(
    window: _BufferedReader, start: int
) -> tuple[list[Record | Gap], int]:
    """Return a gzip member's entries and end offset. Every entry gets the member's byte range."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    position = start
    while not decompressor.eof:
        chunk = window.read(position, _STEP_BYTES)
        if not chunk:
            raise _CorruptRecordError("gzip member is cut off")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise _CorruptRecordError("gzip member is corrupt") from error
        if len(content) > MAX_RECORD_BYTES:
            raise _CorruptRecordError("gzip member is too large")
        position += len(chunk)
    end = position - len(decompressor.unused_data)
    entries = _scan_records(
        _BufferedReader(pa.BufferReader(content)), _VERSION_LINE_PATTERN
    )
    return [replace(entry, start=start, end=end) for entry in entries], end


def _read_record(window: _BufferedReader, start: int) -> tuple[list[Record], int]:
    header_end = window.find(_HEADER_END_PATTERN, start)
    if header_end == window.size or header_end - start > MAX_RECORD_BYTES:
        raise _CorruptRecordError("header is cut off")
    fields = _parse_fields(window.read(start, header_end - start))
    length = fields["content-length"]
    block_start = header_end + len(_BLANK_LINE)
    if not re.fullmatch("[0-9]{1,18}", length) or int(length) > MAX_RECORD_BYTES:
        raise _CorruptRecordError("content length is unusable")
    if window.read(block_start + int(length), len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("block does not end at its content length")
    block = window.read(block_start, int(length))
    _check_digest(block, fields.get("warc-block-digest", ""))
    end = block_start + len(block) + len(_BLANK_LINE)
    return [Record(start, end, fields, block)], end


def _parse_fields(header: bytes) -> dict[str, str]:
    fields = {}
    for line in re.split(r"\r\n(?![ \t])", header.decode(errors="replace"))[1:]:
        name, colon, value = line.partition(":")
        # A required field is duplicated when a truncated header runs into the next record.
        if not colon or name.lower() in _REQUIRED_FIELDS and name.lower() in fields:
            raise _CorruptRecordError("header is malformed")
        fields[name.lower()] = value.strip()
    if not _REQUIRED_FIELDS <= fields.keys():
        raise _CorruptRecordError("header lacks a required field")
    return fields


def _check_digest(block: bytes, digest_field: str) -> None:
    algorithm, _, expected = digest_field.lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, block).digest()
        if expected != digest.hex() and expected.rstrip("=") != _base32(digest):
            raise _CorruptRecordError("block digest does not match")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")

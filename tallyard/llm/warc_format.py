"""Serialize and parse WARC records (ISO 28500), and recover valid records from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_LINE_BYTES = 10
_MEMBER_OR_VERSION_LINE = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_FIELD = re.compile(r"([\w!#$%&'*+.^`|~-]+):[ \t]*(.*)", re.ASCII)
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_INFLATE_STEP = 16 * 1024


class Record(NamedTuple):
    """A valid record with its byte range, or that of its gzip member. Header field names are lowercase."""

    offset: int
    length: int
    fields: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    """A byte range with no readable record, and the validation check that failed at its start."""

    offset: int
    length: int
    problem: str


class _CorruptRecordError(Exception):
    """Raised when validation fails. The message names the failed check."""


class _TruncatedRecordError(_CorruptRecordError):
    """Raised when validation fails but might succeed with more input."""


def sha1_base32(data: bytes) -> str:
    """Return the conventional WARC digest (Base32 SHA-1) without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(
    fields: Mapping[str, object], block: bytes, compress: bool
) -> bytes:
    """Serialize a record with its length and block digest, optionally as a gzip member. Null fields are omitted."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in all_fields.items()
            if value is not None
        ),
    ]
    record = b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, wbits=_GZIP_WBITS) if compress else record


def salvage_records(
    chunks: Iterable[bytes], max_record_bytes: int
) -> Iterator[Record | Gap]:
    """Yield records and gaps from a chunked archive, covering every byte except empty gzip members.

    A corrupt record's length cannot be trusted, so after a validation failure the scan resumes at
    the next byte and continues to the next gzip member or version line that passes all checks.
    """
    stream, gap = _StreamBuffer(chunks), None
    while stream.has_more():
        try:
            entries, end = _read_next(stream.data, stream.place, max_record_bytes)
        except _CorruptRecordError as error:
            if (
                isinstance(error, _TruncatedRecordError)
                and stream.waiting <= max_record_bytes
                and stream.extend()
            ):
                continue
            gap = gap or Gap(stream.offset, 0, str(error))
            stream.skip_to_candidate()
            continue
        if gap:
            yield gap._replace(length=stream.offset - gap.offset)
        yield from (
            entry._replace(offset=stream.offset, length=end - stream.place)
            for entry in entries
        )
        stream.place, gap = end, None
    if gap:
        yield gap._replace(length=stream.offset - gap.offset)


class _StreamBuffer:
    """Sliding buffer over byte chunks that grows only to fit one record. `place` is the read position in `data`."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self.data, self.place = b"", 0
        self._pieces, self._dropped = iter(chunks), 0

    @property
    def offset(self) -> int:
        return self._dropped + self.place

    @property
    def waiting(self) -> int:
        return len(self.data) - self.place

    def has_more(self) -> bool:
        while self.waiting < _VERSION_LINE_BYTES and self.extend():
            pass
        return self.waiting > 0

    def extend(self) -> bool:
        """Discard consumed bytes and read enough to at least double the rest. Return False if no input is left."""
        new_data = bytearray()
        for chunk in self._pieces:
            new_data += chunk
            if len(new_data) > self.waiting:
                break
        if new_data:
            self._dropped, self.data, self.place = (
                self.offset,
                self.data[self.place :] + new_data,
                0,
            )
        return bool(new_data)

    def skip_to_candidate(self) -> None:
        self.place += 1
        while not (candidate := _MEMBER_OR_VERSION_LINE.search(self.data, self.place)):
            self.place = max(self.place, len(self.data) - _VERSION_LINE_BYTES)
            if not self.extend():
                break
        self.place = candidate.start() if candidate else len(self.data)


def _read_next(
    data: bytes, start: int, max_record_bytes: int
) -> tuple[list[Record | Gap], int]:
    if data.startswith(_GZIP_MAGIC, start):
        return _read_member(data, start, max_record_bytes)
    record = _read_record(data, start, max_record_bytes)
    return [record], start + record.length


def _read_member(
    data: bytes, start: int, max_record_bytes: int
) -> tuple[list[Record | Gap], int]:
    """Return a gzip member's records and gaps, and its end offset. A member may contain multiple records."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    pos = start
    while not decompressor.eof:
        chunk = data[pos : pos + _INFLATE_STEP]
        if not chunk:
            raise _TruncatedRecordError("truncated_member")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise _CorruptRecordError("corrupt_member") from error
        if len(content) > max_record_bytes:
            raise _CorruptRecordError("oversized_member")
        pos += len(chunk)
    # A gzipped payload inside a corrupt uncompressed record is part of that record's gap.
    if content and not _VERSION_LINE.search(content):
        raise _CorruptRecordError("no_version_line")
    # Nested members must be strictly smaller, so a self-containing member cannot cause infinite recursion.
    return list(salvage_records([content], len(content) - 1)), pos - len(
        decompressor.unused_data
    )


def _read_record(data: bytes, start: int, max_record_bytes: int) -> Record:
    version_match = _VERSION_LINE.match(data, start)
    if not version_match:
        raise _CorruptRecordError("no_version_line")
    fields, block_start = _read_fields(data, version_match.end())
    block_end = block_start + int(fields["content-length"])
    if block_end - start > max_record_bytes:
        raise _CorruptRecordError("oversized_record")
    if block_end + len(_BLANK_LINE) > len(data):
        raise _TruncatedRecordError("truncated_record")
    if not data.startswith(_BLANK_LINE, block_end):
        raise _CorruptRecordError("wrong_length")
    block = data[block_start:block_end]
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if "warc-block-digest" in fields:
        _check_digest(fields["warc-block-digest"], block)
    elif fields["warc-type"] != "revisit" and not fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _check_digest(fields.get("warc-payload-digest", ""), payload)
    return Record(start, block_end + len(_BLANK_LINE) - start, fields, payload)


def _read_fields(data: bytes, pos: int) -> tuple[dict[str, str], int]:
    """Parse header fields up to the blank line. Return the fields and the block's start offset."""
    fields, name = {}, None
    while (line_end := data.find(b"\r\n", pos)) != pos:
        if line_end < 0:
            raise _TruncatedRecordError("bad_header")
        line = data[pos:line_end].decode(errors="replace")
        pos = line_end + 2
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
            continue
        field_match = _FIELD.fullmatch(line)
        name = field_match and field_match[1].lower()
        # A truncated header runs into the next record's header, which produces duplicate fields.
        if not name or (name in fields and name in _MANDATORY_FIELDS):
            raise _CorruptRecordError("bad_header")
        fields[name] = field_match[2].rstrip(" \t")
    if not all(map(fields.get, _MANDATORY_FIELDS)) or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptRecordError("bad_header")
    return fields, pos + 2


def _check_digest(digest_header: str, data: bytes) -> None:
    """Verify a Base32 or hex digest. Digests with an unknown algorithm cannot be verified and are skipped."""
    label, _, expected = digest_header.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if expected.upper().rstrip("=") not in (
            base64.b32encode(digest).decode().rstrip("="),
            digest.hex().upper(),
        ):
            raise _CorruptRecordError("wrong_digest")

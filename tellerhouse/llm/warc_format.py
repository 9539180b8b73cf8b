"""Streaming reader and writer for WARC 1.1 records (ISO 28500) that avoid loading full payloads into memory."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MAX_HEADER_BYTES = 16 << 20

_END_OF_RECORD = b"\r\n\r\n"
_FASTEST, _GZIP = 1, 31


class CorruptArchiveError(ValueError):
    """Raised when a stream is not valid WARC, is truncated, or has a payload that does not match its digest."""


class Chunk(NamedTuple):
    """A chunk of a record's payload. ``running_bytes`` and ``running_sha1`` are cumulative through this chunk."""

    record_no: int
    chunk_no: int
    fields: Mapping[str, str]
    http_head: bytes
    data: bytes
    running_bytes: int
    running_sha1: str
    is_last: bool


def format_digest(sha1: str) -> str:
    """Convert a hex SHA-1 to the WARC digest format, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}"


def write_record(
    stream: BinaryIO,
    fields: Mapping[str, object],
    block: Iterable[bytes],
    block_bytes: int,
) -> None:
    """Write a record incrementally as a separate gzip member. Fields set to None are omitted."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    if any("\r" in line or "\n" in line for line in lines):
        raise ValueError("a WARC field cannot hold a line break")
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {block_bytes}", "", ""])
    compressor = zlib.compressobj(_FASTEST, wbits=_GZIP)
    stream.write(compressor.compress(header.encode()))
    for part in block:
        block_bytes -= len(part)
        stream.write(compressor.compress(part))
    if block_bytes:
        raise ValueError(f"the parts of a record do not add up to its length: {fields}")
    stream.write(compressor.compress(_END_OF_RECORD) + compressor.flush())


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield one or more chunks for each record in an uncompressed stream. Field names are lowercased."""
    version_lines = filter(
        bytes.strip, iter(lambda: stream.readline(MAX_HEADER_BYTES), b"")
    )
    for record_no, line in enumerate(version_lines):
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"expected a WARC record, found {line[:40]!r}")
        yield from _read_record_chunks(stream, record_no, chunk_bytes)


def _read_record_chunks(
    stream: BinaryIO, record_no: int, chunk_bytes: int
) -> Iterator[Chunk]:
    header = _read_head(stream, MAX_HEADER_BYTES).decode(errors="replace")
    lines = header.replace("\r\n ", " ").replace("\r\n\t", " ").split("\n")
    pairs = (line.split(":", 1) for line in lines if ":" in line)
    fields = {name.lower(): value.strip(" \t\r") for name, value in pairs}
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError(
            f"record {fields.get('warc-record-id')} has no length"
        )
    block_bytes = int(fields["content-length"])
    is_http = fields.get("content-type", "").startswith("application/http")
    http_head = (
        _read_head(stream, min(block_bytes, MAX_HEADER_BYTES)) if is_http else b""
    )

    payload_bytes = block_bytes - len(http_head)
    sha1 = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(payload_bytes, 1), chunk_bytes)):
        end = min(start + chunk_bytes, payload_bytes)
        if len(data := stream.read(end - start)) < end - start:
            raise CorruptArchiveError(
                f"record {fields.get('warc-record-id')} is cut off"
            )
        sha1.update(data)
        if end == payload_bytes:
            _verify_payload_digest(fields, sha1.hexdigest())
        yield Chunk(
            record_no,
            chunk_no,
            fields,
            http_head,
            data,
            end,
            sha1.hexdigest(),
            end == payload_bytes,
        )


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read header lines up to and including the first blank line, stopping at ``max_bytes``."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _verify_payload_digest(fields: Mapping[str, str], sha1: str) -> None:
    """Raise ``CorruptArchiveError`` if the record declares a SHA-1 payload digest that differs from ``sha1``.

    Revisit, segmented and truncated records are skipped because their digest covers data they do not contain.
    """
    declared = fields.get("warc-payload-digest", "").lower()
    is_partial = (
        fields.get("warc-type") == "revisit"
        or "warc-segment-number" in fields
        or "warc-truncated" in fields
    )
    if (
        declared.startswith("sha1:")
        and not is_partial
        and declared not in (format_digest(sha1).lower(), f"sha1:{sha1}")
    ):
        raise CorruptArchiveError(
            f"the payload of record {fields.get('warc-record-id')} does not match its digest"
        )

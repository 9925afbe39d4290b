"""Serialize and parse WARC 1.1 records (ISO 28500): a header of named fields, a content block, and two CRLFs."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
"""The standard ``WARC-Profile`` URI for a revisit whose payload is identical to the original's."""

_MAX_LINE_BYTES = _BYTES_AT_ONCE = 2**20
_CONTENT_LENGTH_PATTERN = re.compile("[0-9]{1,100}")
_UNSAFE_URI_PATTERN = re.compile(r"[\x00-\x20\x7f<>]")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")


class CorruptArchiveError(ValueError):
    """Raised when an archive cannot be parsed as WARC records."""


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, the conventional encoding in WARC files."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize_fields(fields: Mapping[str, object]) -> bytes:
    """Serialize fields as ``name: value`` lines, skipping ``None`` values."""
    return "".join(
        [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    ).encode()


def escape_uri(url: str) -> str:
    """Percent-encode the characters of a URL that are unsafe in a header."""
    return _UNSAFE_URI_PATTERN.sub(lambda match: quote(match[0]), url)


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a separate gzip member, so that readers can seek to any record."""
    header = b"WARC/1.1\r\n" + serialize_fields(
        {**fields, "Content-Length": len(block)}
    )
    return zlib.compress(
        b"".join([header, b"\r\n", block, b"\r\n\r\n"]), level, wbits=31
    )


def iter_records(stream: BinaryIO) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Yield ``(fields, block)`` for each record in an uncompressed stream, with fields keyed by lowercase name."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record starts with {line[:20]!r}")
        header_lines = []
        while (line := stream.readline(_MAX_LINE_BYTES)) and not line.isspace():
            header_lines.append(line)
        fields = parse_fields(b"".join(header_lines))
        length = fields.get("content-length", [""])[0]
        if not _CONTENT_LENGTH_PATTERN.fullmatch(length) or len(
            block := _read_up_to(stream, int(length))
        ) < int(length):
            raise CorruptArchiveError("a record has no length, or ends before it")
        yield fields, block


def parse_fields(lines: bytes) -> dict[str, list[str]]:
    """Parse fields into lists of values keyed by lowercase name. An indented line continues the previous value."""
    fields, values = {}, []
    for line in lines.decode(errors="replace").split("\n"):
        name, colon, value = line.partition(":")
        if line.startswith((" ", "\t")) and values:
            values[-1] = f"{values[-1]} {line.strip()}".strip()
        elif colon:
            values = fields.setdefault(name.lower(), [])
            values.append(value.strip(" \t\r"))
    return fields


def split_http_message(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its decoded header and raw body."""
    separator = _HEADER_END_PATTERN.search(block)
    header, body = (
        (block[: separator.start()], block[separator.end() :])
        if separator
        else (block, b"")
    )
    return header.decode(errors="replace"), body


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot allocate more memory than the stream holds."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BYTES_AT_ONCE))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)

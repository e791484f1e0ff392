"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

MAGIC = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"

# A gzip member ends with its little-endian uncompressed size. Up to this limit, the last byte is 0.
_MEMBER_BYTES = (1 << 24) - 1
_GZIP_WINDOW = 31

_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED = re.compile(rb"\ntransfer-encoding:[^\n]*chunked", re.IGNORECASE)
_HEADER_FOLD = re.compile(r"\r\n[ \t]+")


class WarcRecord(NamedTuple):
    """A parsed record: header fields keyed by lowercase name, content block, and any error code."""

    fields: dict[str, str]
    block: bytes
    problem: str | None = None


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def gzip_record(record: bytes, level: int) -> bytes:
    """Compress a record independently so readers can seek to it. The output ends in a zero byte."""
    parts = (
        record[i : i + _MEMBER_BYTES] for i in range(0, len(record), _MEMBER_BYTES)
    )
    return b"".join(zlib.compress(part, level, _GZIP_WINDOW) for part in parts)


def parse_records(fragments: Iterable[bytes]) -> Iterator[WarcRecord]:
    """Parse the records of one archive that has been split on `MAGIC`.

    A content block can itself contain `MAGIC`, so Content-Length determines where it ends. After a
    malformed record, parsing resumes at the next fragment.
    """
    fragments = iter(fragments)
    for fragment in filter(bytes.strip, fragments):
        parts = [fragment]
        while (
            _BLANK_LINE not in parts[-1]
            and (next_fragment := next(fragments, None)) is not None
        ):
            parts.append(next_fragment)
        header, _, body = MAGIC.join(parts).partition(_BLANK_LINE)
        lines = _HEADER_FOLD.sub(" ", header.decode(errors="replace")).split("\r\n")[1:]
        split_lines = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip() for name, _, value in split_lines}
        raw_length = fields.get("content-length", "")
        if not (raw_length.isdecimal() and len(raw_length) < 19):
            yield WarcRecord(fields, body, "bad_header")
            continue
        parts = [body]
        length = int(raw_length)
        bytes_read = len(body)
        while (
            bytes_read < length and (next_fragment := next(fragments, None)) is not None
        ):
            parts.append(next_fragment)
            bytes_read += len(MAGIC) + len(next_fragment)
        body = MAGIC.join(parts)
        has_valid_length = body.startswith(_BLANK_LINE, length)
        yield WarcRecord(
            fields, body[:length], None if has_valid_length else "wrong_length"
        )


def format_http_head(content_type: str) -> bytes:
    """Build the status line and headers of a chunked HTTP 200 response."""
    lines = [
        "HTTP/1.1 200 OK",
        f"Content-Type: {content_type}",
        "Transfer-Encoding: chunked",
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = [payload[i : i + chunk_bytes] for i in range(0, len(payload), chunk_bytes)]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes | None:
    """Return an HTTP message's body with any chunked encoding decoded, or None if it is malformed.

    Chunk extensions and trailers are dropped. Content encoding is part of the payload and is not
    decoded.
    """
    header, separator, body = message.partition(_BLANK_LINE)
    if not _CHUNKED.search(header):
        return body if separator else None
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE.match(body, position):
        start = size_line.end()
        end = size_line.end() + int(size_line[1], 16)
        if start == end:
            return b"".join(chunks)
        if not body.startswith(b"\r\n", end):
            break
        chunks.append(body[start:end])
        position = end + 2
    return None

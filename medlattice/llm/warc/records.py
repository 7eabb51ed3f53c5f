"""Parse and serialize WARC records: header fields followed by a content block (an HTTP message for web traffic)."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from http.client import responses
from typing import BinaryIO

HTTP_RESPONSE = "application/http;msgtype=response"

_MAX_LINE_BYTES = 1 << 24
_LARGEST_INFLATED_BODY = 1 << 27
_SKIP_CHUNK_BYTES = 1 << 20
# zlib wbits per encoding: 47 accepts a gzip or zlib wrapper, and -15 the raw deflate stream that many servers send.
_WINDOW_BITS = {"gzip": (47,), "x-gzip": (47,), "deflate": (47, -15)}
_STATUS_LINE = re.compile(rb"HTTP/\S+ +(\d{3})")
_CONTROL_CHARACTERS = re.compile(r"[\x00-\x1f\x7f]")


class Block:
    """A lazy reader for one record's content block that tracks how many bytes remain."""

    def __init__(self, stream: BinaryIO, length: int):
        self._stream = stream
        self.remaining = length

    def readline(self, limit: int) -> bytes:
        line = self._stream.readline(min(limit, self.remaining))
        self.remaining -= len(line)
        return line

    def read(self, size: int) -> bytes:
        data = self._stream.read(size)
        if len(data) < size:
            raise ValueError("The file ends inside a record")
        self.remaining -= size
        return data

    def skip(self) -> None:
        if self.remaining and self._stream.seekable():
            self._stream.seek(self.remaining - 1, io.SEEK_CUR)
            self.remaining = 1
        while self.remaining:
            self.read(min(self.remaining, _SKIP_CHUNK_BYTES))


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], Block]]:
    """Yield each record's header fields and unread block. Any bytes the caller does not consume are skipped."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.strip():
            fields = read_fields(stream) if line.startswith(b"WARC/") else {}
            if not fields.get("content-length", "").isdecimal():
                raise ValueError(f"No record with a length begins at {line[:40]!r}")
            block = Block(stream, int(fields["content-length"]))
            yield fields, block
            block.skip()


def read_fields(lines: BinaryIO | Block) -> dict[str, str]:
    """Parse header fields up to an empty line, lowercasing names, unfolding lines and joining repeated fields."""
    fields, name = {}, None
    while (
        line := lines.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def read_http_head(block: Block) -> tuple[int | None, dict[str, str]]:
    """Parse the status code (``None`` for a request) and headers of the HTTP message in a block."""
    status_match = _STATUS_LINE.match(block.readline(_MAX_LINE_BYTES))
    return status_match and int(status_match[1]), read_fields(block)


def decoded_body(body: bytes, http_headers: Mapping[str, str]) -> bytes:
    """Decode chunked transfer encoding and gzip or deflate content encoding.

    Crawlers often decode the body but keep the header, so a step is skipped if the body does not match its declared
    encoding. Decompression is also skipped for unsupported encodings and, to guard against decompression bombs, for
    bodies that would expand beyond 128 MiB.
    """
    if "chunked" in http_headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    decompressed = _decompress_body(body, http_headers.get("content-encoding", ""))
    return (
        body
        if decompressed is None or len(decompressed) > _LARGEST_INFLATED_BODY
        else decompressed
    )


def headers_for_payload(
    payload: bytes, http_headers: Mapping[str, str | None]
) -> dict[str, str | None]:
    """Return headers for a ``decoded_body`` result, dropping stale encodings and updating the content length."""
    encoding = {name.lower(): value for name, value in http_headers.items()}.get(
        "content-encoding"
    ) or ""
    stale_names = {"transfer-encoding", "content-length"}
    if (
        encoding.lower() in _WINDOW_BITS
        and len(_decompress_body(payload, encoding) or b"") <= _LARGEST_INFLATED_BODY
    ):
        stale_names.add("content-encoding")
    retained_headers = {
        name: value
        for name, value in http_headers.items()
        if name.lower() not in stale_names
    }
    return retained_headers | {"Content-Length": str(len(payload))}


def _decompress_body(body: bytes, encoding: str) -> bytes | None:
    """Decompress up to one byte past the size limit. Return ``None`` for unsupported, invalid or truncated streams."""
    for window_bits in _WINDOW_BITS.get(encoding.lower(), ()):
        decompressor = zlib.decompressobj(window_bits)
        with suppress(zlib.error):
            content = decompressor.decompress(body, _LARGEST_INFLATED_BODY + 1)
            # A raw deflate stream has no checksum, so accept it only if it spans the entire body.
            is_complete = decompressor.eof and (
                window_bits > 0 or not decompressor.unused_data
            )
            if is_complete or len(content) > _LARGEST_INFLATED_BODY:
                return content
    return None


def _decode_chunked(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while size_match := re.fullmatch(
        rb"([0-9A-Fa-f]{1,8})(?:;.*|\s*)\n", stream.readline()
    ):
        if not int(size_match[1], 16):
            return b"".join(chunks)
        chunks.append(stream.read(int(size_match[1], 16)))
        stream.readline()
    return body


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_http_head(status: int, headers: Mapping[str, str | None]) -> bytes:
    return _format_head(f"HTTP/1.1 {status} {responses.get(status, '')}", headers)


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    return b"".join(
        [
            _format_head("WARC/1.1", {**fields, "Content-Length": str(len(block))}),
            block,
            b"\r\n\r\n",
        ]
    )


def _format_head(first_line: str, fields: Mapping[str, str | None]) -> bytes:
    """Serialize headers, omitting null fields and percent-encoding control characters to prevent header injection."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
        "",
        "",
    ]
    return "\r\n".join(
        _CONTROL_CHARACTERS.sub(lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    ).encode()

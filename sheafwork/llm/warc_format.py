"""Serialize and parse WARC 1.1 records and the HTTP responses they contain."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import takewhile
from typing import BinaryIO
from urllib.parse import quote

_CRLF = b"\r\n"
_MAX_HEADER_BYTES = 16 << 20
# Maximum size of a Spark column value.
_MAX_BLOCK_BYTES = 2**31 - 1
_VERSION = re.compile(rb"WARC/[0-9.]+\s*")
_LENGTH = re.compile(r"0*([0-9]{1,10})")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


class MalformedRecordError(ValueError):
    """Raised when a WARC record or its HTTP response has invalid framing."""


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC files, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def escape_uri(url: str) -> str:
    """Percent-encode spaces and control characters so that a URL cannot terminate its header line."""
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url)


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting headers whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    ]
    return (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + 2 * _CRLF
    )


def parse_warc_records(
    stream: BinaryIO,
) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    """Yield ``(headers, block, error_message)`` for each record, holding one in memory at a time.

    Header names are lowercased. A malformed header section yields a single error with empty headers
    and block, and parsing resumes at the next WARC version line.
    """
    lines = iter(partial(stream.readline, _MAX_HEADER_BYTES), b"")
    skipping = False
    for line in lines:
        if _VERSION.fullmatch(line):
            try:
                headers = _parse_headers(lines)
                block = _read_block(stream, headers.get("content-length", ""))
            except MalformedRecordError as error:
                skipping = True
                yield {}, b"", str(error)
            else:
                skipping = False
                yield headers, block, None
        elif line.strip() and not skipping:
            skipping = True
            yield {}, b"", "a record doesn't start with its version"


def _parse_headers(lines: Iterator[bytes]) -> dict[str, str]:
    headers, name, header_bytes = {}, "", 0
    for line in takewhile(bytes.strip, lines):
        if (header_bytes := header_bytes + len(line)) >= _MAX_HEADER_BYTES:
            raise MalformedRecordError("a record's head has no end")
        text = line.decode(errors="replace").rstrip(" \t\r\n")
        if text[0] in " \t" and name:
            headers[name] += " " + text.lstrip(" \t")
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            headers[name] = value.lstrip(" \t")
    return headers


def _read_block(stream: BinaryIO, content_length: str) -> bytes:
    length_match = _LENGTH.fullmatch(content_length)
    if not length_match or (length := int(length_match[1])) > _MAX_BLOCK_BYTES:
        raise MalformedRecordError("a record has no usable length")
    block = stream.read(length)
    if len(block) < length:
        raise MalformedRecordError("the archive ends within a record")
    return block


def format_http_response(payload: bytes | None, chunk_bytes: int | None) -> bytes:
    """Serialize an HTTP response, chunked if ``chunk_bytes`` is set and with no body if ``payload`` is None."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if payload is None:
        return header + _CRLF
    if not chunk_bytes:
        return header + b"Content-Length: %d\r\n\r\n" % len(payload) + payload
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    chunked_body = b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )
    return header + b"Transfer-Encoding: chunked\r\n\r\n" + chunked_body


def extract_response_payload(block: bytes) -> bytes:
    """Return an HTTP response's body, decoding chunked transfer encoding and dropping extensions and trailers."""
    header_end = _BLANK_LINE.search(block)
    if not header_end:
        raise MalformedRecordError("the response's head has no end")
    if not _CHUNKED.search(block, 0, header_end.start()):
        return block[header_end.end() :]
    chunks, offset = [], header_end.end()
    while size_match := _CHUNK_SIZE.match(block, offset):
        chunk_size = int(size_match[1], 16)
        if not chunk_size:
            return b"".join(chunks)
        chunk_end = _LINE_END.match(
            block, min(size_match.end() + chunk_size, len(block))
        )
        if not chunk_end:
            break
        chunks.append(block[size_match.end() : chunk_end.start()])
        offset = chunk_end.end()
    raise MalformedRecordError("the chunked framing is broken")

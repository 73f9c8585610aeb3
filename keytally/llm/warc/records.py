"""Parse and serialize WARC records (ISO 28500), and decode the HTTP responses they contain."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable
from dataclasses import dataclass

RECORD_END = b"\r\n\r\n"

_HEAD_END = re.compile(rb"\n\r?\n")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_DIGESTS = ("md5", "sha1", "sha256", "sha512")


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP response, consisting of a start line, headers and a body."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes, protocol: bytes) -> Message | None:
        """Parse ``data``, or return None if it does not start with ``protocol`` or its headers are incomplete."""
        header_end = _HEAD_END.search(data) if data.startswith(protocol) else None
        if not header_end:
            return None
        first_line, *lines = _FOLDED_LINE.sub(
            " ", data[: header_end.start()].decode(errors="replace")
        ).split("\n")
        fields = [line.partition(":") for line in lines]
        headers = [
            (name.strip(), value.strip()) for name, colon, value in fields if colon
        ]
        return cls(first_line.strip(), headers, data[header_end.end() :])

    def get(self, name: str) -> str | None:
        """Return the value of the first header matching ``name`` (case-insensitive), or None."""
        lowercase_name = name.lower()
        return next(
            (
                value
                for header, value in self.headers
                if header.lower() == lowercase_name
            ),
            None,
        )

    def content_length(self) -> int | None:
        length = self.get("Content-Length") or ""
        return int(length) if re.fullmatch(r"[0-9]{1,18}", length) else None


def parse_record(data: bytes) -> Message | None:
    """Parse a WARC record with its content block as the body, or return None if it is malformed or truncated."""
    record = Message.parse(data, b"WARC/")
    length = record.content_length() if record else None
    if length is None or len(record.body) < length:
        return None
    return Message(record.first_line, record.headers, record.body[:length])


def format_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty headers and adding ``Content-Length``."""
    lines = [
        "WARC/1.1",
        *[f"{name}: {value}" for name, value in headers if value],
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + RECORD_END + block + RECORD_END


def digest(data: bytes) -> str:
    """Return the conventional WARC digest: base32-encoded SHA-1 with an algorithm prefix."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def digest_matches(declared: str | None, data: bytes) -> bool | None:
    """Check a prefixed base32 or hex digest against ``data``. Return None if it is missing or unsupported."""
    algorithm, _, expected = (declared or "").lower().replace("-", "").partition(":")
    if algorithm not in _DIGESTS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    return expected == actual.hex() or expected.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def decode_body(response: Message, max_bytes: int) -> bytes | None:
    """Dechunk and decompress the body. Return None if it is undecodable or decompresses beyond ``max_bytes``."""
    body = response.body
    if "chunked" in (response.get("Transfer-Encoding") or "").lower():
        body = _decode_chunked(body)
    content_encoding = (response.get("Content-Encoding") or "identity").lower()
    if content_encoding == "identity":
        return body
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        # Try a gzip or zlib header first, then fall back to raw deflate, which some servers send.
        for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
            decompressor = zlib.decompressobj(wbits)
            try:
                decompressed = decompressor.decompress(body, max_bytes + 1)
            except zlib.error:
                continue
            if decompressor.eof and len(decompressed) <= max_bytes:
                return decompressed
    return None


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding, returning the body unchanged if it is not validly chunked.

    Some crawlers store the dechunked body but keep the ``Transfer-Encoding`` header.
    """
    chunks, offset = [], 0
    while offset < len(body) and (size_match := _CHUNK_SIZE.match(body, offset)):
        size = int(size_match[1], 16)
        if not size:
            return b"".join(chunks)
        offset = size_match.end() + size
        chunks.append(body[size_match.end() : offset])
    return body

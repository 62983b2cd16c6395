"""Encode and parse individual WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_READ_BYTES = 1 << 24


def record_id(name: str) -> str:
    """Return a deterministic record id for ``name``, so that a retried task writes identical records."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, without an algorithm prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(fields: dict[str, object], block: bytes) -> bytes:
    """Encode a record as a standalone gzip member, omitting fields that are ``None``."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return gzip.compress(
        b"".join((header, block, b"\r\n\r\n")), compresslevel=1, mtime=0
    )


def encode_segments(
    fields: dict[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield the encoded record, followed by continuation records if its block exceeds ``segment_bytes``."""
    if len(block) <= segment_bytes:
        yield encode_record(fields, block)
        return
    origin_id = fields["WARC-Record-ID"]
    yield encode_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(f"{origin_id}#{segment_number}"),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield encode_record(continuation, block[start : start + segment_bytes])


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name, skipping the start line."""
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode("utf-8", "replace"))
    pairs = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in pairs
        if colon
    }


def read_records(content: bytes) -> Iterator[tuple[bytes, dict[str, str], bytes]]:
    """Yield (header, fields, block) for each record of a plain or gzipped archive. Raise on reaching corrupt data."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("no WARC record starts here")
        lines = [line]
        while lines[-1].strip():
            lines.append(stream.readline())
        header = b"".join(lines)
        fields = parse_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record has no length")
        yield header, fields, _read_exactly(stream, int(fields["content-length"]))


def _read_exactly(stream: io.BufferedIOBase, size: int) -> bytes:
    """Read exactly ``size`` bytes in chunks, so that a corrupt length can't trigger an oversized allocation."""
    chunks = []
    while size:
        chunks.append(stream.read(min(size, _READ_BYTES)))
        if not chunks[-1]:
            raise ValueError("a record is cut off")
        size -= len(chunks[-1])
    return b"".join(chunks)


def encode_chunks(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode the payload with HTTP chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def decode_chunks(body: bytes) -> bytes:
    """Decode a chunked HTTP body, ignoring chunk extensions and trailers."""
    chunks, position = [], 0
    while header := _CHUNK_HEADER.match(body, position):
        size = int(header[1], 16)
        if not size:
            return b"".join(chunks)
        chunks.append(body[header.end() : header.end() + size])
        if not (line_end := _LINE_END.match(body, header.end() + size)):
            break
        position = line_end.end()
    raise ValueError("the chunked framing is broken")


def http_payload(block: bytes) -> bytes:
    """Extract the body of an HTTP message, decoding chunked transfer encoding if present."""
    if not (separator := _BLANK_LINE.search(block)):
        raise ValueError("the HTTP head doesn't end")
    is_chunked = (
        "chunked"
        in parse_fields(block[: separator.start()]).get("transfer-encoding", "").lower()
    )
    return (
        decode_chunks(block[separator.end() :])
        if is_chunked
        else block[separator.end() :]
    )

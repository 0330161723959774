"""Serialize and parse WARC records (ISO 28500), each compressed separately to allow random access."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_MAGIC = b"\x1f\x8b"
COMPRESSION_LEVEL = 1
BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class Capture(NamedTuple):
    """A page to archive. For a revisit, ``refers_to`` is the id of the page whose response has the same payload."""

    page_id: int | None
    url: str | None
    payload: bytes
    is_revisit: bool
    refers_to: int | None


class Record(NamedTuple):
    """A parsed WARC record. Revisit records have no ``payload`` but include its size and digest."""

    page_id: int | None
    record_id: str | None
    record_type: str | None
    url: str | None
    captured_at: str | None
    refers_to: int | None
    refers_to_record: str | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def escape_target_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters so that the URL is safe in a header."""
    return quote(url, safe=punctuation) if url else "about:blank"


def _record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic record id, so that a revisit can reference a response written by another task."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}')}>"


def _serialize_headers(start_line: str, headers: dict[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def serialize_capture(capture: Capture, digest: str, captured_at: str) -> bytes:
    """Serialize a capture as a WARC record in a single gzip member. Page ids are stored in two extension headers."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(capture.payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if capture.is_revisit else capture.payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if capture.is_revisit else "response",
        "WARC-Record-ID": _record_id(capture.page_id, digest),
        "WARC-Date": captured_at,
        "WARC-Target-URI": escape_target_uri(capture.url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if capture.is_revisit:
        warc_headers["WARC-Profile"] = REVISIT_PROFILE
        warc_headers["WARC-Refers-To"] = _record_id(capture.refers_to, digest)
        warc_headers["WARC-Refers-To-Page-ID"] = capture.refers_to
    return zlib.compress(
        _serialize_headers("WARC/1.1", warc_headers) + block + b"\r\n\r\n",
        COMPRESSION_LEVEL,
        wbits=16 + zlib.MAX_WBITS,
    )


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its unfolded headers, keyed by lowercase name, and its body. Skip the start line."""
    head, *body = BLANK_LINE.split(message, maxsplit=1)
    lines = re.sub(r"\r?\n[ \t]+", " ", head.decode(errors="replace")).split("\n")[1:]
    headers = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip() for name, _, value in headers
    }, b"".join(body)


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def parse_record(data: bytes) -> Record:
    """Parse one plain or gzipped WARC record. A response's digest is recomputed from its payload."""
    data = gzip.decompress(data) if data.startswith(GZIP_MAGIC) else data
    warc_headers, body = _split_message(data)
    content_length = _parse_int(warc_headers.get("content-length"))
    if (
        not data.startswith(b"WARC/")
        or content_length is None
        or content_length > len(body)
    ):
        raise ValueError("not a whole WARC record")
    is_http = warc_headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _split_message(body[:content_length])
        if is_http
        else ({}, body[:content_length])
    )
    if warc_headers.get("warc-type") == "revisit":
        payload_fields = (
            _parse_int(http_headers.get("content-length")),
            warc_headers.get("warc-payload-digest", "").removeprefix("sha1:"),
            None,
        )
    else:
        payload_fields = len(payload), payload_digest(payload), payload
    return Record(
        _parse_int(warc_headers.get("warc-page-id")),
        *map(
            warc_headers.get,
            ("warc-record-id", "warc-type", "warc-target-uri", "warc-date"),
        ),
        _parse_int(warc_headers.get("warc-refers-to-page-id")),
        warc_headers.get("warc-refers-to"),
        *payload_fields,
    )

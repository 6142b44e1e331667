"""Build and parse WARC 1.1 records, each a separate gzip member to allow byte-range reads."""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 3
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_SCAN_BYTES = 64 * 1024
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_SHA1_PATTERN = re.compile(r"sha1:(?:(?P<hex>[0-9a-f]{40})|(?P<base32>[a-z2-7]{32}))")


def target_uri(url: str | None) -> str:
    """Percent-encode the URL for use in a header, defaulting to ``about:blank`` if it is missing."""
    return quote(url or "about:blank", safe=_URI_CHARACTERS)


def new_record_id() -> str:
    """Generate a record id that is unique even among records of the same page."""
    return f"<{uuid.uuid4().urn}>"


def build_warcinfo_record(date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each archive."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": new_record_id(),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: milemarker\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: dict, record_id: str, date: str) -> bytes:
    """Build a response record, or a revisit without a payload if the page has an ``original``."""
    original = page.get("original")
    digest = page["payload_digest"]
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = page["page_id"]
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": date,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    return _build_gzip_member(
        headers,
        _serialize_headers("HTTP/1.1 200 OK", http_headers)
        + (b"" if original else page["payload"]),
    )


def parse_record(member: bytes) -> dict:
    """Parse a gzipped response or revisit. Raises unless it is exactly one complete record."""
    return _fields(*_parse_record(gzip.decompress(member)))


def index_entries(archive: BinaryIO) -> Iterator[dict]:
    """Yield the fields, ``payload_digest``, ``offset`` and ``length`` of each response and revisit.

    A response's digest is computed from its payload. A revisit uses the digest declared in its
    header if that is a SHA-1, and ``None`` otherwise.
    """
    offset = 0
    for length, record in _iter_gzip_members(archive):
        headers, block = _parse_record(record)
        if headers["warc-type"] in (RESPONSE, REVISIT):
            entry = _fields(headers, block)
            payload = entry.pop("payload")
            sha1 = (
                _declared_sha1(headers)
                if payload is None
                else hashlib.sha1(payload).hexdigest()
            )
            yield entry | {"payload_digest": sha1, "offset": offset, "length": length}
        offset += length


def _iter_gzip_members(archive: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield each gzip member's compressed length and content, holding one in memory at a time."""
    buffer = b""
    while buffer := buffer or archive.read(_SCAN_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (data := buffer or archive.read(_SCAN_BYTES)):
                raise ValueError("it ends inside a record")
            chunks.append(decompressor.decompress(data))
            buffer = decompressor.unused_data
            length += len(data) - len(buffer)
        yield length, b"".join(chunks)


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = record.partition(_BLANK_LINE)
    version, *lines = _HEADER_FOLD_PATTERN.sub(
        " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, value in (line.split(":", 1) for line in lines)
    }
    content_length = int(headers["content-length"])
    if not version.startswith("WARC/") or body[content_length:] != _BLANK_LINE:
        raise ValueError("a gzip member does not hold exactly one WARC record")
    return headers, body[:content_length]


def _fields(headers: dict[str, str], block: bytes) -> dict:
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    return {
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        "url": headers["warc-target-uri"].strip("<>"),
        "original_id": headers.get("warc-refers-to"),
        "payload": payload if headers["warc-type"] == RESPONSE else None,
    }


def _declared_sha1(headers: dict[str, str]) -> str | None:
    match = _SHA1_PATTERN.fullmatch(headers.get("warc-payload-digest", "").lower())
    if match is None:
        return None
    return match["hex"] or base64.b32decode(match["base32"], casefold=True).hex()


def _serialize_headers(first_line: str, headers: dict) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _build_gzip_member(headers: dict, block: bytes) -> bytes:
    header_bytes = _serialize_headers(
        "WARC/1.1", headers | {"Content-Length": len(block)}
    )
    return gzip.compress(
        header_bytes + block + _BLANK_LINE, _COMPRESSION_LEVEL, mtime=0
    )

"""Serialize and parse individual WARC 1.1 records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from urllib.parse import quote

# Maps record columns to WARC header names. Page-Id is this library's extension.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "Page-Id",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"

_GZIP_MAGIC = b"\x1f\x8b"
_MAX_MEMBER_BYTES = (1 << 24) - 1
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")
_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")


def sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest in WARC header format (``sha1:<base32>``)."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(record: dict) -> bytes:
    """Serialize a record, recomputing its length and block digest. Null headers are omitted."""
    block = (record["http_head"] or b"") + (record["payload"] or b"")
    fields = {name: record[column] for column, name in HEADERS.items()}
    if record["record_type"] == "revisit":
        fields["WARC-Profile"] = REVISIT_PROFILE
    fields |= {"WARC-Block-Digest": sha1_digest(block), "Content-Length": len(block)}
    lines = [
        _CONTROL_CHARACTER.sub(lambda match: quote(match[0]), f"{name}: {value}")
        for name, value in fields.items()
        if value is not None
    ]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def compress(record: bytes) -> bytes:
    """Compress a record into one gzip member, or several if it is 16 MiB or larger.

    A member ends with its uncompressed size as a 4-byte little-endian integer, so the size limit
    guarantees that the last byte is zero.
    """
    chunks = (
        record[pos : pos + _MAX_MEMBER_BYTES]
        for pos in range(0, len(record), _MAX_MEMBER_BYTES)
    )
    return b"".join(gzip.compress(chunk, compresslevel=6, mtime=0) for chunk in chunks)


def parse(archive: bytes) -> Iterator[dict]:
    """Yield the records of a plain or gzipped archive.

    A corrupt archive raises an error instead of silently dropping records. Revisits keep their
    declared payload digest; for all other records it is computed from the payload.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    for version in filter(bytes.strip, stream):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields = _read_fields(stream)
        length = int(fields.get("content-length", ""))
        block = stream.read(length)
        if len(block) != length:
            raise ValueError("the last record is cut off")
        record = {column: fields.get(name.lower()) for column, name in HEADERS.items()}
        is_http = (record["content_type"] or "").startswith("application/http")
        payload_start = _HEADER_END.search(block).end() if is_http else 0
        record |= {"http_head": block[:payload_start], "payload": block[payload_start:]}
        record["page_id"] = int(record["page_id"]) if record["page_id"] else None
        if record["record_type"] != "revisit":
            record["payload_digest"] = sha1_digest(record["payload"])
        yield record


def _read_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields

"""Serialize and parse WARC 1.1 response and revisit records (ISO 28500)."""

import base64
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Maps record columns to WARC header fields. The page id is an extension field.
WARC_FIELD_BY_COLUMN = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "original_record_id": "WARC-Refers-To",
    "original_url": "WARC-Refers-To-Target-URI",
    "original_date": "WARC-Refers-To-Date",
}

_VISIBLE_ASCII = bytes(range(0x21, 0x7F))


def digest(content: bytes) -> str:
    """Return the base32 SHA-1 digest with a ``sha1:`` prefix."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def serialize_record(record: Mapping) -> bytes:
    """Serialize a record, recomputing its length and block digest. Percent-encode all but visible ASCII in fields."""
    block = (record["http_head"] or b"") + (record["payload"] or b"")
    fields = {
        name: record[column]
        for column, name in WARC_FIELD_BY_COLUMN.items()
        if record[column] is not None
    }
    if record["record_type"] == "revisit":
        fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
    fields["WARC-Block-Digest"] = digest(block)
    fields["Content-Type"] = (
        "application/http;msgtype=response"
        if record["http_head"]
        else "application/octet-stream"
    )
    fields["Content-Length"] = len(block)
    header = "".join(
        f"{name}: {quote(str(value), _VISIBLE_ASCII)}\r\n"
        for name, value in fields.items()
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Parse response and revisit records from an uncompressed stream, raising if it is truncated or not WARC.

    A response's payload digest is computed from the stored payload, not read from its header.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot begin with {line[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError("the archive ends inside a record")
        record = {
            column: fields.get(name.lower())
            for column, name in WARC_FIELD_BY_COLUMN.items()
        }
        if record["record_type"] in ("response", "revisit"):
            yield _with_content(
                record,
                block,
                fields.get("content-type", "").startswith("application/http"),
            )


def _with_content(record: dict, block: bytes, is_http: bool) -> dict:
    http_header, separator, payload = (
        block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
    )
    record |= {
        "page_id": int(record["page_id"]) if record["page_id"] else None,
        "http_head": http_header + separator,
    }
    if record["record_type"] == "response":
        record |= {"payload": payload, "payload_digest": digest(payload)}
    return record

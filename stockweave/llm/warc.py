"""Encode and decode individual WARC 1.1 records and their CDXJ index lines."""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import uuid
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:invalid"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_SIGNATURE = b"\x1f\x8b"


class Record(NamedTuple):
    """Selected fields of a WARC record. A revisit has no payload; ``refers_to`` identifies the record that has it."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    date: str
    declared_digest: str | None
    refers_to: str | None
    payload: bytes | None


def record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic record id for a page, so that writes and references agree across tasks and retries."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}')}>"


def encode(record: Record) -> bytes:
    """Serialize an HTML page record as a separate gzip member so that it can be read independently."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
        + _BLANK_LINE
        + (record.payload or b"")
    )
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": record.record_id,
        "WARC-Date": record.date,
        "WARC-Target-URI": _escape_target_uri(record),
        "WARC-Payload-Digest": record.declared_digest,
        "WARC-Refers-To": record.refers_to,
        "WARC-Profile": record.refers_to and _IDENTICAL_PAYLOAD_PROFILE,
        "Page-ID": record.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, compresslevel=3, mtime=0
    )


def decode(data: bytes) -> Record:
    """Parse a gzipped or uncompressed record. Raises ``ValueError`` if it is truncated or fails its SHA-256 check."""
    header, _, body = (
        gzip.decompress(data) if data.startswith(_GZIP_SIGNATURE) else data
    ).partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError("the index points to something that is no whole WARC record")

    payload = None
    digest = fields.get("warc-payload-digest")
    if fields.get("warc-type") != REVISIT:
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = body[:length].partition(_BLANK_LINE)[2] if is_http else body[:length]
        if (
            re.fullmatch("sha256:[0-9a-f]{64}", digest or "")
            and digest[7:] != hashlib.sha256(payload).hexdigest()
        ):
            raise ValueError(
                f"the payload of {fields.get('warc-record-id')} does not have its digest"
            )
    url = fields.get("warc-target-uri", _PLACEHOLDER_URL)
    return Record(
        fields.get("warc-record-id"),
        fields.get("warc-type"),
        int(fields["page-id"]) if "page-id" in fields else None,
        None if url == _PLACEHOLDER_URL else url,
        fields.get("warc-date"),
        digest,
        fields.get("warc-refers-to"),
        payload,
    )


def format_index_line(record: Record, file_name: str, offset: int, length: int) -> str:
    """Format the CDXJ index line for ``record``. Lines sort by reversed host name, path and timestamp."""
    url = _escape_target_uri(record)
    host, path = re.fullmatch(r"(?:[a-z]+://)?([^/?#]*)([^#]*).*", url.lower()).groups()
    entry = {
        "url": url,
        "digest": record.declared_digest,
        "filename": file_name,
        "offset": offset,
        "length": length,
    }
    surt_key = f"{','.join(reversed(host.split('.')))}){path or '/'}"
    timestamp = re.sub("[^0-9]", "", record.date)
    return f"{surt_key} {timestamp} {json.dumps(entry)}\n"


def parse_index_line(line: bytes) -> tuple[str, int, int]:
    """Parse the file name, offset and length from a CDXJ index line."""
    entry = json.loads(line.split(b" ", 2)[2])
    return entry["filename"], int(entry["offset"]), int(entry["length"])


def _escape_target_uri(record: Record) -> str:
    """Percent-encode whitespace and control characters in the URL, which would terminate a header or index key."""
    return (
        _PLACEHOLDER_URL
        if record.url is None
        else re.sub(r"[\s\x00-\x1F]", lambda match: quote(match[0]), record.url)
    )

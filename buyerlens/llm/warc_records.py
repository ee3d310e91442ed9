"""Serialize and parse individual WARC records (ISO 28500)."""

import base64
import gzip
import hashlib
import re
from urllib.parse import quote, unquote

from buyerlens.llm.zip_directory import ArchiveError

RESPONSE, REVISIT = "response", "revisit"
# The standard's profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Used when a page has no URL, because the record requires a target URI.
_PLACEHOLDER_TARGET_URI = "about:invalid"
_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters so that the URL is safe to use in a header or an index."""
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else _PLACEHOLDER_TARGET_URI
    )


def format_record(page: dict, date: str) -> bytes:
    """Serialize a page as a response record, or as a headers-only revisit record if its ``refers_to`` is set."""
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _HEADER_TERMINATOR + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Page-ID": None if page["page_id"] is None else quote(page["page_id"]),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": _REVISIT_PROFILE_URI if is_revisit else None,
        "WARC-Refers-To": page["refers_to"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR


def parse_record(data: bytes) -> dict:
    """Parse a plain or gzipped record into its fields and payload, validating a response's SHA-1 payload digest."""
    if data.startswith(_GZIP_MAGIC):
        data = gzip.decompress(data)
    header, _, body = data.partition(_HEADER_TERMINATOR)
    version, *lines = re.split(r"\r\n(?![ \t])", header.decode(errors="replace"))
    fields = {
        name.lower(): value.strip(" \t\r\n")
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = fields.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not content_length.isdecimal()
        or int(content_length) > len(body)
    ):
        raise ArchiveError("The bytes are not a whole WARC record")

    record_type = fields.get("warc-type")
    payload = body[: int(content_length)]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_HEADER_TERMINATOR)[2]
    digest_match = re.fullmatch(
        "sha1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "")
    )
    digest = (
        digest_match and digest_match[1]
        if record_type == REVISIT
        else payload_digest(payload)
    )
    if digest_match and digest != digest_match[1] and "warc-truncated" not in fields:
        raise ArchiveError("A payload does not match its digest")
    url = fields.get("warc-target-uri")
    page_id = fields.get("warc-page-id")
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": record_type,
        "date": fields.get("warc-date"),
        "url": None if url == _PLACEHOLDER_TARGET_URI else url,
        "page_id": page_id and unquote(page_id),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload": None if record_type == REVISIT else payload,
    }

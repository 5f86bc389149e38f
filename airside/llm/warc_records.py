"""Serialize and parse WARC 1.1 response and revisit records for web pages."""

import hashlib
import re
from base64 import b32encode
from collections.abc import Mapping
from typing import Any
from urllib.parse import quote

# Values defined by the WARC standard.
_VERSION, _BLANK_LINE = "WARC/1.1", b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def format_record(page: Mapping[str, Any], warc_date: str) -> bytes:
    """Serialize a page as a WARC record. A revisit has the response's HTTP header but no body.

    Page ids are stored in the extension fields ``Page-ID`` and ``Refers-To-Page-ID``.
    """
    is_revisit = page["response_id"] is not None
    block = _HTTP_HEADER_TEMPLATE % page["payload_bytes"] + (
        b"" if is_revisit else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": _UNSAFE_IN_HEADER.sub(
            lambda match: quote(match[0]), page["url"] or _PLACEHOLDER_URL
        ),
        "WARC-Payload-Digest": f"sha1:{b32encode(page['digest']).decode()}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{page['response_id']}>" if is_revisit else None,
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["refers_to"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            _VERSION,
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _parse_header(content: bytes, start: int) -> tuple[str, dict[str, str], int]:
    """Parse a WARC or HTTP header and return its first line, its fields and the body offset."""
    end = content.index(_BLANK_LINE, start)
    first_line, *field_lines = content[start:end].decode().split("\r\n")
    return (
        first_line,
        dict(line.split(": ", 1) for line in field_lines),
        end + len(_BLANK_LINE),
    )


def parse_record(content: bytes, start: int) -> tuple[dict[str, Any], int]:
    """Parse the record at ``start``, verify its payload digest and return it with the next record's offset."""
    version, fields, block_start = _parse_header(content, start)
    block_end = block_start + int(fields.get("Content-Length", 0))
    if version != _VERSION or not content.startswith(_BLANK_LINE, block_end):
        raise ValueError(f"There is no whole WARC record at offset {start}")
    _, http_fields, body_start = _parse_header(content, block_start)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = (
        content[body_start:block_end] if fields["WARC-Type"] == "response" else None
    )
    if (
        payload is not None
        and b32encode(hashlib.sha1(payload).digest()).decode() != digest
    ):
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not have its digest"
        )
    record = {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "payload_bytes": (
            int(http_fields["Content-Length"]) if payload is None else len(payload)
        ),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": (
            int(fields["Refers-To-Page-ID"]) if "Refers-To-Page-ID" in fields else None
        ),
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "response_id": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "url": fields["WARC-Target-URI"],
        "payload": payload,
    }
    return record, block_end + len(_BLANK_LINE)
